"""How many files, partitions and shuffles stored tables and lap analyses take."""

from __future__ import annotations

from pyspark.sql import functions as F

from paddock import loads as PL
from paddock.plans import laps as L
from paddock.plans import processed as P
from paddock.sinks import tables as S

LAPS = "raceId int, driverId int, lap int, position int, time string, milliseconds int, file_date string"


def test_a_partition_is_not_written_by_every_task(spark, tmp_path):
    rows = spark.range(0, 800, 1, 8).select("id", (F.col("id") % 5).alias("season"))
    path = str(tmp_path / "table")
    for _ in range(2):  # a first write and a staged one
        S.overwrite_staged(spark, rows, path, ["season"])
        assert len(list((tmp_path / "table").glob("season=*/*.parquet"))) == 5
    assert spark.read.parquet(path).count() == 800


def test_race_ranges_widen_with_the_number_of_races(spark):
    races = lambda n: spark.range(1, n + 1).withColumnRenamed("id", "raceId")
    assert S.bucket_width(races(0)) == S.bucket_width(races(2000)) == S.RACE_BUCKET_WIDTH
    for n in (50_000, 400_000):
        buckets = races(n).select(S.race_bucket(S.bucket_width(races(n)), "raceId")).distinct().count()
        assert buckets <= S.RACE_BUCKETS + 1


def test_lap_analyses_shuffle_lap_times_once(spark):
    laps = P.processed_state(spark.createDataFrame([(1, 1, 1, 1, "1:30", 90000, "2021-03-21")], LAPS), "lap_times")
    stops = spark.createDataFrame([], "race_id int, driver_id int, lap int")
    shuffles = lambda rows: rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert shuffles(L.race_gaps(laps)) == 1
    assert shuffles(L.overtakes(laps, stops)) <= 2  # one of them of pit stops


def test_latest_drop_of_each_race_is_found_with_one_shuffle_and_one_check(spark):
    rows = [(race, 1, lap, 1, "1:30", 90000, day) for race, lap, day in ((1, 1, "2021-03-21"), (1, 2, "2021-03-21"), (1, 2, "2021-03-28"), (2, 1, "2021-03-21"))]
    raw = spark.createDataFrame(rows, LAPS)
    per_drop = P.shape_lap_times(P.drop_rows_all_drops(raw, "lap_times"))
    latest = PL.latest_race_drop(per_drop, raw.select(F.col("raceId").alias("race_id"), "file_date"))
    assert sorted((r.race_id, r.lap, r.file_date) for r in latest.collect()) == [(1, 2, "2021-03-28"), (2, 1, "2021-03-21")]
    checks = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("Window [")
    assert checks(latest) == checks(per_drop)


def test_newer_rows_replace_stored_ones_without_sorting_these(spark):
    stored = spark.createDataFrame([(1, "a", "2024-01-01"), (2, "b", "2024-01-08"), (3, "c", "2024-01-08")], "id int, name string, file_date string")
    source = spark.createDataFrame([(1, "x", "2024-01-08"), (2, "y", "2024-01-01"), (3, "z", "2024-01-08"), (4, "n", "2024-01-01")], stored.schema)
    merged = PL._newer_wins(stored, source, ["id"])
    assert sorted((r.id, r.name) for r in merged.collect()) == [(1, "x"), (2, "b"), (3, "z"), (4, "n")]
    assert "Window" not in merged._jdf.queryExecution().optimizedPlan().toString()
