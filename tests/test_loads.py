"""The stored pipeline: replaying drops one by one equals the bulk state of
every table, a replayed drop changes only stamps, resume finishes the work,
and partition writes touch only what they should."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paddock import loads as PL
from paddock.jobs import storage as JS
from paddock.jobs.common import RaceData
from paddock.sinks import tables as S
from tests.conftest import data_dir

STAMPS = {"ingestion_date", "created_date", "updated_date"}


def _rows(df):
    cols = sorted(c for c in df.columns if c not in STAMPS)
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def replayed(spark, small):
    data = RaceData(spark, small)
    layers = PL.Layers(tempfile.mkdtemp(prefix="layers-"), "processed_t", "presentation_t")
    source = PL.tables_source({name: data.raw(name) for name in PL.DATASETS})
    counts = PL.rebuild_all_drops(spark, layers, source, data.drops)  # one drop at a time
    return data, layers, source, counts


def test_replaying_latest_drop_changes_only_stamps(spark, replayed):
    data, layers, source, _ = replayed
    before = {t: _rows(S.read_stored(spark, layers.path(t))) for t in PL.TABLES}
    PL.process_drop(spark, layers, source, data.last_drop)
    for table in PL.TABLES:
        assert _rows(S.read_stored(spark, layers.path(table))) == before[table], table


def test_resume_finishes_pending_drops(spark, small, replayed):
    data = RaceData(spark, small)
    layers = PL.Layers(tempfile.mkdtemp(prefix="layers-"), "processed_r", "presentation_r")
    source = PL.tables_source({name: data.raw(name) for name in PL.DATASETS})
    drops = data.drops
    PL.backfill(spark, layers, JS.bulk_states(data, drops[-4]), drops[:-3])
    # A stop part way through a later drop: only its first five jobs ran.
    run = PL.Run(spark, layers, source, drops[-3])
    for job, _ in PL.JOBS[:5]:
        PL.run_job(run, job)
    resumed = {r.table_name: r.row_count for r in PL.resume(spark, layers, source, drops, drops[-1]).collect()}
    fresh = replayed[1]
    rebuilt = {r.table_name: r.row_count for r in replayed[3].collect()}
    assert resumed == rebuilt
    for table in PL.TABLES:
        assert _rows(S.read_stored(spark, layers.path(table))) == _rows(S.read_stored(spark, fresh.path(table)))


def test_conflicting_rows_fail_before_writing(spark, tmp_path):
    # Made-up drop: one race id delivered twice with different names.
    races = spark.createDataFrame(
        [(1, 2020, 1, 1, "A", None, "\\N", "u", "2024-01-01"), (1, 2020, 1, 1, "B", None, "\\N", "u", "2024-01-01")],
        "raceId bigint, year int, round int, circuitId bigint, name string, date date, time string, url string, file_date string",
    )
    layers = PL.Layers(str(tmp_path), "processed_c", "presentation_c")
    run = PL.Run(spark, layers, lambda ds, d: races, "2024-01-01")
    with pytest.raises(Exception):
        PL.run_job(run, "ingest_races")
    assert not S.path_exists(spark, layers.path("races"))


def test_delete_empties_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, 2019, 11), (2, 2020, 1), (3, 2020, 12)], "k int, y int, position int") \
        .write.partitionBy("y").parquet(path)
    S.delete_stored(spark, path, F.col("position") > 10, "y")
    assert sorted(os.listdir(path)) == ["._SUCCESS.crc", "_SUCCESS", "y=2020"] or "y=2019" not in os.listdir(path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(2, 1, 2020)]


def test_replace_races_keeps_other_races(spark, tmp_path):
    path = str(tmp_path / "laps")
    first = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (2, 1, 1)], "race_id bigint, lap int, driver_id bigint")
    PL.replace_races(spark, first, path)
    untouched = sorted(os.listdir(path))
    PL.replace_races(spark, spark.createDataFrame([(1, 3, 7)], "race_id bigint, lap int, driver_id bigint"), path)
    got = sorted(tuple(r) for r in S.read_stored(spark, path).select("race_id", "lap", "driver_id").collect())
    assert got == [(1, 3, 7), (2, 1, 1)]
    assert untouched == sorted(os.listdir(path))


def test_bulk_rebuild_equals_one_by_one(spark, replayed):
    data, layers, source, counts = replayed
    bulk = PL.Layers(tempfile.mkdtemp(prefix="layers-"), "processed_b", "presentation_b")
    bulk_counts = PL.rebuild_all_drops(spark, bulk, source, data.drops, lambda last: JS.bulk_states(data, last))
    assert sorted(map(tuple, bulk_counts.collect())) == sorted(map(tuple, counts.collect()))
    for table in PL.TABLES:
        assert _rows(S.read_stored(spark, bulk.path(table))) == _rows(S.read_stored(spark, layers.path(table))), table
    assert PL.completed_drops(spark, bulk) == set(data.drops)
