"""Edge cases of reading and shaping drops, built from small made-up rows."""

import pytest
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, snake_case, start_timestamp
from paddock.operators.changes import MergeKeyError, check_merge_keys
from paddock.plans import processed as P
from paddock.sources.drops import read_raw


def test_snake_case():
    assert snake_case("fastestLapSpeed") == "fastest_lap_speed"
    assert snake_case("raceId") == "race_id" and snake_case("q1") == "q1"


def test_full_name_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("A", "B"), (None, "B"), ("A ", " B")], "f string, s string")
    assert [r[0] for r in df.select(full_name(F.col("f"), F.col("s"))).collect()] == ["A B", None, "A   B"]


def test_start_timestamp_tolerates_bad_times(spark):
    df = spark.createDataFrame(
        [("2020-05-01", "14:00:00"), ("2020-05-01", "\\N"), ("2020-05-01", "2pm"), ("2020-05-01", "25:61:00"),
         ("2020-05-01", "14:00")],
        "d string, t string",
    ).select(start_timestamp(F.to_date("d"), F.col("t")).alias("ts"))
    values = [r.ts for r in df.collect()]
    assert values[0] is not None and values[1:] == [None, None, None, None]


def test_marker_in_integer_field_reads_as_null(spark, tmp_path):
    # A made-up results drop with a text marker where an integer belongs.
    folder = tmp_path / "2024-01-01"
    folder.mkdir()
    (folder / "results.json").write_text(
        '{"resultId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "position": "\\\\N", "points": 1.5}\n'
        '{"resultId": 2, "raceId": 1, "driverId": 2, "constructorId": 1, "position": 2, "points": 0}\n'
    )
    rows = read_raw(spark, str(tmp_path), "results", "2024-01-01").orderBy("resultId").collect()
    assert len(rows) == 2 and rows[0].position is None and rows[1].position == 2
    assert rows[0].file_date == "2024-01-01"


def test_either_qualifying_id_spelling(spark):
    raw = spark.createDataFrame(
        [(7, None, 1, 1, 1, 1, 1, "1:00", None, None, "d"), (None, 8, 1, 2, 1, 2, 2, "1:01", None, None, "d")],
        "qualifyingId bigint, qualifyId bigint, raceId bigint, driverId bigint, constructorId bigint, "
        "number int, position int, q1 string, q2 string, q3 string, file_date string",
    )
    got = sorted(r.qualifying_id for r in P.processed_state(raw, "qualifying").collect())
    assert got == [7, 8]


def test_merge_keys_rejected(spark):
    with pytest.raises(MergeKeyError):
        check_merge_keys(spark.createDataFrame([(1,), (1,)], "k int"), ["k"], "t")
    with pytest.raises(MergeKeyError):
        check_merge_keys(spark.createDataFrame([(1,), (None,)], "k int"), ["k"], "t")
    check_merge_keys(spark.createDataFrame([(1,), (2,)], "k int"), ["k"], "t")


def test_null_key_fails_the_load(spark):
    raw = spark.createDataFrame([(None, 1, 1, "x")], "raceId bigint, driverId bigint, lap int, file_date string")
    with pytest.raises(Exception):
        P.resolve_drops(raw, ("raceId", "driverId", "lap"), "lap_times").collect()


def test_later_drop_replaces_and_repeats_collapse(spark):
    raw = spark.createDataFrame(
        [(1, 1, 1, 5, "1:00", 60000, "a"), (1, 1, 1, 5, "1:00", 60000, "a"),
         (1, 1, 1, 4, "0:59", 59000, "b"), (1, 1, 2, 4, "1:01", 61000, "a")],
        "raceId bigint, driverId bigint, lap int, position int, time string, milliseconds int, file_date string",
    )
    got = sorted((r.lap, r.position, r.file_date) for r in P.processed_state(raw, "lap_times").collect())
    assert got == [(1, 4, "b"), (2, 4, "a")]
