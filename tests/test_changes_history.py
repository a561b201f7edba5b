"""Row-level changes and versioned history against expected-result SQL and by hand."""

import pytest
from pyspark.sql import functions as F
from paddock.operators.changes import audited_merge, delete_where, insert_missing, update_where, upsert


def test_update_then_delete_by_hand(spark):
    rows = spark.createDataFrame([(1, 25.0), (10, 1.0), (11, 0.0), (None, 0.0)], "position int, points double")
    step = update_where(rows, F.col("position") <= 10, {"points": 11 - F.col("position")})
    assert sorted(map(tuple, step.collect()), key=repr) == sorted([(1, 10.0), (10, 1.0), (11, 0.0), (None, 0.0)], key=repr)
    step = update_where(step, F.col("position") <= 10, {"points": 21 - F.col("position")})
    step = delete_where(step, F.col("position") > 10)
    assert sorted(map(tuple, step.collect()), key=repr) == sorted([(1, 20.0), (10, 11.0), (None, 0.0)], key=repr)
    step = delete_where(step, F.col("points") == 0)
    assert sorted(map(tuple, step.collect())) == [(1, 20.0), (10, 11.0)]


def test_upsert_and_insert_missing(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    assert sorted(map(tuple, upsert(target, source, ["k"]).collect())) == [(1, "a"), (2, "B"), (3, "C")]
    assert sorted(map(tuple, insert_missing(target, source, ["k"]).collect())) == [(1, "a"), (2, "b"), (3, "C")]


def test_audited_merge_keeps_names_and_stamps(spark):
    target = spark.createDataFrame(
        [(1, "old", 5, "2024-01-01", None)], "k int, name string, p int, created string, updated string"
    )
    source = spark.createDataFrame([(1, "new", 7), (2, "fresh", 3)], "k int, name string, p int")
    merged = audited_merge(
        target, source, ["k"], ["p"], ["k", "name", "p"], F.lit("2024-02-02"), "created", "updated"
    )
    got = sorted(map(tuple, merged.collect()))
    assert got == [(1, "old", 7, "2024-01-01", "2024-02-02"), (2, "fresh", 3, "2024-02-02", None)]


ROWS = "k int, v string, file_date string"


def rows_of(table, version=None):
    return sorted((row.k, row.v) for row in table.state(version).collect())
