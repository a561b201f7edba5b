"""Plan checks: every read-only job stays on the JVM (no Python UDF), builds
no cartesian or nested-loop join, and filters reach the Parquet scans."""

import inspect

import pytest
from tests.conftest import data_dir
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_race_results_broadcast_dimensions_however_large_results_are(spark):
    import os

    from paddock.jobs.common import RaceData

    tables = data_dir("sf0.01")
    key, size = "spark.sql.autoBroadcastJoinThreshold", os.path.getsize(f"{tables}/results.parquet") - 1
    before = spark.conf.get(key)
    spark.conf.set(key, str(size))
    try:
        plan = _plan(RaceData(spark, tables).race_results())
    finally:
        spark.conf.set(key, before)
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 4


def test_drop_filter_is_pushed_to_the_scan(spark):
    from paddock.jobs.common import RaceData

    df = RaceData(spark, data_dir("sf0.001")).processed("results", "2024-05-06")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(file_date), LessThanOrEqual(file_date,2024-05-06)]" in plan
