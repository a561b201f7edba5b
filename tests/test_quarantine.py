"""Bad rows set aside, against expected-result SQL over damaged copies of the test tables."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from paddock.jobs import quality as JQ
from paddock.jobs.common import RaceData
from paddock.plans.quarantine import QUARANTINE_BAD_ROWS_SQL, Quarantine, conflicting_keys
from paddock.sources.schemas import DATASETS
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def damaged(spark, tmp_path_factory):
    """The smallest drops with keys lost, rows repeated and rows repeated with another value, all on purpose."""
    folder = tmp_path_factory.mktemp("damaged")
    data = RaceData(spark, data_dir("sf0.001"))
    for name, spec in DATASETS.items():
        rows, key = data.raw(name), spec.key[0]
        if name == "qualifying":
            rows, key = rows.withColumn("number", F.coalesce("number", F.lit(1))), "raceId"
        value = next(c for c, t in rows.dtypes if t in ("int", "string") and c not in (*spec.key, "file_date"))
        pick = lambda share: F.abs(F.xxhash64(*[c for c, _ in rows.dtypes], F.lit(share))) % share == 0
        changed = rows.where(pick(40)).withColumn(value, F.when(F.col(value).isNull(), F.lit("7").cast(dict(rows.dtypes)[value])))
        lost = rows.where(pick(37)).withColumn(key, F.lit(None).cast("bigint"))
        rows.unionByName(rows.where(pick(11))).unionByName(changed).unionByName(lost).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_matches_expected_sql_and_the_rest_loads(spark, damaged, tmp_path):
    con = duckdb.connect()
    for name in DATASETS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{damaged}/{name}.parquet/*.parquet')")
    summary = JQ.quarantine_bad_rows(spark, damaged, f"{tmp_path}/quarantine")
    assert_same_rows(summary, con, QUARANTINE_BAD_ROWS_SQL)
    assert {row.reason for row in summary.select("reason").distinct().collect()} == {"null_key", "conflicting_key", "orphan"}
    stored = Quarantine(spark, f"{tmp_path}/quarantine")
    for name, spec in DATASETS.items():
        raw = spark.read.parquet(f"{damaged}/{name}.parquet")
        held, rest = stored.held_back(name), stored.remaining(name)
        assert held.columns == [*raw.columns, "reasons"] and rest.columns == raw.columns
        both = held.drop("reasons").unionAll(rest)
        assert both.count() == raw.count() and both.exceptAll(raw).isEmpty()
        if not spec.dimension:  # of these only the last drop loads, which may be sound
            with pytest.raises(Exception, match="NULL in key|share a key"):
                RaceData(spark, damaged).processed(name).collect()


def test_conflicts_are_found_without_sorting_rows(spark):
    schema = "driverId bigint, driverRef string, code string, name struct<forename: string, surname: string>, file_date string"
    rows = [
        (1, "a", None, ("A", "B"), "d1"), (1, "a", None, ("A", "B"), "d1"), (1, "z", None, ("A", "B"), "d2"),  # a repeat, and a later drop
        (2, "a", None, ("A", "B"), "d1"), (2, None, "a", ("A", "B"), "d1"),  # the same value in another column
        (3, "a", None, ("A", None), "d1"), (3, "a", None, (None, "A"), "d1"),
    ]
    found = conflicting_keys(spark.createDataFrame(rows, schema), "drivers")
    assert sorted(row._key.driverId for row in found.collect()) == [2, 3]
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
