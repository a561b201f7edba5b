"""Shared fixtures: one local Spark session, DuckDB over the same tables, and a
row-set comparison that ignores order."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from paddock.session import build_session

RAW_TABLES = (
    "circuits", "constructors", "drivers", "races", "results", "pit_stops", "lap_times", "qualifying",
)


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR (no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        "paddock-tests",
        shuffle_partitions=8,
        extra_conf={
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="paddock-warehouse-"),
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="paddock-checkpoints-"),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if hasattr(value, "isoformat"):
        return value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v)) for k, v in value.asDict().items()))
    return value


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(df, con, sql):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:3]}"
