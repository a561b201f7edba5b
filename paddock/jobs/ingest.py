"""Ingest jobs: one drop's rows into a processed table (the latest drop by default).

Each stores the processed table as its ingest job leaves it and returns the
stored rows: dimensions hold the drop's rows, upserted tables every key
delivered up to the drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.jobs.common import RaceData, store
from paddock.plans import processed as P


def _ingest(spark: SparkSession, tables_dir: str, dataset: str, file_date: str | None) -> DataFrame:
    # Without a date every drop counts: the state after the latest one.
    data = RaceData(spark, tables_dir)
    return store(data, dataset, data.processed(dataset, file_date))


def ingest_circuits(spark, tables_dir, file_date=None, data_source: str = "") -> DataFrame:
    data = RaceData(spark, tables_dir)
    return store(data, "circuits", P.circuits_state(data.raw("circuits"), file_date, data_source=data_source))


def ingest_races(spark, tables_dir, file_date=None) -> DataFrame:
    return _ingest(spark, tables_dir, "races", file_date)


def ingest_constructors(spark, tables_dir, file_date=None) -> DataFrame:
    return _ingest(spark, tables_dir, "constructors", file_date)


def ingest_drivers(spark, tables_dir, file_date=None) -> DataFrame:
    return _ingest(spark, tables_dir, "drivers", file_date)


def ingest_results(spark, tables_dir, file_date=None) -> DataFrame:
    return _ingest(spark, tables_dir, "results", file_date)


def ingest_pit_stops(spark, tables_dir, file_date=None) -> DataFrame:
    return _ingest(spark, tables_dir, "pit_stops", file_date)


def ingest_lap_times(spark, tables_dir, file_date=None) -> DataFrame:
    return _ingest(spark, tables_dir, "lap_times", file_date)


def ingest_qualifying(spark, tables_dir, file_date=None) -> DataFrame:
    return _ingest(spark, tables_dir, "qualifying", file_date)
