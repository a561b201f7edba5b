"""Filter and join jobs over processed races and circuits (report defaults)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.jobs.common import RaceData
from paddock.plans import explore as E


def _sides(spark, tables_dir):
    data = RaceData(spark, tables_dir)
    return data.processed("circuits"), data.processed("races")


def races_in_early_rounds(spark: SparkSession, tables_dir: str, season: int = 2019, last_round: int = 5) -> DataFrame:
    return E.races_in_early_rounds(RaceData(spark, tables_dir).processed("races"), season, last_round)


def races_in_year_ranges(spark: SparkSession, tables_dir: str, ranges=((1998, 2001), (2011, 2020))) -> DataFrame:
    return E.races_in_year_ranges(RaceData(spark, tables_dir).processed("races"), ranges)


def circuits_races_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.circuits_with_their_races(*_sides(spark, tables_dir), "inner")


def circuits_races_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.circuits_with_their_races(*_sides(spark, tables_dir), "left")


def circuits_races_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.circuits_with_their_races(*_sides(spark, tables_dir), "right")


def circuits_races_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.circuits_with_their_races(*_sides(spark, tables_dir), "full")


def circuits_with_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.circuits_hosting(*_sides(spark, tables_dir), hosted=True)


def circuits_without_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.circuits_hosting(*_sides(spark, tables_dir), hosted=False)


def first_rows(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return E.first_rows(RaceData(spark, tables_dir).processed("races"), n)
