"""Load checks and quality reports over the drop tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paddock import loads as PL
from paddock.jobs.common import RaceData, new_layers
from paddock.jobs.presentation import scored_layers
from paddock.operators.tasks import side_by_side
from paddock.plans import laps as L
from paddock.plans import quality as Q
from paddock.plans.quarantine import Quarantine
from paddock.session import scratch_folder
from paddock.sources.schemas import DATASETS


def validate_drop(spark: SparkSession, tables_dir: str, file_date: str | None = None) -> DataFrame:
    data = RaceData(spark, tables_dir)
    return Q.validate_drop({name: data.raw(name) for name in DATASETS}, file_date or data.last_drop)


def quarantine_bad_rows(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Set bad rows of all drops aside in a folder, load the rest into processed tables, and say what was held back and why."""
    data = RaceData(spark, tables_dir)
    quarantine = Quarantine(spark, folder or scratch_folder(spark, "quarantine"))
    quarantine.store({name: data.raw(name) for name in DATASETS})
    rest = RaceData(spark, tables_dir, {name: quarantine.remaining(name) for name in DATASETS})
    layers = new_layers(spark, rest)
    load = lambda name: PL.store_table(spark, layers, name, rest.processed(name))
    side_by_side([partial(load, name) for name in DATASETS])
    return quarantine.summary()


def results_per_race_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.results_per_race(RaceData(spark, tables_dir).processed("results"))


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finishes that qualify for a score against the rows that the merges of all drops have stored."""
    stored = spark.read.parquet(scored_layers(spark, tables_dir).path("calculated_race_results"))
    return Q.reconcile_counts(RaceData(spark, tables_dir).scored(), stored)


def describe_circuits(spark: SparkSession, tables_dir: str) -> DataFrame:
    circuits = RaceData(spark, tables_dir).processed("circuits")
    return Q.describe_numeric(circuits, ["circuit_id", "latitude", "longitude", "altitude"])


def drop_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.drop_change_report(RaceData(spark, tables_dir).raw("results"))


def lap_coverage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = RaceData(spark, tables_dir)
    return Q.lap_coverage(data.processed("results"), data.processed("lap_times"))


def pit_stop_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.pit_stop_summary(RaceData(spark, tables_dir).processed("pit_stops"))


def fastest_lap_per_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.fastest_laps(RaceData(spark, tables_dir).processed("lap_times"))


def approx_lap_time_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.approx_median_lap(RaceData(spark, tables_dir).processed("lap_times"))


def approx_distinct_drivers_per_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = RaceData(spark, tables_dir)
    return L.approx_distinct_drivers(data.processed("results"), data.processed("races"))


def lap_time_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average and spread of each driver's clean lap times per race."""
    data = RaceData(spark, tables_dir)
    return L.lap_time_consistency(*(data.processed(name) for name in ("lap_times", "pit_stops", "results", "constructors")))


def race_gap_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's elapsed time and gap to the fastest, lap by lap."""
    return L.race_gaps(RaceData(spark, tables_dir).processed("lap_times"))


def overtakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passes made and suffered by each driver in each race, those from pit stops apart."""
    data = RaceData(spark, tables_dir)
    return L.overtakes(data.processed("lap_times"), data.processed("pit_stops"))
