"""Report jobs over the presentation tables (defaults as the reports use them)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.jobs.common import RaceData
from paddock.operators.effects import crossed_effects
from paddock.plans import forecast as FC
from paddock.plans import insights as I
from paddock.plans import presentation as PR
from paddock.plans import processed as P
from paddock.plans import reports as R
from paddock.session import scratch_folder


def dominant_drivers(spark: SparkSession, tables_dir: str, min_finishes: int = 50) -> DataFrame:
    return R.dominance(RaceData(spark, tables_dir).scored(), "driver_name", min_finishes)


def dominant_drivers_era(
    spark: SparkSession, tables_dir: str, first: int = 2011, last: int = 2020, min_finishes: int = 50
) -> DataFrame:
    return R.dominance(RaceData(spark, tables_dir).scored(), "driver_name", min_finishes, first, last)


def dominant_teams(spark: SparkSession, tables_dir: str, min_finishes: int = 100) -> DataFrame:
    return R.dominance(RaceData(spark, tables_dir).scored(), "team_name", min_finishes)


def dominant_teams_era(
    spark: SparkSession, tables_dir: str, first: int = 2001, last: int = 2011, min_finishes: int = 100
) -> DataFrame:
    return R.dominance(RaceData(spark, tables_dir).scored(), "team_name", min_finishes, first, last)


def driver_leaderboard(spark: SparkSession, tables_dir: str, min_finishes: int = 50) -> DataFrame:
    return R.leaderboard(RaceData(spark, tables_dir).scored(), "driver_name", min_finishes, "driver_rank")


def team_leaderboard(spark: SparkSession, tables_dir: str, min_finishes: int = 100) -> DataFrame:
    return R.leaderboard(RaceData(spark, tables_dir).scored(), "team_name", min_finishes, "team_rank")


def top_driver_trend(spark: SparkSession, tables_dir: str, k: int = 10, min_finishes: int = 50) -> DataFrame:
    return R.top_trend(RaceData(spark, tables_dir).scored(), "driver_name", k, min_finishes, "driver_rank")


def top_team_trend(spark: SparkSession, tables_dir: str, k: int = 5, min_finishes: int = 100) -> DataFrame:
    return R.top_trend(RaceData(spark, tables_dir).scored(), "team_name", k, min_finishes, "team_rank")


def season_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    standings = PR.driver_standings(RaceData(spark, tables_dir).race_results())
    return R.champions(standings, ["race_year", "driver_name", "driver_nationality", "total_points", "wins"])


def team_season_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    standings = PR.constructor_standings(RaceData(spark, tables_dir).race_results())
    return R.champions(standings, ["race_year", "team", "total_points", "wins"])


def driver_season_points_rank(spark: SparkSession, tables_dir: str, seasons=(2019, 2020)) -> DataFrame:
    return R.season_points_rank(RaceData(spark, tables_dir).race_results(), seasons)


def driver_points_summary(
    spark: SparkSession, tables_dir: str, season: int = 2020, driver_name: str | None = None
) -> DataFrame:
    return R.driver_points_summary(RaceData(spark, tables_dir).race_results(), season, driver_name)


def season_result_counts(spark: SparkSession, tables_dir: str, season: int = 2020) -> DataFrame:
    return R.season_result_counts(RaceData(spark, tables_dir).race_results(), season)


def results_for_listed_seasons(spark: SparkSession, tables_dir: str, seasons=(2019, 2020)) -> DataFrame:
    return R.results_for_seasons(RaceData(spark, tables_dir).race_results(), seasons)


def season_results_by_parameter(spark: SparkSession, tables_dir: str, season=2020) -> DataFrame:
    return R.season_results_by_parameter(spark, RaceData(spark, tables_dir).race_results(), season)


def season_points_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running championship points per driver through each season's rounds."""
    data = RaceData(spark, tables_dir)
    return I.points_progression(data.race_results(), data.processed("races"))


def qualifying_vs_finish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average qualifying and finishing positions per driver and season."""
    data = RaceData(spark, tables_dir)
    return I.qualifying_vs_finish(data.processed("qualifying"), data.processed("results"), data.processed("races"))


def team_pit_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pit-stop totals and average stop time per team and season."""
    data = RaceData(spark, tables_dir)
    return I.team_pit_stops(
        data.processed("pit_stops"), data.processed("results"), data.processed("constructors"), data.processed("races")
    )


def driver_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history of driver details from the full snapshots of all drops."""
    raw = RaceData(spark, tables_dir).raw("drivers")
    return I.driver_versions(P.shape("drivers", P.drop_rows_all_drops(raw, "drivers")))


def driver_car_split(spark: SparkSession, tables_dir: str, penalty: float = 10.0) -> DataFrame:
    """How much of the scored points is due to each driver and to each team, across all seasons."""
    drivers, teams = crossed_effects(RaceData(spark, tables_dir).scored(), "driver_id", "team_name", "calculated_points", penalty)
    kinds = [side.select(F.lit(kind).alias("kind"), F.col("entity").cast("string"), "finishes", F.col("average").alias("average_points"), "effect") for kind, side in (("driver", drivers), ("team", teams))]
    return kinds[0].unionByName(kinds[1])


def podium_forecast(spark: SparkSession, tables_dir: str, first_season: int = 2015) -> DataFrame:
    """Race by race, how likely each entrant was to finish on the podium, from what was known before the start."""
    data, folder = RaceData(spark, tables_dir), scratch_folder(spark, "podium-features")
    FC.podium_features(data.processed("results"), data.processed("races")).write.parquet(folder)  # read by every step of the fit
    return FC.podium_forecast(spark.read.parquet(folder), first_season)
