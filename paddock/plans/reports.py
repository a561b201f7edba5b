"""Reports over the presentation tables: dominance, leaderboards, trends and
season summaries.

All reports aggregate first and rank afterwards, so every window runs over
one row per driver, team or season - bounded by the dimensions, not by the
number of results.  A leaderboard rank is unpartitioned by definition (it
compares all drivers); it sees only the aggregated groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.presentation import RACE_RESULTS_CTE
from paddock.plans.processed import (
    PROCESSED_CONSTRUCTORS_CTE,
    PROCESSED_DRIVERS_CTE,
    PROCESSED_RACES_CTE,
    PROCESSED_RESULTS_CTE,
)


def _measures():
    return (
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    )


def dominance(
    scored: DataFrame,
    by: str,
    min_finishes: int,
    first_season: int | None = None,
    last_season: int | None = None,
) -> DataFrame:
    """Scored finishes, total and average score per ``by`` (driver_name or
    team_name), for groups with at least ``min_finishes`` rows, best average
    first.  With an era, only its seasons count, threshold included."""
    rows = scored
    if first_season is not None:
        rows = rows.filter(F.col("race_year").between(first_season, last_season))
    return (
        rows.groupBy(by)
        .agg(*_measures())
        .filter(F.col("total_races") >= min_finishes)
        .orderBy(F.col("avg_points").desc())
    )


def leaderboard(scored: DataFrame, by: str, min_finishes: int, rank_name: str) -> DataFrame:
    """``dominance`` plus a rank of the unrounded average among qualifying rows."""
    board = scored.groupBy(by).agg(*_measures()).filter(F.col("total_races") >= min_finishes)
    ranked = board.withColumn(rank_name, F.rank().over(Window.orderBy(F.col("avg_points").desc())))
    return ranked.orderBy(F.col("avg_points").desc())


def top_trend(scored: DataFrame, by: str, k: int, min_finishes: int, rank_name: str) -> DataFrame:
    """Season-by-season measures of the groups ranked ``k`` or better on the
    leaderboard (ties at ``k`` included), with no per-season threshold.

    The finishes are aggregated once, per season and group.  The all-time
    ranking follows from these few rows.
    """
    seasons = scored.groupBy("race_year", by).agg(*_measures())
    total = Window.partitionBy(by)
    ranked = seasons.withColumn("_finishes", F.sum("total_races").over(total)).withColumn(
        "_average", F.sum("total_points").over(total) / F.col("_finishes")
    ).filter(F.col("_finishes") >= min_finishes)
    # Each group counts once in the ranking, however many seasons it has.
    board = ranked.withColumn("_first", F.row_number().over(total.orderBy("race_year")) == 1)
    ahead = Window.orderBy(F.col("_average").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ties = Window.partitionBy("_average")
    firsts = F.sum(F.col("_first").cast("int"))
    chosen = board.withColumn(rank_name, firsts.over(ahead) - firsts.over(ties) + 1).filter(
        (F.col(rank_name) <= k) & F.col(by).isNotNull()  # finishes without a name take a rank but belong to no one
    )
    return chosen.select("race_year", by, "total_races", "total_points", "avg_points").orderBy(
        "race_year", F.col("avg_points").desc()
    )


def champions(standings: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Standings rows ranked first in their season; tied leaders all appear."""
    return standings.filter(F.col("rank") == 1).select(*keep)


def season_points_rank(race_results: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Per chosen season and driver name: points, distinct races scored in, and
    rank by points alone (ties share, next skips)."""
    rows = race_results.filter(F.col("race_year").isin(list(seasons)))
    totals = rows.groupBy("race_year", "driver_name").agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_distinct("race_name").alias("number_of_races"),
    )
    w = Window.partitionBy("race_year").orderBy(F.col("total_points").desc())
    return totals.withColumn("rank", F.rank().over(w))


def driver_points_summary(race_results: DataFrame, season: int, driver_name: str | None = None) -> DataFrame:
    rows = race_results.filter(F.col("race_year") == season)
    if driver_name is not None:
        rows = rows.filter(F.col("driver_name") == driver_name)
    return rows.groupBy("driver_name").agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_distinct("race_name").alias("number_of_races"),
    )


def season_result_counts(race_results: DataFrame, season: int) -> DataFrame:
    """Exactly one row for the season, also when it has no results."""
    rows = race_results.filter(F.col("race_year") == season)
    return rows.agg(
        F.lit(season).cast("int").alias("race_year"),
        F.count(F.lit(1)).alias("result_rows"),
        F.count("race_name").alias("named_rows"),
        F.count_distinct("race_name").alias("distinct_races"),
        F.count_distinct("driver_id").alias("distinct_drivers"),
        F.sum("points").cast("double").alias("total_points"),
    )


def results_for_seasons(race_results: DataFrame, seasons: Sequence[int]) -> DataFrame:
    return race_results.filter(F.col("race_year").isin(list(seasons))).select(
        "race_id", "driver_id", "race_year", "driver_name", "team", "points"
    )


def season_results_by_parameter(spark: SparkSession, race_results: DataFrame, season) -> DataFrame:
    """One caller-chosen season through SQL, the value bound as a parameter.

    The value never becomes query text; a non-integer fails the cast instead
    of widening the filter.
    """
    return spark.sql(
        "SELECT race_id, driver_id, race_year, race_name, driver_name, team, points, position "
        "FROM {race_results} WHERE race_year = :season",
        args={"season": season},
        race_results=race_results,
    )


# ------------------------------------------------- expected-result SQL (DuckDB)

CALCULATED_CTE = ",\n".join(
    [PROCESSED_RESULTS_CTE, PROCESSED_RACES_CTE, PROCESSED_DRIVERS_CTE, PROCESSED_CONSTRUCTORS_CTE]
) + """,
calculated AS (
  SELECT r.race_year, k.name AS team_name, p.driver_id, d.name AS driver_name, p.race_id, p.position,
         CAST(trunc(p.points) AS INTEGER) AS points, CAST(11 - p.position AS INTEGER) AS calculated_points
  FROM processed_results p
  JOIN processed_drivers d ON d.driver_id = p.driver_id
  JOIN processed_constructors k ON k.constructor_id = p.constructor_id
  JOIN processed_races r ON r.race_id = p.race_id
  WHERE p.position <= 10
)"""


def _dominance_sql(by: str, n: int, era: tuple[int, int] | None = None) -> str:
    where = f"WHERE race_year BETWEEN {era[0]} AND {era[1]}" if era else ""
    return (
        "WITH " + CALCULATED_CTE + f"""
SELECT {by}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calculated {where} GROUP BY {by} HAVING count(*) >= {n} ORDER BY avg_points DESC"""
    )


DOMINANT_DRIVERS_SQL = _dominance_sql("driver_name", 50)
DOMINANT_DRIVERS_ERA_SQL = _dominance_sql("driver_name", 50, (2011, 2020))
DOMINANT_TEAMS_SQL = _dominance_sql("team_name", 100)
DOMINANT_TEAMS_ERA_SQL = _dominance_sql("team_name", 100, (2001, 2011))


def _leaderboard_sql(by: str, n: int, rank_name: str) -> str:
    return (
        "WITH " + CALCULATED_CTE + f"""
SELECT {by}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points,
       CAST(rank() OVER (ORDER BY avg(calculated_points) DESC) AS INTEGER) AS {rank_name}
FROM calculated GROUP BY {by} HAVING count(*) >= {n}"""
    )


DRIVER_LEADERBOARD_SQL = _leaderboard_sql("driver_name", 50, "driver_rank")
TEAM_LEADERBOARD_SQL = _leaderboard_sql("team_name", 100, "team_rank")


def _trend_sql(by: str, n: int, k: int) -> str:
    return (
        "WITH " + CALCULATED_CTE + f""",
board AS (
  SELECT {by}, rank() OVER (ORDER BY avg(calculated_points) DESC) AS rnk
  FROM calculated GROUP BY {by} HAVING count(*) >= {n}
)
SELECT race_year, {by}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calculated WHERE {by} IN (SELECT {by} FROM board WHERE rnk <= {k})
GROUP BY race_year, {by} ORDER BY race_year, avg_points DESC"""
    )


TOP_DRIVER_TREND_SQL = _trend_sql("driver_name", 50, 10)
TOP_TEAM_TREND_SQL = _trend_sql("team_name", 100, 5)

RACE_RESULTS_WITH = "WITH " + RACE_RESULTS_CTE

SEASON_CHAMPIONS_SQL = RACE_RESULTS_WITH + """,
totals AS (
  SELECT race_year, driver_name, driver_nationality, sum(points)::DOUBLE AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins
  FROM race_results GROUP BY ALL
)
SELECT race_year, driver_name, driver_nationality, total_points, wins FROM totals
QUALIFY rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) = 1"""

TEAM_SEASON_CHAMPIONS_SQL = RACE_RESULTS_WITH + """,
totals AS (
  SELECT race_year, team, sum(points)::DOUBLE AS total_points, count(*) FILTER (WHERE position = 1) AS wins
  FROM race_results GROUP BY ALL
)
SELECT race_year, team, total_points, wins FROM totals
QUALIFY rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) = 1"""

DRIVER_SEASON_POINTS_RANK_SQL = RACE_RESULTS_WITH + """,
totals AS (
  SELECT race_year, driver_name, sum(points)::DOUBLE AS total_points,
         count(DISTINCT race_name) AS number_of_races
  FROM race_results WHERE race_year IN (2019, 2020) GROUP BY ALL
)
SELECT race_year, driver_name, total_points, number_of_races,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC) AS INTEGER) AS rank
FROM totals"""

DRIVER_POINTS_SUMMARY_SQL = RACE_RESULTS_WITH + """
SELECT driver_name, sum(points)::DOUBLE AS total_points, count(DISTINCT race_name) AS number_of_races
FROM race_results WHERE race_year = 2020 GROUP BY driver_name"""

SEASON_RESULT_COUNTS_SQL = RACE_RESULTS_WITH + """
SELECT CAST(2020 AS INTEGER) AS race_year, count(*) AS result_rows, count(race_name) AS named_rows,
       count(DISTINCT race_name) AS distinct_races, count(DISTINCT driver_id) AS distinct_drivers,
       sum(points)::DOUBLE AS total_points
FROM race_results WHERE race_year = 2020"""

RESULTS_FOR_LISTED_SEASONS_SQL = RACE_RESULTS_WITH + """
SELECT race_id, driver_id, race_year, driver_name, team, points
FROM race_results WHERE race_year IN (2019, 2020)"""

SEASON_RESULTS_BY_PARAMETER_SQL = RACE_RESULTS_WITH + """
SELECT race_id, driver_id, race_year, race_name, driver_name, team, points, position
FROM race_results WHERE race_year = 2020"""
