"""Season insights beyond the standings: how the title race developed round
by round, and how drivers converted qualifying positions into results.

Both aggregate per race and driver first; the running total is a window per
driver and season, whose rows are that season's rounds - bounded by the
calendar, never by the size of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.joins import small_side
from paddock.plans.presentation import RACE_RESULTS_CTE
from paddock.plans.processed import (
    PROCESSED_CONSTRUCTORS_CTE,
    PROCESSED_PIT_STOPS_CTE,
    PROCESSED_QUALIFYING_CTE,
    PROCESSED_RACES_CTE,
    PROCESSED_RESULTS_CTE,
)


def points_progression(race_results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, driver and round: the round's points and the running total.

    Rows without a round (a race missing from processed races) drop out; a
    driver's rounds are ordered by round number, then race id.
    """
    rounds = small_side(races.select("race_id", "round"))
    rows = race_results.join(rounds, "race_id").select(
        "race_year", "round", "race_id", "driver_id", "driver_name",
        F.col("points").cast("double").alias("points"),
    )
    w = (
        Window.partitionBy("race_year", "driver_id")
        .orderBy("round", "race_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumn("cumulative_points", F.sum("points").over(w))


def qualifying_vs_finish(qualifying: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and driver: races with both a qualifying and a classified
    finishing position, their average positions, and places gained on average
    (qualifying minus finish, positive when the driver moved forward)."""
    q = qualifying.select("race_id", "driver_id", F.col("position").alias("qualified"))
    r = results.filter(F.col("position").isNotNull()).select("race_id", "driver_id", F.col("position").alias("finished"))
    season = small_side(races.select("race_id", "race_year"))
    both = q.filter(F.col("qualified").isNotNull()).join(r, ["race_id", "driver_id"]).join(season, "race_id")
    return both.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("races"),
        F.avg("qualified").alias("avg_qualifying_position"),
        F.avg("finished").alias("avg_finish_position"),
        F.avg(F.col("qualified") - F.col("finished")).alias("avg_places_gained"),
    )


def team_pit_stops(pit_stops: DataFrame, results: DataFrame, constructors: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and team: cars that stopped, stops, stops per car, and the
    average and longest stop time.

    Stops are aggregated per race and car first (map-side), so the joins to
    results, teams and seasons see one row per car and race.
    """
    per_car = pit_stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("_stops"),
        F.sum("milliseconds").alias("_ms"),
        F.count("milliseconds").alias("_timed"),
        F.max("milliseconds").alias("_longest"),
    )
    team = results.select("race_id", "driver_id", "constructor_id")
    names = small_side(constructors.select("constructor_id", F.col("name").alias("team")))
    season = small_side(races.select("race_id", "race_year"))
    rows = per_car.join(team, ["race_id", "driver_id"]).join(names, "constructor_id").join(season, "race_id")
    return rows.groupBy("race_year", "team").agg(
        F.count(F.lit(1)).alias("cars"),
        F.sum("_stops").cast("bigint").alias("stops"),
        (F.sum("_stops") / F.count(F.lit(1))).alias("stops_per_car"),
        (F.sum("_ms") / F.sum("_timed")).alias("avg_stop_ms"),
        F.max("_longest").alias("longest_stop_ms"),
    )


DRIVER_DETAILS = ["driver_ref", "number", "code", "name", "dob", "nationality"]


def driver_versions(snapshots: DataFrame) -> DataFrame:
    """Which details of each driver were valid from when to when.

    Takes processed driver rows of every drop.  A version lasts while
    consecutive snapshots hold the driver with the same details; it ends with
    the first snapshot that does not (valid_to, NULL if none).
    """
    calendar = snapshots.select("file_date").distinct()  # one row per drop
    in_order = Window.orderBy("file_date")
    calendar = calendar.select("file_date", F.row_number().over(in_order).alias("_n"), F.lead("file_date").over(in_order).alias("_next"))
    rows = snapshots.select("driver_id", *DRIVER_DETAILS, "file_date").distinct().join(F.broadcast(calendar), "file_date")
    details = F.struct(*DRIVER_DETAILS)
    per_driver = Window.partitionBy("driver_id").orderBy("_n")
    same = F.lag(details).over(per_driver).eqNullSafe(details) & (F.lag("_n").over(per_driver) == F.col("_n") - 1)
    begun = rows.withColumn("_begins", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
    runs = begun.withColumn("_run", F.sum("_begins").over(per_driver))
    return runs.groupBy("driver_id", "_run", *DRIVER_DETAILS).agg(
        F.min("file_date").alias("valid_from"), F.max_by("_next", "_n").alias("valid_to")
    ).drop("_run")


# ------------------------------------------------- expected-result SQL (DuckDB)

SEASON_POINTS_PROGRESSION_SQL = "WITH " + RACE_RESULTS_CTE + ",\n" + PROCESSED_RACES_CTE + """
SELECT rr.race_year, r.round, rr.race_id, rr.driver_id, rr.driver_name, CAST(rr.points AS DOUBLE) AS points,
       sum(CAST(rr.points AS DOUBLE)) OVER (PARTITION BY rr.race_year, rr.driver_id ORDER BY r.round, rr.race_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM race_results rr JOIN processed_races r ON r.race_id = rr.race_id"""

QUALIFYING_VS_FINISH_SQL = "WITH " + ",\n".join(
    [PROCESSED_QUALIFYING_CTE, PROCESSED_RESULTS_CTE, PROCESSED_RACES_CTE]
) + """
SELECT r.race_year, q.driver_id, count(*) AS races, avg(q.position) AS avg_qualifying_position,
       avg(p.position) AS avg_finish_position, avg(q.position - p.position) AS avg_places_gained
FROM processed_qualifying q
JOIN processed_results p ON p.race_id = q.race_id AND p.driver_id = q.driver_id
JOIN processed_races r ON r.race_id = q.race_id
WHERE q.position IS NOT NULL AND p.position IS NOT NULL
GROUP BY r.race_year, q.driver_id"""

TEAM_PIT_STOPS_SQL = "WITH " + ",\n".join(
    [PROCESSED_PIT_STOPS_CTE, PROCESSED_RESULTS_CTE, PROCESSED_CONSTRUCTORS_CTE, PROCESSED_RACES_CTE]
) + """,
per_car AS (
  SELECT race_id, driver_id, count(*) AS stops, sum(milliseconds) AS ms, count(milliseconds) AS timed,
         max(milliseconds) AS longest
  FROM processed_pit_stops GROUP BY race_id, driver_id
)
SELECT r.race_year, k.name AS team, count(*) AS cars, CAST(sum(c.stops) AS BIGINT) AS stops,
       sum(c.stops) / count(*) AS stops_per_car, sum(c.ms) / sum(c.timed) AS avg_stop_ms,
       max(c.longest) AS longest_stop_ms
FROM per_car c
JOIN processed_results p ON p.race_id = c.race_id AND p.driver_id = c.driver_id
JOIN processed_constructors k ON k.constructor_id = p.constructor_id
JOIN processed_races r ON r.race_id = c.race_id
GROUP BY r.race_year, k.name"""

DRIVER_HISTORY_SQL = """WITH snapshot AS (SELECT file_date, row_number() OVER (ORDER BY file_date) AS n FROM (SELECT DISTINCT file_date FROM drivers)),
row_ AS (
  SELECT DISTINCT driverId AS driver_id, driverRef AS driver_ref, number, code,
         name.forename || ' ' || name.surname AS name, dob, nationality, n
  FROM drivers JOIN snapshot USING (file_date)
),
run AS (SELECT *, n - row_number() OVER (PARTITION BY driver_id, driver_ref, number, code, name, dob, nationality ORDER BY n) AS run_id FROM row_)
SELECT r.driver_id, r.driver_ref, r.number, r.code, r.name, r.dob, r.nationality,
       (SELECT file_date FROM snapshot WHERE n = min(r.n)) AS valid_from,
       (SELECT file_date FROM snapshot WHERE n = max(r.n) + 1) AS valid_to
FROM run r GROUP BY r.driver_id, r.driver_ref, r.number, r.code, r.name, r.dob, r.nationality, r.run_id"""
