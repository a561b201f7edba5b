"""Lap-time and pit-stop analysis, plus approximate summaries for large histories.

Lap times are the largest table and one driver may hold a large share of its
rows, so nothing here partitions by driver alone: aggregations group by race
and driver (or race), with map-side partial aggregation where possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.joins import small_side
from paddock.plans.processed import (
    PROCESSED_CONSTRUCTORS_CTE,
    PROCESSED_LAP_TIMES_CTE,
    PROCESSED_PIT_STOPS_CTE,
    PROCESSED_RESULTS_CTE,
)


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Stops, total and longest stop time, first and last stop lap per race and driver."""
    return pit_stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_stop_ms"),
        F.max("milliseconds").alias("longest_stop_ms"),
        F.min("lap").alias("first_stop_lap"),
        F.max("lap").alias("last_stop_lap"),
    )


def fastest_laps(lap_times: DataFrame) -> DataFrame:
    """Every (driver, lap) that set its race's minimum lap time; ties all appear.

    One window per race suffices: a race has a bounded number of laps, however
    many races there are.
    """
    best = F.min("milliseconds").over(Window.partitionBy("race_id"))
    return lap_times.withColumn("_best", best).filter("milliseconds = _best").select(
        "race_id", "driver_id", "lap", "milliseconds", "time"
    )


def _with_stops(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Lap times with the stops of their race, an array of drivers and laps; NULL if none is recorded.

    The join is by race alone, which leaves lap times that are gathered by race where they are.
    """
    stops = pit_stops.groupBy("race_id").agg(F.collect_set(F.struct("driver_id", "lap")).alias("stops"))
    return lap_times.join(stops, "race_id", "left")


def _stopped(lap: Column) -> Column:
    """Whether the row's driver made a pit stop on a lap."""
    return F.coalesce(F.array_contains("stops", F.struct("driver_id", lap.alias("lap"))), F.lit(False))


def lap_time_consistency(
    lap_times: DataFrame, pit_stops: DataFrame, results: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Spread of each driver's lap times in a race, without laps with a pit stop.

    One row per race and driver with a timed clean lap.  The team is NULL if the
    driver's result or its constructor is missing.
    """
    clean = _with_stops(lap_times.filter("milliseconds IS NOT NULL"), pit_stops).where(~_stopped(F.col("lap")))
    paces = clean.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("clean_laps"),
        F.avg("milliseconds").alias("average_ms"),
        F.when(F.count(F.lit(1)) > 1, F.stddev_samp("milliseconds")).alias("spread_ms"),
    )
    teams = constructors.select("constructor_id", F.col("name").alias("team"))
    entries = results.select("race_id", "driver_id", "constructor_id").join(small_side(teams), "constructor_id", "left")
    return paces.join(entries, ["race_id", "driver_id"], "left").select(
        "race_id", "driver_id", "team", "clean_laps", "average_ms", "spread_ms"
    )


def race_gaps(lap_times: DataFrame) -> DataFrame:
    """Lap by lap, each driver's time since the start and gap to the fastest so far.

    A driver's time is unknown from the first lap on that is missing or has no time.
    Laps count from 1; a row for an earlier one adds nothing.
    """
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    time = F.when(F.col("lap") >= 1, F.col("milliseconds"))
    elapsed = F.when(F.count(time).over(so_far) == F.col("lap"), F.sum(time).over(so_far))
    rows = lap_times.withColumn("elapsed_ms", elapsed)
    fastest = F.min("elapsed_ms").over(Window.partitionBy("race_id", "lap"))
    return rows.select("race_id", "driver_id", "lap", "position", "elapsed_ms", (F.col("elapsed_ms") - fastest).alias("gap_ms"))


def overtakes(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """How often each driver passed others and was passed in a race, and how much of it came from pit stops.

    A driver passes another on a lap that both drove, as the one before, if only
    then they are ahead.  It is a pit pass if either stopped on one of the two laps;
    pit passes are unknown (NULL) for races without any recorded stop.  Drivers are
    compared within one lap of a race, so with at most the cars on track, and all
    steps keep the rows of a race together.
    """
    last = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    moves = _with_stops(lap_times.select(
        "race_id", "driver_id", "lap", F.col("position").alias("now"),
        F.when(F.lag("lap").over(last) == F.col("lap") - 1, F.lag("position").over(last)).alias("before"),
    ), pit_stops).select(
        "race_id", "driver_id", "lap", "now", "before",
        (_stopped(F.col("lap")) | _stopped(F.col("lap") - 1)).alias("pit"), F.col("stops").isNotNull().alias("recorded"),
    )
    on_track = F.collect_list(F.struct("before", "now", "pit")).over(Window.partitionBy("race_id", "lap"))
    pairs = moves.withColumn("on_track", on_track).select(
        "race_id", "driver_id", "now", "before", "pit", "recorded", F.explode("on_track").alias("other")
    )
    made = (F.col("before") > F.col("other.before")) & (F.col("now") < F.col("other.now"))
    suffered = (F.col("before") < F.col("other.before")) & (F.col("now") > F.col("other.now"))
    pit = F.col("pit") | F.col("other.pit")
    known = lambda passes: F.when(F.bool_or("recorded"), F.count_if(passes & pit))
    return pairs.groupBy("race_id", "driver_id").agg(
        F.count_if(made).alias("passes_made"), F.count_if(suffered).alias("passes_suffered"),
        known(made).alias("pit_made"), known(suffered).alias("pit_suffered"),
    )


def approx_median_lap(lap_times: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median lap time per race from mergeable quantile sketches.

    With ``accuracy`` a, the returned value's rank is within n / a of the
    exact median rank.  Races with only NULL times give no row.
    """
    timed = lap_times.filter(F.col("milliseconds").isNotNull())
    return timed.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("laps_counted"),
        F.percentile_approx("milliseconds", 0.5, accuracy).cast("int").alias("median_ms"),
    )


def approx_distinct_drivers(results: DataFrame, races: DataFrame) -> DataFrame:
    """Result rows and distinct drivers per season.

    Drivers are counted in bitmaps of driver ids: fixed-size buffers that merge
    across tasks, so no task gathers a season's rows.  The count has no error.
    """
    rows = results.select("race_id", "driver_id").join(races.select("race_id", "race_year"), "race_id")
    buckets = rows.groupBy("race_year", F.bitmap_bucket_number("driver_id").alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.bitmap_construct_agg(F.when(F.col("driver_id").isNotNull(), F.bitmap_bit_position("driver_id"))).alias("_bits"),
    )
    return buckets.groupBy("race_year").agg(
        F.sum("_rows").cast("bigint").alias("result_rows"),
        F.sum(F.bitmap_count("_bits")).cast("bigint").alias("approx_drivers"),
    )


# ------------------------------------------------- expected-result SQL (DuckDB)

PIT_STOP_SUMMARY_SQL = "WITH " + PROCESSED_PIT_STOPS_CTE + """
SELECT race_id, driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_stop_ms,
       max(milliseconds) AS longest_stop_ms, min(lap) AS first_stop_lap, max(lap) AS last_stop_lap
FROM processed_pit_stops GROUP BY race_id, driver_id"""

FASTEST_LAP_PER_RACE_SQL = "WITH " + PROCESSED_LAP_TIMES_CTE + """
SELECT race_id, driver_id, lap, milliseconds, time FROM processed_lap_times
QUALIFY milliseconds = min(milliseconds) OVER (PARTITION BY race_id)"""

LAP_TIME_CONSISTENCY_SQL = "WITH " + ", ".join(
    (PROCESSED_LAP_TIMES_CTE, PROCESSED_PIT_STOPS_CTE, PROCESSED_RESULTS_CTE, PROCESSED_CONSTRUCTORS_CTE)
) + """,
pace AS (
  SELECT race_id, driver_id, count(*) AS clean_laps, avg(milliseconds) AS average_ms, stddev_samp(milliseconds) AS spread_ms
  FROM processed_lap_times l
  WHERE milliseconds IS NOT NULL AND NOT EXISTS (
    FROM processed_pit_stops p WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap = l.lap
  )
  GROUP BY ALL
)
SELECT race_id, driver_id, c.name AS team, clean_laps, average_ms, spread_ms
FROM pace LEFT JOIN processed_results r USING (race_id, driver_id) LEFT JOIN processed_constructors c USING (constructor_id)"""

RACE_GAP_TRACE_SQL = "WITH " + PROCESSED_LAP_TIMES_CTE + """,
timed AS (
  SELECT l.race_id, l.driver_id, l.lap, l.position,
         CASE WHEN count(e.milliseconds) = l.lap THEN CAST(sum(e.milliseconds) AS BIGINT) END AS elapsed_ms
  FROM processed_lap_times l JOIN processed_lap_times e
    ON e.race_id = l.race_id AND e.driver_id = l.driver_id AND e.lap BETWEEN 1 AND l.lap
  GROUP BY l.race_id, l.driver_id, l.lap, l.position
)
SELECT *, elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS gap_ms FROM timed"""

OVERTAKES_SQL = "WITH " + PROCESSED_LAP_TIMES_CTE + ", " + PROCESSED_PIT_STOPS_CTE + """,
moves AS (
  SELECT n.race_id, n.driver_id, n.lap, b.position AS before, n.position AS now,
         EXISTS (SELECT 1 FROM processed_pit_stops p WHERE p.race_id = n.race_id AND p.driver_id = n.driver_id AND p.lap IN (n.lap - 1, n.lap)) AS pit
  FROM processed_lap_times n JOIN processed_lap_times b ON b.race_id = n.race_id AND b.driver_id = n.driver_id AND b.lap = n.lap - 1
),
passes AS (
  SELECT a.race_id, a.driver_id AS passer, b.driver_id AS passed, a.pit OR b.pit AS pit
  FROM moves a JOIN moves b ON b.race_id = a.race_id AND b.lap = a.lap AND a.before > b.before AND a.now < b.now
),
made AS (SELECT race_id, passer AS driver_id, count(*) AS n, count(*) FILTER (WHERE pit) AS in_pit FROM passes GROUP BY ALL),
suffered AS (SELECT race_id, passed AS driver_id, count(*) AS n, count(*) FILTER (WHERE pit) AS in_pit FROM passes GROUP BY ALL)
SELECT d.race_id, d.driver_id, coalesce(m.n, 0) AS passes_made, coalesce(s.n, 0) AS passes_suffered,
       CASE WHEN d.race_id IN (SELECT race_id FROM processed_pit_stops) THEN coalesce(m.in_pit, 0) END AS pit_made,
       CASE WHEN d.race_id IN (SELECT race_id FROM processed_pit_stops) THEN coalesce(s.in_pit, 0) END AS pit_suffered
FROM (SELECT DISTINCT race_id, driver_id FROM processed_lap_times) d
LEFT JOIN made m USING (race_id, driver_id) LEFT JOIN suffered s USING (race_id, driver_id)"""
