"""Load checks and data-quality reports.

``validate_drop`` profiles one drop before it is loaded; the other reports
check what loads did: rows per race, source against target counts, summary
statistics, how each drop changed stored results, and gaps in the lap feed.
Each is one or two aggregations with map-side partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from paddock.plans import processed as P
from paddock.plans.processed import PROCESSED_CIRCUITS_CTE, PROCESSED_LAP_TIMES_CTE, PROCESSED_RESULTS_CTE
from paddock.plans.reports import CALCULATED_CTE
from paddock.sources.schemas import DATASETS

# Which id columns of each raw table refer to which table, for orphan checks.
FOREIGN_KEYS: dict[str, dict[str, str]] = {
    "races": {"circuitId": "circuits"},
    "results": {"raceId": "races", "driverId": "drivers", "constructorId": "constructors"},
    "pit_stops": {"raceId": "races", "driverId": "drivers"},
    "lap_times": {"raceId": "races", "driverId": "drivers"},
    "qualifying": {"raceId": "races", "driverId": "drivers", "constructorId": "constructors"},
}
ID_COLUMN = {"circuits": "circuitId", "races": "raceId", "drivers": "driverId", "constructors": "constructorId"}


def _profile(rows: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """rows, NULL-key rows, duplicate rows, conflicting keys and flagged rows.

    Identical rows are grouped first (the flag is a function of the row, so it
    does not split groups), then rows per key, then one global row.
    """
    data_cols = [c for c in rows.columns if c != flag]
    whole = rows.groupBy(*data_cols).agg(F.count(F.lit(1)).alias("_copies"), F.max(flag).alias(flag))
    per_key = whole.groupBy(*keys).agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col(flag), F.col("_copies")).otherwise(0)).alias("_flagged"),
    )
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(null_key, F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_distinct")), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count(F.when(~null_key & (F.col("_distinct") > 1), F.lit(1))).cast("bigint").alias("conflicting_keys"),
        F.coalesce(F.sum("_flagged"), F.lit(0)).cast("bigint").alias("orphan_rows"),
    )


def validate_drop(raw: dict[str, DataFrame], file_date: str) -> DataFrame:
    """Quality report for one drop, one row per raw table.

    A row is an orphan when its race id matches no race delivered up to the
    drop, or its driver, constructor or circuit id matches no row of that
    dimension in the drop itself.  Referenced ids are de-duplicated before the
    joins, so a lookup never multiplies rows.
    """
    parts = []
    for name, spec in DATASETS.items():
        rows = raw[name].filter(F.col("file_date") == file_date)
        keys = list(spec.key)
        if name == "qualifying":
            rows = rows.withColumn("_qualifying_id", F.coalesce("qualifyingId", "qualifyId"))
            keys = ["_qualifying_id", "raceId"]
        missing = []
        for column, target in FOREIGN_KEYS.get(name, {}).items():
            ref = raw[target]
            ref = ref.filter(F.col("file_date") <= file_date) if target == "races" else ref.filter(
                F.col("file_date") == file_date
            )
            marker = f"_has_{column}"
            ids = ref.select(F.col(ID_COLUMN[target]).alias(column)).distinct().withColumn(marker, F.lit(True))
            rows = rows.join(ids, column, "left")
            missing.append(F.col(marker).isNull())
        flag = reduce(lambda a, b: a | b, missing) if missing else F.lit(False)
        cols = [c for c in rows.columns if not c.startswith("_has_")]
        rows = rows.select(*cols, flag.alias("_orphan"))
        parts.append(_profile(rows, keys, "_orphan").select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def results_per_race(results: DataFrame) -> DataFrame:
    """Rows stored per race in processed results."""
    return results.groupBy("race_id").agg(F.count(F.lit(1)).alias("row_count"))


def reconcile_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source rows against stored target rows in one row, by one aggregation
    over both inputs (no join)."""
    both = source.select(F.lit(1).alias("_s"), F.lit(0).alias("_t")).unionByName(
        target.select(F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    )
    counted = both.agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("_t"), F.lit(0)).cast("bigint").alias("target_rows"),
    )
    return counted.withColumn("difference", F.col("source_rows") - F.col("target_rows"))


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample stddev, min and max per numeric column, as doubles.

    The columns are unpivoted to (column_name, value) pairs and aggregated
    once, so the statistics stay typed (``describe`` returns strings).
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value"
    )
    return long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


RESULT_VALUE_COLUMNS = [
    "result_id", "constructor_id", "number", "grid", "position", "position_text", "position_order",
    "points", "laps", "time", "milliseconds", "fastest_lap", "rank", "fastest_lap_time", "fastest_lap_speed",
]


def drop_change_report(results_raw: DataFrame) -> DataFrame:
    """Per drop: new, late, changed and unchanged result keys against the
    rows stored before it.

    The row stored for a key before drop d is the key's previous delivery (each
    delivery replaces the row), so one window per key over its deliveries
    replays every drop at once.
    """
    per_drop = P.shape_results(P.results_per_drop(results_raw)).drop("ingestion_date")
    w = Window.partitionBy("race_id", "driver_id").orderBy("file_date")
    value = F.struct(*[F.col(c) for c in RESULT_VALUE_COLUMNS])
    race_first = per_drop.groupBy("race_id").agg(F.min("file_date").alias("_race_first"))
    marked = per_drop.select(
        "race_id", "file_date",
        F.lag(value).over(w).alias("_before"), value.alias("_now"),
        F.lag("file_date").over(w).alias("_prev_drop"),
    ).join(race_first, "race_id")
    is_new = F.col("_prev_drop").isNull()
    return marked.groupBy("file_date").agg(
        F.count_if(is_new).cast("bigint").alias("new_keys"),
        F.count_if(is_new & (F.col("_race_first") < F.col("file_date"))).cast("bigint").alias("late_keys"),
        F.count_if(~is_new & ~F.col("_before").eqNullSafe(F.col("_now"))).cast("bigint").alias("changed_keys"),
        F.count_if(~is_new & F.col("_before").eqNullSafe(F.col("_now"))).cast("bigint").alias("unchanged_keys"),
    )


def lap_coverage(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Laps reported per result against lap-time rows per race and driver.

    Lap times are aggregated per race and driver before the full outer join,
    so the join sees one row per pair on each side.
    """
    laps = lap_times.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("lap_rows"), F.max("lap").alias("max_lap")
    )
    reported = results.select("race_id", "driver_id", F.col("laps").alias("laps_reported"))
    joined = reported.join(laps, ["race_id", "driver_id"], "full")
    return joined.select(
        "race_id", "driver_id", "laps_reported",
        F.coalesce("lap_rows", F.lit(0)).cast("bigint").alias("lap_rows"),
        "max_lap",
        (F.col("laps_reported") - F.coalesce("lap_rows", F.lit(0))).cast("bigint").alias("missing_laps"),
    )


# ------------------------------------------------- expected-result SQL (DuckDB)

RESULTS_PER_RACE_INVENTORY_SQL = "WITH " + PROCESSED_RESULTS_CTE + """
SELECT race_id, count(*) AS row_count FROM processed_results GROUP BY race_id"""

RECONCILE_COUNTS_SQL = "WITH " + CALCULATED_CTE + """
SELECT count(*) AS source_rows, count(*) AS target_rows, CAST(0 AS BIGINT) AS difference FROM calculated"""

DESCRIBE_CIRCUITS_SQL = "WITH " + PROCESSED_CIRCUITS_CTE + """,
long AS (
  UNPIVOT (SELECT CAST(circuit_id AS DOUBLE) AS circuit_id, CAST(latitude AS DOUBLE) AS latitude,
                  CAST(longitude AS DOUBLE) AS longitude, CAST(altitude AS DOUBLE) AS altitude
           FROM processed_circuits)
  ON circuit_id, latitude, longitude, altitude INTO NAME column_name VALUE value
)
SELECT n.column_name, count(l.value) AS count, avg(l.value) AS mean, stddev_samp(l.value) AS stddev,
       min(l.value) AS min, max(l.value) AS max
FROM (VALUES ('circuit_id'), ('latitude'), ('longitude'), ('altitude')) n(column_name)
LEFT JOIN long l ON l.column_name = n.column_name GROUP BY n.column_name"""

LAP_COVERAGE_CHECK_SQL = "WITH " + PROCESSED_RESULTS_CTE + ",\n" + PROCESSED_LAP_TIMES_CTE + """,
laps AS (SELECT race_id, driver_id, count(*) AS lap_rows, max(lap) AS max_lap FROM processed_lap_times GROUP BY ALL)
SELECT coalesce(r.race_id, l.race_id) AS race_id, coalesce(r.driver_id, l.driver_id) AS driver_id,
       r.laps AS laps_reported, coalesce(l.lap_rows, 0) AS lap_rows, l.max_lap,
       r.laps - coalesce(l.lap_rows, 0) AS missing_laps
FROM processed_results r FULL JOIN laps l ON r.race_id = l.race_id AND r.driver_id = l.driver_id"""

DROP_CHANGE_REPORT_SQL = """WITH per_drop AS (
  SELECT * EXCLUDE (statusId) FROM results
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, file_date ORDER BY resultId) = 1
),
marked AS (
  SELECT raceId, file_date,
         lag(file_date) OVER w AS prev_drop,
         lag((resultId, constructorId, number, grid, position, positionText, positionOrder, points, laps, time,
              milliseconds, fastestLap, rank, fastestLapTime, fastestLapSpeed)) OVER w AS before,
         (resultId, constructorId, number, grid, position, positionText, positionOrder, points, laps, time,
          milliseconds, fastestLap, rank, fastestLapTime, fastestLapSpeed) AS now,
         min(file_date) OVER (PARTITION BY raceId) AS race_first
  FROM per_drop WINDOW w AS (PARTITION BY raceId, driverId ORDER BY file_date)
)
SELECT file_date,
       count(*) FILTER (WHERE prev_drop IS NULL) AS new_keys,
       count(*) FILTER (WHERE prev_drop IS NULL AND race_first < file_date) AS late_keys,
       count(*) FILTER (WHERE prev_drop IS NOT NULL AND before IS DISTINCT FROM now) AS changed_keys,
       count(*) FILTER (WHERE prev_drop IS NOT NULL AND before IS NOT DISTINCT FROM now) AS unchanged_keys
FROM marked GROUP BY file_date"""


def _validate_sql(table: str, key: str, refs: dict[str, str]) -> str:
    ref_checks = []
    for column, target in refs.items():
        idc = ID_COLUMN[target]
        when = "file_date <= (SELECT d FROM drop_date)" if target == "races" else "file_date = (SELECT d FROM drop_date)"
        ref_checks.append(f"{column} NOT IN (SELECT {idc} FROM {target} WHERE {when} AND {idc} IS NOT NULL)"
                          f" OR {column} IS NULL")
    orphan = " OR ".join(f"({c})" for c in ref_checks) if ref_checks else "false"
    key_cols = [k.strip() for k in key.split(",")]
    null_key = " OR ".join(f"{k} IS NULL" for k in key_cols)
    return f"""SELECT '{table}' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE {null_key}) AS null_key_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t_{table})) AS duplicate_rows,
       (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM t_{table})
                              WHERE NOT ({null_key}) GROUP BY ALL HAVING count(*) > 1)) AS conflicting_keys,
       count(*) FILTER (WHERE {orphan}) AS orphan_rows
FROM t_{table}"""


def _validate_drop_sql() -> str:
    ctes = ["""drop_date AS (
  SELECT max(file_date) AS d FROM (
    SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races
    UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers
    UNION ALL SELECT file_date FROM results UNION ALL SELECT file_date FROM pit_stops
    UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying))"""]
    parts = []
    for name, spec in DATASETS.items():
        if name == "qualifying":
            ctes.append(f"t_{name} AS (SELECT *, coalesce(qualifyingId, qualifyId) AS qid FROM {name} "
                        f"WHERE file_date = (SELECT d FROM drop_date))")
            key = "qid, raceId"
        else:
            ctes.append(f"t_{name} AS (SELECT * FROM {name} WHERE file_date = (SELECT d FROM drop_date))")
            key = ", ".join(spec.key)
        parts.append(_validate_sql(name, key, FOREIGN_KEYS.get(name, {})))
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(parts)


VALIDATE_DROP_SQL = _validate_drop_sql()
