"""Processed layer: raw drop rows shaped into the eight cleaned tables.

``shape_*`` turns raw rows (camelCase, as delivered) into processed rows.
``*_state`` gives a processed table as it stands after a run of drops, by
the rules of its ingest job:

* circuits, constructors, drivers are full snapshots: the latest drop replaces
  the table (a drop that carries no rows for a dimension leaves it as it was);
* races, results, pit stops, lap times and qualifying are upserted on their
  key: a key delivered again replaces its row and every other row stays.

Because each upsert only replaces rows by key, the state after drops
``d1 < ... < dn`` is the latest delivered row per key, computed in one keyed
window however many drops there are (``operators.keys.resolve_drops``).  The
incremental pipeline (``paddock.loads``) applies the same shaping one drop
at a time to stored tables; both give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, load_time, renamed, start_timestamp
from paddock.operators.keys import collapse_repeats, resolve_drops
from paddock.sources.drops import up_to
from paddock.sources.schemas import DATASETS



def _stamp(df: DataFrame, loaded_at: Column | None) -> DataFrame:
    """Move ``file_date`` last and add ``ingestion_date`` before it."""
    cols = [c for c in df.columns if c != "file_date"]
    return df.select(*cols, (loaded_at if loaded_at is not None else load_time()).alias("ingestion_date"), "file_date")


# ---------------------------------------------------------------- shaping


def shape_circuits(raw: DataFrame, data_source: str = "", loaded_at: Column | None = None) -> DataFrame:
    shaped = raw.select(
        F.col("circuitId").alias("circuit_id"),
        F.col("circuitRef").alias("circuit_ref"),
        "name",
        "location",
        "country",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
        F.lit(data_source).alias("data_source"),
        "file_date",
    )
    return _stamp(shaped, loaded_at)


def shape_constructors(raw: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    return _stamp(renamed(raw, drop=("url",)), loaded_at)


def shape_drivers(raw: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    shaped = raw.select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        "number",
        "code",
        full_name(F.col("name.forename"), F.col("name.surname")).alias("name"),
        "dob",
        "nationality",
        "file_date",
    )
    return _stamp(shaped, loaded_at)


def shape_races(raw: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    shaped = raw.select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "round",
        F.col("circuitId").alias("circuit_id"),
        "name",
        start_timestamp(F.col("date"), F.col("time")).alias("race_timestamp"),
        "file_date",
    )
    return _stamp(shaped, loaded_at)


def shape_results(raw: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    return _stamp(renamed(raw, drop=("statusId",)), loaded_at)


def shape_pit_stops(raw: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    return _stamp(renamed(raw), loaded_at)


def shape_lap_times(raw: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    return _stamp(renamed(raw), loaded_at)


def with_qualifying_id(raw: DataFrame) -> DataFrame:
    """Reconcile both spellings of the qualifying id into ``qualifyingId``."""
    cols = [c for c in raw.columns if c not in ("qualifyingId", "qualifyId")]
    return raw.select(F.coalesce("qualifyingId", "qualifyId").alias("qualifyingId"), *cols)


def shape_qualifying(raw: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    if "qualifyId" in raw.columns:
        raw = with_qualifying_id(raw)
    return _stamp(renamed(raw), loaded_at)


SHAPERS = {
    "circuits": shape_circuits,
    "constructors": shape_constructors,
    "drivers": shape_drivers,
    "races": shape_races,
    "results": shape_results,
    "pit_stops": shape_pit_stops,
    "lap_times": shape_lap_times,
    "qualifying": shape_qualifying,
}


def shape(dataset: str, raw: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    return SHAPERS[dataset](raw, loaded_at=loaded_at)


# ----------------------------------------------------------- one drop's rows


def _by_race(raw: DataFrame, dataset: str) -> DataFrame:
    """Lap times with each race's laps in one partition; other datasets as they are.

    A race has a bounded number of laps.  Their checks and whatever is computed
    within a race then share this one shuffle of the largest table.
    """
    return raw.repartition("raceId") if dataset == "lap_times" else raw


def drop_rows(dataset: str, raw_drop: DataFrame) -> DataFrame:
    """One drop's raw rows, checked and de-duplicated by the ingest rules.

    Results keep the lowest ``resultId`` per race and driver; every other
    dataset collapses identical repeats and fails on differing rows that share
    a key or on a NULL key part.
    """
    spec = DATASETS[dataset]
    if dataset == "results":
        return resolve_drops(
            raw_drop, spec.key, "results", prefer=[F.col("resultId").asc()], fail_on_conflict=False
        )
    if dataset == "qualifying":
        raw_drop = with_qualifying_id(raw_drop)
    return collapse_repeats(raw_drop, spec.key, dataset)


def results_per_drop(raw: DataFrame) -> DataFrame:
    """For every drop, its results with the lowest ``resultId`` per race and driver."""
    return resolve_drops(
        raw, ("raceId", "driverId", "file_date"), "results",
        prefer=[F.col("resultId").asc()], fail_on_conflict=False,
    )


def drop_rows_all_drops(raw: DataFrame, dataset: str) -> DataFrame:
    """Every drop's checked rows: one row per key and drop, conflicts failing."""
    spec = DATASETS[dataset]
    if dataset == "qualifying":
        raw = with_qualifying_id(raw)
    return resolve_drops(_by_race(raw, dataset), (*spec.key, "file_date"), dataset)


# ------------------------------------------------------- state after drops


def dimension_state(raw: DataFrame, dataset: str, upto: str | None = None) -> DataFrame:
    """Raw rows of the latest drop (up to ``upto``) that delivered the dimension."""
    rows = up_to(raw, upto)
    latest = rows.select(F.max("file_date")).scalar()
    return drop_rows(dataset, rows.filter(F.col("file_date") == latest))


def keyed_state(raw: DataFrame, dataset: str, upto: str | None = None) -> DataFrame:
    """Raw rows of an upserted dataset after every drop up to ``upto``."""
    spec = DATASETS[dataset]
    rows = up_to(raw, upto)
    if dataset == "results":
        return resolve_drops(rows, spec.key, "results", prefer=[F.col("resultId").asc()], fail_on_conflict=False)
    if dataset == "qualifying":
        rows = with_qualifying_id(rows)
    return resolve_drops(_by_race(rows, dataset), spec.key, dataset)


def processed_state(
    raw: DataFrame, dataset: str, upto: str | None = None, loaded_at: Column | None = None
) -> DataFrame:
    """The processed table ``dataset`` as its ingest job leaves it after ``upto``."""
    if DATASETS[dataset].dimension:
        rows = dimension_state(raw, dataset, upto)
    else:
        rows = keyed_state(raw, dataset, upto)
    return shape(dataset, rows, loaded_at)


def circuits_state(raw, upto=None, loaded_at=None, data_source: str = "") -> DataFrame:
    return shape_circuits(dimension_state(raw, "circuits", upto), data_source, loaded_at)


# ------------------------------------------------- expected-result SQL (DuckDB)
# Common table expressions over the raw drop tables that state the processed
# tables after every drop.  Tests run them in DuckDB and compare each query
# built on them with its Spark plan.

PROCESSED_RESULTS_CTE = """processed_results AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, grid, position, positionText AS position_text,
         positionOrder AS position_order, points, laps, time, milliseconds,
         fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
         fastestLapSpeed AS fastest_lap_speed, file_date
  FROM results
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY file_date DESC, resultId) = 1
)"""

PROCESSED_RACES_CTE = """processed_races AS (
  SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
         try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') AS race_timestamp,
         file_date
  FROM (SELECT DISTINCT * FROM races)
  QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1
)"""

PROCESSED_CIRCUITS_CTE = """processed_circuits AS (
  SELECT DISTINCT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
         lat AS latitude, lng AS longitude, alt AS altitude, file_date
  FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)
)"""

PROCESSED_DRIVERS_CTE = """processed_drivers AS (
  SELECT DISTINCT driverId AS driver_id, driverRef AS driver_ref, number, code,
         name.forename || ' ' || name.surname AS name, dob, nationality, file_date
  FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)
)"""

PROCESSED_CONSTRUCTORS_CTE = """processed_constructors AS (
  SELECT DISTINCT constructorId AS constructor_id, constructorRef AS constructor_ref, name,
         nationality, file_date
  FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)
)"""

PROCESSED_PIT_STOPS_CTE = """processed_pit_stops AS (
  SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds, file_date
  FROM (SELECT DISTINCT * FROM pit_stops)
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1
)"""

PROCESSED_LAP_TIMES_CTE = """processed_lap_times AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date
  FROM (SELECT DISTINCT * FROM lap_times)
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
)"""

PROCESSED_QUALIFYING_CTE = """processed_qualifying AS (
  SELECT qualifying_id, race_id, driver_id, constructor_id, number, position, q1, q2, q3, file_date
  FROM (SELECT DISTINCT coalesce(qualifyingId, qualifyId) AS qualifying_id, raceId AS race_id,
               driverId AS driver_id, constructorId AS constructor_id, number, position,
               q1, q2, q3, file_date FROM qualifying)
  QUALIFY row_number() OVER (PARTITION BY qualifying_id, race_id ORDER BY file_date DESC) = 1
)"""
