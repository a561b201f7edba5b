"""Jobs that store tables: the per-drop pipeline, partition rewrites, exports,
catalog tables and views.

Each job writes under a fresh folder in the session's shared checkpoint
location (``spark.checkpoint.dir``) unless a location is given, and returns
what it stored, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import loads as PL
from paddock.erasure import erase_driver as erase
from paddock.jobs.common import RaceData, new_layers
from paddock.jobs.history import versioned_results
from paddock.plans import processed as P
from paddock.plans.presentation import RACE_RESULTS_CTE
from paddock.plans.processed import (
    PROCESSED_CIRCUITS_CTE,
    PROCESSED_CONSTRUCTORS_CTE,
    PROCESSED_DRIVERS_CTE,
    PROCESSED_LAP_TIMES_CTE,
    PROCESSED_PIT_STOPS_CTE,
    PROCESSED_QUALIFYING_CTE,
    PROCESSED_RACES_CTE,
    PROCESSED_RESULTS_CTE,
)
from paddock.session import scratch_folder
from paddock.sinks import tables as S
from paddock.sources.checked_files import CheckedFiles


def _unique(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def bulk_states(data: RaceData, upto: str) -> dict[str, DataFrame]:
    """Every stored table as the pipeline leaves it after ``upto``, computed in
    bulk.  Standings are derived from the stored race results (``None`` here
    tells ``backfill`` to compute them after race results are written)."""
    states = {name: data.processed(name, upto) for name in ("circuits", "races", "constructors", "drivers",
                                                            "results", "pit_stops", "lap_times", "qualifying")}
    states["race_results"] = data.race_results(upto)
    states["calculated_race_results"] = data.calculated(upto)
    return states


def process_drop(spark: SparkSession, tables_dir: str, file_date: str | None = None) -> DataFrame:
    """Run the latest drop (or ``file_date``) through all jobs on top of the
    stored state of the drops before it (stored in bulk first)."""
    return _process(spark, RaceData(spark, tables_dir), file_date)


def _process(spark: SparkSession, data: RaceData, file_date: str | None = None) -> DataFrame:
    target = file_date or data.last_drop
    layers = new_layers(spark, data)
    earlier = [d for d in data.drops if d < target]
    if earlier:
        PL.backfill(spark, layers, bulk_states(data, earlier[-1]), earlier)
    source = PL.tables_source({name: data.raw(name) for name in PL.DATASETS})
    return PL.process_drop(spark, layers, source, target)


def load_raw_files(spark: SparkSession, raw_root: str, folder: str | None = None) -> DataFrame:
    """Read the raw files of every drop, run the latest drop through all jobs on top of the others, and count what loaded and what was damaged.

    Damaged records are kept in ``folder``, each whole and with its file and reason.
    """
    files = CheckedFiles(spark, folder or scratch_folder(spark, "checked-files"))
    files.store(raw_root)
    _process(spark, RaceData(spark, raw_root, {name: files.loaded(name) for name in PL.DATASETS}))
    return files.summary()


def rebuild_all_drops(spark: SparkSession, tables_dir: str, one_by_one: bool = False) -> DataFrame:
    """Reset fresh layers and replay every drop in date order: in one bulk
    pass by default, or drop by drop through all jobs."""
    data = RaceData(spark, tables_dir)
    layers = new_layers(spark, data)
    source = PL.tables_source({name: data.raw(name) for name in PL.DATASETS})
    bulk = None if one_by_one else (lambda last: bulk_states(data, last))
    return PL.rebuild_all_drops(spark, layers, source, data.drops, bulk)


def erase_driver(spark: SparkSession, tables_dir: str, driver_id: int = 20) -> DataFrame:
    """Store every table after all drops, versioned results included, then erase one driver from all of them."""
    data = RaceData(spark, tables_dir)
    layers = new_layers(spark, data)
    PL.backfill(spark, layers, bulk_states(data, data.last_drop), data.drops)
    return erase(spark, layers, driver_id, [versioned_results(spark, tables_dir)])


def _replace_by_race(data: RaceData, dataset: str, per_drop: DataFrame, columns: list[str]) -> DataFrame:
    """Backfill the drops before the last in bulk, then apply the last drop
    by replacing its races; return the stored table."""
    spark, width = data.spark, S.bucket_width(data.raw("races"))
    path = f"{scratch_folder(spark, 'races-by-drop')}/table"
    delivered = data.raw(dataset).select(F.col("raceId").alias("race_id"), "file_date")
    *earlier, last = sorted(r.file_date for r in delivered.select("file_date").distinct().collect())
    if earlier:
        upto = F.col("file_date") <= earlier[-1]
        before = PL.latest_race_drop(per_drop.filter(upto), delivered.filter(upto))
        PL.replace_races(spark, before.select(*columns), path, width)
    PL.replace_races(spark, per_drop.filter(F.col("file_date") == last).select(*columns), path, width)
    return S.read_stored(spark, path).select(*columns)


def overwrite_race_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results stored race by race: each race holds the rows of the latest drop
    that delivered any result for it."""
    data = RaceData(spark, tables_dir)
    per_drop = P.shape_results(P.results_per_drop(data.raw("results"))).drop("ingestion_date")
    cols = ["result_id", "race_id", "driver_id", "constructor_id", "position", "points", "laps", "file_date"]
    return _replace_by_race(data, "results", per_drop, cols)


def reload_drop_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lap times reloaded race by race: each race holds the lap rows of the
    latest drop that delivered any lap for it."""
    data = RaceData(spark, tables_dir)
    per_drop = P.shape_lap_times(P.drop_rows_all_drops(data.raw("lap_times"), "lap_times")).drop("ingestion_date")
    cols = ["race_id", "driver_id", "lap", "position", "time", "milliseconds", "file_date"]
    return _replace_by_race(data, "lap_times", per_drop, cols)


def export_table_folder(spark: SparkSession, tables_dir: str, folder: str | None = None,
                        mode: str = "overwrite") -> DataFrame:
    """Write race results as Parquet to a folder and read them back."""
    folder = folder or f"{scratch_folder(spark, 'export')}/race_results"
    S.write_folder(RaceData(spark, tables_dir).race_results(), folder, mode)
    return spark.read.parquet(folder)


def _scratch_database(spark: SparkSession) -> str:
    name = _unique("paddock_db")
    S.create_database(spark, name, scratch_folder(spark, "database"))
    return name


def register_external_table(spark: SparkSession, tables_dir: str, name: str | None = None,
                            location: str | None = None, season: int = 2020) -> DataFrame:
    """Store race results at a location as an external table partitioned by
    season, and read one season through the table."""
    name = name or f"{_scratch_database(spark)}.race_results_external"
    location = location or f"{scratch_folder(spark, 'external')}/race_results"
    rows = RaceData(spark, tables_dir).race_results()
    S.save_external(rows, name, location, "race_year")
    return spark.table(name).filter(F.col("race_year") == season).select(*rows.columns)


def create_table_as_select(spark: SparkSession, tables_dir: str, name: str | None = None,
                           season: int = 2020) -> DataFrame:
    name = name or f"{_scratch_database(spark)}.race_results_{season}"
    rows = RaceData(spark, tables_dir).race_results().filter(F.col("race_year") == season)
    return S.create_table_as_select(spark, name, rows)


def insert_select_into_table(spark: SparkSession, tables_dir: str, name: str | None = None,
                             season: int = 2020) -> DataFrame:
    name = name or f"{_scratch_database(spark)}.race_results_by_season"
    rows = RaceData(spark, tables_dir).race_results().filter(F.col("race_year") == season)
    return S.insert_select(spark, name, rows, "race_year")


def append_races_unchecked(spark: SparkSession, tables_dir: str, file_date: str | None = None) -> DataFrame:
    """Cleaned races appended drop by drop to a season-partitioned table with
    no key check: every raw row of every drop up to ``file_date`` once."""
    data = RaceData(spark, tables_dir)
    raw = data.raw("races")
    last = file_date or data.last_drop
    path = f"{scratch_folder(spark, 'appended')}/races"
    earlier = raw.filter(F.col("file_date") < last)
    S.append_partitioned(P.shape_races(earlier), path, "race_year")
    S.append_partitioned(P.shape_races(raw.filter(F.col("file_date") == last)), path, "race_year")
    cols = ["race_id", "race_year", "round", "circuit_id", "name", "race_timestamp", "ingestion_date", "file_date"]
    return spark.read.parquet(path).select(*cols)


def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season slices of race results as a session view (2018), a global view
    (2012) and a permanent catalog view (2000), read back through each."""
    database = _scratch_database(spark)
    table = f"{database}.race_results"
    RaceData(spark, tables_dir).race_results().write.saveAsTable(table)
    cols = "race_id, driver_id, race_year, driver_name, points, position"
    session_view, global_view = _unique("race_results_2018"), _unique("race_results_2012")
    spark.table(table).filter("race_year = 2018").createOrReplaceTempView(session_view)
    spark.table(table).filter("race_year = 2012").createOrReplaceGlobalTempView(global_view)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.race_results_2000 AS SELECT * FROM {table} WHERE race_year = 2000")
    parts = [
        spark.sql(f"SELECT 'session' AS view_name, {cols} FROM {session_view}"),
        spark.sql(f"SELECT 'global' AS view_name, {cols} FROM global_temp.{global_view}"),
        spark.sql(f"SELECT 'permanent' AS view_name, {cols} FROM {database}.race_results_2000"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ------------------------------------------------- expected-result SQL (DuckDB)


OVERWRITE_RACE_PARTITIONS_SQL = """WITH per_drop AS (
  SELECT * FROM results
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, file_date ORDER BY resultId) = 1
)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       position, points, laps, file_date
FROM per_drop QUALIFY file_date = max(file_date) OVER (PARTITION BY raceId)"""

RELOAD_DROP_PARTITIONS_SQL = """SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date
FROM (SELECT DISTINCT * FROM lap_times) QUALIFY file_date = max(file_date) OVER (PARTITION BY raceId)"""

PUBLISH_VIEWS_SQL = "WITH " + RACE_RESULTS_CTE + """
SELECT 'session' AS view_name, race_id, driver_id, race_year, driver_name, points, position FROM race_results WHERE race_year = 2018
UNION ALL
SELECT 'global', race_id, driver_id, race_year, driver_name, points, position FROM race_results WHERE race_year = 2012
UNION ALL
SELECT 'permanent', race_id, driver_id, race_year, driver_name, points, position FROM race_results WHERE race_year = 2000"""

_STORED_COUNTS = "WITH " + ",\n".join([
    PROCESSED_CIRCUITS_CTE, PROCESSED_RACES_CTE, PROCESSED_CONSTRUCTORS_CTE, PROCESSED_DRIVERS_CTE,
    PROCESSED_RESULTS_CTE, PROCESSED_PIT_STOPS_CTE, PROCESSED_LAP_TIMES_CTE, PROCESSED_QUALIFYING_CTE,
    RACE_RESULTS_CTE,
]) + """,
calculated AS (
  SELECT p.race_id FROM processed_results p
  JOIN processed_drivers d ON d.driver_id = p.driver_id
  JOIN processed_constructors k ON k.constructor_id = p.constructor_id
  JOIN processed_races r ON r.race_id = p.race_id
  WHERE p.position <= 10
),
counts(table_name, job, row_count) AS (
  SELECT 'circuits', 'ingest_circuits', count(*) FROM processed_circuits
  UNION ALL SELECT 'races', 'ingest_races', count(*) FROM processed_races
  UNION ALL SELECT 'constructors', 'ingest_constructors', count(*) FROM processed_constructors
  UNION ALL SELECT 'drivers', 'ingest_drivers', count(*) FROM processed_drivers
  UNION ALL SELECT 'results', 'ingest_results', count(*) FROM processed_results
  UNION ALL SELECT 'pit_stops', 'ingest_pit_stops', count(*) FROM processed_pit_stops
  UNION ALL SELECT 'lap_times', 'ingest_lap_times', count(*) FROM processed_lap_times
  UNION ALL SELECT 'qualifying', 'ingest_qualifying', count(*) FROM processed_qualifying
  UNION ALL SELECT 'race_results', 'race_results', count(*) FROM race_results
  UNION ALL SELECT 'driver_standings', 'refresh_driver_standings',
    count(*) FROM (SELECT DISTINCT race_year, driver_name, driver_nationality FROM race_results)
  UNION ALL SELECT 'constructor_standings', 'refresh_constructor_standings',
    count(*) FROM (SELECT DISTINCT race_year, team FROM race_results)
  UNION ALL SELECT 'calculated_race_results', 'calculated_race_results', count(*) FROM calculated
),
last_drop AS (
  SELECT max(file_date) AS d FROM (
    SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races
    UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers
    UNION ALL SELECT file_date FROM results UNION ALL SELECT file_date FROM pit_stops
    UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying)
)
"""

PROCESS_DROP_SQL = _STORED_COUNTS + """SELECT job, (SELECT d FROM last_drop) AS file_date, row_count AS rows_after FROM counts"""

REBUILD_ALL_DROPS_SQL = _STORED_COUNTS + """SELECT table_name, row_count FROM counts"""
