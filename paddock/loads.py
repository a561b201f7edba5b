"""The stored pipeline: run one drop through every job, replay all drops, and
resume after a stop.

Stored layout under a root folder::

    <root>/processed/<table>       circuits, races, constructors, drivers,
                                   results, pit_stops, lap_times, qualifying
    <root>/presentation/<table>    race_results, driver_standings,
                                   constructor_standings, calculated_race_results
    <root>/_journal                one JSON line per finished step
    <root>/_work                   staged inputs and outputs of running jobs

Each job reads one drop's rows, checks and de-duplicates them, writes them to
``_work`` (so the drop is read once and the plan's lineage ends there), and
then rewrites only the partitions of its table that the drop touches.  Writes
are staged (``paddock.sinks.tables``) and journalled: a stop leaves every
table readable, and ``resume`` repairs a half-published write from its staged
copy before redoing the interrupted drop.  Every job is idempotent - applying
a drop twice gives the same rows - so redoing a drop never duplicates a row.
"""

from __future__ import annotations

import datetime
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.columns import load_time
from paddock.operators.changes import audited_merge, upsert
from paddock.operators.tasks import side_by_side
from paddock.plans import presentation as PR
from paddock.plans import processed as P
from paddock.sinks import tables as S
from paddock.sources.schemas import DATASETS

# A source of drop rows: (dataset, file_date) -> raw rows of that drop.
DropSource = Callable[[str, str], DataFrame]


@dataclass(frozen=True)
class StoredTable:
    layer: str
    keys: tuple[str, ...]
    partition: str | None = None  # partition column, if any
    bucketed: bool = False  # partitioned by a range of race ids


TABLES: dict[str, StoredTable] = {
    "circuits": StoredTable("processed", ("circuit_id",)),
    "races": StoredTable("processed", ("race_id",), "race_year"),
    "constructors": StoredTable("processed", ("constructor_id",)),
    "drivers": StoredTable("processed", ("driver_id",)),
    "results": StoredTable("processed", ("race_id", "driver_id"), S.RACE_BUCKET, True),
    "pit_stops": StoredTable("processed", ("race_id", "driver_id", "stop"), S.RACE_BUCKET, True),
    "lap_times": StoredTable("processed", ("race_id", "driver_id", "lap"), S.RACE_BUCKET, True),
    "qualifying": StoredTable("processed", ("qualifying_id", "race_id"), S.RACE_BUCKET, True),
    "race_results": StoredTable("presentation", ("race_id", "driver_id"), "race_year"),
    "driver_standings": StoredTable(
        "presentation", ("race_year", "driver_name", "driver_nationality"), "race_year"
    ),
    "constructor_standings": StoredTable("presentation", ("race_year", "team"), "race_year"),
    "calculated_race_results": StoredTable("presentation", ("driver_id", "race_id"), "race_year"),
}

# Jobs of one drop in dependency order, with the table each one writes.
JOBS: list[tuple[str, str]] = [
    ("ingest_circuits", "circuits"),
    ("ingest_races", "races"),
    ("ingest_constructors", "constructors"),
    ("ingest_drivers", "drivers"),
    ("ingest_results", "results"),
    ("ingest_pit_stops", "pit_stops"),
    ("ingest_lap_times", "lap_times"),
    ("ingest_qualifying", "qualifying"),
    ("race_results", "race_results"),
    ("refresh_driver_standings", "driver_standings"),
    ("refresh_constructor_standings", "constructor_standings"),
    ("calculated_race_results", "calculated_race_results"),
]

# The same jobs in groups: none reads what another job of its group writes.
JOB_GROUPS: list[list[str]] = [
    [job for job, _ in JOBS if job.startswith("ingest_")],
    ["race_results", "calculated_race_results"],
    ["refresh_driver_standings", "refresh_constructor_standings"],
]

JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("file_date", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("phase", T.StringType()),  # started, staged, changed_seasons, done, repaired, drop_done, reset
        T.StructField("detail", T.StringType()),
        T.StructField("at", T.TimestampType()),
    ]
)


@dataclass
class Layers:
    """Where the stored tables live and which databases name them."""

    root: str
    processed_db: str = "processed"
    presentation_db: str = "presentation"
    bucket_width: int = S.RACE_BUCKET_WIDTH  # race ids per partition of processed facts

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{TABLES[table].layer}/{table}"

    @property
    def journal(self) -> str:
        return f"{self.root.rstrip('/')}/_journal"

    def work(self, what: str) -> str:
        return f"{self.root.rstrip('/')}/_work/{what}-{uuid.uuid4().hex[:12]}"

    def database(self, layer: str) -> str:
        return self.processed_db if layer == "processed" else self.presentation_db


class Run:
    """One drop's run: session, storage, the drop's rows and the load time."""

    def __init__(self, spark: SparkSession, layers: Layers, source: DropSource, file_date: str,
                 loaded_at: Column | None = None, run_id: str | None = None):
        self.spark = spark
        self.layers = layers
        self.source = source
        self.file_date = file_date
        self.loaded_at = loaded_at if loaded_at is not None else load_time()
        self.run_id = run_id or uuid.uuid4().hex[:12]

    def log(self, job: str, phase: str, detail: str = "") -> None:
        """Append one journal line (a tiny JSON file, ordered by its name)."""
        now = datetime.datetime.now(datetime.timezone.utc)
        entry = {
            "run_id": self.run_id, "file_date": self.file_date, "job": job, "phase": phase,
            "detail": detail, "at": now.strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        }
        name = f"{now.strftime('%Y%m%d%H%M%S%f')}-{uuid.uuid4().hex[:8]}.json"
        S.append_line(self.spark, self.layers.journal, name, json.dumps(entry) + "\n")

    def stored(self, table: str) -> DataFrame | None:
        path = self.layers.path(table)
        return S.read_stored(self.spark, path) if S.table_exists(self.spark, path) else None

    def staged_input(self, df: DataFrame) -> tuple[DataFrame, str]:
        """Write checked rows once to the work area and read them back."""
        path = self.layers.work("input")
        df.write.parquet(path)
        return self.spark.read.parquet(path), path


# ------------------------------------------------------------------ writes


def _write(run: Run, job: str, table: str, df: DataFrame, whole: bool = False) -> None:
    spec = TABLES[table]
    parts = [spec.partition] if spec.partition else []
    S.overwrite_staged(
        run.spark, df, run.layers.path(table), parts, whole=whole or not parts,
        on_staged=lambda staging: run.log(job, "staged", staging),
    )


def replace_partitions(run: Run, job: str, table: str, rows: DataFrame, touched: list) -> None:
    """Replace the touched partitions of a table by rows; those left without any become empty."""
    part, left = TABLES[table].partition, []

    def staged(staging: str) -> None:
        run.log(job, "staged", staging)
        left.extend(S.partition_values(run.spark.read.parquet(staging), part))

    path = run.layers.path(table)
    if not S.table_exists(run.spark, path):
        _write(run, job, table, rows)
        return
    S.overwrite_staged(run.spark, rows, path, [part], on_staged=staged)
    S.empty_partitions(run.spark, path, part, [value for value in touched if value not in left])


def _with_bucket(layers: Layers, table: str, df: DataFrame) -> DataFrame:
    return df.withColumn(S.RACE_BUCKET, S.race_bucket(layers.bucket_width)) if TABLES[table].bucketed else df


def _newer_wins(affected: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the later drop; on a tie the incoming row.

    Both sides hold a key once.  They are only joined on it, so that the stored rows
    need no sort, nor a shuffle if the incoming ones are few.
    """
    incoming = source.select(*keys, F.col("file_date").alias("_incoming"))
    outdated = affected.join(incoming, keys).where(F.col("file_date") > F.col("_incoming")).select(*keys)
    return upsert(affected, source.join(outdated, keys, "left_anti"), keys)


def upsert_stored(run: Run, job: str, table: str, source: DataFrame, newer_wins: bool = False) -> list:
    """Upsert ``source`` on the table's key, rewriting only touched partitions; returns their values.

    Touched partitions are those of the source rows plus those where a source
    key is stored now (a corrected race may move to another season); a
    partition left without rows is emptied.  Partition values are the only
    data brought to the driver.
    """
    spec = TABLES[table]
    keys = list(spec.keys)
    source = _with_bucket(run.layers, table, source)
    target_path = run.layers.path(table)
    if not S.table_exists(run.spark, target_path):
        if not source.isEmpty():
            _write(run, job, table, source)
        return S.partition_values(source, spec.partition)
    target = run.spark.read.parquet(target_path).select(*source.columns)
    part = spec.partition
    touched_by_source = S.partition_values(source, part)
    if not touched_by_source:
        return []
    if spec.bucketed:
        # The bucket derives from race_id, part of every bucketed key: a key
        # never moves between partitions, and a touched one keeps its rows.
        affected = target.filter(F.col(part).isin(touched_by_source))
        merged = _newer_wins(affected, source, keys) if newer_wins else upsert(affected, source, keys)
        _write(run, job, table, merged)
        return touched_by_source
    moved = S.partition_values(target.join(source.select(*keys), keys, "left_semi"), part)
    touched = sorted(set(touched_by_source) | set(moved))
    affected = target.filter(F.col(part).isin(touched))
    replace_partitions(run, job, table, _newer_wins(affected, source, keys) if newer_wins else upsert(affected, source, keys), touched)
    return touched


def store_table(spark: SparkSession, layers: Layers, table: str, rows: DataFrame) -> DataFrame:
    """Store rows as the whole content of a table, partitioned as the pipeline expects, and read it back."""
    _write(Run(spark, layers, lambda *_: None, ""), f"store_{table}", table, _with_bucket(layers, table, rows), whole=True)
    return S.read_stored(spark, layers.path(table)).select(*rows.columns)


# -------------------------------------------------------------------- jobs


def ingest_dimension(run: Run, job: str, dataset: str) -> None:
    """Replace a dimension with the drop's rows; a drop without rows keeps it."""
    rows = P.shape(dataset, P.drop_rows(dataset, run.source(dataset, run.file_date)), run.loaded_at)
    staged, path = run.staged_input(rows)
    if not staged.isEmpty():
        _write(run, job, dataset, staged, whole=True)
    S.remove_own_folder(run.spark, path)


def ingest_keyed(run: Run, job: str, dataset: str) -> None:
    """Upsert the drop's checked rows on the dataset's key."""
    rows = P.shape(dataset, P.drop_rows(dataset, run.source(dataset, run.file_date)), run.loaded_at)
    staged, path = run.staged_input(rows)
    upsert_stored(run, job, dataset, staged)
    S.remove_own_folder(run.spark, path)


def race_results_job(run: Run, job: str = "race_results") -> None:
    results = run.stored("results")
    if results is None:
        return
    drop = results.filter(F.col("file_date") == run.file_date)
    dims = [run.stored(t) for t in ("races", "circuits", "drivers", "constructors")]
    if any(d is None for d in dims):
        return
    rows = PR.denormalise(drop, *dims, loaded_at=run.loaded_at)
    staged, path = run.staged_input(rows)
    seasons = upsert_stored(run, job, "race_results", staged)
    # Standings need the seasons that rows have left, too; a repeated run would no longer find those.
    run.log(job, "changed_seasons", json.dumps(seasons))
    S.remove_own_folder(run.spark, path)


def changed_seasons(run: Run) -> list[int]:
    """Seasons in which the drop's race results are now or, by any run's record, were before."""
    log = journal(run.spark, run.layers)
    records = [] if log is None else log.filter((F.col("phase") == "changed_seasons") & (F.col("file_date") == run.file_date)).collect()
    current = S.partition_values(PR.touched_seasons(run.stored("race_results"), run.file_date), "race_year")
    return sorted({*current, *(season for record in records for season in json.loads(record.detail))})


def refresh_standings_job(run: Run, job: str, table: str, standings) -> None:
    """Recompute the seasons the drop changed from all their race results and
    replace only those season partitions."""
    race_results = run.stored("race_results")
    if race_results is None:
        return
    if seasons := changed_seasons(run):
        replace_partitions(run, job, table, standings(race_results.filter(F.col("race_year").isin(seasons))), seasons)


def calculated_job(run: Run, job: str = "calculated_race_results") -> None:
    """Audited merge of the qualifying finishes that the drop delivered.

    Matched keys take the new position and points and keep their names, new
    keys are inserted, and delivered keys that no longer qualify are removed.
    Finishes of earlier drops join in when they qualify only now, as when their
    driver was missing before.  Only touched seasons are rewritten.
    """
    table, keys = "calculated_race_results", ["driver_id", "race_id"]
    inputs = [run.stored(t) for t in ("results", "drivers", "constructors", "races")]
    if any(d is None for d in inputs):
        return
    target = run.stored(table)
    source = PR.scored_finishes(*inputs)
    delivered = inputs[0].filter(F.col("file_date") == run.file_date).select(*keys)
    if target is not None:
        source = source.join(delivered, keys, "left_semi").unionByName(
            source.join(target.select(*keys).unionByName(delivered), keys, "left_anti")
        )
    source, staged = run.staged_input(source)
    if target is None:
        _write(run, job, table, source.select(
            *PR.CALCULATED_COLUMNS[:8], run.loaded_at.alias("created_date"), F.lit(None).cast("timestamp").alias("updated_date")
        ))
    else:
        stored_seasons = S.partition_values(target.join(delivered, keys, "left_semi"), "race_year")
        touched = sorted(set(stored_seasons) | set(S.partition_values(source, "race_year")))
        merged = audited_merge(
            target.filter(F.col("race_year").isin(touched)), source, keys,
            update_columns=["position", "points", "calculated_points"],
            insert_columns=PR.CALCULATED_COLUMNS[:8],
            stamp=run.loaded_at, created_column="created_date", updated_column="updated_date",
            delete_unmatched_source_keys=delivered.join(source.select(*keys), keys, "left_anti"),
        )
        if touched:
            replace_partitions(run, job, table, merged, touched)
    S.remove_own_folder(run.spark, staged)


def run_job(run: Run, job: str) -> None:
    dataset = dict(JOBS)[job]
    if job.startswith("ingest_"):
        if DATASETS[dataset].dimension:
            ingest_dimension(run, job, dataset)
        else:
            ingest_keyed(run, job, dataset)
    elif job == "race_results":
        race_results_job(run, job)
    elif job == "refresh_driver_standings":
        refresh_standings_job(run, job, "driver_standings", PR.driver_standings)
    elif job == "refresh_constructor_standings":
        refresh_standings_job(run, job, "constructor_standings", PR.constructor_standings)
    elif job == "calculated_race_results":
        calculated_job(run, job)
    else:
        raise ValueError(f"unknown job {job}")


# --------------------------------------------------------------- drivers


def table_counts(spark: SparkSession, layers: Layers, tables=None) -> list[tuple[str, int]]:
    def count(table: str) -> tuple[str, int]:
        path = layers.path(table)
        return table, spark.read.parquet(path).count() if S.table_exists(spark, path) else 0

    return side_by_side([partial(count, table) for table in tables or TABLES])


def register_tables(spark: SparkSession, layers: Layers) -> None:
    """Name every stored table in the processed and presentation databases."""
    for layer in ("processed", "presentation"):
        S.create_database(spark, layers.database(layer), f"{layers.root.rstrip('/')}/{layer}")
    for table, spec in TABLES.items():
        path = layers.path(table)
        if not S.table_exists(spark, path):
            continue
        name = f"{layers.database(spec.layer)}.{table}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
        if spec.partition:
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def run_drop(
    spark: SparkSession, layers: Layers, source: DropSource, file_date: str, loaded_at: Column | None = None
) -> None:
    """Run one drop through every job in dependency order, independent jobs side by side.

    A failing job raises and stops the run before the next group of jobs writes;
    tables written by other jobs stay valid.
    """
    repair_staged_writes(spark, layers)
    run = Run(spark, layers, source, file_date, loaded_at)
    run.log("*", "started")

    def finish(job: str) -> None:
        run_job(run, job)
        run.log(job, "done")

    for group in JOB_GROUPS:
        side_by_side([partial(finish, job) for job in group])
    run.log("*", "drop_done")


def process_drop(
    spark: SparkSession, layers: Layers, source: DropSource, file_date: str, loaded_at: Column | None = None
) -> DataFrame:
    """Run one drop and return one row per job with the row count of the table it writes."""
    run_drop(spark, layers, source, file_date, loaded_at)
    register_tables(spark, layers)
    counts = dict(table_counts(spark, layers, [t for _, t in JOBS]))
    rows = [(job, file_date, counts[table]) for job, table in JOBS]
    return spark.createDataFrame(rows, "job string, file_date string, rows_after bigint")


def reset_layers(spark: SparkSession, layers: Layers) -> None:
    """Drop the processed and presentation databases and recreate them empty.

    The caller gives a fresh root for the rebuilt layers; files of an earlier
    root are left for their owner to remove.  The journal records the reset, so
    drops stored before it no longer count as done.
    """
    Run(spark, layers, lambda *_: None, "").log("*", "reset")
    for layer in ("processed", "presentation"):
        S.drop_database(spark, layers.database(layer))
        S.create_database(spark, layers.database(layer), f"{layers.root.rstrip('/')}/{layer}")


def rebuild_all_drops(
    spark: SparkSession,
    layers: Layers,
    source: DropSource,
    drops: list[str],
    bulk_states: Callable[[str], dict[str, DataFrame]] | None = None,
) -> DataFrame:
    """Reset the layers and replay every drop in date order.

    With ``bulk_states(last_drop)`` the replay is one pass: each table's state
    after all drops (the latest delivered row per key, in drop order) is
    computed at once and stored, and every drop is journalled as done.  That
    equals running the drops one by one - a law tested for every table - but
    shuffles each table once instead of once per drop.  Without it, the drops
    run through ``process_drop`` one at a time.
    """
    reset_layers(spark, layers)
    ordered = sorted(drops)
    if bulk_states is not None and ordered:
        backfill(spark, layers, bulk_states(ordered[-1]), ordered)
    else:
        for file_date in ordered:
            process_drop(spark, layers, source, file_date)
    return spark.createDataFrame(table_counts(spark, layers), "table_name string, row_count bigint")


def journal(spark: SparkSession, layers: Layers) -> DataFrame | None:
    if not S.path_exists(spark, layers.journal):
        return None
    return spark.read.schema(JOURNAL_SCHEMA).json(layers.journal)


def completed_drops(spark: SparkSession, layers: Layers) -> set[str]:
    """Drops recorded as done since the layers were last reset."""
    log = journal(spark, layers)
    if log is None:
        return set()
    entries = log.filter(F.col("phase").isin("drop_done", "reset")).orderBy("at").collect()
    done: set[str] = set()
    for entry in entries:
        if entry.phase == "reset":
            done.clear()
        else:
            done.add(entry.file_date)
    return done


def repair_staged_writes(spark: SparkSession, layers: Layers) -> None:
    """Publish again what an interrupted run had staged but not finished.

    The stop may have come after the old partitions were gone and before the
    new ones arrived.  Every run repairs before it reads any table, whichever
    drop or stream batch was interrupted, and records the repair, so that an
    old staged copy never replaces newer rows later on.
    """
    log = journal(spark, layers)
    if log is None:
        return
    entries = log.filter(F.col("phase").isin("staged", "done", "repaired", "reset")).orderBy("at").collect()
    open_writes: dict[str, tuple] = {}
    for e in entries:
        if e.phase == "staged":
            open_writes[e.detail] = (e.run_id, e.file_date, e.job)
        elif e.phase == "reset":
            open_writes.clear()
        else:
            finished = {path for path, (run_id, _, job) in open_writes.items() if (run_id, job) == (e.run_id, e.job)}
            open_writes = {path: write for path, write in open_writes.items() if path not in finished}
    for staging, (run_id, file_date, job) in open_writes.items():
        if S.path_exists(spark, f"{staging}/_SUCCESS"):  # else never fully staged: the target was not touched
            table = staging.rstrip("/").rsplit("/", 1)[1].split("__staging_")[0]
            spec = TABLES[table]
            whole = spec.partition is None or job == "backfill"
            S.publish_staged(spark, staging, layers.path(table), [spec.partition] if spec.partition else [], whole=whole)
        Run(spark, layers, lambda *_: None, file_date, run_id=run_id).log(job, "repaired")


def resume(spark: SparkSession, layers: Layers, source: DropSource, drops: list[str], target: str) -> DataFrame:
    """Finish every drop up to ``target`` that is not recorded as done.

    The interrupted drop (if any) is redone from its first job, which repairs
    its staged writes first; the remaining drops follow in order.
    """
    done = completed_drops(spark, layers)
    for file_date in sorted(d for d in drops if d <= target):
        if file_date in done:
            continue
        process_drop(spark, layers, source, file_date)
    return spark.createDataFrame(table_counts(spark, layers), "table_name string, row_count bigint")


def tables_source(drop_tables: dict[str, DataFrame]) -> DropSource:
    """A drop source over tables holding every drop's raw rows."""
    return lambda dataset, file_date: drop_tables[dataset].filter(F.col("file_date") == file_date)


def replace_races(spark: SparkSession, source: DataFrame, path: str, width: int = S.RACE_BUCKET_WIDTH) -> None:
    """Store ``source`` so that every race it holds keeps exactly its rows.

    Stored rows of the source's races are dropped and the source rows added;
    other races keep their rows.  Only the race-id ranges the source touches
    are rewritten (staged), and the table is created on first use.  The source is
    computed once, and Spark knows its size when it joins the stored rows.
    """
    source = source.withColumn(S.RACE_BUCKET, S.race_bucket(width))
    if not S.table_exists(spark, path):
        S.overwrite_staged(spark, source, path, [S.RACE_BUCKET])
        return
    incoming = f"{path.rstrip('/')}__incoming_{uuid.uuid4().hex[:12]}"
    source.write.parquet(incoming)
    source = spark.read.parquet(incoming)
    touched = S.partition_values(source, S.RACE_BUCKET)
    target = spark.read.parquet(path).select(*source.columns).filter(F.col(S.RACE_BUCKET).isin(touched))
    kept = target.join(source.select("race_id").distinct(), "race_id", "left_anti")
    S.overwrite_staged(spark, kept.unionByName(source), path, [S.RACE_BUCKET])
    S.remove_own_folder(spark, incoming)


def latest_race_drop(per_drop: DataFrame, delivered: DataFrame) -> DataFrame:
    """Rows of the latest drop that delivered any row for each race.

    ``delivered`` has race_id and file_date of the same rows before their checks, so
    that those run only once.  It is reduced to distinct pairs before the shuffle.
    The join is on the race alone (no drop is later than the latest, so >= finds it):
    rows that are dealt by race stay where they are.
    """
    latest = delivered.distinct().groupBy("race_id").agg(F.max("file_date").alias("_latest"))
    return per_drop.join(latest, "race_id").where(F.col("file_date") >= F.col("_latest")).drop("_latest")


def backfill(spark: SparkSession, layers: Layers, states: dict[str, DataFrame], drops: list[str]) -> None:
    """Store bulk-computed table states as the result of ``drops`` and record
    those drops as done, so the incremental pipeline continues from them."""
    run = Run(spark, layers, lambda *_: None, drops[-1] if drops else "")
    repair_staged_writes(spark, layers)
    store = lambda table, rows: _write(run, "backfill", table, _with_bucket(layers, table, rows), whole=True)
    side_by_side([partial(store, table, rows) for table, rows in states.items()])
    # Standings come from the race results just stored, not from a recomputation.
    race_results = run.stored("race_results")
    if race_results is not None:
        side_by_side([
            partial(store, "driver_standings", PR.driver_standings(race_results)),
            partial(store, "constructor_standings", PR.constructor_standings(race_results)),
        ])
    run.log("backfill", "done")
    for file_date in drops:
        Run(spark, layers, lambda *_: None, file_date, run_id=run.run_id).log("*", "drop_done", "backfill")
    register_tables(spark, layers)
