"""Writing tables: staged partition overwrites, appends, managed and external
tables, and views.

Parquet has no transaction log, so every rewrite is staged: the new rows are
first written in full to a staging folder beside the target, and only then
copied over the target's affected partitions with dynamic partition
overwrite.  Reading and overwriting one folder in the same job would delete
the input before it is read; staging also keeps a complete copy of the new
partitions until the target write has succeeded, so a stop in between can be
repaired by repeating the copy (see ``paddock.loads``).

One writer per table is assumed; there is no isolation between writers.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Processed fact tables are partitioned by a range of race ids rather than one
# folder per race: a few hundred partitions at full scale instead of tens of
# thousands of tiny folders, while a drop still touches only its races' ranges.
# The width is a deployment setting (``Layers.bucket_width``): choose it so a
# partition holds a few hundred megabytes of the largest table.  ``bucket_width``
# widens it with the races, so that their number does not set that of the folders.
RACE_BUCKET_WIDTH = 100
RACE_BUCKETS = 30
RACE_BUCKET = "race_bucket"


def bucket_width(races: DataFrame, race_id: str = "raceId") -> int:
    """Race ids per partition that give at most about RACE_BUCKETS partitions for the given races."""
    low, high = races.agg(F.min(race_id), F.max(race_id)).first()
    return RACE_BUCKET_WIDTH if low is None else max(RACE_BUCKET_WIDTH, -(-(high - low + 1) // RACE_BUCKETS))


def race_bucket(width: int = RACE_BUCKET_WIDTH, race_id: str = "race_id"):
    return F.floor(F.col(race_id) / F.lit(width)).cast("bigint")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def any_path_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path with wildcards."""
    fs, p = _fs(spark, pattern)
    return bool(fs.globStatus(p))


def table_exists(spark: SparkSession, path: str) -> bool:
    """A stored table exists once a write to it has committed (its success
    marker is present); a folder left by a failed first write does not count."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this process created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def append_line(spark: SparkSession, folder: str, name: str, line: str) -> None:
    """Write one small text file into ``folder`` through the cluster's file
    system (a journal entry); no Spark job is started for it."""
    fs, p = _fs(spark, f"{folder.rstrip('/')}/{name}")
    out = fs.create(p, False)
    try:
        out.write(bytearray(line.encode("utf-8")))
    finally:
        out.close()


def staging_path(target: str) -> str:
    return f"{target.rstrip('/')}__staging_{uuid.uuid4().hex[:12]}"


def gathered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Bring the rows of each partition together before they are written.

    Otherwise every task writes a file into every partition.  Spark splits large
    partitions over several tasks and lets one task write several small ones.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def stage(df: DataFrame, staging: str, partition_by: Sequence[str] = ()) -> None:
    writer = gathered(df, partition_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)


def publish_staged(
    spark: SparkSession, staging: str, target: str, partition_by: Sequence[str] = (), whole: bool = False
) -> None:
    """Copy a staged write over the target: only its partitions (dynamic
    overwrite) or, with ``whole``, the entire folder."""
    staged = spark.read.parquet(staging)
    writer = staged.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if not whole:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(target)


def overwrite_staged(
    spark: SparkSession,
    df: DataFrame,
    target: str,
    partition_by: Sequence[str] = (),
    whole: bool = False,
    on_staged=None,
) -> None:
    """Stage ``df`` then overwrite the target's partitions present in it (or
    the whole target).  ``on_staged(staging)`` runs between the two steps, so
    a caller can record the staged copy before the target is touched.

    A target that does not exist yet has nothing to protect: it is written
    directly (a failed first write leaves no success marker and is redone).
    """
    if not table_exists(spark, target):
        writer = gathered(df, partition_by).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return
    staging = staging_path(target)
    stage(df, staging, partition_by)
    if on_staged is not None:
        on_staged(staging)
    publish_staged(spark, staging, target, partition_by, whole)
    remove_own_folder(spark, staging)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A stored table without its storage-only bucket column."""
    df = spark.read.parquet(path)
    return df.drop(RACE_BUCKET) if RACE_BUCKET in df.columns else df


def partition_values(df: DataFrame, column: str) -> list:
    """The distinct values of a partition column (a bounded list)."""
    return [r[0] for r in df.select(column).distinct().collect()]


def write_folder(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write Parquet to a folder: ``error`` refuses an existing folder before
    writing anything, ``overwrite`` replaces its content entirely."""
    if mode not in ("error", "overwrite"):
        raise ValueError("mode must be 'error' or 'overwrite'")
    df.write.mode(mode).parquet(path)


def append_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Append rows to a partitioned folder with no key check."""
    df.write.mode("append").partitionBy(partition_col).parquet(path)


# ---------------------------------------------------------------- catalog


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def drop_database(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def save_external(df: DataFrame, name: str, location: str, partition_col: str | None = None) -> None:
    """Store ``df`` at a chosen location and register ``name`` over it; dropping
    the table later leaves the files."""
    writer = df.write.mode("overwrite").option("path", location).format("parquet")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.saveAsTable(name)


def register_location(spark: SparkSession, name: str, location: str, partitioned: bool = False) -> DataFrame:
    """Register existing Parquet files as an external table (partitions recovered)."""
    table = spark.catalog.createTable(name, path=location, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)
        table = spark.table(name)
    return table


def create_table_as_select(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Create a managed table from a query; fails if the name exists.  Dropping
    the table removes its data."""
    spark.sql(f"CREATE TABLE {name} USING parquet AS SELECT * FROM {{source}}", source=df)
    return spark.table(name)


def insert_select(spark: SparkSession, name: str, df: DataFrame, partition_col: str) -> DataFrame:
    """Create ``name`` if missing, typed like ``df`` and partitioned by
    ``partition_col`` (stored last), then append ``df``'s rows by column name."""
    cols = [c for c in df.columns if c != partition_col] + [partition_col]
    types = dict(df.dtypes)
    ddl = ", ".join(f"`{c}` {types[c]}" for c in cols)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet PARTITIONED BY ({partition_col})")
    target_cols = spark.table(name).columns
    df.select(*target_cols).write.insertInto(name)
    return spark.table(name)


def empty_partitions(spark: SparkSession, path: str, partition_col: str, values: Sequence) -> None:
    """Leave the given partitions of a stored table with no rows.

    Dynamic overwrite cannot express an emptied partition, so each one is
    overwritten with an empty query through a temporary external table over
    the folder (dropping that registration keeps the files).
    """
    if not values:
        return
    name = f"paddock_tmp_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        table = spark.table(name)
        data = [f"CAST(NULL AS {t}) AS `{c}`" for c, t in table.dtypes if c != partition_col]
        for value in values:
            # Partition values are the table's own integers (seasons, id ranges).
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION ({partition_col} = {int(value)}) "
                f"SELECT {', '.join(data)} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def update_stored(spark: SparkSession, path: str, cond, assignments, partition_col: str) -> None:
    """Assign new values to the rows of a stored table that match ``cond``.

    Only partitions holding a matching row are rewritten (staged).
    """
    from paddock.operators.changes import update_where

    table = spark.read.parquet(path)
    hit = partition_values(table.filter(F.coalesce(cond, F.lit(False))), partition_col)
    if hit:
        overwrite_staged(spark, update_where(table.filter(F.col(partition_col).isin(hit)), cond, assignments), path, [partition_col])


def delete_stored(spark: SparkSession, path: str, cond, partition_col: str) -> None:
    """Delete rows matching ``cond`` from a stored partitioned table.

    Only partitions holding a matching row are rewritten (staged); partitions
    the delete empties are left with no rows.
    """
    from paddock.operators.changes import delete_where

    table = spark.read.parquet(path)
    hit = partition_values(table.filter(F.coalesce(cond, F.lit(False))), partition_col)
    if not hit:
        return
    affected = table.filter(F.col(partition_col).isin(hit))
    kept = delete_where(affected, cond)
    survivors = set(partition_values(kept, partition_col))
    if survivors:
        overwrite_staged(spark, kept, path, [partition_col])
    empty_partitions(spark, path, partition_col, [v for v in hit if v not in survivors])
