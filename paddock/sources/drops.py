"""Reading drops: raw files of one dated drop, or tables that already hold drop rows.

A drop table holds the raw rows of every drop with a ``file_date`` column
('YYYY-MM-DD').  The readers here return exactly that shape, so the ingest
plans work the same on files read from a landing folder and on tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.schemas import DATASETS, DatasetSpec


def drop_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet drop table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def up_to(drops: DataFrame, file_date: str | None) -> DataFrame:
    """Rows delivered by drops up to and including ``file_date`` (all if None)."""
    if file_date is None:
        return drops
    return drops.filter(F.col("file_date") <= F.lit(file_date))


def drop_folder(raw_root: str, file_date: str) -> str:
    return f"{raw_root.rstrip('/')}/{file_date}"


def read_raw(spark: SparkSession, raw_root: str, dataset: str, file_date: str) -> DataFrame:
    """Read one dataset of one drop from its raw files with the declared schema.

    CSV binds columns by position and JSON by exact field name; values that do
    not fit their declared type read as NULL (permissive mode), so a marker
    such as ``\\N`` in a numeric field never fails the load.  The drop date is
    added as ``file_date`` so the rows match a drop table.
    """
    spec: DatasetSpec = DATASETS[dataset]
    path = f"{drop_folder(raw_root, file_date)}/{spec.path}"
    reader = spark.read.schema(spec.schema).options(mode="PERMISSIVE", **spec.options)
    frame = reader.csv(path) if spec.fmt == "csv" else reader.json(path)
    return frame.withColumn("file_date", F.lit(file_date))
