"""Reading raw files without a declared schema, and exposing a drop's raw
files to SQL as external tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.sources.drops import drop_folder
from paddock.sources.schemas import DATASETS


def read_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """Every field a string in ``_c0 .. _cN``; a header line is an ordinary row.

    A doubled quote inside a quoted field stands for one quote.
    """
    return spark.read.csv(path, escape='"')


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Columns named by the header, types inferred from the values (one extra
    pass over the file; declared schemas avoid it in production)."""
    return spark.read.csv(path, header=True, inferSchema=True, escape='"')


def read_json_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """JSON with an inferred schema: integers as bigint, nested objects as structs."""
    return spark.read.json(path, multiLine=multi_line)


def register_raw_tables(spark: SparkSession, raw_root: str, file_date: str, database: str) -> DataFrame:
    """Register one drop's eight raw files as external tables with declared
    schemas, in place, and count each table through SQL.

    Dropping a raw table leaves its files, since the tables only point at them.
    """
    folder = drop_folder(raw_root, file_date)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    counts = []
    for name, spec in DATASETS.items():
        options = dict(spec.options)
        options["path"] = f"{folder}/{spec.path}"
        opts = ", ".join(f"{k} '{v}'" for k, v in options.items())
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.sql(f"CREATE TABLE {database}.{name} ({spec.ddl}) USING {spec.fmt} OPTIONS ({opts})")
        counts.append(spark.sql(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {database}.{name}"))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result
