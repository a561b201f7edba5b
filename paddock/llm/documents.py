"""The documents table and the split of its rows into learning and held-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FOLDS = 5


def read_documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The documents table, reduced to the given columns (all when none are given)."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return documents.select(*columns) if columns else documents


def fold_of(doc_id: Column) -> Column:
    """Fold 0-4 of a document, fixed by its id alone; a document without an id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS, F.lit(0))


def bounded_sample(rows: DataFrame, by: str, size: int) -> DataFrame:
    """At most size distinct doc_ids for each value of a column, in the order of a hash of the id.

    Spark drops surplus rows before the shuffle, so one very common value does no harm.
    """
    place = F.row_number().over(Window.partitionBy(by).orderBy(F.xxhash64("doc_id"), "doc_id"))
    return rows.select(by, "doc_id").withColumn("place", place).where(F.col("place") <= size).select("doc_id").distinct()
