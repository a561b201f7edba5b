"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with the columns of the documents table; the last returns packed pieces.  Each
result is written as Parquet and read again as the next stage's input.  Tables
with other columns, nulls or repeated ids pass through; an empty table gives an
empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.decontamination import benchmark_slices, contained_items
from paddock.llm.language import label_languages, learn_languages
from paddock.llm.line_duplicates import SHORTEST, find_line_duplicates
from paddock.llm.near_duplicates import find_near_duplicates
from paddock.llm.packing import cut_documents, pack
from paddock.session import scratch_folder

MAIN_LANGUAGE_SHARE = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, and those in which no language holds half of the words."""
    model = learn_languages(docs)
    if not model.languages:  # no labelled documents to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(label_languages(F.col("text"), model)["score"] >= MAIN_LANGUAGE_SHARE)


def with_short_lines_of_their_own(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Documents (of_doc, has_own) that lose all their longer lines, but hold short ones that the keepers of those lines lack."""
    lines = F.split("text", "\n")
    short = F.filter(lines, lambda line: (F.length(line) < SHORTEST) & line.rlike(r"\S"))
    keys = F.array_distinct(F.transform(short, lambda line: F.xxhash64(F.lower(F.trim(line)))))
    sizes = docs.select("doc_id", F.size(F.filter(lines, lambda line: F.length(line) >= SHORTEST)).alias("longer"), keys.alias("short"))
    removed = repeats.groupBy("doc_id").agg(F.count_distinct("line").alias("removed"))
    emptied = sizes.join(removed, "doc_id").where("longer <= removed").select("doc_id", F.explode("short").alias("short"))
    keepers = repeats.join(emptied, "doc_id", "left_semi").select(F.col("doc_id").alias("of_doc"), F.col("kept_doc_id").alias("doc_id")).distinct()
    told = sizes.join(keepers, "doc_id").select(F.col("of_doc").alias("doc_id"), F.explode("short").alias("short"))
    own = emptied.join(told, ["doc_id", "short"], "left_anti")
    return own.select(F.col("doc_id").alias("of_doc"), F.lit(True).alias("has_own")).distinct()


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one, exactly or nearly.

    A document goes as well if no text is left, or only lines too short to compare
    that all stand in the documents that keep its removed lines.
    """
    folder = scratch_folder(spark, "repeated-lines")
    find_line_duplicates(docs.select("doc_id", "text"), shortest=SHORTEST).write.parquet(folder)
    found = spark.read.parquet(folder)
    repeats = found.groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_set("line").alias("repeated_lines"))
    repeats = repeats.join(with_short_lines_of_their_own(docs, found), "of_doc", "left")
    lines = F.split("doc.text", "\n")  # the documents' own columns, whatever their names, stay apart in one
    left = F.filter(lines, lambda line, i: ~F.array_contains("repeated_lines", i))
    changed = F.col("repeated_lines").isNotNull()
    kept = docs.select(F.struct("*").alias("doc")).join(repeats, F.col("doc.doc_id") == F.col("of_doc"), "left").withColumn("left_lines", F.when(changed, left))
    kept = kept.where(~changed | F.col("has_own") | F.exists("left_lines", lambda line: F.length(line) >= SHORTEST))
    text = F.when(changed, F.array_join("left_lines", "\n")).otherwise(F.col("doc.text"))
    columns = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {})
    return kept.select(*[columns.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its word pairs; documents without an id stay.

    Of rows with one id but different texts any one may stay.
    """
    found = find_near_duplicates(docs.select("doc_id", "text"), size=2)
    kept = found.where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id IS NULL"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    slices = benchmark_slices(spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.where(F.size(contained_items(F.col("text"), slices)) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences; one row per piece."""
    return pack(cut_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored below the checkpoint folder."""
    folder = scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
