"""Small made-up tables for the corpus operators, with the rows that real corpora trip over."""

from __future__ import annotations

import pytest

COLUMNS = """doc_id bigint, text string, lang string, source string, n_chars bigint, score double, key string,
             node bigint, line int, band bigint, slot int, label string"""

ENGLISH = "the quick brown fox jumps over the lazy dog while the other animals of the forest watch from the shade"
GERMAN = "der schnelle braune fuchs springt über den faulen hund und die anderen tiere des waldes schauen dabei zu"


def table(spark, rows):
    """Documents from (doc_id, text, lang) rows; further columns have names that operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "s", None, 0.5, "k", 1, 2, 3, 4, "l") for i, t, lang in rows], COLUMNS)


ODD_ROWS = [
    (1, ENGLISH, "en"), (2, GERMAN, "de"), (3, ENGLISH, "en"), (3, ENGLISH, "en"), (4, None, "en"), (5, "", None),
    (6, " \n\t ", None), (7, "12 345 ²", "de"), (None, ENGLISH + " none", None), (None, None, None), (8, ENGLISH + ".\n" + GERMAN, None),
    (9, "word " * 40_000, "en"), (10, "x" * 100_000, None), (8, "another text under the same id as before", "en"), (-5, "日本語 текст עברית", None),
]


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    """Folder with odd documents, few labels and a tiny benchmark."""
    folder = tmp_path_factory.mktemp("odd")
    table(spark, ODD_ROWS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 0, 0), (2, 0, 1), (2, 0, 1), (None, 0, 1), (4, 0, None)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, GERMAN), (2, None), (3, ""), (4, "one two"), (1, GERMAN)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    """The same tables without rows."""
    folder = tmp_path_factory.mktemp("empty")
    table(spark, []).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)
