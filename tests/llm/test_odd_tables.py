"""Every corpus job on odd and on empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from paddock.llm import (
    fingerprints, hmm, language, near_duplicates, secrets, toxicity,
)
from tests.llm.conftest import ODD_ROWS, table

ROW_PER_ROW = [
    toxicity.score_documents, near_duplicates.deduplicate_documents, secrets.scan_documents, fingerprints.fingerprint_documents,
    hmm.score_documents, language.predict_languages,
]


@pytest.mark.parametrize("job", ROW_PER_ROW, ids=lambda job: job.__module__)
def test_each_document_gives_one_row(spark, odd_tables, job):
    rows = job(spark, odd_tables).collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(str(doc_id) for doc_id, _, _ in ODD_ROWS)


def test_short_lines_found_nowhere_else_outlive_a_shared_line(spark):
    footer = "Shared under the same terms as everything else on this site."
    texts = [f"Roses are red\n{footer}", f"Snow on the hill\nNo one is here\n{footer}", f"roses are red\n{footer}", f"{footer}\n\n", "Short from the start"]
    kept = corpus_pipeline.drop_repeated_lines(spark, table(spark, [(i, text, None) for i, text in enumerate(texts)]), "").collect()
    assert {row.doc_id: row.text for row in kept} == {0: texts[0], 1: "Snow on the hill\nNo one is here", 4: texts[4]}


def test_pipeline_stages_return_the_columns_of_documents(spark, odd_tables):
    documents = spark.read.parquet(f"{odd_tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, odd_tables).columns == documents.columns


def test_pipeline_drops_near_copies_and_bears_any_column_name(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words), " ".join([*words[:150], "other", *words[151:]]), " ".join(reversed(words))]
    documents = table(spark, [(i, text, None) for i, text in enumerate(texts)])
    assert {row.doc_id for row in corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()} == {0, 2}
    renamed = documents.withColumnsRenamed({"key": "repeated_lines", "node": "has_own", "slot": "left_lines", "band": "of_doc", "label": "doc"})
    kept = corpus_pipeline.drop_repeated_lines(spark, renamed, "")
    assert kept.columns == renamed.columns and kept.count() == 2
