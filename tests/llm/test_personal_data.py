"""Personal data: patterns against plain regular expressions, the tagger on windows it has not seen (all addresses and numbers are made up)."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from paddock.llm import personal_data as P
from paddock.llm.sequence_labels import best_labels
from tests.conftest import data_dir
from tests.llm.conftest import ODD_ROWS


def plain_matches(text):
    """Each kind's pattern as it is defined, leftmost matches that do not overlap, then the conditions."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(*m.span(), kind) for kind, pattern, holds in rules for m in re.finditer(pattern, text) if holds(m)]


def test_patterns_equal_plain_expressions():
    draw, pieces, found = random.Random(5), ["a", "b.c", "@", ".", "-", " ", "1", "25", "256", "0001", "+", "+1", "(", "é", "@x.y", "4111 1111 1111 1111", "555-01"], 0
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 14)))
        expected = plain_matches(text)
        assert [span[:3] for span in P.well_formed(text)] == expected, text
        found += len(expected)
    assert found > 5000


@pytest.mark.parametrize("piece", ["x", "1", "1.", "@", "a@", "+1", "+1 ", "1 ", "-", "(at)"])
def test_long_texts_take_time_in_proportion(piece):
    began = time.perf_counter()
    P.well_formed(piece * 300_000)
    P.window_starts(piece * 300_000)
    assert time.perf_counter() - began < 5


def test_windows_agree_on_spans_that_do_not_overlap():
    span = lambda start, end, confidence: P.Span(start, end, P.LIKELY[0], confidence)
    assert P.reconciled([span(0, 10, 0.9), span(0, 10, 0.95), span(8, 12, 1.0), span(12, 20, 0.9)]) == [span(0, 10, 0.95), span(12, 20, 0.9)]
    assert P.reconciled([]) == []
    draw = random.Random(2)
    for _ in range(200):
        spans = [span(start, start + draw.randint(1, 6), draw.random()) for start in draw.sample(range(12), 6)]
        weight = lambda chosen: sum(s.confidence * (s.end - s.start) for s in chosen)
        apart = lambda chosen: all(a.end <= b.start or b.end <= a.start for i, a in enumerate(chosen) for b in chosen[:i])
        subsets = [[s for i, s in enumerate(spans) if mask >> i & 1] for mask in range(64)]
        assert apart(taken := P.reconciled(spans)) and abs(weight(taken) - max(weight(s) for s in subsets if apart(s))) < 1e-9


@pytest.fixture(scope="module")
def tagger(spark):
    return P.train_tagger(spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet"))


def test_tagger_on_windows_it_has_not_seen(spark, tagger):
    texts = [row.text for row in spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").where("doc_id >= 1000 AND doc_id < 3000").select("text").collect()]
    windows = [text[start : start + P.WINDOW] for text in texts if text for start in {0, *P.window_starts(text)}]
    symbols, labels = P.training_rows(windows, seed=77)
    found, _ = best_labels(tagger, symbols)
    assert (found == labels).all(1).mean() > 0.93
    assert (found == labels)[labels > 0].mean() > 0.96


def test_tagger_adds_other_notations(tagger):
    text = "nothing to see here, " * 20 + "write to jane.roe (at) example.org or call (614) 555-8001 today, card 4111 1111 1111 1112 " + "and so on. " * 20
    found = P.find_personal_data([text, None, "", "no numbers at all"], tagger)
    assert found[1:] == [[], [], []]
    assert {(s.kind, text[s.start : s.end]) for s in found[0]} == {
        ("likely_email", "jane.roe (at) example.org"), ("likely_phone", "(614) 555-8001"), ("likely_card", "4111 1111 1111 1112")
    }


def test_documents_with_counts_and_digest(spark):
    folder = data_dir("sf0.01")
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows, total = P.scan_documents(spark, folder).collect(), 0
    for row in rows:
        expected = plain_matches(texts[row.doc_id] or "")
        listed = ",".join(f"{kind}:{start}:{end}" for start, end, kind in expected)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and row.spans.startswith(listed)
        assert [row[f"n_{kind}"] for kind in P.KINDS] == [sum(s[2] == kind for s in expected) for kind in P.KINDS]
        total += len(expected)
    assert len(rows) == len(texts) and total > 20


def test_odd_tables_give_one_row_for_each_document(spark, odd_tables, empty_tables):
    rows = P.scan_documents(spark, odd_tables).collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(str(doc_id) for doc_id, _, _ in ODD_ROWS)
    assert all(row.spans == "" for row in rows if row.doc_id in (4, 5, 6))
    assert P.scan_documents(spark, empty_tables).count() == 0
