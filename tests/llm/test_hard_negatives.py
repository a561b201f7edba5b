"""Hard negatives against a plain search over all pairs of rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import hard_negatives
from paddock.llm.hard_negatives import mine_hard_negatives

COLUMNS = "vec_id bigint, embedding array<float>, label int, block int, positives string"


def plain_search(rows, is_anchor):
    """Every anchor compared with every row, in whole numbers."""
    known = {}
    for vec_id, vector, label, *_ in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        known[vec_id] = min(known.get(vec_id, row), row)
    found = set()
    for anchor, (label, vector) in known.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, its) for i, (its, other) in known.items() if i != anchor)
        for negated, positive, _ in [row for row in scored if row[2] == label][:5]:
            fitting = [(i, -s) for s, i, its in scored if its != label and 50 * -negated <= 100 * -s <= 95 * -negated][:3]
            found |= {(anchor, positive, rank, i, -negated, s) for rank, (i, s) in enumerate(fitting, 1)}
    return found


def random_rows(count, seed):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(4, 6))
    labels = draw.integers(0, 4, count)
    vectors = (centres[labels] + draw.normal(size=(count, 6))).round(1)  # rounded, so that scores tie
    return [(i, [float(x) for x in v], int(label), 0, "") for i, (v, label) in enumerate(zip(vectors, labels))]


@pytest.mark.parametrize("block", [4096, 16])
def test_equals_a_search_over_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    same = [0.5] * 6
    odd = [(500, same, 1), (501, same, 1), (502, same, 2), (503, same, 2), (504, None, 1), (505, same, None), (None, same, 1),
           (506, [0.1, None], 1), (507, [math.nan] * 6, 1), (508, [math.inf] * 6, 1), (509, [0.0] * 6, 1), (510, [0.0] * 6, 3),
           (511, [], 1), (512, [1.0, 2.0], 2), (500, same, 1), (501, same, 3), (520, [-x for x in same], 2)]
    rows = random_rows(200, 7) + [(*row, 0, "") for row in odd]
    mined = mine_hard_negatives(spark.createDataFrame(rows, COLUMNS), F.col("id") % 10 == 0).collect()
    expected = plain_search(rows, lambda i: i % 10 == 0)
    assert len(mined) == len(expected) > 100
    assert {tuple(row) for row in mined} == expected


def test_large_components_are_compared_exactly(spark):
    large = float(2**22)
    rows = [(0, [large, 1.0], 1), (1, [large, 2.0], 1), (2, [large * 0.75, 3.0], 2), (3, [large * 0.75, 4.0], 2), (4, [1e30, 0.0], 2)]
    mined = mine_hard_negatives(spark.createDataFrame([(*row, 0, "") for row in rows], COLUMNS), F.col("id") == 0).collect()
    assert {tuple(row) for row in mined} == plain_search([row for row in rows if row[0] != 4], lambda i: i == 0)


def test_no_rows_give_no_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], COLUMNS), F.col("id") % 10 == 0).count() == 0
