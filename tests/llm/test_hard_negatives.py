"""Hard negatives against plain integer scores of all pairs. The vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cardledger.llm import hard_negatives

COLUMNS = "vec_id bigint, embedding array<float>, label int, score int"


def expected_negatives(rows):
    known = [(i, l, [math.floor(256 * x) for x in v]) for i, v, l, _ in rows
             if i is not None and l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, label, vector in known:
        if anchor % 50:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, l, v in known if i != anchor)
        for positive, match, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive][:3]
            out |= {(anchor, match, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(fits, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(3)]
    rows = [(i, [float(np.float32(c + rng.gauss(0, 0.8))) for c in rng.choice(centres)], rng.randrange(3), 9)
            for i in range(600)]
    rows += [(1000 + i, rows[0][1], i % 2, 9) for i in range(40)]  # one vector many times
    rows += [(2000, None, 1, 9), (2050, [1.0, None], 1, 9), (2100, [1.0, math.nan], 0, 9), (2150, [math.inf], 0, 9),
             (2200, [1.0], None, 9), (None, [1.0], 1, 9), (2250, [], 1, 9), (2300, [0.5, 2.0], 2, 9)]
    return rows


def test_negatives_of_all_anchors(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 150)
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, COLUMNS).repartition(3)).collect()
    assert {tuple(r) for r in got} == expected_negatives(rows) and len(got) == len(expected_negatives(rows)) > 50


def test_few_rows_and_empty_tables(spark, rows):
    for few in ([], rows[:1], rows[1:5], rows[:4]):
        got = hard_negatives.mine_hard_negatives(spark.createDataFrame(few, COLUMNS)).collect()
        assert {tuple(r) for r in got} == expected_negatives(few)


@pytest.mark.parametrize("size", [1, 200, 10**6, 10**9])
def test_packed_products_are_exact(size):
    rng = random.Random(size)
    anchors, rows = ([[rng.randint(-size, size) for _ in range(d)] for _ in range(n)] for n, d in ((5, 7), (11, 6)))
    got = hard_negatives.exact_products(np.array(anchors, float), np.array(rows, float))
    assert got.tolist() == [[sum(x * y for x, y in zip(a, r)) for r in rows] for a in anchors]


def test_products_beyond_64_bits_stay_ordered():
    got = hard_negatives.exact_products(np.array([[1e15]]), np.array([[1e15], [3.0], [-1e15]]))
    assert got.tolist() == [[hard_negatives.MOST, 3 * 10**15, hard_negatives.LEAST]]
