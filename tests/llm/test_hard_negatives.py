"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from telecast.llm import hard_negatives
from telecast.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, query int"


def brute_force(rows, every=10):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for anchor, (i, a, label) in enumerate(usable):
        if i % every:
            continue
        scored = [(-sum(x * y for x, y in zip(a, v)), j, other) for k, (j, v, other) in enumerate(usable) if k != anchor]
        for p, j, _ in sorted(s for s in scored if s[2] == label)[:5]:
            fitting = sorted(s for s in scored if s[2] != label and 80 * p >= 100 * s[0] >= 100 * p)
            result += [(i, j, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fitting[:5], 1)]
    return sorted(result)


def mined(spark, rows, every=10):
    frame = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    return sorted(map(tuple, mine_hard_negatives(frame, F.col("vec_id") % every == 0).collect()))


def drawn(count, dimensions, seed, spread=0.4):
    """Vectors around a few centres, in binary fractions that a float holds exactly."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(dimensions)] for _ in range(4)]
    rows = []
    for i in range(count):
        size = draw.choice([0.1, 1, 3])
        rows.append((i, [round(size * (c + draw.gauss(0, spread)) * 1024) / 1024 for c in draw.choice(centres)], draw.randrange(3)))
    return rows


@pytest.mark.parametrize("dimensions", [1, 2, 12])
def test_equals_comparing_all_rows(spark, monkeypatch, dimensions):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BUCKET", 16)
    monkeypatch.setattr(hard_negatives, "QUERIES_PER_BLOCK", 20)
    rows = drawn(300, dimensions, dimensions)
    want = brute_force(rows)
    assert len(want) > 100
    assert mined(spark, rows) == want


def test_ties_and_one_vector_in_most_rows(spark):
    rows = [(i, [0.5, 0.25], i % 3) for i in range(60)] + [(100 + i, [0.5, 0.125 * i], i % 2) for i in range(9)]
    assert mined(spark, rows) == brute_force(rows)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [1.0], 1), (2, [0.75, 0.5, 9.0], 2), (3, [], 1), (4, None, 1), (5, [None, 1.0], 2), (6, [math.nan, 1.0], 2), (7, [math.inf, 1.0], 2),
            (None, [1.0, 0.5], 2), (8, [1.0, 0.5], None), (9, [0.0, 0.0], 2), (10, [0.0, 0.0], 2), (11, [-1.0, 0.0], 1), (20, [0.9375, 0.5], 2)]
    assert mined(spark, rows) == brute_force(rows)


def test_huge_components_do_not_fail(spark):
    assert mined(spark, [(0, [3e38], 1), (1, [3e38], 1), (2, [3e38], 2)]) == [(0, 1, 1, 2, 2**53, 2**53)]


def test_no_rows(spark):
    assert mined(spark, []) == []


def test_pruning_leaves_out_most_rows_of_similar_length():
    draw = np.random.default_rng(1)
    vectors = draw.normal(0, 1, (1_000, 16))
    vectors = np.floor(200 * vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True)))
    lengths = np.sqrt((vectors**2).sum(axis=1))
    bucket = hard_negatives.Bucket(vectors, lengths, np.arange(1_000), np.arange(1_000))
    query = vectors[7]
    focus = np.argsort(-np.abs(query))[:3]
    least = 0.9 * lengths[7] ** 2
    found = bucket.candidates(focus, np.arccos(query[focus] / lengths[7]), lengths[7], least)
    assert set(np.flatnonzero(vectors @ query >= least)) <= set(found)
    assert len(found) < 300
