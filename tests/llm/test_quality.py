"""The quality network on texts that are made up here: plain ones, shouted ones and ones that repeat a word."""

from __future__ import annotations

import random

import numpy as np
import pytest

from telecast.llm import quality

SCHEMA = "doc_id long, text string, quality int, score string"


def made_up(count, seed):
    draw = random.Random(seed)
    words = ["".join(draw.choice("abdeilmnorstu") for _ in range(draw.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(count):
        text = " ".join(draw.choice(words) for _ in range(draw.randint(60, 300)))
        if i % 4 == 0:
            text = text.upper()
        elif i % 4 == 1:
            text = " ".join(w for w in text.split()[:20] for _ in range(20))
        rows.append((text, int(i % 4 > 1)))
    return rows


@pytest.fixture(scope="module")
def learned():
    texts, labels = zip(*made_up(300, 1))
    return quality.train(list(texts), np.array(labels), np.ones(300, np.float32), visits=6_000)


def test_tells_texts_apart_that_it_has_not_seen(learned):
    right = [(learned.score(text) >= 0.5) == label for text, label in made_up(200, 2)]
    assert np.mean(right) >= 0.95


def test_reads_the_whole_text(learned):
    good = " ".join(t for t, label in made_up(400, 3) if label)
    bad = next(t for t, label in made_up(8, 4) if not label)
    assert learned.score(good) > 0.5
    assert learned.score(good + " " + bad * 2) < learned.score(good)


def test_answers_equal_sliding_every_filter_over_every_byte(learned):
    for text in ["", "a", "Zwölf Boxkämpfer", "x y " * 400]:
        codes = quality.byte_codes(text)
        starts = quality.half_starts(codes)
        plain = [[max(learned.vectors[codes[p : p + quality.WIDTH]].ravel() @ learned.filters[:, f] for p in range(s, s + quality.HALF)) for f in range(quality.FILTERS)] for s in starts]
        assert np.allclose(learned.highest(codes, starts), plain, atol=1e-4)
        assert starts[0] == 0 and starts[-1] + quality.HALF + quality.WIDTH - 1 == len(codes)


def test_slopes_equal_measured_differences():
    draw = np.random.default_rng(2)
    model = quality.QualityModel.new(3)
    codes = quality.byte_codes("Some text, long enough for several chunks. " * 20)

    def loss():
        return -np.log(quality.chance(float(model.judge(model.highest(codes, quality.half_starts(codes)))[1].max(axis=0) @ model.weights + model.bias[0])))

    for part, slope in zip(model.parts(), quality.gradients(model, codes, 1)):
        for _ in range(4):
            at = tuple(draw.integers(n) for n in part.shape) if part.shape[0] != quality.EDGE + 1 else (ord("t"), draw.integers(quality.BYTE_VECTOR))
            kept, near = part[at], []
            for step in (0.003, -0.003):
                part[at] = kept + step
                near.append(loss())
            part[at] = kept
            assert (near[0] - near[1]) / 0.006 == pytest.approx(float(slope[at]), abs=0.02)


def test_odd_rows_get_a_score(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_BYTES", 1_000_000)
    rows = [(None, 1, "clash"), ("", 0, None), (" \n", None, None), ("x" * 300_000, 1, None), ("x", 7, None), ("same", 1, None), ("same", 1, None), ("日本語 👍", 0, None)]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA)
    scores = [r[0] for r in frame.select(quality.quality_score(quality.fit(frame, frame))).collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)
    assert scores[0] == scores[1]


def test_nothing_to_learn_from(spark):
    nothing = spark.createDataFrame([(1, "text", None, None)], SCHEMA)
    model = quality.fit(nothing, nothing)
    assert [r[0] for r in nothing.select(quality.quality_score(model)).collect()] == [0.5]
    assert nothing.limit(0).select(quality.quality_score(model)).collect() == []
