"""Similar texts and schedule sweeps against comparing every pair."""

from __future__ import annotations

import random

import pytest

from telecast.operators.intervals import with_latest_end
from telecast.operators.similar import similar_texts
from telecast.plans import airings


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_all_pairs_within_two_edits(spark):
    draw = random.Random(8)
    texts = {"", "a", "ab", "ba", "é", "👍", "👍👍", "x" * 150, "x" * 151, "x" * 75 + "y" + "x" * 75, "the same start A", "the same start B"}
    for length in [1, 2, 3, 4, 5, 6, 9, 14, 30, 120]:
        for _ in range(6):
            text = "".join(draw.choice("abÇ") for _ in range(length))
            for _ in range(5):
                texts.add(text)
                at, letter = draw.randrange(len(text) + 1), draw.choice("abÇ👍")
                text = draw.choice([text[:at] + letter + text[at:], text[:at] + text[at + 1 :], text[:at] + letter + text[at + 1 :]])
    want = {(a, b, n) for a in texts for b in texts if a < b and abs(len(a) - len(b)) <= 2 and (n := edits(a, b)) <= 2}
    rows = spark.createDataFrame([(t,) for t in [*texts, *list(texts)[:9], None]], "title string")
    got = [tuple(r) for r in similar_texts(rows, "title").collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert len(want) > 200


@pytest.mark.parametrize("partitions", [1, 9])
def test_latest_end_in_a_group_that_holds_most_rows(spark, partitions):
    draw = random.Random(partitions)
    rows = [(i, "A" if i % 10 else draw.choice("BC"), draw.randrange(2_000), draw.choice([1, 5, 400])) for i in range(900)]
    rows = [(i, g, s, s + n) for i, g, s, n in rows]
    want, reached = {}, {}
    for i, g, s, e in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        want[i] = reached.get(g)
        reached[g] = max(reached.get(g, e), e)
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        frame = spark.createDataFrame(rows, "id long, channel string, start long, end long")
        got = {r["id"]: r["latest_end"] for r in with_latest_end(frame, "channel", "start", "end", "id").collect()}
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert got == want


def test_gaps_and_clashes_over_midnight(spark, tmp_path):
    rows = [(1, "CH", "20150110", 230000, 120), (2, "CH", "20150111", 10000, 30), (3, "CH", "20150111", 11500, 5), (4, "CH", "20150111", 20000, 60), (5, "CH", "20150230", 0, 60),
            (6, "CH", "20150111", 996000, 60), (7, "CH", "20150111", 120, 0), (8, None, "20150111", 0, 1), (9, "CH", None, 0, 9), (10, "CH", "2015011", None, 9)]
    spark.createDataFrame(rows, "airing_id long, channel string, air_date string, air_time int, duration_min int").write.parquet(str(tmp_path / "airings.parquet"))
    got = [(r["airing_id"], str(r["starts_at"]), r["kind"], r["seconds"]) for r in airings.channel_gaps_and_clashes(spark, str(tmp_path)).orderBy("airing_id").collect()]
    assert got == [(3, "2015-01-11 01:15:00", "clash", 900), (4, "2015-01-11 02:00:00", "gap", 1_800)]
