"""Frequent values, means with bounds and shared audiences, each with more data than a summary holds."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from telecast.operators.summaries import frequent_values, mean_bounds
from telecast.plans import viewing


@pytest.mark.parametrize("partitions", [1, 7])
def test_frequent_values_keep_their_bounds_with_more_values_than_counters(spark, partitions):
    draw = random.Random(partitions)
    values = [f"v{int(draw.paretovariate(0.7)) % 4_000}" for _ in range(30_000)] + [f"once{i}" for i in range(9_000)]
    draw.shuffle(values)
    rows = spark.createDataFrame([(v,) for v in values] + [(None,)] * 500, "code string").repartition(partitions)
    got = {r["value"]: r["n"] for r in frequent_values(rows, "code", share=0.02, error=0.01).collect()}
    true, n = Counter(values), len(values)
    assert len(true) > 100 / 0.01 / 10
    assert {v for v, k in true.items() if k > 0.02 * n} <= set(got)
    assert all(true[v] > 0.01 * n and true[v] - 0.01 * n <= k <= true[v] for v, k in got.items())


def test_no_frequent_values(spark):
    assert frequent_values(spark.createDataFrame([(None,)], "code string"), "code").collect() == []


def bounds(rows):
    return {r["batch"]: tuple(r)[1:] for r in mean_bounds(rows, key="trial", value="steps", group="batch").collect()}


def test_mean_bounds_hold_and_do_not_depend_on_the_split(spark):
    draw = np.random.default_rng(3)
    samples = {f"b{i}": draw.geometric(0.2, 150) * 3 for i in range(40)}
    data = [(i * 1_000 + j, b, int(x)) for i, (b, xs) in enumerate(samples.items()) for j, x in enumerate(xs)]
    rows = spark.createDataFrame(data + [(-1, "b0", None), (-2, "lone", 7)], "trial long, batch string, steps int")
    got = bounds(rows)
    assert bounds(rows.repartition(5)) == got
    assert got["lone"] == (1, 7.0, 7.0, 7.0)
    for b, xs in [*samples.items(), (None, np.append(np.concatenate(list(samples.values())), 7))]:
        n, mean, low, high = got[b]
        e = xs.std(ddof=1) / len(xs) ** 0.5
        assert n == len(xs) and mean == pytest.approx(xs.mean())
        assert abs(low - (mean - 1.96 * e)) < 0.5 * e and abs(high - (mean + 1.96 * e)) < 0.5 * e
    covered = sum(got[b][2] <= 15 <= got[b][3] for b in samples)
    assert covered >= 34


def test_no_trials(spark):
    assert bounds(spark.createDataFrame([(1, "b", None)], "trial long, batch string, steps int")) == {}


def test_shared_audience_beyond_what_a_summary_keeps(spark, tmp_path):
    # viewers of program i are 2000 * i to 2000 * i + 60000, so any two share a known number
    views = spark.range(60_000).crossJoin(spark.range(4).select(F.col("id").alias("p")))
    views = views.select((F.col("id") + F.col("p") * 2_000).alias("viewer_id"), F.concat(F.lit("P"), F.col("p")).alias("prog_code"))
    extra = spark.createDataFrame([(None, "Q"), (None, None), (5, None)], "viewer_id long, prog_code string")
    views.unionByName(extra).write.parquet(str(tmp_path / "view_events.parquet"))
    got = {(r[0], r[1]): r[2] for r in viewing.program_shared_audience(spark, str(tmp_path)).collect()}
    assert len(got) == 10 and all(a < b for a, b in got)
    for (a, b), shared in got.items():
        want = 0 if b == "Q" else 60_000 - 2_000 * (int(b[1]) - int(a[1]))
        assert abs(shared - want) <= 0.03 * 60_000 * (want > 0)


def test_pairs_of_programs_are_compared_by_many_tasks(spark, tmp_path):
    views = spark.range(3_000).select(F.col("id").alias("viewer_id"), F.concat(F.lit("P"), F.col("id") % 30).alias("prog_code"))
    views.write.parquet(str(tmp_path / "view_events.parquet"))
    pairs = viewing.program_shared_audience(spark, str(tmp_path)).withColumn("task", F.spark_partition_id())
    assert pairs.agg(F.count("*"), F.max("shared_est")).first() == (435, 0)
    assert pairs.select("task").distinct().count() > 8
