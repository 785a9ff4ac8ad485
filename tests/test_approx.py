"""Approximate jobs against exact answers computed by brute force, within their stated bounds."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

from telecast.plans import trials, viewing

from support import dataset


def _rank_ok(values_sorted, got, q, tol=0.01):
    """True when ``got`` occurs in the data at a rank within tol*n (at least 1) of the exact q-rank."""
    n = len(values_sorted)
    slack = max(1, math.floor(tol * n))
    target = q * n
    ranks = [i + 1 for i, v in enumerate(values_sorted) if v == got]
    return any(abs(r - target) <= slack + 1 for r in ranks)


@pytest.fixture(scope="module")
def events(spark):
    return spark.read.parquet(os.path.join(dataset("sf0.01"), "view_events.parquet")).collect()


def test_viewer_estimates_within_bounds(spark, events):
    exact = defaultdict(set)
    for r in events:
        if r.prog_code is not None and r.viewer_id is not None:
            exact[r.prog_code].add(r.viewer_id)
    got = {r.prog_code: r.viewers_est for r in viewing.approx_program_viewers(spark, dataset("sf0.01")).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - len(v)) / len(v) for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_event_time_quantiles_rank_bounds(spark, events):
    per = defaultdict(list)
    for r in events:
        if r.prog_code is not None and r.event_time is not None and 0 <= r.event_time <= 235959:
            per[r.prog_code].append(r.event_time)
    rows = viewing.approx_event_time_quantiles(spark, dataset("sf0.01")).collect()
    assert {r.prog_code for r in rows} == set(per)
    for r in rows:
        vals = sorted(per[r.prog_code])
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)


def test_heavy_programs_bounds(spark, events):
    band = Counter(r.prog_code for r in events if r.prog_code is not None and r.event_time is not None and 200000 <= r.event_time <= 230000)
    n = sum(band.values())
    got = {r.prog_code: r.views_est for r in viewing.approx_heavy_programs(spark, dataset("sf0.01")).collect()}
    assert {k for k, v in band.items() if v > 0.01 * n} <= set(got)
    assert not any(band[k] <= 0.009 * n for k in got)
    assert all(band[k] - 0.001 * n <= v <= band[k] for k, v in got.items())


def test_run_length_quantiles_rank_bounds(spark):
    runs = spark.read.parquet(os.path.join(dataset("odd"), "trial_runs.parquet")).collect()
    per = defaultdict(list)
    for r in runs:
        if r.run_length is not None:
            per[r.batch].append(r.run_length)
    for r in trials.approx_run_length_quantiles(spark, dataset("odd")).collect():
        vals = sorted(per[r.batch])
        assert r.trials == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9) and _rank_ok(vals, r.p99, 0.99)
