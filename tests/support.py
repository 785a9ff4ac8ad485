"""Helpers shared by the tests: data folders and row comparison."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def dataset(name: str) -> str:
    return os.path.join(data_root(), name)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize_rows(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_rows, columns=None):
    """Compare a Spark result and DuckDB rows as multisets, columns in the same order."""
    cols = columns or spark_df.columns
    got = normalize_rows([tuple(r[c] for c in cols) for r in spark_df.collect()])
    want = normalize_rows(duck_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
