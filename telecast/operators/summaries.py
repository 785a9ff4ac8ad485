"""Summaries of fixed size that are filled in one pass and can be merged: frequent values, and means with bounds."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ---------------------------------------------------------------- frequent values

_COUNTERS = "value string, n long, rows long"


def frequent_values(rows: DataFrame, column: str, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """(value, n): values in more than `share` of the rows, by Misra-Gries counters.

    Each task holds at most 1/error counters. When there are more, the largest
    count beyond them is taken off all, which drops the rest. Merged summaries
    follow the same rule, so no count is too high, and none is too low by more
    than `error` of all rows. Values in at most `share - error` of the rows are
    left out; those in between may appear. Nulls take no part.
    """
    counters = math.ceil(1 / error)

    def counted(frames: Iterator[pd.DataFrame]) -> tuple[pd.Series, int]:
        kept, total = pd.Series(dtype="int64"), 0
        for frame in frames:
            total += int(frame["rows"].sum())
            kept = pd.concat([kept, frame.dropna(subset=["value"]).groupby("value")["n"].sum()]).groupby(level=0).sum()
            if len(kept) > counters:
                kept = kept - np.partition(kept.to_numpy(), -counters - 1)[-counters - 1]
                kept = kept[kept > 0]
        return kept, total

    def summarise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, total = counted(frames)
        yield pd.DataFrame({"value": [*kept.index, None], "n": [*kept, 0], "rows": [0] * len(kept) + [total]})

    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, total = counted(frames)
        kept = kept[kept > (share - error) * total]
        yield pd.DataFrame({"value": kept.index.astype(object), "n": kept.to_numpy(np.int64)})

    single = rows.filter(F.col(column).isNotNull()).select(F.col(column).alias("value"), F.lit(1).cast("long").alias("n"), F.lit(1).cast("long").alias("rows"))
    # one summary per task: a few thousand counters each reach the last task
    return single.mapInPandas(summarise, _COUNTERS).repartition(1).mapInPandas(finish, "value string, n long")


# ---------------------------------------------------------------- means with bounds

DRAWS = 400
#: Chances that a value drawn with rate 1 is at most 0, 1, 2, ...
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


def _weights(keys: np.ndarray) -> np.ndarray:
    """How often each row counts in each draw, from a hash of its key. In draw 0 every row counts once."""
    x = keys.view(np.uint64)[:, None] + np.arange(DRAWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    weights = np.searchsorted(_POISSON, ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53)
    weights[:, 0] = 1
    return weights


def mean_bounds(rows: DataFrame, key: str, value: str, group: str, z: float = 1.96) -> DataFrame:
    """(group, n, mean, low, high): means with 95% confidence bounds, per group and, with a null group, for all rows.

    A Poisson bootstrap in one pass: in each of many draws a row counts as often
    as a hash of its key says, as if rows were drawn anew. How far the draws'
    means lie apart gives the bounds. `value` is a whole number and `key` tells
    rows apart, so the same rows always give the same bounds, however the data
    are split. Rows with a null value take no part.
    """

    def drawn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 2_048):
                part = frame.iloc[start : start + 2_048]
                weights = _weights(part["key"].to_numpy(np.int64))
                for name, at in part.groupby("name").indices.items():
                    own = weights[at]
                    yield pd.DataFrame({"name": name, "draw": np.arange(DRAWS + 1), "n": own.sum(axis=0), "total": part["value"].to_numpy(np.int64)[at] @ own})

    usable = rows.filter(F.col(value).isNotNull() & F.col(group).isNotNull())
    keyed = usable.select(F.xxhash64(key).alias("key"), F.col(group).cast("string").alias("name"), F.col(value).cast("long").alias("value"))
    sums = keyed.mapInPandas(drawn, "name string, draw int, n long, total long")
    draws = sums.rollup("draw", "name").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).filter("draw IS NOT NULL")
    draws = draws.select("name", "draw", "n", (F.col("total") / F.nullif("n", F.lit(0))).alias("mean"))
    plain = F.col("draw") == 0
    # summed in sorted order, so that not even the last digit depends on how rows arrive
    means = F.array_sort(F.collect_list(F.when(~plain, F.col("mean"))))
    result = draws.groupBy("name").agg(F.max(F.when(plain, F.col("n"))).alias("n"), F.max(F.when(plain, F.col("mean"))).alias("mean"), means.alias("means"))
    zero = F.lit(0.0)
    result = result.withColumn("centre", F.aggregate("means", zero, lambda total, m: total + m) / F.size("means"))
    squares = F.aggregate("means", zero, lambda total, m: total + (m - F.col("centre")) * (m - F.col("centre")))
    result = result.withColumn("margin", F.sqrt(squares / (F.size("means") - 1)) * z)
    return result.select(F.col("name").alias(group), "n", "mean", (F.col("mean") - F.col("margin")).alias("low"), (F.col("mean") + F.col("margin")).alias("high"))
