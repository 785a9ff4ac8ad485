"""Counting, top-k and averaging operators.

All of them are partial-then-final aggregations, so a hot key (one program
holding a tenth of all rows) is combined on the map side before the shuffle
and never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, keys: str | Sequence[str], name: str = "n") -> DataFrame:
    """Row count per key; null keys form their own group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, keys: Sequence[str], weight: Column | str, name: str = "n") -> DataFrame:
    """Sum of a weight per composite key (order of array keys matters)."""
    w = F.col(weight) if isinstance(weight, str) else weight
    return df.groupBy(*keys).agg(F.sum(w).cast("long").alias(name))


def top_by_count(counts: DataFrame, count: str, key: str) -> DataFrame:
    """The single row with the greatest count, ties to the greatest key; no row on empty input.

    Planned as a partial top-1 per partition and a final merge
    (TakeOrderedAndProject), so no task sees more than one row per partition.
    """
    return counts.orderBy(F.col(count).desc(), F.col(key).desc()).limit(1)


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One row: the number of rows (0 on empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def rows_of_top_key(df: DataFrame, top: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key equals the key of ``top``, a frame of at most one row.

    ``top`` comes from ``top_by_count`` (a limit of one row), so broadcasting
    it is safe at any data size; the semi-join keeps ``df``'s rows unchanged.
    """
    return df.join(F.broadcast(top.select(key).limit(1)), key, "left_semi")


def top_per_group(counts: DataFrame, group: str | Sequence[str], count: str, key: str, extra: Sequence[str] = ()) -> DataFrame:
    """Per group, the row with the greatest count, ties to the greatest key.

    Uses ``max(struct(count, key, ...))``, an ordinary partial aggregate, rather
    than a window, so a group with many candidates is never sorted in one task.
    """
    group = [group] if isinstance(group, str) else list(group)
    best = F.max(F.struct(F.col(count).alias(count), F.col(key).alias(key), *[F.col(e).alias(e) for e in extra])).alias("_best")
    return counts.groupBy(*group).agg(best).select(*group, "_best.*")


def column_mean(df: DataFrame, col: str, n: str = "n", mean: str = "mean") -> DataFrame:
    """One row: the count of non-null values and their arithmetic mean (null when none)."""
    return df.agg(F.count(F.col(col)).alias(n), F.avg(F.col(col).cast("double")).alias(mean))


def with_share(df: DataFrame, part: str, name: str = "share") -> DataFrame:
    """Add ``part / sum(part)`` over the whole frame, using a scalar subquery for the total."""
    total = df.agg(F.sum(part)).scalar()
    return df.withColumn(name, F.col(part).cast("double") / total)


def first_received(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: the row with the smallest ``order`` value, all columns kept.

    ``min(struct(order, <other columns>))`` is a partial aggregate, so copies are
    combined before the shuffle; rows tied on ``order`` resolve to the smallest
    row (nulls first), so the result never depends on arrival order.
    """
    cols = df.columns
    rest = [c for c in cols if c != order]
    picked = F.min(F.struct(F.col(order).alias(order), *[F.col(c).alias(c) for c in rest])).alias("_row")
    return df.groupBy(key).agg(picked).select(*[F.col(f"_row.{c}").alias(c) for c in cols])
