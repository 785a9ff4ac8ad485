"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin the rows over all cores when the scan yields fewer partitions than cores.

    For CPU-heavy row work (such as flattening JSON) a small table read as
    one split would otherwise run in one task. Large inputs already have many
    splits and are left as they are, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
