"""Micro-batch commits: a re-run batch writes nothing twice; readers see committed batches only."""

from __future__ import annotations

from pyspark.sql.types import LongType, StructField, StructType

from telecast.streaming.common import commit_batch, latest_snapshot, read_committed

SCHEMA = StructType([StructField("x", LongType())])


def test_commit_is_idempotent(spark, tmp_path):
    sink = str(tmp_path / "sink")
    assert read_committed(spark, sink, SCHEMA).count() == 0
    assert commit_batch(spark.range(3).withColumnRenamed("id", "x"), sink, 0)
    assert not commit_batch(spark.range(3).withColumnRenamed("id", "x"), sink, 0)
    assert commit_batch(spark.range(3, 5).withColumnRenamed("id", "x"), sink, 1)
    assert sorted(r.x for r in read_committed(spark, sink, SCHEMA).collect()) == [0, 1, 2, 3, 4]
    assert sorted(r.x for r in read_committed(spark, sink, SCHEMA, before=1).collect()) == [0, 1, 2]
    assert sorted(r.x for r in latest_snapshot(spark, sink, SCHEMA).collect()) == [3, 4]
