"""Streaming flattening of catalog documents into the leaf table.

Flattening works inside each row, so every micro-batch is independent: its
documents are checked and flattened once (the batch is persisted for the two
writes), leaves and rejects are committed under the batch id, and the file
source's checkpoint makes each document land exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from telecast.operators.nested import rows_where, with_validity
from telecast.streaming.common import commit_batch, file_stream, read_committed, run_until_caught_up

DOC_SCHEMA = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("file", StringType()),
        StructField("pos", IntegerType()),
        StructField("doc", StringType()),
    ]
)
LEAF_SCHEMA = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("path", StringType()),
        StructField("kind", StringType()),
        StructField("text", StringType()),
        StructField("in_array", BooleanType()),
    ]
)
REJECT_SCHEMA = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("file", StringType()),
        StructField("pos", IntegerType()),
        StructField("doc", StringType()),
        StructField("reason", StringType()),
    ]
)


def leaves_stream(
    spark: SparkSession, landing: str, leaves_sink: str, rejects_sink: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Append the leaves of each arriving valid document, and quarantine the rest."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        checked = with_validity(batch.select(*DOC_SCHEMA.fieldNames())).persist()
        leaves = checked.select("doc_id", F.explode_outer("_leaves").alias("l")).filter(F.col("l").isNotNull())
        commit_batch(leaves.select("doc_id", "l.*"), leaves_sink, batch_id)
        rejects = rows_where(checked, F.col("reason").isNotNull()).select(*REJECT_SCHEMA.fieldNames())
        commit_batch(rejects, rejects_sink, batch_id)
        checked.unpersist()

    run_until_caught_up(file_stream(spark, landing, DOC_SCHEMA, files_per_batch), checkpoint, on_batch)


def streamed_leaves(spark: SparkSession, sink: str) -> DataFrame:
    return read_committed(spark, sink, LEAF_SCHEMA)


def streamed_rejects(spark: SparkSession, sink: str) -> DataFrame:
    return read_committed(spark, sink, REJECT_SCHEMA)
