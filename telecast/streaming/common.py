"""Shared pieces of the streaming jobs: file sources, idempotent batch commits, runs.

Outputs written from ``foreachBatch`` are committed per micro-batch: the
batch is written to a fresh staging folder and then renamed to
``<sink>/batch_id=<n>``. A batch re-run after a restart finds its folder
already there and writes nothing, so each batch lands exactly once. Staging
folders start with an underscore, which Spark's readers skip, so a crash
between write and rename leaves nothing visible.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def batch_path(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/batch_id={batch_id}"


def commit_batch(df: DataFrame, sink: str, batch_id: int, partition_by: Sequence[str] = ()) -> bool:
    """Write one micro-batch's rows under ``sink`` exactly once; False if it was already there."""
    spark = df.sparkSession
    final = batch_path(sink, batch_id)
    if path_exists(spark, final):
        return False
    staging = f"{sink.rstrip('/')}/_staging/{batch_id}-{uuid.uuid4().hex}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, final)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not commit micro-batch {batch_id} to {final}")
    return True


def read_committed(spark: SparkSession, sink: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All committed batches of a sink (or the empty table), optionally only those before a batch."""
    if not path_exists(spark, sink) or not _has_batches(spark, sink):
        return spark.createDataFrame([], schema)
    fields = [f for f in schema.fields if f.name != "batch_id"]
    df = spark.read.option("basePath", sink).schema(StructType([*fields, StructField("batch_id", IntegerType())])).parquet(sink)
    if before is not None:
        df = df.filter(df["batch_id"] < before)
    return df.select(*schema.fieldNames())


def _has_batches(spark: SparkSession, sink: str) -> bool:
    fs, p = _fs(spark, sink)
    return any(s.getPath().getName().startswith("batch_id=") for s in fs.listStatus(p))


def latest_snapshot(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """The rows of the newest committed batch of a sink that holds one full snapshot per batch."""
    if not path_exists(spark, sink) or not _has_batches(spark, sink):
        return spark.createDataFrame([], schema)
    fs, p = _fs(spark, sink)
    ids = [int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(p) if s.getPath().getName().startswith("batch_id=")]
    return spark.read.parquet(batch_path(sink, max(ids))).select(*schema.fieldNames())


def file_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing in a folder, read as a stream in arrival order, however old their time stamps are."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing)


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    sink_path: str | None = None,
) -> StreamingQuery:
    """Process everything available now, then stop; a later call resumes from ``checkpoint``."""
    w = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).trigger(availableNow=True)
    if on_batch is not None:
        q = w.foreachBatch(on_batch).start()
    else:
        q = w.format("parquet").start(sink_path)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
