"""Streaming ingest of schedule feed files, and morning counts kept current as they land.

Files land whole, so a micro-batch holds complete files and each file's
header (its line 0) is in the same batch as its data lines. Each batch is
classified with the same code as the batch ingest and committed once,
partitioned by outcome (``parsed`` rows are the typed table, ``rejected``
rows the quarantine). The file source's checkpoint records which files were
taken, so each file is processed exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from telecast.operators.lines import classify_schedule_lines
from telecast.plans.airings import morning_counts
from telecast.streaming.common import commit_batch, file_stream, latest_snapshot, read_committed, run_until_caught_up

LINE_SCHEMA = StructType(
    [StructField("file", StringType()), StructField("line_no", LongType()), StructField("value", StringType())]
)
INGESTED_SCHEMA = StructType(
    [
        StructField("file", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
        StructField("title", StringType()),
        StructField("genres", ArrayType(StringType())),
        StructField("air_date", StringType()),
        StructField("air_time", IntegerType()),
        StructField("batch_id", IntegerType()),
        StructField("outcome", StringType()),
    ]
)
COUNTS_SCHEMA = StructType(
    [
        StructField("title", StringType()),
        StructField("air_date", StringType()),
        StructField("genres", ArrayType(StringType())),
        StructField("n", LongType()),
    ]
)


def ingest_stream(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    fail_fast: bool = False,
) -> None:
    """Classify landing schedule lines per micro-batch and commit typed rows and rejects."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_schedule_lines(batch.select("file", "line_no", "value"), fail_fast=fail_fast, include_headers=False)
        commit_batch(classified, sink, batch_id, partition_by=["outcome"])

    run_until_caught_up(file_stream(spark, landing, LINE_SCHEMA, files_per_batch), checkpoint, on_batch)


def ingested(spark: SparkSession, sink: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected lines) committed so far."""
    df = read_committed(spark, sink, INGESTED_SCHEMA)
    typed = df.filter(F.col("outcome") == "parsed").select("file", "line_no", "title", "genres", "air_date", "air_time")
    rejects = df.filter(F.col("outcome") == "rejected").select("file", "line_no", "value")
    return typed, rejects


def morning_counts_stream(spark: SparkSession, ingested_sink: str, out: str, checkpoint: str) -> DataFrame:
    """Morning title-letter and genre counts over the typed rows as they are committed."""
    rows = file_stream(spark, ingested_sink, INGESTED_SCHEMA).filter(F.col("outcome") == "parsed")
    counts = morning_counts(rows)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch, out, batch_id)

    run_until_caught_up(counts, checkpoint, on_batch, output_mode="complete")
    return latest_snapshot(spark, out, COUNTS_SCHEMA)
