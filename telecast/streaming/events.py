"""Streaming jobs over viewing events arriving as Parquet files, in arrival order.

``dedup_events`` is the first hop: a micro-batch writes the first copy of each
event that no earlier one has written. All later copies are dropped, whatever
day they bear and however late they come. Only the ids of the written events
are read for that, one column of the output table, so there is no state beside
it to keep, and a restart goes on from what was written.

The counting jobs are the second hop: they stream the de-duplicated output
and keep their counts in Spark's state store, writing the complete counts
after every micro-batch as a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from telecast.functions.timeofday import in_closed
from telecast.operators.filters import EVENING
from telecast.streaming.common import commit_batch, file_stream, latest_snapshot, read_committed, run_until_caught_up

EVENT_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("prog_code", StringType()),
        StructField("event_time", IntegerType()),
        StructField("viewer_id", LongType()),
        StructField("device", StringType()),
        StructField("event_ts", TimestampNTZType()),
        StructField("received_ts", TimestampNTZType()),
    ]
)
EVENT_COLUMNS = EVENT_SCHEMA.fieldNames()
DEDUPED_SCHEMA = StructType(EVENT_SCHEMA.fields + [StructField("batch_id", IntegerType())])


def new_events(events: DataFrame, written: DataFrame) -> DataFrame:
    """The first received copy of each event that is not among the written ones.

    Copies received at the same time resolve to the smallest row, nulls first.
    Events are dealt out and sorted by id once, both for choosing the copy and
    for the look-up. A null id counts as an id, so it is told apart by a flag.
    """
    key = [F.coalesce("event_id", F.lit(0)).alias("_id"), F.col("event_id").isNull().alias("_none")]
    order = ["received_ts", *[c for c in events.columns if c != "received_ts"]]
    copies = events.select("*", *key).repartition("_id", "_none")
    nth = F.row_number().over(Window.partitionBy("_id", "_none").orderBy(*order))
    first = copies.withColumn("_nth", nth).filter(F.col("_nth") == 1)
    return first.join(written.select(*key), ["_id", "_none"], "left_anti").select(*events.columns)


def dedup_events(spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Append each event once, as first received, to ``sink``; resumable from ``checkpoint``."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # a micro-batch that is run again must not find its own rows
        written = read_committed(batch.sparkSession, sink, EVENT_SCHEMA, before=batch_id)
        commit_batch(new_events(batch.select(*EVENT_COLUMNS), written), sink, batch_id)

    run_until_caught_up(file_stream(spark, landing, EVENT_SCHEMA, files_per_batch), checkpoint, on_batch)


def deduped_events(spark: SparkSession, sink: str) -> DataFrame:
    """The de-duplicated events written so far (batch query)."""
    return read_committed(spark, sink, EVENT_SCHEMA)


def _snapshot_counts(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> None:
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch, out, batch_id)

    run_until_caught_up(stream, checkpoint, on_batch, output_mode="complete")


def _band(lo: int = EVENING[0], hi: int = EVENING[1]):
    return F.coalesce(in_closed("event_time", lo, hi), F.lit(False))


BAND_SCHEMA = StructType([StructField("prog_code", StringType()), StructField("band_views", LongType())])


def band_views_stream(spark: SparkSession, deduped_sink: str, out: str, checkpoint: str) -> DataFrame:
    """Evening-band views per program over distinct events, kept current per micro-batch."""
    ev = file_stream(spark, deduped_sink, DEDUPED_SCHEMA)
    counts = ev.filter(F.col("prog_code").isNotNull() & _band()).groupBy("prog_code").agg(F.count(F.lit(1)).alias("band_views"))
    _snapshot_counts(spark, counts, out, checkpoint)
    return latest_snapshot(spark, out, BAND_SCHEMA)


TOP_SCHEMA = StructType(
    [StructField("prog_code", StringType()), StructField("band_views", LongType()), StructField("total_views", LongType())]
)


def top_program_stream(spark: SparkSession, deduped_sink: str, out: str, checkpoint: str) -> DataFrame:
    """The current most-viewed evening program and its distinct views at any time of day.

    The state holds (band, total) counts per program; after each micro-batch
    the single winner (ties to the greatest code) is written as a snapshot.
    """
    ev = file_stream(spark, deduped_sink, DEDUPED_SCHEMA).filter(F.col("prog_code").isNotNull())
    per = ev.groupBy("prog_code").agg(F.count_if(_band()).alias("band_views"), F.count(F.lit(1)).alias("total_views"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        top = batch.filter(F.col("band_views") > 0).orderBy(F.col("band_views").desc(), F.col("prog_code").desc()).limit(1)
        commit_batch(top.select("prog_code", "band_views", "total_views"), out, batch_id)

    run_until_caught_up(per, checkpoint, on_batch, output_mode="complete")
    return latest_snapshot(spark, out, TOP_SCHEMA)


LATE_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("events", LongType()),
        StructField("late", LongType()),
        StructField("max_delay_s", LongType()),
    ]
)


def late_share_stream(spark: SparkSession, deduped_sink: str, out: str, checkpoint: str, late_after_s: int = 3600) -> DataFrame:
    """Per event day: distinct events, those received over an hour late, and the largest delay."""
    ev = file_stream(spark, deduped_sink, DEDUPED_SCHEMA)
    delay = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("received_ts"))
    per_day = ev.groupBy(F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay > F.lit(late_after_s * 1_000_000)).alias("late"),
        F.floor(F.max(delay) / 1_000_000).cast("long").alias("max_delay_s"),
    )
    _snapshot_counts(spark, per_day, out, checkpoint)
    return latest_snapshot(spark, out, LATE_SCHEMA)


HOURLY_SCHEMA = StructType(
    [StructField("hour_start", TimestampNTZType()), StructField("hour_end", TimestampNTZType()), StructField("views", LongType())]
)


def hourly_views_watermark(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    lateness: str = "4 days",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Views per hour of event time; an hour is written once the watermark passes its end.

    Rows later than ``lateness`` behind the newest event time seen are
    dropped by the watermark, which is what bounds the state. The output is
    Spark's exactly-once file sink in append mode.
    """
    # watermarks need a time-zone-aware timestamp; wall-clock hours come back as NTZ at the end
    ev = file_stream(spark, landing, EVENT_SCHEMA, files_per_batch).withColumn("_at", F.col("event_ts").cast("timestamp"))
    ev = ev.withWatermark("_at", lateness)
    hourly = ev.groupBy(F.window("_at", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("views"))
    hourly = hourly.select(
        F.col("w.start").cast("timestamp_ntz").alias("hour_start"), F.col("w.end").cast("timestamp_ntz").alias("hour_end"), "views"
    )
    run_until_caught_up(hourly, checkpoint, sink_path=out)
    return spark.read.schema(HOURLY_SCHEMA).parquet(out)
