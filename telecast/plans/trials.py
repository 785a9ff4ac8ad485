"""Jobs over repeated runs of a small absorbing state process (``trial_runs``).

The process walks states 0, 1, 2 and then, at its deciding state, either
resets to 0 or moves on; a run of length ``3 + 3k`` made ``k`` resets. Some
trials are reported twice as exact copies, so jobs about trials (rather than
reports) drop copies first: rows equal in ``trial_id`` are copies, so a
dedup on ``trial_id`` is exact and shuffles one narrow key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telecast.operators.aggregates import column_mean, with_share
from telecast.operators.summaries import mean_bounds
from telecast.session import read_table


def trial_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trial reports table, as stored."""
    return read_table(spark, data_dir, "trial_runs")


def distinct_trials(runs: DataFrame) -> DataFrame:
    """Each trial once (exact repeated reports dropped)."""
    return runs.distinct()


def trial_mean_run_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean run length over all reports with a run length, repeats counting."""
    return column_mean(trial_runs(spark, data_dir), "run_length", n="trials", mean="mean_run_length")


TRIAL_MEAN_RUN_LENGTH_SQL = """
SELECT COUNT(run_length)::BIGINT AS trials, AVG(run_length)::DOUBLE AS mean_run_length FROM trial_runs
"""


def trial_mean_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean run length per batch, each trial counted once."""
    df = distinct_trials(trial_runs(spark, data_dir)).filter(F.col("run_length").isNotNull())
    return df.groupBy("batch").agg(
        F.count(F.lit(1)).alias("trials"), F.avg(F.col("run_length").cast("double")).alias("mean_run_length")
    )


TRIAL_MEAN_BY_BATCH_SQL = """
SELECT batch, COUNT(*)::BIGINT AS trials, AVG(run_length)::DOUBLE AS mean_run_length
FROM (SELECT DISTINCT * FROM trial_runs) WHERE run_length IS NOT NULL GROUP BY batch
"""


def trial_mean_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean run length with 95% confidence bounds, per batch and for all trials (batch null), each trial counted once."""
    bounds = mean_bounds(distinct_trials(trial_runs(spark, data_dir)), key="trial_id", value="run_length", group="batch")
    return bounds.select("batch", F.col("n").alias("trials"), F.col("mean").alias("mean_run_length"), "low", "high")


def run_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of run lengths over distinct trials, with each value's share."""
    df = distinct_trials(trial_runs(spark, data_dir)).filter(F.col("run_length").isNotNull())
    hist = df.groupBy("run_length").agg(F.count(F.lit(1)).alias("trials"))
    return with_share(hist, "trials")


RUN_LENGTH_HISTOGRAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM trial_runs WHERE run_length IS NOT NULL)
SELECT run_length, COUNT(*)::BIGINT AS trials, COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM d) AS share
FROM d GROUP BY run_length
"""


def trial_reset_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resets per visit to the deciding state, per batch and over all batches (batch null).

    Only run lengths of the form 3 + 3k count. ``rollup`` gives the per-batch
    rows and the overall row from one aggregation.
    """
    rl = F.col("run_length")
    df = distinct_trials(trial_runs(spark, data_dir)).filter(rl.isNotNull() & (rl >= 3) & ((rl - 3) % 3 == 0))
    df = df.withColumn("k", ((rl - 3) / 3).cast("long"))
    agg = df.rollup("batch").agg(F.count(F.lit(1)).alias("trials"), F.sum("k").cast("long").alias("resets"))
    return agg.withColumn("reset_rate", F.col("resets").cast("double") / (F.col("resets") + F.col("trials")))


TRIAL_RESET_RATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM trial_runs
           WHERE run_length IS NOT NULL AND run_length >= 3 AND (run_length - 3) % 3 = 0)
SELECT batch, COUNT(*)::BIGINT AS trials, SUM((run_length - 3) // 3)::BIGINT AS resets,
       SUM((run_length - 3) // 3)::DOUBLE / (SUM((run_length - 3) // 3) + COUNT(*)) AS reset_rate
FROM d GROUP BY ROLLUP (batch)
"""


def daily_trial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Started trials and failed reports (null run length) per day."""
    df = distinct_trials(trial_runs(spark, data_dir))
    return df.groupBy(F.to_date("started_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("trials"), F.count_if(F.col("run_length").isNull()).alias("failed")
    )


DAILY_TRIAL_COUNTS_SQL = """
SELECT CAST(started_ts AS DATE) AS day, COUNT(*)::BIGINT AS trials,
       COUNT(*) FILTER (WHERE run_length IS NULL)::BIGINT AS failed
FROM (SELECT DISTINCT * FROM trial_runs) GROUP BY 1
"""


def approx_run_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile run length per batch (all reports counted)."""
    df = trial_runs(spark, data_dir).filter(F.col("run_length").isNotNull())
    q = F.percentile_approx("run_length", [0.5, 0.9, 0.99], accuracy)
    agg = df.groupBy("batch").agg(F.count(F.lit(1)).alias("trials"), q.alias("_q"))
    return agg.select("batch", "trials", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
