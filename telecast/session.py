"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "telecast") -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time; skew-join splitting handles a hot program code or file.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh one is created and
    registered, so single-machine runs and tests work out of the box. On a
    cluster the setting must be given: a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="telecast-ckpt-")
        sc.setCheckpointDir(path)
        return path
    raise ValueError("set spark.checkpoint.dir to a shared folder before running jobs that write output")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the shared checkpoint folder, computing the plan once.

    The rows are cached while the checkpoint is written (writing a reliable
    checkpoint of an uncached plan would run it twice) and released after.
    A lost executor later rereads the checkpoint files instead of recomputing.
    """
    checkpoint_root(df.sparkSession)
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh output folder under the shared work area, unique to this run."""
    return "/".join([checkpoint_root(spark), "telecast-out", *parts, uuid.uuid4().hex])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once as Parquet under the shared work area and read them back."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one of the Parquet tables of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
