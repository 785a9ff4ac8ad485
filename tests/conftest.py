"""Shared fixtures: one local Spark session and DuckDB views over the data tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["view_events", "airings", "airing_lines", "catalog_docs", "report_lines", "trial_runs"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="telecast-test-ckpt-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("telecast-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(ckpt)
    yield s


@pytest.fixture(scope="session")
def duck_factory():
    cons = {}

    def get(data_dir: str):
        if data_dir not in cons:
            con = duckdb.connect()
            for t in TABLES:
                p = os.path.join(data_dir, f"{t}.parquet")
                if os.path.exists(p):
                    con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
            cons[data_dir] = con
        return cons[data_dir]

    return get


