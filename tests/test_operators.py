"""Operator cases worked by hand, ordering properties and plan shape checks."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from telecast.functions.text import extract_parenthesized, parse_int_field, split_tags, strip_and_split
from telecast.plans import airings, trials, viewing
from telecast.sinks import write_aligned_tsv
from telecast.sinks.files import write_keyed_lines

from support import dataset

# Invented viewing rows: codes and HHMMSS times around the band edges.
VIEWS = [
    ("P10", 200000), ("P10", 210000), ("P9", 220000), ("P9", 230000), ("P9", 120000),
    ("P1", 195959), ("P1", 230001), ("P1", 100000), ("P1", 210000),
]


def _views(spark, rows):
    return spark.createDataFrame(rows, "prog_code string, event_time int")


def test_top_program_tie_goes_to_greatest_code(spark):
    got = [tuple(r) for r in viewing.top_program(_views(spark, VIEWS)).collect()]
    assert got == [("P9", 2, 3)]


def test_top_program_empty_band_gives_no_row(spark):
    assert viewing.top_program(_views(spark, VIEWS), lo=20000, hi=2300).count() == 0
    assert viewing.top_program(_views(spark, [("P1", None), (None, 210000)])).count() == 0


def test_band_views_edges(spark):
    got = {r.prog_code: r.band_views for r in viewing.band_views(_views(spark, VIEWS)).collect()}
    assert got == {"P10": 2, "P9": 2, "P1": 1}


def test_text_expressions(spark):
    df = spark.createDataFrame(
        [("a (b (c) d)", " 070000 ", "Sitcom,,Talk "), ("()", "7:30", ""), ("x\r(y)", "+12", None), ("no parens", "99999999999", "News, Talk")],
        "s string, t string, g string",
    )
    rows = df.select(
        extract_parenthesized("s").alias("p"), parse_int_field("t").alias("i"), split_tags("g").alias("tags")
    ).collect()
    assert [r.p for r in rows] == ["b (c", "", "y", "no parens"]
    assert [r.i for r in rows] == [70000, None, 12, None]
    assert [r.tags for r in rows] == [["Sitcom", "", "Talk "], [""], [""], ["News", " Talk"]]
    cells = spark.createDataFrame([("\t a\tb \t",)], "v string").select(strip_and_split("v", strip=False).alias("c")).first().c
    assert cells == ["", " a", "b ", ""]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_morning_count_plan_has_one_shuffle_and_no_python(spark):
    plan = _plan(airings.morning_airing_counts(spark, dataset("sf0.001")))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_band_filter_reaches_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        text = _plan(viewing.program_band_views(spark, dataset("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(event_time,200000)" in text and "LessThanOrEqual(event_time,230000)" in text
    assert "ReadSchema: struct<prog_code:string,event_time:int>" in text


def test_reset_rate_by_batch_and_overall(spark, tmp_path):
    # invented trial reports: lengths 3 (no reset), 6 (one reset), 4 (not of the 3 + 3k form), a copy and a failure
    rows = [(1, "b1", 3), (2, "b1", 6), (2, "b1", 6), (3, "b2", 9), (4, "b2", 4), (5, "b2", None)]
    df = spark.createDataFrame([(i, b, n, "2015-01-05 10:00:00") for i, b, n in rows], "trial_id long, batch string, run_length int, started_ts string")
    df.withColumn("started_ts", F.col("started_ts").cast("timestamp_ntz")).write.parquet(str(tmp_path / "trial_runs.parquet"))
    got = {r.batch: (r.trials, r.resets, round(r.reset_rate, 9)) for r in trials.trial_reset_rate(spark, str(tmp_path)).collect()}
    assert got == {"b1": (2, 1, round(1 / 3, 9)), "b2": (1, 2, round(2 / 3, 9)), None: (3, 3, 0.5)}
    daily = [tuple(r) for r in trials.daily_trial_counts(spark, str(tmp_path)).collect()]
    assert [(d[1], d[2]) for d in daily] == [(5, 1)]


@pytest.mark.parametrize(
    "job",
    [airings.morning_airing_counts, viewing.top_program_per_band, viewing.daily_top_program, viewing.late_arrivals],
    ids=lambda f: f.__name__,
)
def test_results_do_not_depend_on_partitioning(spark, job):
    data_dir = dataset("odd")
    results = []
    for parts in ["1", "13"]:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536" if parts == "13" else "134217728")
        try:
            results.append(sorted(map(tuple, job(spark, data_dir).collect()), key=repr))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert results[0] == results[1]


def test_report_is_written_in_order_by_several_tasks(spark, tmp_path):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        report = spark.range(0, 1_000, numPartitions=4).select((999 - F.col("id")).alias("row_no"), (999 - F.col("id")).cast("string").alias("line"))
        write_aligned_tsv(report, str(tmp_path / "report"))
    finally:
        spark.conf.set(coalesce, before)
    parts = sorted(tmp_path.joinpath("report").glob("part-*"))
    assert len(parts) > 1
    assert "".join(p.read_text() for p in parts).splitlines() == [str(i) for i in range(1_000)]


def test_keyed_lines_read_back(spark, tmp_path):
    rows = [('a "b"\t', ["Talk", "é,"], 3), ("", [], 0)]
    path = write_keyed_lines(spark.createDataFrame(rows, "title string, genres array<string>, n long"), ["title", "genres"], "n", str(tmp_path / "out"))
    lines = [r.value.rpartition("\t") for r in spark.read.text(path).collect()]
    assert sorted((*json.loads(key), int(n)) for key, _, n in lines) == sorted(rows)
