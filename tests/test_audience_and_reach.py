"""Audiences of airings, campaign picks and CSV files of mixed layouts against plain Python versions."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from telecast.plans import airings, viewing
from telecast.session import work_path
from telecast.sources.files import scan_csv_layouts

FEED = "airing_id long, channel string, air_date string, air_time int, duration_min int"
VIEWS = "event_id long, viewer_id long, channel string, event_ts timestamp_ntz"


def test_audience_by_brute_force(spark):
    draw = random.Random(4)
    midnight = datetime.datetime(2015, 1, 5)
    feed = [(i, draw.choice("AB"), "20150105", draw.choice([233000, 233030, 235959, 0, 120000]), draw.choice([1, 45, 1500, 2_000_000_000, 0])) for i in range(60)]
    feed += [(60, "A", "20150230", 120000, 30), (61, "A", "20150105", 999999, 30), (62, "A", None, 120000, 30), (63, "C", "20150105", 120000, None)]
    views = [(draw.randrange(300), draw.choice([None, 1, 2, 3]), draw.choice("ABC"), midnight + datetime.timedelta(seconds=draw.randrange(200_000), microseconds=draw.randrange(10**6))) for _ in range(500)]
    views += views[:50] + [(900, 1, None, midnight)]

    def interval(date, time, minutes):
        if date != "20150105" or time == 999999 or not minutes:
            return None
        begins = time // 10_000 * 3_600 + time // 100 % 100 * 60 + time % 100
        return begins, begins + minutes * 60

    times = {a: (c, interval(d, t, m)) for a, c, d, t, m in feed}
    want = {a: (set(), set()) for a in times}
    for event, viewer, channel, at in views:
        second = (at - midnight).total_seconds()
        on_air = [(span[0], a) for a, (c, span) in times.items() if c == channel and span and span[0] <= second < span[1]]
        if on_air:
            want[max(on_air)[1]][0].add(event)
            want[max(on_air)[1]][1].add(viewer)
    got = airings.airing_audience(spark.createDataFrame(views, VIEWS), spark.createDataFrame(feed, FEED)).collect()
    assert {tuple(r) for r in got} == {(a, len(events), len(viewers - {None})) for a, (events, viewers) in want.items()}


def test_audience_without_views(spark):
    got = airings.airing_audience(spark.createDataFrame([], VIEWS), spark.createDataFrame([(1, "A", "20150105", 0, 5)], FEED))
    assert [tuple(r) for r in got.collect()] == [(1, 0, 0)]


def test_reach_plan_by_brute_force(spark):
    draw = random.Random(5)
    rows = [(draw.choice(["P9", "P10", " P9", "", None, "P1", "P2"]), draw.choice([None, *range(40)])) for _ in range(90)] * 2
    folder = work_path(spark, "reach")
    spark.createDataFrame(rows, "prog_code string, viewer_id long").write.parquet(f"{folder}/view_events.parquet")
    by_code, seen, want = {}, set(), []
    for code, viewer in rows:
        if code is not None and viewer is not None:
            by_code.setdefault(code, set()).add(viewer)
    while len(want) < 10:
        added, code = max((len(v - seen), c) for c, v in by_code.items())
        if not added:
            break
        seen |= by_code[code]
        want.append((len(want) + 1, code, added, len(seen)))
    assert [tuple(r) for r in viewing.program_reach_plan(spark, folder).orderBy("pick").collect()] == want
    assert [tuple(r) for r in viewing.program_reach_plan(spark, folder, picks=2).orderBy("pick").collect()] == want[:2]


SCHEMA = StructType([StructField("n", IntegerType()), StructField("title", StringType()), StructField("id", LongType())])


def test_csv_files_of_mixed_layouts(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,title,n\n1,"a ""b"", c\nd",5\n2,"",\n')
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "b.csv").write_bytes(b"more,n,id\nx,7,3\n")
    (tmp_path / "c.csv").write_bytes(b"title,id\n \xc3\xa9 ,4\n,5\n")
    (tmp_path / "only_header.csv").write_bytes(b"title,id\n")
    got = scan_csv_layouts(spark, str(tmp_path), SCHEMA).collect()
    assert {tuple(r) for r in got} == {(5, 'a "b", c\nd', 1), (None, "", 2), (7, None, 3), (None, " é ", 4), (None, None, 5)}
    with pytest.raises(PySparkException, match="over 2 columns"):
        scan_csv_layouts(spark, str(tmp_path), SCHEMA, most_columns=2).collect()


def test_only_headers_of_csv_files_are_gathered(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,title\n" + "".join(f"{i},t{i}\n" for i in range(60_000)))
    limit = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "12m")
    try:
        assert scan_csv_layouts(spark, str(tmp_path), SCHEMA).agg(F.count("title"), F.max("id"), F.max("n")).first() == (60_000, 59_999, None)
    finally:
        spark.conf.set(limit, before)
