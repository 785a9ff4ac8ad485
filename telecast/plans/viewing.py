"""Jobs over the viewing events table (``view_events``).

Every row is one view as delivered. Program codes compare as exact text
(``' P7'`` and ``'P7'`` differ); a null code is never counted as a program.
The evening band is 20:00:00 to 23:00:00 inclusive, as HHMMSS integers.

Scale notes: all per-program counts are partial aggregations, so the hot
program (a tenth of all rows) is pre-combined on every map task. Jobs that
need each event once shuffle by ``event_id`` a single time with a partial
``min_by``; no job broadcasts anything that grows with the data except the
one-row winner of a top-1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from telecast.functions.text import json_string
from telecast.functions.timeofday import hour_of, in_closed, valid_hhmmss
from telecast.operators.aggregates import column_mean, first_received, rows_of_top_key, top_by_count, top_per_group
from telecast.operators.filters import EVENING
from telecast.operators.summaries import frequent_values
from telecast.session import read_table, stored, work_path
from telecast.sinks.files import read_back_parquet, write_parquet, write_text_lines

EVENT_COLUMNS = ["event_id", "prog_code", "event_time", "viewer_id", "device", "event_ts", "received_ts"]

# Bands of the day used by the per-band top program, inclusive HHMMSS ranges.
DAY_BANDS = (
    ("morning", ((70000, 85959),)),
    ("day", ((90000, 199999),)),
    ("evening", ((200000, 230000),)),
    ("night", ((230001, 235959), (0, 69999))),
)


def view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The viewing events table, as delivered."""
    return read_table(spark, data_dir, "view_events")


def _known(df: DataFrame) -> DataFrame:
    return df.filter(F.col("prog_code").isNotNull())


def _band(lo: int, hi: int):
    return in_closed("event_time", lo, hi)


# ---------------------------------------------------------------- per program


def band_views(views: DataFrame, lo: int = EVENING[0], hi: int = EVENING[1]) -> DataFrame:
    """(prog_code, band_views): views with ``lo <= event_time <= hi`` per program."""
    return _known(views).filter(_band(lo, hi)).groupBy("prog_code").agg(F.count(F.lit(1)).alias("band_views"))


def program_band_views(spark: SparkSession, data_dir: str, lo: int = EVENING[0], hi: int = EVENING[1]) -> DataFrame:
    """Evening-band view counts for every program with a view in the band."""
    return band_views(view_events(spark, data_dir), lo, hi)


PROGRAM_BAND_VIEWS_SQL = """
SELECT prog_code, COUNT(*)::BIGINT AS band_views
FROM view_events
WHERE prog_code IS NOT NULL AND event_time >= 200000 AND event_time <= 230000
GROUP BY prog_code
"""


def program_total_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """All views of every program, whatever the time of day."""
    return _known(view_events(spark, data_dir)).groupBy("prog_code").agg(F.count(F.lit(1)).alias("views"))


PROGRAM_TOTAL_VIEWS_SQL = """
SELECT prog_code, COUNT(*)::BIGINT AS views FROM view_events WHERE prog_code IS NOT NULL GROUP BY prog_code
"""


def program_band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each program's views that fall in the evening band; one pass, one shuffle."""
    df = _known(view_events(spark, data_dir))
    agg = df.groupBy("prog_code").agg(
        F.count_if(F.coalesce(_band(*EVENING), F.lit(False))).alias("band_views"),
        F.count(F.lit(1)).alias("total_views"),
    )
    return agg.withColumn("share", F.col("band_views").cast("double") / F.col("total_views"))


PROGRAM_BAND_SHARE_SQL = """
SELECT prog_code,
       COUNT(*) FILTER (WHERE event_time BETWEEN 200000 AND 230000)::BIGINT AS band_views,
       COUNT(*)::BIGINT AS total_views,
       (COUNT(*) FILTER (WHERE event_time BETWEEN 200000 AND 230000))::DOUBLE / COUNT(*) AS share
FROM view_events WHERE prog_code IS NOT NULL GROUP BY prog_code
"""


def band_views_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evening-band views per program and device; a null device is its own group."""
    df = _known(view_events(spark, data_dir)).filter(_band(*EVENING))
    return df.groupBy("prog_code", "device").agg(F.count(F.lit(1)).alias("views"))


BAND_VIEWS_BY_DEVICE_SQL = """
SELECT prog_code, device, COUNT(*)::BIGINT AS views FROM view_events
WHERE prog_code IS NOT NULL AND event_time BETWEEN 200000 AND 230000 GROUP BY prog_code, device
"""


def program_distinct_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known viewers per program. Planned as a dedup on (program, viewer)
    followed by a count, both partial, so the hot program is spread over the viewers."""
    df = _known(view_events(spark, data_dir)).filter(F.col("viewer_id").isNotNull())
    return df.groupBy("prog_code").agg(F.count_distinct("viewer_id").alias("viewers"))


PROGRAM_DISTINCT_VIEWERS_SQL = """
SELECT prog_code, COUNT(DISTINCT viewer_id)::BIGINT AS viewers FROM view_events
WHERE prog_code IS NOT NULL AND viewer_id IS NOT NULL GROUP BY prog_code
"""


def approx_program_viewers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct known viewers per program: one partial
    aggregate with a fixed-size sketch per program instead of a (program, viewer) shuffle."""
    df = _known(view_events(spark, data_dir)).filter(F.col("viewer_id").isNotNull())
    return df.groupBy("prog_code").agg(F.approx_count_distinct("viewer_id", rsd).cast("long").alias("viewers_est"))


def approx_event_time_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of the time of day per program (rank error <= n / accuracy)."""
    df = _known(view_events(spark, data_dir)).filter(F.col("event_time").between(0, 235959))
    q = F.percentile_approx("event_time", [0.5, 0.9], accuracy)
    agg = df.groupBy("prog_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("prog_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_heavy_programs(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """Programs holding more than ``fraction`` of all evening-band views, in one pass with a bounded number of counters.

    Estimates never overcount, and undercount by a thousandth of all views at most.
    """
    views = _known(view_events(spark, data_dir)).filter(_band(*EVENING))
    return frequent_values(views, "prog_code", fraction).select(F.col("value").alias("prog_code"), F.col("n").alias("views_est"))


#: Viewers that one program's summary keeps, as a power of two: 256 kB at most.
AUDIENCE_BITS = 15
#: Tasks that compare the summaries of leading programs.
PAIR_TASKS = 32


def program_audiences(views: DataFrame) -> DataFrame:
    """(prog_code, views, audience): a sketch of bounded size of each program's known viewers."""
    # each viewer of a program enters its sketch once
    viewers = _known(views).groupBy("prog_code", "viewer_id").agg(F.count(F.lit(1)).alias("n"))
    return viewers.groupBy("prog_code").agg(F.sum("n").alias("views"), F.theta_sketch_agg("viewer_id", AUDIENCE_BITS).alias("audience"))


def program_shared_audience(spark: SparkSession, data_dir: str, leading: int = 100) -> DataFrame:
    """How many known viewers any two of the most-viewed programs share, estimated from stored summaries alone."""
    path = write_parquet(program_audiences(view_events(spark, data_dir)), work_path(spark, "program_audiences"))
    top = spark.read.parquet(path).orderBy(F.desc("views"), F.desc("prog_code")).limit(leading)
    top = stored(top.select("prog_code", "audience"), "leading_audiences")
    codes = top.select("prog_code")
    pairs = codes.toDF("program_a").join(codes.toDF("program_b"), F.col("program_a") < F.col("program_b"))
    # only codes are dealt out to many tasks; each has the at most `leading` summaries once, not once a pair
    pairs = pairs.repartition(PAIR_TASKS, "program_a", "program_b")
    pairs = pairs.join(F.broadcast(top.toDF("program_a", "a")), "program_a").join(F.broadcast(top.toDF("program_b", "b")), "program_b")
    shared = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return pairs.select("program_a", "program_b", F.coalesce(shared, F.lit(0)).cast("long").alias("shared_est"))


REACH_PICKS = StructType([StructField("pick", IntegerType()), StructField("prog_code", StringType()), StructField("added", LongType()), StructField("reached", LongType())])


def program_reach_plan(spark: SparkSession, data_dir: str, picks: int = 10) -> DataFrame:
    """Programs for a campaign, each chosen to add the most viewers that the earlier ones miss; ties go to the greatest code.

    After each pick its viewers are taken out of the stored (viewer, program)
    pairs, so every step reads less than the one before. Only the picks
    themselves reach the driver.
    """
    pairs = _known(view_events(spark, data_dir)).filter(F.col("viewer_id").isNotNull()).select("viewer_id", "prog_code").distinct()
    plan, reached = [], 0
    while len(plan) < picks:
        pairs = stored(pairs, "viewers_to_reach")
        best = top_by_count(pairs.groupBy("prog_code").agg(F.count(F.lit(1)).alias("added")), "added", "prog_code").first()
        if best is None:
            break
        reached += best["added"]
        plan.append((len(plan) + 1, best["prog_code"], best["added"], reached))
        pairs = pairs.join(pairs.filter(F.col("prog_code") == best["prog_code"]).select("viewer_id"), "viewer_id", "left_anti")
    return spark.createDataFrame(plan, REACH_PICKS)


def hourly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per hour of the day; times outside 0..235959 are left out."""
    df = view_events(spark, data_dir).filter(F.col("event_time").between(0, 235959))
    return df.groupBy(hour_of("event_time").alias("hour")).agg(F.count(F.lit(1)).alias("views"))


HOURLY_VIEWS_SQL = """
SELECT (event_time // 10000)::INTEGER AS hour, COUNT(*)::BIGINT AS views FROM view_events
WHERE event_time BETWEEN 0 AND 235959 GROUP BY 1
"""


# ---------------------------------------------------------------- top programs


def top_program(views: DataFrame, lo: int = EVENING[0], hi: int = EVENING[1]) -> DataFrame:
    """(prog_code, band_views, total_views) of the most-viewed program in the band.

    Step 1 counts band views per program; step 2 picks the single winner
    (ties to the greatest code); step 3 rescans all views of the winner with a
    semi-join against the one-row winner (broadcast: it is one row) and
    counts its band and total views in that one pass.
    """
    winner = top_by_count(band_views(views, lo, hi), "band_views", "prog_code")
    rescan = rows_of_top_key(views, winner, "prog_code")
    return rescan.groupBy("prog_code").agg(
        F.count_if(F.coalesce(_band(lo, hi), F.lit(False))).alias("band_views"),
        F.count(F.lit(1)).alias("total_views"),
    )


def top_program_views(spark: SparkSession, data_dir: str, lo: int = EVENING[0], hi: int = EVENING[1]) -> DataFrame:
    """The most-viewed evening program and all its views of the day, written as a text line."""
    result = stored(top_program(view_events(spark, data_dir), lo, hi), "top_program")
    line = F.concat_ws("\t", json_string(F.col("prog_code")), F.col("band_views").cast("string"), F.col("total_views").cast("string"))
    write_text_lines(result.select(line.alias("line")), work_path(spark, "top_program_views"))
    return result


TOP_PROGRAM_VIEWS_SQL = """
WITH band AS (
  SELECT prog_code, COUNT(*) AS band_views FROM view_events
  WHERE prog_code IS NOT NULL AND event_time BETWEEN 200000 AND 230000 GROUP BY prog_code),
best AS (SELECT * FROM band ORDER BY band_views DESC, prog_code DESC LIMIT 1)
SELECT b.prog_code, b.band_views::BIGINT AS band_views,
       (SELECT COUNT(*) FROM view_events v WHERE v.prog_code = b.prog_code)::BIGINT AS total_views
FROM best b
"""


def daily_top_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of event_ts, the program with the most evening-band views and its views that day.

    One aggregation by (day, program) yields both counts; the per-day winner is
    ``max(struct(band_views, prog_code, day_views))``, a partial aggregate.
    """
    df = _known(view_events(spark, data_dir)).withColumn("day", F.to_date("event_ts"))
    per = df.groupBy("day", "prog_code").agg(
        F.count_if(F.coalesce(_band(*EVENING), F.lit(False))).alias("band_views"),
        F.count(F.lit(1)).alias("day_views"),
    ).filter(F.col("band_views") > 0)
    best = top_per_group(per, "day", "band_views", "prog_code", extra=["day_views"])
    return best.select("day", "prog_code", "band_views", "day_views")


DAILY_TOP_PROGRAM_SQL = """
WITH per AS (
  SELECT CAST(event_ts AS DATE) AS day, prog_code,
         COUNT(*) FILTER (WHERE event_time BETWEEN 200000 AND 230000) AS band_views,
         COUNT(*) AS day_views
  FROM view_events WHERE prog_code IS NOT NULL GROUP BY 1, 2)
SELECT day, prog_code, band_views::BIGINT AS band_views, day_views::BIGINT AS day_views FROM per
WHERE band_views > 0
QUALIFY row_number() OVER (PARTITION BY day ORDER BY band_views DESC, prog_code DESC) = 1
"""


def top_program_per_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-viewed program in each band of the day (morning, day, evening, night)."""
    band = F.lit(None).cast("string")
    for name, ranges in reversed(DAY_BANDS):
        cond = F.lit(False)
        for lo, hi in ranges:
            cond = cond | F.col("event_time").between(lo, hi)
        band = F.when(cond, F.lit(name)).otherwise(band)
    df = _known(view_events(spark, data_dir)).withColumn("band", band).filter(F.col("band").isNotNull())
    per = df.groupBy("band", "prog_code").agg(F.count(F.lit(1)).alias("views"))
    return top_per_group(per, "band", "views", "prog_code").select("band", "prog_code", "views")


TOP_PROGRAM_PER_BAND_SQL = """
WITH b AS (
  SELECT CASE WHEN event_time BETWEEN 70000 AND 85959 THEN 'morning'
              WHEN event_time BETWEEN 90000 AND 199999 THEN 'day'
              WHEN event_time BETWEEN 200000 AND 230000 THEN 'evening'
              WHEN event_time BETWEEN 230001 AND 235959 OR event_time BETWEEN 0 AND 69999 THEN 'night' END AS band,
         prog_code
  FROM view_events WHERE prog_code IS NOT NULL),
c AS (SELECT band, prog_code, COUNT(*) AS views FROM b WHERE band IS NOT NULL GROUP BY 1, 2)
SELECT band, prog_code, views::BIGINT AS views FROM c
QUALIFY row_number() OVER (PARTITION BY band ORDER BY views DESC, prog_code DESC) = 1
"""


# ---------------------------------------------------------------- events once


def distinct_events(views: DataFrame) -> DataFrame:
    """Each event once, as first received (earliest received_ts)."""
    return first_received(views.select(*EVENT_COLUMNS), "event_id", "received_ts")


def distinct_view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the de-duplicated events table and return it."""
    path = write_parquet(distinct_events(view_events(spark, data_dir)), work_path(spark, "distinct_view_events"))
    return read_back_parquet(spark, path, EVENT_COLUMNS)


DISTINCT_VIEW_EVENTS_SQL = """
SELECT event_id, prog_code, event_time, viewer_id, device, event_ts, received_ts FROM view_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts, event_id, prog_code NULLS FIRST,
  event_time NULLS FIRST, viewer_id NULLS FIRST, device NULLS FIRST, event_ts) = 1
"""


def lateness_by_day(events: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per day of event_ts: events, events received over ``late_after_s`` late, largest delay in whole seconds."""
    delay = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("received_ts"))
    return events.groupBy(F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay > F.lit(late_after_s * 1_000_000)).alias("late"),
        F.floor(F.max(delay) / 1_000_000).cast("long").alias("max_delay_s"),
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day, how many distinct events arrived more than an hour late."""
    return lateness_by_day(distinct_events(view_events(spark, data_dir)))


LATE_ARRIVALS_SQL = """
WITH d AS (
  SELECT * FROM view_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts, event_id, prog_code NULLS FIRST,
  event_time NULLS FIRST, viewer_id NULLS FIRST, device NULLS FIRST, event_ts) = 1)
SELECT CAST(event_ts AS DATE) AS day, COUNT(*)::BIGINT AS events,
       COUNT(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(event_ts) > 3600000000)::BIGINT AS late,
       (MAX(epoch_us(received_ts) - epoch_us(event_ts)) // 1000000)::BIGINT AS max_delay_s
FROM d GROUP BY 1
"""


# ---------------------------------------------------------------- validation and output forms


def flag_valid_events(views: DataFrame) -> DataFrame:
    """Add ``valid``: a non-blank program code and a real HHMMSS time of day."""
    code_ok = F.col("prog_code").isNotNull() & (F.trim(F.col("prog_code")) != "")
    return views.withColumn("valid", code_ok & valid_hhmmss("event_time"))


def view_events_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split events into valid rows and a quarantine in one pass.

    The checked rows are written once, partitioned by ``valid``: the
    ``valid=true`` folder is the clean table and ``valid=false`` the quarantine.
    """
    checked = flag_valid_events(view_events(spark, data_dir)).select("event_id", "prog_code", "event_time", "valid")
    path = write_parquet(checked, work_path(spark, "view_events_validate"), partition_by=["valid"])
    return spark.read.parquet(path).select("event_id", "prog_code", "event_time", F.col("valid").cast("boolean"))


VIEW_EVENTS_VALIDATE_SQL = """
SELECT event_id, prog_code, event_time,
       (prog_code IS NOT NULL AND trim(prog_code, ' ') <> '' AND event_time IS NOT NULL AND event_time >= 0
        AND event_time // 10000 <= 23 AND (event_time // 100) % 100 <= 59 AND event_time % 100 <= 59) AS valid
FROM view_events
"""


def keyed_band_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-program band counts as ``"<code>"<tab><count>`` lines, written as text files."""
    counts = band_views(view_events(spark, data_dir))
    lines = counts.select(F.concat_ws("\t", json_string(F.col("prog_code")), F.col("band_views").cast("string")).alias("line"))
    path = write_text_lines(lines, work_path(spark, "keyed_band_count_lines"))
    return spark.read.text(path).select(F.col("value").alias("line"))


KEYED_BAND_COUNT_LINES_SQL = """
SELECT to_json(prog_code) || chr(9) || CAST(COUNT(*) AS VARCHAR) AS line FROM view_events
WHERE prog_code IS NOT NULL AND event_time BETWEEN 200000 AND 230000 GROUP BY prog_code
"""


def event_time_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The general column mean, applied to the event time of day."""
    return column_mean(view_events(spark, data_dir), "event_time")


EVENT_TIME_MEAN_SQL = """
SELECT COUNT(event_time)::BIGINT AS n, AVG(event_time)::DOUBLE AS mean FROM view_events
"""


# ---------------------------------------------------------------- reach and device mix


def program_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known viewers per program and day of event_ts, the daily form of the viewer count."""
    df = _known(view_events(spark, data_dir)).filter(F.col("viewer_id").isNotNull())
    return df.groupBy(F.to_date("event_ts").alias("day"), "prog_code").agg(F.count_distinct("viewer_id").alias("viewers"))


PROGRAM_DAILY_REACH_SQL = """
SELECT CAST(event_ts AS DATE) AS day, prog_code, COUNT(DISTINCT viewer_id)::BIGINT AS viewers FROM view_events
WHERE prog_code IS NOT NULL AND viewer_id IS NOT NULL GROUP BY 1, 2
"""


def device_band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device (null its own group): all views, evening-band views and the band's share."""
    df = view_events(spark, data_dir)
    agg = df.groupBy("device").agg(
        F.count(F.lit(1)).alias("views"), F.count_if(F.coalesce(_band(*EVENING), F.lit(False))).alias("band_views")
    )
    return agg.withColumn("share", F.col("band_views").cast("double") / F.col("views"))


DEVICE_BAND_SHARE_SQL = """
SELECT device, COUNT(*)::BIGINT AS views,
       COUNT(*) FILTER (WHERE event_time BETWEEN 200000 AND 230000)::BIGINT AS band_views,
       (COUNT(*) FILTER (WHERE event_time BETWEEN 200000 AND 230000))::DOUBLE / COUNT(*) AS share
FROM view_events GROUP BY device
"""


def program_band_views_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evening-band views per program and week of event_ts (weeks start on Monday)."""
    df = _known(view_events(spark, data_dir)).filter(_band(*EVENING))
    week = F.to_date(F.date_trunc("week", F.col("event_ts")))
    return df.groupBy(week.alias("week_start"), "prog_code").agg(F.count(F.lit(1)).alias("band_views"))


PROGRAM_BAND_VIEWS_BY_WEEK_SQL = """
SELECT CAST(date_trunc('week', event_ts) AS DATE) AS week_start, prog_code, COUNT(*)::BIGINT AS band_views
FROM view_events WHERE prog_code IS NOT NULL AND event_time BETWEEN 200000 AND 230000 GROUP BY 1, 2
"""


# ---------------------------------------------------------------- viewers


def viewer_band_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known viewer's views, evening share and most-viewed program (ties to the greatest code).

    Rows are first counted per viewer and program, so a viewer with very many
    rows is combined before the shuffle.
    """
    per_program = (
        view_events(spark, data_dir)
        .filter(F.col("viewer_id").isNotNull())
        .groupBy("viewer_id", "prog_code")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(_band(*EVENING), F.lit(False))).alias("band"))
    )
    top = F.max(F.when(F.col("prog_code").isNotNull(), F.struct("n", "prog_code")))
    habits = per_program.groupBy("viewer_id").agg(F.sum("n").alias("views"), F.sum("band").alias("band_views"), top.alias("top"))
    return habits.select(
        "viewer_id", "views", "band_views", (F.col("band_views") / F.col("views")).alias("band_share"), F.col("top.prog_code").alias("top_program"), F.col("top.n").alias("top_views")
    )


VIEWER_BAND_HABITS_SQL = """
WITH p AS (
  SELECT viewer_id, prog_code, COUNT(*) AS n, COUNT(*) FILTER (event_time BETWEEN 200000 AND 230000) AS band
  FROM view_events WHERE viewer_id IS NOT NULL GROUP BY ALL),
t AS (SELECT * FROM p WHERE prog_code IS NOT NULL QUALIFY row_number() OVER (PARTITION BY viewer_id ORDER BY n DESC, prog_code DESC) = 1),
v AS (SELECT viewer_id, SUM(n)::BIGINT AS views, SUM(band)::BIGINT AS band_views FROM p GROUP BY 1)
SELECT v.viewer_id, views, band_views, band_views / views AS band_share, t.prog_code AS top_program, t.n AS top_views
FROM v LEFT JOIN t USING (viewer_id)
"""


# ---------------------------------------------------------------- how viewers move and come back


def known_views(views: DataFrame) -> DataFrame:
    """Each view of a known viewer once: copies and re-sent events have the same viewer, time and program."""
    return views.filter(F.col("viewer_id").isNotNull()).select("viewer_id", "event_ts", "prog_code").distinct()


def program_audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each program's audience goes next on the same day: to which program, or away (null)."""
    views = known_views(view_events(spark, data_dir)).filter(F.col("prog_code").isNotNull())
    day = Window.partitionBy("viewer_id", F.to_date("event_ts")).orderBy("event_ts", "prog_code")
    moves = views.select(F.col("prog_code").alias("from_program"), F.lead("prog_code").over(day).alias("to_program"))
    counts = moves.groupBy("from_program", "to_program").agg(F.count(F.lit(1)).alias("moves"))
    total = counts.groupBy("from_program").agg(F.sum("moves").alias("_all"))
    return counts.join(total, "from_program").select("from_program", "to_program", "moves", (F.col("moves") / F.col("_all")).alias("share"))


PROGRAM_AUDIENCE_FLOW_SQL = """
WITH v AS (SELECT DISTINCT viewer_id, event_ts, prog_code FROM view_events WHERE viewer_id IS NOT NULL AND prog_code IS NOT NULL),
m AS (SELECT prog_code AS from_program, lead(prog_code) OVER (PARTITION BY viewer_id, CAST(event_ts AS DATE) ORDER BY event_ts, prog_code) AS to_program FROM v)
SELECT from_program, to_program, COUNT(*)::BIGINT AS moves, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY from_program) AS share
FROM m GROUP BY from_program, to_program
"""


def sessions(views: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Viewing sessions: runs of one viewer's views with no gap longer than ``gap_minutes``.

    Views are put in order hour by hour, so that a viewer with a large share of
    all rows is spread over many tasks. What crosses an hour's start, the last
    view and the last session start before it, comes from a table with one row
    per viewer and hour.
    """
    hourly = known_views(views).withColumn("_hour", F.date_trunc("hour", "event_ts"))
    by_hour, by_viewer = ["viewer_id", "_hour"], Window.partitionBy("viewer_id").orderBy("_hour")
    last_view = hourly.groupBy(*by_hour).agg(F.max("event_ts").alias("_last"))
    before_hour = last_view.select(*by_hour, F.lag("_last").over(by_viewer).alias("_before"))
    in_hour = Window.partitionBy(*by_hour).orderBy("event_ts")
    previous = F.coalesce(F.lag("event_ts").over(in_hour), F.col("_before"))
    apart = F.timestamp_diff("MICROSECOND", previous, F.col("event_ts")) > gap_minutes * 60_000_000
    marked = hourly.join(before_hour, by_hour).withColumn("_start", F.when(previous.isNull() | apart, F.col("event_ts")))
    last_start = marked.groupBy(*by_hour).agg(F.max("_start").alias("_last"))
    running = F.max("_last").over(by_viewer.rowsBetween(Window.unboundedPreceding, -1))
    open_session = last_start.select(*by_hour, running.alias("_open"))
    started = F.coalesce(F.max("_start").over(in_hour), F.col("_open"))
    return (
        marked.join(open_session, by_hour)
        .select("viewer_id", started.alias("session_start"), "event_ts", "prog_code")
        .groupBy("viewer_id", "session_start")
        .agg(F.max("event_ts").alias("session_end"), F.count(F.lit(1)).alias("views"), F.count_distinct("prog_code").alias("programs"))
    )


def viewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known viewer's sessions: when they start and end, how many views and programs they hold."""
    return sessions(view_events(spark, data_dir))


VIEWER_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT viewer_id, event_ts, prog_code FROM view_events WHERE viewer_id IS NOT NULL),
p AS (SELECT *, lag(event_ts) OVER (PARTITION BY viewer_id ORDER BY event_ts) AS previous FROM v),
s AS (SELECT *, MAX(CASE WHEN previous IS NULL OR event_ts - previous > INTERVAL 30 MINUTE THEN event_ts END)
      OVER (PARTITION BY viewer_id ORDER BY event_ts) AS session_start FROM p)
SELECT viewer_id, session_start, MAX(event_ts) AS session_end, COUNT(*)::BIGINT AS views, COUNT(DISTINCT prog_code)::BIGINT AS programs
FROM s GROUP BY viewer_id, session_start
"""


def viewer_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week in which viewers first watched, how many of them watch in that and each later week."""
    week = F.to_date(F.date_trunc("week", "event_ts")).alias("week")
    active = view_events(spark, data_dir).filter(F.col("viewer_id").isNotNull()).select("viewer_id", week).distinct()
    first = F.min("week").over(Window.partitionBy("viewer_id")).alias("cohort_week")
    counts = active.select(first, "week").groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("viewers"))
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("viewers"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("viewers") / F.col("cohort_size"))


VIEWER_WEEKLY_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT viewer_id, CAST(date_trunc('week', event_ts) AS DATE) AS week FROM view_events WHERE viewer_id IS NOT NULL),
c AS (SELECT viewer_id, MIN(week) AS cohort_week FROM a GROUP BY viewer_id),
n AS (SELECT cohort_week, COUNT(*)::BIGINT AS cohort_size FROM c GROUP BY cohort_week)
SELECT cohort_week, week, COUNT(*)::BIGINT AS viewers, cohort_size, COUNT(*) / cohort_size AS share
FROM a JOIN c USING (viewer_id) JOIN n USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""
