"""Sweeps over intervals in order, such as the airings of a channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telecast.session import stored


def with_latest_end(intervals: DataFrame, group: str, start: str, end: str, tie: str) -> DataFrame:
    """Add `latest_end`: the latest end among all earlier intervals of the group, null for its first.

    Rows are range-sorted, so a group of any size is shared by many tasks. Each
    sweeps its own range; what earlier ranges reach comes from a table with one
    row per range and group.
    """
    order = [group, start, tie]
    placed = intervals.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed = stored(placed.withColumn("_range", F.shiftright("_place", 33)), "intervals")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    reach = placed.groupBy(group, "_range").agg(F.max(end).alias("_end"))
    reach = reach.select(group, "_range", F.max("_end").over(earlier.partitionBy(group).orderBy("_range")).alias("_before"))
    own = F.max(end).over(earlier.partitionBy(group, "_range").orderBy("_place"))
    return placed.withColumn("_own", own).join(reach, [group, "_range"]).select(*intervals.columns, F.greatest("_own", "_before").alias("latest_end"))


#: Seconds in one cell of a channel's programme.
CELL = 60


def latest_on_air(intervals: DataFrame, first: int, last: int) -> DataFrame:
    """(channel, cell, on_air): what is on air in each minute between two moments, latest start first.

    Takes airing_id, channel, begins and ends, in seconds. Airings that cover the
    same part of a minute are reduced to the one that started last, so a minute
    lists at most one airing for each of its parts, however many overlap there.
    """
    # airings with the same times differ in their id only: the greatest stands for all
    spans = intervals.groupBy("channel", "begins", "ends").agg(F.max("airing_id").alias("airing_id"))
    start, end = F.greatest("begins", F.lit(first)), F.least("ends", F.lit(last + 1))
    cells = F.sequence(F.floor(start / CELL), F.floor((end - 1) / CELL))
    covered = spans.filter(start < end).withColumn("cell", F.explode(cells))
    opens, closes = F.greatest(F.col("begins"), F.col("cell") * CELL), F.least(F.col("ends"), (F.col("cell") + 1) * CELL)
    parts = covered.groupBy("channel", "cell", opens.alias("opens"), closes.alias("closes")).agg(F.max(F.struct("begins", "airing_id")).alias("latest"))
    listed = F.sort_array(F.collect_list(F.struct("latest.begins", "latest.airing_id", "opens", "closes")), asc=False)
    return parts.groupBy("channel", "cell").agg(listed.alias("on_air"))


def at_moment(moments: DataFrame, programme: DataFrame) -> DataFrame:
    """Rows with a channel and a second `at`, plus the `airing_id` then on air. Rows when nothing is on air are dropped."""
    placed = moments.withColumn("cell", F.floor(F.col("at") / CELL)).join(programme, ["channel", "cell"])
    now = F.filter("on_air", lambda a: (a["opens"] <= F.col("at")) & (F.col("at") < a["closes"]))
    return placed.withColumn("airing_id", F.try_element_at(now, F.lit(1))["airing_id"]).filter(F.col("airing_id").isNotNull()).select(*moments.columns, "airing_id")
