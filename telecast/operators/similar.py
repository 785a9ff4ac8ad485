"""Texts that one or two edits turn into each other, without comparing all pairs.

A text is cut into one part more than there are edits. Two edits cannot touch
all three parts, so one stays whole in the other text, at most two characters
from its place. Texts meet on such a part, its number and the text's length, and
only those that meet are compared. The work grows with the texts' number and
length, not with the number of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2


def _part(length: Column, i: Column) -> tuple[Column, Column]:
    """First character (from 1) and size of a part. Parts are equally long but for one character."""
    parts = EDITS + 1
    size = F.floor((length + i) / parts)
    earlier = F.aggregate(F.sequence(F.lit(0), i), F.lit(0).cast("long"), lambda total, j: total + F.when(j < i, F.floor((length + j) / parts)).otherwise(0))
    return earlier + 1, size


def similar_texts(texts: DataFrame, column: str) -> DataFrame:
    """(a, b, edits): pairs of different texts, a before b, with the least number of edits between them, 1 or 2.

    An edit inserts, deletes or replaces one character. Nulls take no part.
    """
    known = texts.filter(F.col(column).isNotNull()).select(F.col(column).alias("text")).distinct().withColumn("length", F.length("text").cast("long"))
    part = F.explode(F.sequence(F.lit(0), F.lit(EDITS))).alias("part")
    start, size = _part(F.col("length"), F.col("part"))
    index = known.select("text", "length", part).select(F.col("text").alias("a"), "length", "part", F.substring("text", start.cast("int"), size.cast("int")).alias("piece"))

    shorter = F.explode(F.sequence(F.greatest(F.col("length") - EDITS, F.lit(0)), F.col("length"))).alias("other")
    start, size = _part(F.col("other"), F.col("part"))
    probes = known.select("text", "length", shorter).select("*", part).select("*", start.alias("start"), size.alias("size"), F.explode(F.sequence(F.lit(-EDITS), F.lit(EDITS))).alias("shift"))
    first = F.col("start") + F.col("shift")
    inside = (first >= 1) & (first + F.col("size") - 1 <= F.col("length")) & ((F.col("size") > 0) | (F.col("shift") == 0))
    probes = probes.filter(inside).select(F.col("text").alias("b"), F.col("other").alias("length"), "part", F.substring("text", first.cast("int"), F.col("size").cast("int")).alias("piece"), F.col("length").alias("own")).distinct()

    met = index.join(probes, ["length", "part", "piece"]).filter((F.col("length") < F.col("own")) | (F.col("a") < F.col("b")))
    compared = met.withColumn("edits", F.levenshtein("a", "b", EDITS)).filter(F.col("edits").between(1, EDITS))
    return compared.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "edits").distinct()
