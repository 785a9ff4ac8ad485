"""Hard negatives: rows of another label that score almost as high as a right answer.

A score is the inner product of two vectors, whose components are first scaled
and rounded down to whole numbers. Rows lie in buckets of one label and similar
length. A bucket holds a sorted list of each coordinate. From the lowest score
that still counts follows how far a row's direction may be from the query's, and
so a range of values for each of the query's largest coordinates. Only rows in
all of these ranges are multiplied.

Queries pass over the rows in blocks of bounded size, one job a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telecast.llm.common import stored
from telecast.session import work_path

SCALE = 256
#: Coordinates of a query that are looked up in the sorted lists.
FOCUS = 3
ROWS_PER_BUCKET = 2_048
ROWS_PER_FILE = 65_536
QUERIES_PER_BLOCK = 16_384
#: Scores are exact up to this size, and larger ones count as this.
LARGEST = 2**53
#: Allows for rounding where a value lies on the edge of a range.
TOLERANCE = 1e-9

MATCH = "query long, nth int, score long, vec_id long, row long"


def matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """One row per list: short lists end in zeros, and long ones lose what lies beyond the width."""
    sizes = np.asarray(lists.value_lengths())
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows = np.zeros((len(lists), width))
    inside = place < width
    rows[np.repeat(np.arange(len(lists)), sizes)[inside], place[inside]] = lists.flatten().to_numpy()[inside]
    return rows


class Bucket:
    """Rows of similar length with a sorted list of values per coordinate."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray, ids: np.ndarray, rows: np.ndarray):
        self.vectors, self.ids, self.rows = vectors, ids, rows
        self.longest = float(lengths.max())
        directions = (vectors / np.maximum(lengths, 1e-300)[:, None]).T
        self.order = np.argsort(directions, axis=1)
        self.values = np.take_along_axis(directions, self.order, axis=1)

    def candidates(self, focus: np.ndarray, angles: np.ndarray, length: float, least: float) -> np.ndarray:
        """Places of all rows that may score `least` or more, and of some others."""
        if least <= 0:
            return np.arange(len(self.ids))
        spread = np.arccos(min(1.0, least / (length * self.longest)))
        lows = np.cos(np.minimum(np.pi, angles + spread)) - TOLERANCE
        highs = np.cos(np.maximum(0.0, angles - spread)) + TOLERANCE
        hits = np.zeros(len(self.ids), np.int8)
        for f, low, high in zip(focus, lows, highs):
            values = self.values[f]
            hits[self.order[f, values.searchsorted(low) : values.searchsorted(high, "right")]] += 1
        return np.flatnonzero(hits == len(focus))


class Queries:
    """A block of queries, each with the best rows seen so far."""

    def __init__(self, block: pa.Table, count: int, same_label: bool):
        column = {name: block.column(name).to_numpy() for name in block.column_names if name != "codes"}
        self.query, self.nth, self.label, self.own = (column[c] for c in ("query", "nth", "label", "row"))
        self.lengths, self.high = column["length"], column["high"]
        self.least = column["low"].astype(np.float64)
        lists = block.column("codes").combine_chunks()
        self.width = max([1, *np.asarray(lists.value_lengths())])
        self.vectors = matrix(lists, self.width)
        self.focus = np.argsort(-np.abs(self.vectors), axis=1, kind="stable")[:, :FOCUS]
        cosines = np.take_along_axis(self.vectors, self.focus, axis=1) / np.maximum(self.lengths, 1e-300)[:, None]
        self.angles = np.arccos(np.clip(cosines, -1, 1))
        self.best = [np.zeros((0, 3), np.int64)] * len(self.query)
        self.count, self.same_label = count, same_label

    def search(self, bucket: Bucket, label: int) -> None:
        within_reach = self.least <= self.lengths * bucket.longest * (1 + TOLERANCE)
        for q in np.flatnonzero(within_reach & ((self.label == label) == self.same_label)):
            at = bucket.candidates(self.focus[q], self.angles[q], self.lengths[q], self.least[q])
            scores = np.clip(bucket.vectors[at] @ self.vectors[q], -LARGEST, LARGEST)
            fits = (scores >= self.least[q]) & (scores <= self.high[q]) & (bucket.rows[at] != self.own[q])
            if fits.any():
                at = at[fits]
                seen = np.vstack([self.best[q], np.column_stack([scores[fits].astype(np.int64), bucket.ids[at], bucket.rows[at]])])
                seen = seen[np.lexsort((seen[:, 2], seen[:, 1], -seen[:, 0]))[: self.count]]
                self.best[q] = seen
                if len(seen) == self.count:
                    self.least[q] = seen[-1, 0]

    def found(self) -> pa.RecordBatch:
        sizes = [len(b) for b in self.best]
        rows = np.vstack([np.zeros((0, 3), np.int64), *self.best])
        arrays = [np.repeat(self.query, sizes), np.repeat(self.nth, sizes), *rows.T]
        return pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["query", "nth", "score", "vec_id", "row"])


def searcher(block: pa.Table, count: int, same_label: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries(block, count, same_label)
        for batch in batches:
            labels, lengths, ids, rows = (batch.column(c).to_numpy() for c in ("label", "length", "vec_id", "row"))
            edges = np.flatnonzero(np.r_[True, labels[1:] != labels[:-1]]) if len(labels) else []
            for start, end in zip(edges, np.r_[edges[1:], len(labels)]):
                for a in range(start, end, ROWS_PER_BUCKET):
                    part = slice(a, min(a + ROWS_PER_BUCKET, end))
                    vectors = matrix(batch.column("codes").slice(a, part.stop - a), queries.width)
                    queries.search(Bucket(vectors, lengths[part], ids[part], rows[part]), labels[a])
        yield queries.found()

    return search


def best_matches(rows: DataFrame, queries: DataFrame, count: int, same_label: bool) -> DataFrame:
    """The `count` best rows of each query among those that score from `low` to `high`; ties go to the smaller vec_id."""
    blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    block = F.pmod(F.xxhash64("query", "nth"), F.lit(blocks)).alias("block")
    dealt = stored(queries.select("*", block).repartitionByRange("block"), "queries")
    path = work_path(rows.sparkSession, "matches")
    for b in range(blocks):
        search = searcher(dealt.filter(F.col("block") == b).toArrow(), count, same_label)
        rows.mapInArrow(search, MATCH).write.mode("append").parquet(path)
    rank = F.row_number().over(Window.partitionBy("query", "nth").orderBy(F.desc("score"), "vec_id", "row"))
    return rows.sparkSession.read.schema(MATCH).parquet(path).withColumn("rank", rank).filter(F.col("rank") <= count)


def bucketed(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable rows with scaled components, sorted by label and length, the longest first."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = kept.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), codes.alias("codes")
    ).withColumn("length", F.sqrt(F.aggregate("codes", F.lit(0.0), lambda total, c: total + c * c)))
    files = max(1, -(-kept.count() // ROWS_PER_FILE))
    order = [F.col("label"), F.desc("length"), F.col("row")]
    return stored(rows.repartitionByRange(files, *order).sortWithinPartitions(*order), "vectors")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its best rows of the same label: the best rows of other labels that score no higher.

    Takes vec_id, label and embedding; other columns are ignored. `is_anchor` is
    a condition on vec_id. Negatives score at least `least_percent` of the
    positive's score, so a positive below zero has none. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Rows with a null id, label, vector or component, or a component that is not
    finite, take no part. Where vectors differ in length, the shorter one counts
    as if it ended in zeros. Rows that repeat an id each count. Equal scores go
    by the smaller vec_id.
    """
    rows = bucketed(vectors, scale)
    anchors = rows.filter(is_anchor).withColumn("query", F.col("row"))
    limits = [F.lit(sign * LARGEST).cast("long").alias(name) for sign, name in ((-1, "low"), (1, "high"))]
    right = stored(best_matches(rows, anchors.select("*", F.lit(0).alias("nth"), *limits), positives, True), "positives")
    pairs = right.filter("score >= 0").select("query", F.col("rank").alias("nth"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    low = F.expr(f"(positive_score * {int(least_percent)} + 99) div 100").alias("low")
    asked = stored(anchors.withColumnRenamed("vec_id", "anchor_id").join(pairs, "query").select("*", low, F.col("positive_score").alias("high")), "pairs")
    wrong = best_matches(rows, asked.drop("anchor_id", "positive_id", "positive_score"), negatives, False)
    return (
        wrong.select("query", "nth", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
        .join(asked.select("query", "nth", "anchor_id", "positive_id", "positive_score"), ["query", "nth"])
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
