"""Near copies: documents that share at least 0.8 of their five-word shingles.

Each text gets a ProbMinHash sketch. Every distinct shingle sends arrivals to
random registers as a Poisson process whose rate is the shingle's weight, and
a register keeps the shingle that came first. A process stops as soon as its
next arrival is later than all registers. All shingles weigh the same, however
often a text repeats them, so two sketches agree in a register as often as the
texts' shingle sets are alike. Texts that agree in a whole band of registers
become candidates and are compared by their full shingle sets.

A group of thousands of near copies is not compared pair by pair: in each band
bucket all texts are compared with the bucket's first text, linked texts are
joined to groups, and only buckets whose texts are still in different groups
are then compared in full. That happens in blocks, as one matrix product each,
which return at most one link per text. So no link between two candidates is
lost, and no list of all pairs is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telecast.llm.common import give_back_memory, stored, text_or_empty
from telecast.llm.components import connected
from telecast.llm.shingles import blocks, distinct_shingles, mix, word_hashes
from telecast.session import read_table

SIMILARITY = 0.8
#: With 24 bands of 5 registers, a pair at similarity 0.8 is missed once in 14,000 times.
BANDS, REGISTERS = 24, 5
#: Texts of a bucket that are compared at once with as many others, and shingles per matrix product.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 4_096
#: Texts, or pairs of shingle sets, that a Python worker gets at once.
ROWS_AT_ONCE = 1_000


def sketch(rows: np.ndarray, shingles: np.ndarray, weights: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """The winning shingle of each register, as an array of n_rows by size. Rows without shingles have zeros."""
    first = np.full(n_rows * size, np.inf)
    winner = np.zeros(n_rows * size, np.uint64)
    time, arrival = np.zeros(len(rows)), 0
    while len(rows):
        arrival += 1
        drawn = mix(shingles * np.uint64(0x9E3779B97F4A7C15) + np.uint64(arrival * 0x632BE59BD9B4E019 & (1 << 64) - 1))
        register = (mix(drawn) % np.uint64(size)).astype(np.int64)
        time = time - np.log((drawn >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / weights
        going = time < first.reshape(n_rows, size).max(axis=1)[rows]
        rows, shingles, weights, time = rows[going], shingles[going], weights[going], time[going]
        place = rows * size + register[going]
        np.minimum.at(first, place, time)
        won = time <= first[place]
        winner[place[won]] = shingles[won]
    return winner.reshape(n_rows, size)


def text_ids(rows: np.ndarray, words: np.ndarray, n_rows: int) -> np.ndarray:
    """A 64-bit number for the word sequence of each row; 0 if it has no word."""
    ids = np.zeros(n_rows, np.uint64)
    if len(rows):
        starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        place = np.arange(len(rows)) - np.repeat(starts, np.diff(np.r_[starts, len(rows)]))
        ids[rows[starts]] = mix(np.add.reduceat(mix(words + place.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)), starts))
    return ids


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in blocks(batch.column("text")):
            n = last - first
            rows, words = word_hashes(data, offsets)
            at, shingles, _ = distinct_shingles(rows, words)
            registers = sketch(at, shingles, np.ones(len(at)), n, BANDS * REGISTERS).reshape(n, BANDS, REGISTERS)
            bands = np.zeros((n, BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
            for i in range(REGISTERS):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + registers[:, :, i])
            sizes = np.where(np.isin(np.arange(n), at), BANDS, 0)
            lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), bands[sizes > 0].ravel().view(np.int64))
            kept = [batch.column(c).slice(first, n) for c in ("row_id", "doc_id", "text_hash")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(text_ids(rows, words, n).view(np.int64)), lists], ["row_id", "doc_id", "text_hash", "text_id", "bands"])
        give_back_memory()


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in blocks(batch.column("text")):
            rows, words = word_hashes(data, offsets)
            at, shingles, _ = distinct_shingles(rows, words)
            ends = np.searchsorted(at, np.arange(last - first + 1))
            sets = [shingles[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(text_ids(rows, words, last - first).view(np.int64)), pa.array(sets, pa.binary())], ["text_id", "shingles"])
        give_back_memory()


def similarity(a: bytes, b: bytes) -> float:
    """Shared shingles over all shingles of two sorted sets."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return shared / max(1, len(both) - shared)


def similar_pairs(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are alike enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [similarity(x.as_buffer(), y.as_buffer()) >= least for x, y in zip(batch.column("of_a"), batch.column("of_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    with_a = pairs.join(sets.select(F.col("text_id").alias("a"), F.col("shingles").alias("of_a")), "a")
    return with_a.join(sets.select(F.col("text_id").alias("b"), F.col("shingles").alias("of_b")), "b").select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long")


def grouped_by_likeness(sets: list[np.ndarray], least: float) -> np.ndarray:
    """For each set the first one that it is joined to over sets that are alike enough."""
    sizes = np.array([len(s) for s in sets], np.float32)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    column, owner = (np.cumsum(common) - 1)[column][common[column]], owner[common[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common.sum()), BLOCK_SHINGLES):
        a, b = np.searchsorted(column, (start, start + BLOCK_SHINGLES))
        has = np.zeros((len(sets), BLOCK_SHINGLES), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        shared += has @ has.T
    alike = shared >= np.float32(least) * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(alike, True)
    group = np.arange(len(sets))
    while True:
        lower = np.where(alike, group[None, :], len(sets)).min(axis=1)
        if (lower == group).all():
            return group
        group = lower


def links_within_buckets(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join all texts of a bucket that are alike, from columns bucket and id.

    A large bucket is dealt out in blocks; every pair of blocks is one group.
    """
    sizes = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    dealt = members.join(sizes, "bucket").select("bucket", "id", F.explode(pairs).alias("pair"))

    def compare(block: pa.Table) -> pa.Table:
        ids = block["id"].to_numpy()
        first = ids[grouped_by_likeness([np.frombuffer(x.as_buffer(), np.uint64) for x in block["shingles"]], least)]
        linked = first != ids
        return pa.table({"a": first[linked], "b": ids[linked]})

    with_sets = dealt.join(sets.withColumnRenamed("text_id", "id"), "id").select("bucket", "pair.i", "pair.j", "id", "shingles")
    return with_sets.groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long").distinct()


def shingle_sets(documents: DataFrame, sketched: DataFrame, ids: DataFrame) -> DataFrame:
    """The shingle set of each text in `ids` (text_id), taken from one document that has the text."""
    one = sketched.join(ids, "text_id", "left_semi").groupBy("text_id").agg(F.min(F.struct("text_hash", "doc_id")).alias("one")).select("one.*").distinct()
    texts = documents.select("doc_id", text_or_empty().alias("text")).withColumn("text_hash", F.xxhash64("text"))
    same = (texts["text_hash"] == one["text_hash"]) & texts["doc_id"].eqNullSafe(one["doc_id"])
    return stored(texts.join(one, same, "left_semi").select("text").distinct().mapInArrow(_shingled, "text_id long, shingles binary"), "shingle_sets")


def mark_near_copies(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Put each document into a group of near copies and say which one stays.

    Takes doc_id and text; other columns are ignored, but for `row_id`, a
    unique number that is made if it is missing. Groups are joined over links,
    so two members may be less alike than `least`. Texts with the same words are
    in one group, and so are all texts without a word (nulls too). One row of
    each group has kept = true: the smallest doc_id, then the smallest row_id;
    rows without a doc_id come last.

    Returns row_id, doc_id, class_id (the doc_id that stays), class_size, kept.
    """
    row_id = F.col("row_id") if "row_id" in documents.columns else F.monotonically_increasing_id()
    rows = documents.select(row_id.alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    schema = "row_id long, doc_id long, text_hash long, text_id long, bands array<long>"
    sketched = stored(rows.withColumn("text_hash", F.xxhash64("text")).mapInArrow(_sketched, schema), "sketches", ROWS_AT_ONCE)

    buckets = stored(sketched.select("text_id", F.explode("bands").alias("bucket")).distinct(), "buckets")
    shared = buckets.groupBy("bucket").agg(F.min("text_id").alias("a"), F.count("*").alias("n")).filter("n > 1")
    buckets = stored(buckets.join(shared, "bucket").select("bucket", "a", F.col("text_id").alias("b")), "shared_buckets")
    first_pairs = stored(buckets.filter("a <> b").select("a", "b").distinct(), "pairs")
    ids = buckets.select(F.col("b").alias("text_id")).distinct()
    sets = shingle_sets(documents, sketched, ids)
    links = stored(similar_pairs(first_pairs, sets, least), "links", ROWS_AT_ONCE)

    roots = connected(links)
    in_groups = buckets.join(roots, F.col("b") == F.col("node"), "left").select("bucket", F.col("b").alias("id"), F.coalesce("root", "b").alias("root"))
    open_buckets = in_groups.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high").select("bucket")
    unsettled = stored(in_groups.join(open_buckets, "bucket", "left_semi").select("bucket", "id"), "unsettled")
    more = stored(links_within_buckets(unsettled, sets, least), "links")
    roots = connected(links.unionByName(more))

    grouped = sketched.join(roots, F.col("text_id") == F.col("node"), "left").select("row_id", "doc_id", F.coalesce("root", "text_id").alias("root"))
    best = F.max(F.struct(F.bitwise_not("doc_id").alias("id"), F.bitwise_not("row_id").alias("row"))).alias("best")
    classes = grouped.groupBy("root").agg(best, F.count("*").alias("class_size"))
    return grouped.join(classes, "root").select(
        "row_id", "doc_id", F.bitwise_not("best.id").alias("class_id"), "class_size", (F.bitwise_not("best.row") == F.col("row_id")).alias("kept")
    )


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents: one row per document with its group and whether it stays."""
    return mark_near_copies(read_table(spark, data_dir, "documents")).drop("row_id")
