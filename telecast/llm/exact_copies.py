"""Exact copies: documents whose texts agree once white space is deleted.

Each partition puts the fingerprints of its texts into counting quotient
filters. The filters hold every fingerprint in full, so filters of different
partitions merge without loss: runs of sorted remainders are joined and equal
ones add up their counts. Only texts whose fingerprint counts more than one
are compared byte by byte; all others are known to be unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telecast.llm.common import ASCII_SPACES, stored, text_or_empty
from telecast.session import read_table

QUOTIENT_BITS = 8


@dataclass
class CountingQuotientFilter:
    """Counts of fingerprints that share their leading bits.

    `runs` has the number of remainders for each quotient; `remainders` are
    sorted within each run; `counts` says how often each one was added.
    """

    runs: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray
    remainder_bits: int

    @classmethod
    def of(cls, fingerprints: np.ndarray, remainder_bits: int, counts: np.ndarray | None = None) -> CountingQuotientFilter:
        """A filter of uint64 fingerprints, which need not be distinct or sorted."""
        values, place = np.unique(fingerprints, return_inverse=True)
        counts = np.ones(len(fingerprints), np.int64) if counts is None else counts
        sums = np.zeros(len(values), np.int64)
        np.add.at(sums, place, counts)
        quotients = (values >> np.uint64(remainder_bits)) & np.uint64((1 << QUOTIENT_BITS) - 1)
        runs = np.bincount(quotients.astype(np.int64), minlength=1 << QUOTIENT_BITS).astype(np.uint32)
        return cls(runs, values & np.uint64((1 << remainder_bits) - 1), sums, remainder_bits)

    def fingerprints(self) -> np.ndarray:
        """The fingerprints without the leading bits that all of them share, in order."""
        quotients = np.repeat(np.arange(len(self.runs), dtype=np.uint64), self.runs)
        return quotients << np.uint64(self.remainder_bits) | self.remainders

    @classmethod
    def merged(cls, filters: list[CountingQuotientFilter]) -> CountingQuotientFilter:
        return cls.of(np.concatenate([f.fingerprints() for f in filters]), filters[0].remainder_bits, np.concatenate([f.counts for f in filters]))

    def to_bytes(self) -> bytes:
        return self.runs.tobytes() + self.remainders.tobytes() + self.counts.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, remainder_bits: int) -> CountingQuotientFilter:
        runs = np.frombuffer(data, np.uint32, 1 << QUOTIENT_BITS)
        n, start = int(runs.sum()), runs.nbytes
        return cls(runs, np.frombuffer(data, np.uint64, n, start), np.frombuffer(data, np.int64, n, start + 8 * n), remainder_bits)


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The values of the long column `fingerprint` that occur in more than one row.

    Every partition builds one filter for each range of leading bits; a range
    is merged in one task. There are four ranges per shuffle partition.
    """
    ranges = 4 * int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = max(1, (ranges - 1).bit_length())
    remainder_bits = 64 - range_bits - QUOTIENT_BITS

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for b in batches]
        if not parts:
            return
        values = np.sort(np.concatenate(parts))
        leading = values >> np.uint64(64 - range_bits)
        starts = np.flatnonzero(np.r_[True, leading[1:] != leading[:-1]]) if len(values) else []
        for part in np.split(values, starts[1:]) if len(values) else []:
            data = CountingQuotientFilter.of(part, remainder_bits).to_bytes()
            yield pa.RecordBatch.from_pydict({"leading": pa.array([int(part[0]) >> 64 - range_bits], pa.int64()), "filter": pa.array([data], pa.binary())})

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        whole = CountingQuotientFilter.merged([CountingQuotientFilter.from_bytes(f, remainder_bits) for f in rows["filter"]])
        values = whole.fingerprints()[whole.counts > 1] | np.uint64(int(key[0]) << 64 - range_bits)
        return pd.DataFrame({"fingerprint": values.view(np.int64)})

    filters = fingerprints.select("fingerprint").mapInArrow(build, "leading long, filter binary")
    return filters.groupBy("leading").applyInPandas(merge, "fingerprint long")


def without_spaces(text: str = "text") -> Column:
    return F.translate(text_or_empty(text), ASCII_SPACES, "")


def mark_copies(documents: DataFrame) -> DataFrame:
    """Say for each document which copy of its text stays.

    Takes doc_id and text; other columns are ignored, but for `row_id`, a
    unique number that is made if it is missing. Null texts count as empty, and
    all empty texts are copies of each other. The copy with the most
    characters stays, then the smallest doc_id, then the smallest row_id, so
    exactly one row of each group has kept = true even if ids repeat. Rows
    without a doc_id stay only if no copy has one.

    Returns row_id, doc_id, keep_id, group_size, kept, text_sha256.
    """
    row_id = F.col("row_id") if "row_id" in documents.columns else F.monotonically_increasing_id()
    squeezed = documents.select(row_id.alias("row_id"), "doc_id", F.length(text_or_empty()).alias("n_chars"), without_spaces().alias("squeezed"))
    keyed = stored(
        squeezed.select("row_id", "doc_id", "n_chars", F.sha2("squeezed", 256).alias("text_sha256"), F.xxhash64("squeezed").alias("fingerprint")),
        "copies_keyed",
    )
    repeated = stored(repeated_fingerprints(keyed), "copies_repeated")

    same_fingerprint = documents.select(without_spaces().alias("squeezed")).withColumn("fingerprint", F.xxhash64("squeezed")).join(repeated, "fingerprint", "left_semi")
    verified = same_fingerprint.groupBy("squeezed").agg(F.count("*").alias("group_size")).select(F.sha2("squeezed", 256).alias("text_sha256"), "group_size")

    best = F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("id"), F.bitwise_not("row_id").alias("row"))).alias("best")
    keepers = keyed.join(repeated, "fingerprint", "left_semi").groupBy("text_sha256").agg(best)
    classes = verified.join(keepers, "text_sha256").select("text_sha256", "group_size", F.bitwise_not("best.id").alias("keep_id"), F.bitwise_not("best.row").alias("keep_row"))
    alone = F.col("keep_row").isNull()
    return keyed.join(classes, "text_sha256", "left").select(
        "row_id",
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("keep_row") == F.col("row_id"))).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents: who stays, how many there are, and the digest they share."""
    return mark_copies(read_table(spark, data_dir, "documents")).drop("row_id")


#: The same result for tables whose doc_id is unique.
DOCUMENT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY squeezed ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY squeezed) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY squeezed ORDER BY n_chars DESC, doc_id) AS kept,
       sha256(squeezed) AS text_sha256
FROM d
"""
