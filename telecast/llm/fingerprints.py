"""Fingerprints of documents that follow edits without a new pass over the text.

A fingerprint is a vector of sums over the paragraphs of a text, each modulo a
power of two. The order of paragraphs does not matter, and the fingerprint of
a text with a paragraph added or removed is the old one plus or minus that of
the paragraph. The first two places sum a 62-bit hash of each paragraph and
decide equality. The others count, for 64 hash bits, how many sentences of the
paragraphs have the bit set; from them follows how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from telecast.llm.common import ASCII_SPACES

MODULUS_MASK = (1 << 62) - 1
#: Two 32-bit counters in one number, for hash bits i and i + 32.
COUNTER_MASK = (1 << 32) + 1
COUNTERS = 32


def _sum(hashes: Column, of) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: (total + of(h)).bitwiseAND(F.lit(MODULUS_MASK)))


def fingerprint(text: Column) -> Column:
    """array<bigint> of 35 sums: two of paragraph hashes, the number of sentences, 32 pairs of counters.

    Null counts as empty text, which has one empty paragraph.
    """
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.transform(F.split(text, "\n", -1), lambda p: F.struct(F.xxhash64(p).alias("a"), F.xxhash64(p, F.lit(1)).alias("b")))
    # trimmed on both sides, so that a paragraph has the same sentences alone as within a text
    sentences = F.transform(F.filter(F.transform(F.split(text, r"[.\n]", -1), lambda s: F.trim(s, F.lit(ASCII_SPACES))), lambda s: s != ""), lambda s: F.xxhash64(s))

    def counted(shift: int):
        return lambda total, h: total + F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(COUNTER_MASK))

    # held in one-element arrays, so that each text is split and hashed once
    return F.transform(
        F.array(F.struct(paragraphs.alias("p"), sentences.alias("s"))),
        lambda x: F.array(
            _sum(x["p"], lambda h: h["a"].bitwiseAND(F.lit(MODULUS_MASK))),
            _sum(x["p"], lambda h: h["b"].bitwiseAND(F.lit(MODULUS_MASK))),
            F.size(x["s"]).cast("long"),
            *[F.aggregate(x["s"], F.lit(0).cast("long"), counted(i)) for i in range(COUNTERS)],
        ),
    )[0]


def with_paragraphs(whole: Column, added: Column) -> Column:
    """The fingerprint of a text after the paragraphs of another fingerprint were added to it."""
    return F.zip_with(whole, added, lambda a, b: (a + b).bitwiseAND(F.lit(MODULUS_MASK)))


def without_paragraphs(whole: Column, removed: Column) -> Column:
    """The fingerprint of a text after paragraphs that it holds were removed from it."""
    return F.zip_with(whole, removed, lambda a, b: (a - b).bitwiseAND(F.lit(MODULUS_MASK)))


def as_text(vector: Column) -> Column:
    """The fingerprint as hexadecimal numbers joined by points."""
    return F.lower(F.array_join(F.transform(vector, lambda x: F.hex(x)), "."))


def _leaning(vector: Column) -> Column:
    """For each hash bit, how many more sentences have it set than not, as doubles."""
    n = vector[2]
    low = F.transform(F.slice(vector, 4, COUNTERS), lambda x: (x.bitwiseAND(F.lit((1 << 32) - 1)) * 2 - n).cast("double"))
    high = F.transform(F.slice(vector, 4, COUNTERS), lambda x: (F.shiftrightunsigned(x, 32) * 2 - n).cast("double"))
    return F.concat(low, high)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def likeness(a: Column, b: Column) -> Column:
    """About the share of sentences that two texts have in common, from their fingerprints alone.

    1 for equal fingerprints, near 0 for unrelated texts. With 64 hash bits the
    value strays by about 0.12.
    """
    together = F.transform(F.array(F.struct(_leaning(a).alias("a"), _leaning(b).alias("b"))), lambda x: _dot(x["a"], x["b"]) / F.sqrt(F.greatest(_dot(x["a"], x["a"]) * _dot(x["b"], x["b"]), F.lit(1e-9))))[0]
    return F.when(a == b, F.lit(1.0)).otherwise(F.least(F.greatest(together, F.lit(0.0)), F.lit(1.0)))

