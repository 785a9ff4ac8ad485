"""Word shingles of whole Arrow batches, computed on their bytes without a loop over texts.

Words are runs of anything but ASCII white space; A-Z count as a-z. A shingle
is five words in a row; a shorter text with any word has one shingle. Shingles
are 40-bit hashes, enough to tell those of two texts apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
SHINGLE_BITS = 40
#: Bytes of text hashed at once; one longer text is hashed alone.
BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of uint64 numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, BLOCK + 1), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if size <= 4 * BLOCK:
            _POWERS[base] = known
    return known


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word, in order, from UTF-8 bytes and row offsets that start at 0."""
    rows, _, _, hashes = word_spans(data, offsets)
    return rows, hashes


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first byte, end and hash of every word."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    space = _SPACE[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = space[:-1]
    edge[offsets] = True  # a row's end also ends a word
    starts = np.flatnonzero(~space & edge[:-1])
    after = np.r_[space[1:], True]
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(~space & after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data] + np.uint64(1)) * _powers(_BASE, len(data))[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])
    return np.searchsorted(offsets, starts, side="right") - 1, starts, ends, hashes


def blocks(texts: pa.Array, size: int = BLOCK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, last row, bytes and offsets of parts of about one block. Nulls must be filled before."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        last = min(last, len(texts))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def distinct_shingles(rows: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, shingle and count of every distinct shingle, sorted by row, then shingle. There may be 2**24 rows."""
    if not len(rows):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    sizes = np.diff(np.r_[starts, len(rows)])
    place = np.arange(len(rows)) - np.repeat(starts, sizes)
    factors = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)
    begins = np.flatnonzero((place == 0) | (place + WORDS <= np.repeat(sizes, sizes)))
    total = np.zeros(len(begins), np.uint64)
    for i in range(WORDS):
        at = begins + i
        inside = place[begins] + i < sizes[np.searchsorted(starts, begins, side="right") - 1] if i else np.ones(len(begins), bool)
        total[inside] += words[at[inside]] * factors[i]
    keys = (rows[begins].astype(np.uint64) << np.uint64(SHINGLE_BITS)) | (mix(total) >> np.uint64(64 - SHINGLE_BITS))
    keys.sort()
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    kept = keys[first]
    return (kept >> np.uint64(SHINGLE_BITS)).astype(np.int64), kept & np.uint64((1 << SHINGLE_BITS) - 1), np.diff(np.r_[first, len(keys)])
