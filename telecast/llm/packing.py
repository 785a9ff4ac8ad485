"""Packing documents into training sequences of a few permitted lengths.

Texts longer than the largest length are cut into parts. The longest part that
is left opens a sequence: every permitted length it fits is filled in turn with
the best-fitting parts, and the one with the least cost per token is taken.
At the end a sequence shrinks to the smallest length that holds its contents.
Parts are dealt out to shards of some thousands, which is enough for a close
fit, and each shard is packed by itself.
"""

from __future__ import annotations

from bisect import bisect_right
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telecast.llm.common import give_back_memory, stored, text_or_empty
from telecast.llm.pieces import SPACE, read_model, vocabulary_path
from telecast.session import read_table

LENGTHS = (512, 1024, 2048, 4096)
PARTS_PER_SHARD = 4_096
#: Characters of text whose new words are looked up at once, and words that a task remembers in between.
CHARACTERS_AT_ONCE = 1 << 19
REMEMBERED_WORDS = 200_000
#: Texts that a Python worker gets at once.
ROWS_AT_ONCE = 1_000


class TokenCounter:
    """How many tokens texts have. Each distinct word is cut once, many words at a time.

    That is exact where no piece of the vocabulary goes on after a word's end;
    with other vocabularies each text is cut as a whole.
    """

    def __init__(self, model: bytes):
        self.vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", self.vocabulary.id_to_piece(i)) for i in range(self.vocabulary.vocab_size()))
        self.known: dict[str, int] = {}

    def remember(self, words: list[str]) -> None:
        self.known.update(zip(words, map(len, self.vocabulary.encode(words, num_threads=1))))
        self.known[""] = 1  # a space with no word after it is a piece of its own

    def words(self, text: str) -> list[str]:
        """The text's words, each with the spaces before it but for one."""
        text = text.replace(SPACE, " ")
        if not self.by_word:
            return [text] if text else []
        if "  " not in text and text[:1] != " " and text[-1:] != " ":
            return text.split(" ") if text else []
        return [word[1:] for word in re.findall(" +[^ ]*", " " + text)]

    def count(self, texts: list[str]) -> list[int]:
        words = [self.words(t) for t in texts]
        self.remember(list({w for ws in words for w in ws}.difference(self.known)))
        counts = [sum(map(self.known.__getitem__, ws)) for ws in words]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        return counts

    def count_all(self, texts: Sequence[str]) -> Iterator[int]:
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size >= CHARACTERS_AT_ONCE:
                yield from self.count(waiting)
                waiting, size = [], 0
        yield from self.count(waiting)


def fill(lengths: list[int], left: dict[int, int], capacity: int) -> list[int]:
    """Lengths that best fit a sequence, largest first; `lengths` is sorted, `left` counts the parts of each."""
    taken: list[int] = []
    used: dict[int, int] = {}
    room, at = capacity, len(lengths) - 1
    while room:
        at = min(at, bisect_right(lengths, room) - 1)
        while at >= 0 and used.get(lengths[at], 0) >= left[lengths[at]]:
            at -= 1
        if at < 0:
            break
        taken.append(lengths[at])
        used[lengths[at]] = used.get(lengths[at], 0) + 1
        room -= lengths[at]
    return taken


def pack(parts: Sequence[int], permitted: Sequence[int] = LENGTHS, exponent: float = 1.0) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Sequence number and offset of each part, and the length of each sequence.

    Parts have 1 to max(permitted) tokens. A sequence of length n costs n to the
    power `exponent`: 1 counts padding only, more makes long sequences dearer.
    """
    permitted = sorted(permitted)
    waiting: dict[int, list[int]] = {}
    for i in np.argsort(parts, kind="stable")[::-1]:
        waiting.setdefault(int(parts[i]), []).append(int(i))
    left = {n: len(w) for n, w in waiting.items()}
    lengths = sorted(left)
    number, offset, sizes = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64), []
    while lengths:
        best, least, size = None, 0.0, 0
        for capacity in reversed(permitted):
            if capacity < lengths[-1]:
                break
            taken = fill(lengths, left, capacity)
            total = sum(taken)
            fitting = next(p for p in permitted if p >= total)
            cost = fitting**exponent / total
            if best is None or cost < least:
                best, least, size = taken, cost, fitting
        at = 0
        for n in best:
            i = waiting[n].pop()
            number[i], offset[i] = len(sizes), at
            at += n
            left[n] -= 1
            if not left[n]:
                lengths.remove(n)
        sizes.append(size)
    return number, offset, sizes


def pack_documents(documents: DataFrame, model: bytes, permitted: Sequence[int] = LENGTHS) -> DataFrame:
    """Where each part of each document goes.

    Takes doc_id and text; other columns are ignored. Returns one row per part:
    doc_id, part (from 0), first_token within the text, n_tokens, sequence_id,
    sequence_length, offset within the sequence. A text without tokens (null or
    empty) has one row with n_tokens = 0 and no sequence. Repeated rows are
    packed like any others.
    """
    largest = max(permitted)

    @F.pandas_udf("long")
    def count_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(model)
        for texts in batches:
            yield pd.Series(list(counter.count_all(texts)), dtype="int64")
            give_back_memory()

    counted = documents.select("doc_id", count_tokens(text_or_empty()).alias("total"))
    cut = counted.select("doc_id", "total", F.explode(F.sequence(F.lit(0), F.floor(F.greatest(F.col("total") - 1, F.lit(0)) / largest).cast("int"))).alias("part"))
    first = F.col("part").cast("long") * largest
    parts = stored(
        cut.select("doc_id", "part", first.alias("first_token"), F.least(F.col("total") - first, F.lit(largest)).cast("int").alias("n_tokens"), F.monotonically_increasing_id().alias("part_id")),
        "token_parts",
        ROWS_AT_ONCE,
    )
    shards = max(1, -(-parts.count() // PARTS_PER_SHARD))
    schema = "doc_id long, part int, first_token long, n_tokens int, sequence_id long, sequence_length int, offset int"

    def pack_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part_id", ignore_index=True)
        number, offset, sizes = pack(rows["n_tokens"].to_numpy(), permitted)
        return rows[["doc_id", "part", "first_token", "n_tokens"]].assign(sequence_id=(int(key[0]) << 32) + number, sequence_length=np.array(sizes)[number], offset=offset)

    shard = F.pmod(F.xxhash64("part_id"), F.lit(shards)).alias("shard")
    columns = [F.col("doc_id").cast("long").alias("doc_id"), "part", "first_token", "n_tokens"]
    packed = parts.filter("n_tokens > 0").select(*columns, "part_id", shard).groupBy("shard").applyInPandas(pack_shard, schema)
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("sequence_id", "long"), ("sequence_length", "int"), ("offset", "int"))]
    return packed.unionByName(parts.filter("n_tokens = 0").select(*columns, *nothing))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 4,096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_model(vocabulary_path()))
