"""How likely each document is: by the counts of its words, and by a trained model.

Words are compared in lower case. Their counts cover every document to learn
from. They never gather in one place: documents are dealt out in blocks, each
block asks for the counts of its own distinct words, and gets them in one join.
The model gives each word the mean of two probabilities: that of its pieces
under self-attention, and the word's share of the corpus.

Self-attention learns from every word of every document to learn from. The
texts are dealt out in parts. In each round many tasks go on from the same
weights, each with a part of its own, and their mean opens the next round.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from telecast.llm.attention import SCORED, AttentionModel
from telecast.llm.common import remainder_of_id, stored, text_or_empty
from telecast.llm.pieces import read_model, vocabulary_path
from telecast.llm.shingles import blocks, word_hashes, word_spans
from telecast.session import read_table

#: Pieces of a long text that are dealt out together.
RUN = 1 << 16
#: Rounds of training, and bytes of pieces that one task learns from in a round.
ROUNDS, PART_BYTES = 4, 2 << 20
#: Windows in one step, and the least steps of a task: with little text it reads windows again.
WINDOWS, LEAST_STEPS = 64, 225
#: Pieces with a probability of their own; the others share one.
SYMBOLS = 1_024
END, OTHER = 0, 1
#: The end of a text, among the hashes of words.
END_WORD = -1
BLOCK_BYTES = 8 << 20
#: Text scored at once; larger parts repeat more words and need more memory.
SCORED_BYTES = 3 << 20


class PieceModel:
    """Self-attention over the most frequent pieces, given how often each piece occurs."""

    def __init__(self, counts: np.ndarray, vocabulary: bytes):
        self.vocabulary = vocabulary
        frequent = np.argsort(-counts, kind="stable")[: SYMBOLS - 2]
        self.symbol = np.full(len(counts), OTHER, np.uint16)
        self.symbol[frequent] = np.arange(2, SYMBOLS)
        rest = np.where(self.symbol == OTHER, counts + 1, 0)
        #: What an infrequent piece costs on top of the symbol that stands for all of them.
        self.extra = np.where(self.symbol == OTHER, np.log(np.maximum(rest, 1) / rest.sum()), 0.0)
        self.attention = AttentionModel(SYMBOLS)

    def learn(self, runs: list[np.ndarray], nth: int, rounds: int) -> np.ndarray:
        """All weights in one row after round `nth` over runs of piece ids, where -1 ends a text."""
        streams = [np.where(r < 0, END, self.symbol[r]).astype(np.int64) for r in runs]
        sizes = np.array([len(s) for s in streams], np.int64)
        steps = max(LEAST_STEPS, -(-int((-(-sizes // SCORED)).sum()) // WINDOWS))
        self.attention.train(np.concatenate(streams), sizes, steps, WINDOWS, seed=nth, span=(nth / rounds, (nth + 1) / rounds))
        return self.attention.weights()

    def word_chances(self, raw: bytes, spans: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray], n_texts: int) -> np.ndarray:
        """Natural logarithm of the probability of each word, and of the end after the words of each text.

        `spans` are the words of the texts in `raw`.
        """
        ids, begins, text_sizes = pieces_in_texts(raw, spans, n_texts, self.vocabulary)
        stream = np.where(ids < 0, END, self.symbol[ids]).astype(np.int64)
        extra = np.where(ids < 0, 0.0, self.extra[ids])
        return np.add.reduceat(self.attention.log_chances(stream, text_sizes) + extra, begins)


@lru_cache(maxsize=1)
def processor(vocabulary: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=vocabulary)


def pieces_of(words: list[bytes], vocabulary: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words in lower case, one word after another, and how many each has: one at least."""
    unknown = [processor(vocabulary).unk_id()]
    found = [ids or unknown for ids in processor(vocabulary).encode([w.lower() for w in words], num_threads=1)]
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.int64, lengths.sum()), lengths


def pieces_in_texts(raw: bytes, spans: tuple[np.ndarray, ...], n_texts: int, vocabulary: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece ids of all texts, -1 after each text; where each word or end begins; how many ids each text has.

    Each distinct word is cut into pieces once.
    """
    rows, starts, ends, hashes = spans
    _, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    ids, lengths = pieces_of([raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())], vocabulary)
    # after the distinct words comes the end of a text, which every text has once
    ids, lengths = np.append(ids, -1), np.append(lengths, 1)
    at = np.cumsum(lengths) - lengths
    order = np.insert(inverse, np.searchsorted(rows, np.arange(n_texts), side="right"), len(first))
    sizes = lengths[order]
    begins = np.cumsum(sizes) - sizes
    stream = ids[np.repeat(at[order] - begins, sizes) + np.arange(sizes.sum())]
    per_text = np.bincount(rows, minlength=n_texts) + 1
    return stream, begins, np.add.reduceat(sizes, np.cumsum(per_text) - per_text)


def learned_pieces(texts: DataFrame, vocabulary: bytes) -> DataFrame:
    """Piece ids (`pieces`, 32-bit numbers) of every word of every text, with -1 after the last.

    A text has one row, a long one several, numbered by `run`; `doc_id` is kept.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in blocks(batch.column("text"), SCORED_BYTES):
                stream, _, sizes = pieces_in_texts(data.tobytes(), word_spans(data, offsets), end - start, vocabulary)
                stream, runs = stream.astype(np.int32), -(-sizes // RUN)
                nth = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
                begins = np.repeat(np.cumsum(sizes) - sizes, runs) + nth * RUN
                found = [stream[a:b].tobytes() for a, b in zip(begins, np.append(begins[1:], len(stream)))]
                ids = batch.column("doc_id").slice(start, end - start).take(pa.array(np.repeat(np.arange(end - start), runs)))
                yield pa.RecordBatch.from_pydict({"doc_id": ids, "run": pa.array(nth), "pieces": pa.array(found, pa.binary())})

    return texts.select("doc_id", "text").mapInArrow(encode, "doc_id long, run long, pieces binary")


def trained_model(texts: DataFrame, vocabulary: bytes, part_bytes: int = PART_BYTES, rounds: int = ROUNDS) -> PieceModel:
    """Learn from all of every `text`, about `part_bytes` of their pieces in one task."""
    found = stored(learned_pieces(texts, vocabulary), "pieces")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(processor(vocabulary).vocab_size(), np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column("pieces").to_pylist()), np.int32)
            seen += np.bincount(ids[ids >= 0], minlength=len(seen))
        yield pa.RecordBatch.from_pydict({"piece": pa.array(np.flatnonzero(seen)), "n": pa.array(seen[seen > 0])})

    counts = np.zeros(processor(vocabulary).vocab_size(), np.int64)
    for row in found.mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect():
        counts[row["piece"]] = row["n"]
    model = PieceModel(counts, vocabulary)

    # a piece takes four bytes here, about as many as in its text
    n_parts = rounds * max(1, -(-(found.agg(F.sum(F.octet_length("pieces"))).first()[0] or 0) // (rounds * part_bytes)))
    dealt = found.withColumn("part", F.pmod(F.xxhash64("doc_id", "run"), F.lit(n_parts)))
    for nth in range(rounds):
        sent = texts.sparkSession.sparkContext.broadcast(model)

        def learn(part: pa.Table) -> pa.Table:
            weights = sent.value.learn([np.frombuffer(p, np.int32) for p in sorted(part["pieces"].to_pylist())], nth, rounds)
            return pa.table({"place": pa.array(np.arange(len(weights))), "weight": pa.array(weights.astype(np.float64))})

        learned = dealt.filter(F.col("part") % rounds == nth).groupBy("part").applyInArrow(learn, "place long, weight double")
        mean = learned.groupBy("place").agg(F.avg("weight").alias("weight")).toArrow()
        if len(mean):
            model.attention.set_weights(mean["weight"].to_numpy()[np.argsort(mean["place"].to_numpy())])
    return model


def count_words(texts: DataFrame) -> DataFrame:
    """Columns word (a 64-bit hash) and n over all rows of `text`, with the ends of texts under END_WORD."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        size = rows = 0

        def summed() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_pydict({"word": pa.array(words.view(np.int64)), "n": pa.array(n)})

        for batch in batches:
            rows += batch.num_rows
            for _, _, data, offsets in blocks(batch.column("text")):
                waiting.append(word_hashes(data, offsets)[1])
                size += len(waiting[-1])
                if size > 1 << 22:
                    yield summed()
                    waiting, size = [], 0
        if waiting:
            yield summed()
        yield pa.RecordBatch.from_pydict({"word": pa.array([END_WORD], pa.int64()), "n": pa.array([rows], pa.int64())})

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).filter("n > 0")


def score_texts(documents: DataFrame, held_out: Column, vocabulary: bytes) -> DataFrame:
    """Score every document, learning only from those that are not held out.

    Takes doc_id and text; other columns are ignored. A null text counts as
    empty and has only its end. Returns doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score; both scores are log10 probabilities.
    """
    texts = documents.select("doc_id", held_out.alias("held_out"), text_or_empty().alias("text"))
    learned = texts.filter(~F.col("held_out"))
    counts = stored(count_words(learned), "word_counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_bytes = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]

    sent = documents.sparkSession.sparkContext.broadcast(trained_model(learned, vocabulary))

    n_blocks = max(1, -(-n_bytes // BLOCK_BYTES), int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)))

    def distinct_words(block: pa.Table) -> pa.Table:
        found = [np.unique(word_hashes(data, offsets)[1]) for _, _, data, offsets in blocks(block["text"].combine_chunks())]
        words = np.unique(np.concatenate(found)).view(np.int64)
        return pa.table({"block": pa.array(np.full(len(words), block["block"][0].as_py())), "word": pa.array(words)})

    asked = dealt.groupBy("block").applyInArrow(distinct_words, "block long, word long")
    answered = asked.join(counts, "word").select("block", "word", "n")
    ends = counts.filter(F.col("word") == END_WORD).select("n").first()
    n_ends = ends["n"] if ends else 0
    floor = np.log10(total + distinct + 1)

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        words = known["word"].to_numpy()
        order = np.argsort(words)
        words, numbers = np.append(words[order], np.iinfo(np.int64).max), np.append(known["n"].to_numpy()[order], 0)
        out = []
        for first, last, data, offsets in blocks(block["text"].combine_chunks(), SCORED_BYTES) if len(block) else ():
            spans = word_spans(data, offsets)
            rows, hashes = spans[0], spans[3].view(np.int64)
            at = np.searchsorted(words[:-1], hashes)
            n = np.where(words[at] == hashes, numbers[at], 0)
            # each text's end comes after its words
            n = np.insert(n, np.searchsorted(rows, np.arange(last - first), side="right"), n_ends)
            sizes = np.bincount(rows, minlength=last - first) + 1
            starts = np.cumsum(sizes) - sizes
            chance = sent.value.word_chances(data.tobytes(), spans, last - first)
            mixed = np.logaddexp(chance, np.log(np.maximum(n, 1e-300) / max(1, total))) - np.log(2)
            sums = [np.add.reduceat(x, starts) for x in (np.log10(n + 1.0) - floor, mixed / np.log(10), (n > 0).astype(np.int64))]
            part = block.slice(first, last - first).select(["doc_id", "held_out"])
            out.append(pa.table([part["doc_id"], part["held_out"], pa.array(sizes), pa.array(sums[2]), pa.array(np.full(len(sizes), total)), pa.array(sums[0]), pa.array(sums[1])], names=columns))
        return pa.concat_tables(out) if out else pa.table({c: pa.array([], t) for c, t in zip(columns, (block.schema.field("doc_id").type, pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()))})

    columns = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a seventh of them, by a checksum of the id, is held out from learning."""
    return score_texts(read_table(spark, data_dir, "documents"), remainder_of_id(7) == 2, read_model(vocabulary_path()))
