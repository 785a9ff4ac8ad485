"""Whether a text is worth learning from, judged by its bytes.

A small convolutional network. Each byte has a learned vector, and learned
filters slide over all bytes of the text. Each filter's highest answer is kept
per chunk, where chunks overlap by half and cover the text to its end. Learned
units judge each chunk by these answers; the highest of each unit over all
chunks are combined into one probability. A chunk that repeats itself stands
out because most filters stay low there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telecast.llm.common import remainder_of_id, stored, text_or_empty
from telecast.session import read_table

#: Bytes of text per label that the network learns from.
SAMPLE_BYTES = 3_000_000
#: What each text counts besides its bytes.
BYTES_PER_TEXT = 16
#: Bytes that training reads in all, repeats included; every text is read once at least.
TRAINING_BYTES = 30_000_000
WIDTH = 6
BYTE_VECTOR = 6
FILTERS = 24
UNITS = 12
#: Window positions in half a chunk.
HALF = 256
#: Halves that are multiplied at once.
AT_ONCE = 16
#: Stands before and after the text.
EDGE = 256


def byte_codes(text: str | None) -> np.ndarray:
    """The text's bytes in UTF-8 between edges that fill up at least half a chunk."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    codes = np.full(max(len(raw) + 2 * (WIDTH - 1), HALF + WIDTH - 1), EDGE, np.int16)
    codes[WIDTH - 1 : WIDTH - 1 + len(raw)] = raw
    return codes


def half_starts(codes: np.ndarray) -> np.ndarray:
    """Where half chunks start: spread evenly, the last one ends with the text."""
    last = len(codes) - WIDTH + 1 - HALF
    return np.linspace(0, last, -(-last // HALF) + 1).astype(np.int64)


@dataclass
class QualityModel:
    """Vectors per byte, filters over WIDTH of them, units over the filters' answers, and weights of the units."""

    vectors: np.ndarray
    filters: np.ndarray
    units: np.ndarray
    unit_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, seed: int = 5) -> QualityModel:
        draw = np.random.default_rng(seed)
        shapes = {(EDGE + 1, BYTE_VECTOR): 0.5, (WIDTH * BYTE_VECTOR, FILTERS): 0.2, (FILTERS, UNITS): 0.2, (1, UNITS): 0.0, (UNITS,): 0.2, (1,): 0.0}
        return cls(*(draw.normal(0, scale, shape).astype(np.float32) for shape, scale in shapes.items()))

    def parts(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.units, self.unit_bias, self.weights, self.bias]

    def filtered(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Answers by half chunk, window and filter."""
        chunk = self.vectors[codes[starts[:, None] + np.arange(HALF + WIDTH - 1)]]
        windows = np.lib.stride_tricks.as_strided(chunk, (len(chunk), HALF, WIDTH * BYTE_VECTOR), chunk.strides)
        return (windows.reshape(-1, WIDTH * BYTE_VECTOR) @ self.filters).reshape(len(chunk), HALF, FILTERS)

    def highest(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Each filter's highest answer in each half chunk."""
        return np.concatenate([self.filtered(codes, starts[i : i + AT_ONCE]).max(axis=1) for i in range(0, len(starts), AT_ONCE)])

    def judge(self, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Answers per chunk, which is two halves, and what each unit makes of it."""
        chunks = np.maximum(tops[:-1], tops[1:]) if len(tops) > 1 else tops
        return chunks, np.maximum(chunks @ self.units + self.unit_bias, 0)

    def score(self, text: str | None) -> float:
        """The probability of the label 1."""
        codes = byte_codes(text)
        _, judged = self.judge(self.highest(codes, half_starts(codes)))
        return float(chance(judged.max(axis=0) @ self.weights + self.bias[0]))


def chance(score: float) -> float:
    return 1 / (1 + np.exp(-np.clip(score, -50, 50)))


def gradients(model: QualityModel, codes: np.ndarray, label: int) -> list[np.ndarray]:
    """Slopes of the log loss of one text. Only the windows that decided each unit's highest answer take part."""
    starts, each = half_starts(codes), np.arange(FILTERS)
    tops = model.highest(codes, starts)
    chunks, judged = model.judge(tops)
    won = judged.argmax(axis=0)
    high = judged[won, np.arange(UNITS)]
    error = np.float32(chance(high @ model.weights + model.bias[0]) - label)
    back = error * model.weights * (high > 0)

    later = np.minimum(won + 1, len(tops) - 1)
    half = np.where(tops[won] >= tops[later], won[:, None], later[:, None])
    needed, index = np.unique(half, return_inverse=True)
    window = model.filtered(codes, starts[needed]).argmax(axis=1)[index.reshape(half.shape), each] + starts[half]
    seen = codes[window[:, :, None] + np.arange(WIDTH)]
    share = back[:, None] * model.units.T
    vectors = np.zeros_like(model.vectors)
    np.add.at(vectors, seen, share[:, :, None, None] * model.filters.T.reshape(FILTERS, WIDTH, BYTE_VECTOR))
    filters = np.einsum("uf,ufk->kf", share, model.vectors[seen].reshape(UNITS, FILTERS, -1))
    return [vectors, filters, (back[:, None] * chunks[won]).T, back[None], error * high, np.array([error])]


def batches(count: int, size: int, draw: np.random.Generator) -> Iterator[np.ndarray]:
    order = draw.permutation(count)
    yield from (order[i : i + size] for i in range(0, count, size))


def train(texts: list[str], labels: np.ndarray, weights: np.ndarray, visits: int = 12_000, batch: int = 16, rate: float = 0.01, seed: int = 5) -> QualityModel:
    """Learn with Adam. `weights` says how much each text counts, `visits` how many texts are looked at, repeats included."""
    model, draw = QualityModel.new(seed), np.random.default_rng(seed)
    codes = [byte_codes(t) for t in texts]
    means, squares = ([np.zeros_like(p) for p in model.parts()] for _ in range(2))
    step = 0
    rounds = min(visits / max(len(codes), 1), TRAINING_BYTES / max(sum(map(len, codes)), 1))
    for _ in range(math.ceil(rounds)):
        for chosen in batches(len(texts), batch, draw):
            step += 1
            slopes = [gradients(model, codes[i], labels[i]) for i in chosen]
            for j, part in enumerate(model.parts()):
                slope = sum(weights[i] * s[j] for i, s in zip(chosen, slopes)) / len(chosen)
                means[j] += 0.1 * (slope - means[j])
                squares[j] += 0.001 * (slope * slope - squares[j])
                part -= rate * (means[j] / (1 - 0.9**step)) / (np.sqrt(squares[j] / (1 - 0.999**step)) + 1e-8)
    return model


def fit(documents: DataFrame, known: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> QualityModel:
    """Learn from the texts of `documents` (doc_id, text) that `known` (doc_id, quality 0 or 1) labels.

    Rows with a null in one of these take no part. Different texts are chosen by
    a hash, about `sample_bytes` of them for each label. They count by how
    frequent their label is, so that the probabilities hold for all rows. With
    no text to learn from, every text gets the same score.
    """
    documents = documents.filter("text IS NOT NULL").select("doc_id", "text", F.xxhash64("text", F.lit(11)).alias("spread"))
    known = known.select("doc_id", F.col("quality").cast("int").alias("quality")).filter("quality IN (0, 1)")
    sizes = documents.select("doc_id", "spread", (F.octet_length("text") + BYTES_PER_TEXT).alias("bytes")).join(known, "doc_id")
    texts = stored(sizes.groupBy("quality", "spread").agg(F.min("doc_id").alias("doc_id"), F.max("bytes").alias("bytes"), F.count("*").alias("rows")), "labelled_texts")
    labels = {r["quality"]: r for r in texts.groupBy("quality").agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")).collect()}
    if not labels:
        return QualityModel(*(np.zeros_like(p) for p in QualityModel.new().parts()))
    share = F.create_map(*[x for label, r in labels.items() for x in (F.lit(label), F.lit(min(1.0, sample_bytes / r["bytes"])))])
    chosen = texts.filter(F.pmod("spread", F.lit(1_000_000)) / 1_000_000 < F.element_at(share, F.col("quality"))).select("doc_id", "spread", "quality")
    # each text counts BYTES_PER_TEXT at least, which bounds the number of rows
    rows = sorted(map(tuple, documents.join(F.broadcast(chosen), ["doc_id", "spread"]).select("text", "quality").distinct().collect()))
    quality = np.array([label for _, label in rows], np.int64)
    total = sum(r["rows"] for r in labels.values())
    weight = {label: r["rows"] / total * len(rows) / max(1, (quality == label).sum()) for label, r in labels.items()}
    return train([text for text, _ in rows], quality, np.array([weight[label] for label in quality], np.float32))


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """The probability that a text is good. A null counts as an empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return score(text_or_empty(text))


def document_quality(spark: SparkSession, data_dir: str, least_score: float = 0.3) -> DataFrame:
    """Score every document's quality; a fifth of the documents, by a checksum of the id, is held out from learning."""
    documents = read_table(spark, data_dir, "documents")
    held_out = remainder_of_id(5) == 0
    known = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = fit(documents.filter(~held_out), known)
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least_score).cast("int"))
