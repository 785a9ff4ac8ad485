"""Which language a text is in.

Features are counts of character n-grams, hashed into a fixed number of
places, damped by a logarithm and weighted by how rare the n-gram is among all
documents to learn from. A multinomial logistic regression learns from them
one document at a time: follow-the-regularised-leader with elastic-net
penalties, which leaves most weights at zero. A temperature fitted on documents
set apart turns its scores into probabilities that can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telecast.llm.common import give_back_memory, remainder_of_id, text_or_empty
from telecast.session import read_table

UNDETERMINED = "und"
#: Documents per language that the regression learns from; n-gram rarity always covers all of them.
SAMPLE_PER_LANGUAGE = 2_000
PLACES = 1 << 16
ORDERS = (1, 2, 3)
_FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))
#: Characters hashed at once, so that memory does not grow with the text.
BLOCK = 1 << 20


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Places of the text's n-grams, in order, and how often each occurs. Case, digits and runs of other signs do not matter."""
    totals = np.zeros(PLACES, np.int64) if len(text) > BLOCK else None
    for start in range(0, max(len(text), 1), BLOCK):
        part = text[max(0, start - max(ORDERS) + 1) : start + BLOCK].lower()
        codes = np.frombuffer(f" {part} ".encode("utf-32-le", "replace"), np.uint32)
        codes = np.where((codes < 128) & ~((codes >= 97) & (codes <= 122)), np.uint32(32), codes)
        codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]
        places = []
        for order in ORDERS:
            if len(codes) >= order:
                mixed = np.full(len(codes) - order + 1, order, np.uint32)
                for i in range(order):
                    mixed = (mixed ^ codes[i : len(codes) - order + 1 + i]) * _FACTORS[i]
                    mixed ^= mixed >> np.uint32(15)
                places.append(mixed & np.uint32(PLACES - 1))
        found = np.concatenate(places)
        if totals is None:
            found.sort()
            first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
            return found[first].astype(np.int32), np.diff(np.r_[first, len(found)])
        totals += np.bincount(found, minlength=PLACES)
    kept = np.flatnonzero(totals)
    return kept.astype(np.int32), totals[kept]


@dataclass
class LanguageModel:
    """Weights per n-gram place and language; only rows with a weight are kept."""

    languages: list[str]
    rarity: np.ndarray
    rows: np.ndarray = field(default_factory=lambda: np.zeros(PLACES, np.int32))
    weights: np.ndarray = field(default_factory=lambda: np.zeros((1, 0), np.float32))
    bias: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))
    temperature: float = 1.0

    def scores(self, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = features(places, counts, self.rarity)
        return values @ self.weights[self.rows[places]] + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; `und` for null, for texts without a letter, and if nothing was learned."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        chances = softmax(self.scores(*ngram_counts(text)) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def features(places: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts)) * rarity[places]
    return (values / max(float(np.sqrt(values @ values)), 1e-12)).astype(np.float32)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max())
    return e / e.sum()


def train(samples: list[tuple[int, np.ndarray, np.ndarray]], classes: int, rounds: int = 3, rate: float = 0.5, smooth: float = 1.0, lasso: float = 0.02, ridge: float = 0.01) -> np.ndarray:
    """FTRL-proximal over (class, places, values) samples. Returns weights[place, class]; the last row is the bias.

    Each weight has a sum of gradients `z` and of their squares `n`. It is zero
    while |z| stays within the lasso penalty, else it follows from both sums.
    """
    z = np.zeros((PLACES + 1, classes))
    n = np.zeros((PLACES + 1, classes))

    def leader(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zs) <= lasso, 0.0, (np.sign(zs) * lasso - zs) / ((smooth + np.sqrt(ns)) / rate + ridge))

    for _ in range(rounds):
        for label, places, values in samples:
            at = np.append(places, PLACES)
            x = np.append(values, 1.0)
            zs, ns = z[at], n[at]
            w = leader(zs, ns)
            error = softmax(x @ w)
            error[label] -= 1
            gradient = np.outer(x, error)
            grown = ns + gradient * gradient
            z[at] = zs + gradient - (np.sqrt(grown) - np.sqrt(ns)) / rate * w
            n[at] = grown
    return leader(z, n)


def fitted_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss, searched between 1/50 and 20."""
    if not len(labels):
        return 1.0

    def loss(t: float) -> float:
        s = scores / t
        s = s - s.max(axis=1, keepdims=True)
        return float(np.mean(np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(labels)), labels]))

    return float(min(np.geomspace(0.02, 20, 120), key=loss))


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from columns text and lang; rows with a null in either are left out.

    The rarity of n-grams comes from every row. The regression learns from
    about `per_language` different texts of each language, chosen by a hash of
    the text; a fifth of them only set the temperature.
    """
    labelled = labelled.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    spread = F.xxhash64("text", F.lit(7))
    sizes = {r["lang"]: r["texts"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct(spread).alias("texts")).collect()}
    languages = sorted(sizes)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(PLACES, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen[ngram_counts(text.as_py())[0]] += 1
                rows += 1
            give_back_memory()
        yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(PLACES + 1)), "documents": pa.array(np.append(seen, rows))})

    counted = labelled.select("text").mapInArrow(frequencies, "place long, documents long").groupBy("place").agg(F.sum("documents").alias("documents"))
    documents = np.zeros(PLACES + 1)
    for batch in counted.toArrow().to_batches():
        documents[batch.column("place").to_numpy()] = batch.column("documents").to_numpy()
    rarity = np.log((1 + documents[-1]) / (1 + documents[:-1])) + 1
    if not languages:
        return LanguageModel([], rarity)

    share = F.create_map(*[x for lang, size in sizes.items() for x in (F.lit(lang), F.lit(min(1.0, per_language / size)))])
    chosen = labelled.withColumn("spread", spread).filter((F.pmod("spread", F.lit(1_000_000)) / 1_000_000) < F.element_at(share, F.col("lang"))).distinct()

    @F.pandas_udf("places binary, counts binary")
    def counts_of(texts: pd.Series) -> pd.DataFrame:
        found = [ngram_counts(t) for t in texts]
        return pd.DataFrame({"places": [p.tobytes() for p, _ in found], "counts": [c.astype(np.int32).tobytes() for _, c in found]})

    rows = chosen.select("lang", "spread", counts_of("text").alias("c")).select("lang", "spread", "c.*").collect()
    rows.sort(key=lambda r: (r["spread"], r["lang"]))
    label = {lang: i for i, lang in enumerate(languages)}
    samples = []
    for r in rows:
        places = np.frombuffer(r["places"], np.int32)
        samples.append((label[r["lang"]], places, features(places, np.frombuffer(r["counts"], np.int32), rarity)))
    apart = samples[::5] if len(samples) >= 50 else []
    learned = train([s for i, s in enumerate(samples) if i % 5 or not apart], len(languages))

    used = np.flatnonzero(learned[:-1].any(axis=1))
    where = np.zeros(PLACES, np.int32)
    where[used] = np.arange(1, len(used) + 1)
    model = LanguageModel(languages, rarity.astype(np.float32), where, np.vstack([np.zeros(len(languages)), learned[used]]).astype(np.float32), learned[-1].astype(np.float32))
    scores = np.array([values @ model.weights[where[places]] + model.bias for _, places, values in apart])
    model.temperature = fitted_temperature(scores, np.array([s[0] for s in apart], int))
    return model


def predicted(model: LanguageModel, text: str = "text") -> Column:
    """struct<lang_pred, score> of a text column."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])
        give_back_memory()
        return found

    return predict(text_or_empty(text))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents, by a checksum of the id, is held out from learning."""
    documents = read_table(spark, data_dir, "documents")
    held_out = remainder_of_id(3) == 1
    model = fit(documents.filter(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), predicted(model).alias("p")).select("doc_id", "held_out", "p.*")


def keep_known_languages(documents: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Drop documents whose language cannot be told: texts without letters, and predictions under `least_score`.

    Learns from the documents' own lang column. If that names no language, there
    is nothing to learn from, and every document with a letter stays. Columns
    stay as they are.
    """
    model = fit(documents)
    if not set(model.languages) - {UNDETERMINED}:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    # beside the row's own columns, so that each text is held once while Python reads it
    mark = "_language" + "_" * max(map(len, documents.columns))
    marked = documents.withColumn(mark, predicted(model))
    return marked.filter((F.col(f"{mark}.lang_pred") != UNDETERMINED) & (F.col(f"{mark}.score") >= least_score)).drop(mark)
