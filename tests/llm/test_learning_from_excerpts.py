"""What text scoring learns from, on made-up texts."""

from __future__ import annotations

import numpy as np

from telecast.llm import text_scores
from telecast.llm.attention import AttentionModel
from telecast.llm.pieces import read_model, vocabulary_path


def test_excerpts_grow_with_the_corpus_and_hold_whole_words(spark):
    vocabulary = read_model(vocabulary_path())
    text = " ".join(f"word{i}" for i in range(20_000))
    for copies in (1, 5):
        texts = [text, "", "one"] * copies
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = text_scores.learned_pieces(rows, vocabulary).orderBy("doc_id", "run").collect()
        assert len(found) > len(texts)
        learned = [np.concatenate([np.frombuffer(r["pieces"], np.int32) for r in found if r["doc_id"] == i]) for i in range(len(texts))]
        assert all(f[-1] == -1 and (f[:-1] >= 0).all() for f in learned)
        decoded = [text_scores.processor(vocabulary).decode(f[:-1].tolist()).replace("word", " word").split() for f in learned]
        assert decoded == [t.split() for t in texts]


def test_training_reads_every_window(monkeypatch):
    model, read = AttentionModel(64), []
    gradients = model.gradients

    def noted(inputs, valid, targets, counted):
        read.extend(targets[:, 0].tolist())
        return gradients(inputs, valid, targets, counted)

    monkeypatch.setattr(model, "gradients", noted)
    # 64 texts of one window, each starting with a symbol of its own
    model.train(np.repeat(np.arange(64), 32), np.full(64, 32), steps=8, batch=8)
    assert sorted(read) == list(range(64))
