"""Token counts of the packer against the SentencePiece library."""

from __future__ import annotations

import random

import sentencepiece

from telecast.llm import packing, pieces


def test_counts_equal_the_library(monkeypatch):
    monkeypatch.setattr(packing, "CHARACTERS_AT_ONCE", 300)
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 40)
    model = pieces.read_model(pieces.vocabulary_path())
    library, counter = sentencepiece.SentencePieceProcessor(model_proto=model), packing.TokenCounter(model)
    draw = random.Random(4)
    parts = [" ", "  ", "   ", "\n", "\t", "▁", "word", "Wörter", "日本", "👍", "the", "x", "<s>", "\u0000", " "]
    texts = ["", " ", "  ", "a", " a", "a ", *("".join(draw.choice(parts) for _ in range(draw.randrange(40))) for _ in range(2_000))]
    assert list(counter.count_all(texts)) == [len(ids) for ids in library.encode(texts)]
    counter.by_word = False
    assert list(counter.count_all(texts)) == [len(ids) for ids in library.encode(texts)]
