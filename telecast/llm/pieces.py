"""Encoding text into the pieces of a SentencePiece BPE vocabulary, and back.

The merge order of byte-pair encoding decides which pieces a text gets. Here
no merge queue runs over the text. An Aho-Corasick automaton lists the pieces
that match at every position; the encoder takes the longest one that may
follow the piece before it, and goes back when it gets stuck. Two pieces may
stand side by side if merging their joint text again gives just these two.
A bit per position remembers dead ends, so the work stays linear in the text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telecast.llm.common import text_or_empty
from telecast.session import read_table

SPACE = "▁"
#: Words that one Python worker remembers, and the longest word worth remembering.
REMEMBERED_WORDS = 600_000
REMEMBERED_LENGTH = 48


class PieceCodec:
    """Encodes and decodes with one vocabulary, given as the bytes of its model file.

    Covers BPE models with byte fallback that leave the text as it is but for
    spaces: the text gets one leading space, and every space becomes U+2581.
    """

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.vocab_size())
        if any(vocabulary.is_unused(i) for i in ids) or not vocabulary.is_byte(vocabulary.piece_to_id("<0x00>")):
            raise ValueError("only vocabularies with byte fallback and no unused pieces are supported")
        self.pieces = [vocabulary.id_to_piece(i) for i in ids]
        special = {i for i in ids if vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        self.letters = {p for p in self.ids if len(p) == 1}
        self.letter_class = re.escape("".join(sorted(self.letters)))
        self.scores = {p: vocabulary.get_score(i) for p, i in self.ids.items()}
        self.byte_ids = [vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = vocabulary.unk_id()
        self.matches = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.matches.add_word(piece, (len(piece), i))
        self.matches.make_automaton()
        #: No piece goes on after a letter with a space, so each word can be encoded alone.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        self.as_bytes = {str(i): p.replace(SPACE, " ").encode() for p, i in self.ids.items()}
        self.as_bytes |= {str(i): bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.as_bytes |= {str(i): b"" for i in ids if vocabulary.is_control(i)}
        self.as_bytes[str(self.unknown)] = " ⁇ ".encode()
        self.byte_names = {str(i) for i in self.byte_ids}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.words: dict[str, str] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by plain merging: best score first, then the leftmost pair."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(-self.scores[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.scores]
            if not pairs:
                break
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging gives these two pieces again; left is -1 at the start of a run."""
        known = self.compatible.get((left, right))
        if known is None:
            parts = [self.pieces[i] for i in (left, right) if i >= 0]
            known = self.compatible[left, right] = self.merged("".join(parts)) == parts
        return known

    def encode_run(self, text: str) -> list[int]:
        """Ids of a text whose characters all have a piece of their own."""
        size, compatible = len(text), self.compatible
        #: For each position the matches that start there, as nested (end, id, shorter matches).
        longest: list[tuple | None] = [None] * (size + 1)
        for last, (length, i) in self.matches.iter(text):
            start = last + 1 - length
            longest[start] = (last + 1, i, longest[start])
        failed, stuck = bytearray(size // 8 + 1), False
        taken: list[tuple] = []  # positions passed, each with its shorter matches
        ids: list[int] = []
        position, match, before = 0, longest[0], -1
        while position < size:
            while match:
                end, i, match = match
                if stuck and failed[end >> 3] >> (end & 7) & 1:
                    continue
                fits = compatible.get((before, i))
                if fits or fits is None and self.may_follow(before, i):
                    taken.append((position, match))
                    ids.append(i)
                    position, match, before = end, longest[end], i
                    break
            else:
                failed[position >> 3] |= 1 << (position & 7)
                stuck = True
                position, match = taken.pop()
                ids.pop()
                before = ids[-1] if ids else -1
        return ids

    def encode_marked(self, text: str) -> list[int]:
        """Ids of a text in which U+2581 stands for spaces; characters without a piece become bytes."""
        if self.letters.issuperset(text):
            return self.encode_run(text)
        ids: list[int] = []
        for run in re.split(f"([^{self.letter_class}])", text):
            if run and self.letters.issuperset(run):
                ids += self.encode_run(run)
            else:
                ids += [self.byte_ids[b] for b in run.encode()]
        return ids

    def encode_joined(self, text: str) -> str:
        """All ids of a text as decimal numbers joined by commas; empty for an empty text."""
        if not text:
            return ""
        text = text.replace(SPACE, " ")
        if not self.by_word:
            return ",".join(map(str, self.encode_marked(SPACE + text.replace(" ", SPACE))))
        words = text.split(" ") if "  " not in text and text[-1] != " " and text[0] != " " else [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
        known, out = self.words, []
        for word in words:
            joined = known.get(word)
            if joined is None:
                joined = ",".join(map(str, self.encode_marked(SPACE + word.replace(" ", SPACE))))
                if len(word) <= REMEMBERED_LENGTH:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    known[word] = joined
            out.append(joined)
        return ",".join(out)

    def encode(self, text: str) -> list[int]:
        return [int(i) for i in self.encode_joined(text).split(",") if i]

    def decode_joined(self, joined: str) -> str:
        """The text of ids joined by commas. Bytes that form no character become U+FFFD, one each."""
        if not joined:
            return ""
        names = joined.split(",")
        data = b"".join(map(self.as_bytes.__getitem__, names))
        try:
            text = data.decode()
        except UnicodeDecodeError:
            text = ""
            for run in re.finditer(r"b+|p+", "".join("b" if n in self.byte_names else "p" for n in names)):
                part = b"".join(self.as_bytes[n] for n in names[run.start() : run.end()])
                text += part.decode(errors="surrogateescape")
            text = re.sub("[\udc80-\udcff]", "�", text)
        return text[1:] if text[:1] == " " and self.pieces[int(names[0])][:1] == SPACE else text

    def decode(self, ids: list[int]) -> str:
        return self.decode_joined(",".join(map(str, ids)))


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec for each Python worker, so that it remembers words across tasks."""
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    """The model file's bytes, read where the job is started and sent along with its tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_documents(documents: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """All columns plus `piece_ids` array<int> of the whole text. Null and empty texts get an empty array.

    An input column named piece_ids is replaced.
    """

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(model)
        for texts in batches:
            yield texts.map(own.encode)

    return documents.withColumn("piece_ids", encoded(text_or_empty(text)))


def token_digests(documents: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode every text; return the token count and digests of both results per row."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(model)
        for texts in batches:
            rows = []
            for text in texts:
                joined = own.encode_joined(text)
                decoded = own.decode_joined(joined)
                rows.append((joined.count(",") + 1 if joined else 0, hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digests(text_or_empty()).alias("d")).select("doc_id", "d.*")


def vocabulary_path(file: str = "piece_bpe_32k.model") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document, to compare tokenizations across systems and versions."""
    return token_digests(read_table(spark, data_dir, "documents"), read_model(vocabulary_path()))
