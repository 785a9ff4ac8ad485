"""Finding passwords, tokens and keys left in documents.

Three plain patterns find assigned values, access keys and long hexadecimal
strings. Other strings near words such as "key" or "credential" are judged by
novelty: zstandard, primed with the text around a string and with common
identifiers, compresses it, and what it adds in bytes is compared with what a
random string of the same letters needs. Words and names repeat their
surroundings and shrink; random strings do not, and are reported. Other copies
of a string do not count as surroundings, so a key written twice is found twice.
Private keys between BEGIN and END lines are reported whole.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telecast.llm.common import give_back_memory, text_or_empty
from telecast.session import read_table

ASSIGN, ACCESS, HEX, NOVEL = "assign", "access", "hex", "novel"
KINDS = (ASSIGN, ACCESS, HEX, NOVEL)
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Words that make a random string near them suspicious.
SENSITIVE = re.compile(r"passw|secret|token|api[_ -]?key|private[_ -]?key|credential|authori[sz]ation|bearer|access[_ -]?key|client[_ -]?id|signature|pwd", re.IGNORECASE)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=~-]{16,}")
#: How far around a sensitive word to look for candidates, and how much text around a candidate primes the compressor.
NEAR, AROUND = 80, 2_000
#: Least marginal bytes per character, as a share of what a random string of the same alphabet needs; text and names need far less.
NOVELTY = 0.93
#: Alphabets of keys and the bits that each character holds; any other string counts as base64, with 6.
ALPHABETS = ((re.compile(r"[0-9A-F-]+|[0-9a-f-]+"), 4.0), (re.compile(r"[0-9A-Z=-]+|[0-9a-z=-]+"), 5.0))
#: Where a private key begins, and the next line of that kind.
KEY_BEGIN = re.compile(r"-{4,5}\x20?BEGIN\x20[A-Z0-9\x20]*PRIVATE\x20KEY(?:\x20BLOCK)?\x20?-{4,5}")
KEY_MARK = re.compile(r"-{4,5}\x20?(BEGIN|END)\x20[A-Z0-9\x20]+-{4,5}")
KEY_RUN = re.compile(r"[A-Za-z0-9+/=]{16,}")
#: Lines of a key without an end: headers and long runs, then a rest that is padded or ends the text. Line ends may be written as \n.
KEY_LINES = re.compile(r"""(?:(?:[\s"',>#*|]|\\[nr])*+(?:[A-Za-z-]+:\x20[^\n\\]*(?:\n|\\n)|[A-Za-z0-9+/=]{16,}+))++(?:(?:[\s"',>#*|]|\\[nr])*+[A-Za-z0-9+/]{1,15}+(?:=+|\Z))?""")
#: Names that are common in code and settings, with the usual ways to join their parts.
IDENTIFIERS = """
access account address admin amount application argument array attribute author base64 boolean buffer button cache callback category change character
class client collection column command comment commit component config configuration connection constant container content context control cookie count
create current customer data database date debug default delete description directory disable document domain download element email enable encode endpoint
entry environment error event example exception export extension factory false feature field file filter format function gateway generate global group handler
header height hidden history host identifier image implementation import include index information initialize input insert install instance integer interface
    item key label language length level library limit list local location login manager message metadata method model module name namespace network node number object
    operation option order output package page parameter parent password path pattern permission policy port prefix private process profile project property protocol
    provider public query queue record reference region remote request resource response result return schema search secret security select server service session
    setting signature source start state status storage stream string system table target task template test text time title token type update user value version view
""".split()
#: Parts of names such as listNextItems; the share of a string that they must cover for it to be a name.
NAME_PART = re.compile(r"[A-Z]?[a-z]{3,}")
NAME_SHARE = 0.7
PRIMER = "".join(w + w.title() + "_" + w + "-" + w.upper() + " " for w in IDENTIFIERS).encode()


class Span(NamedTuple):
    """Where a secret stands, in characters; `value` is where the part to hide begins."""

    kind: str
    start: int
    end: int
    value: int


def base_spans(text: str) -> list[Span]:
    """What the three patterns find."""
    spans = []
    lowered = text.lower()
    if any(k in lowered for k in KEYWORDS):
        spans += [Span(ASSIGN, m.start(), m.end(), m.start(2)) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        spans += [Span(ACCESS, m.start(), m.end(), m.start()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 20]
    spans += [Span(HEX, m.start(), m.end(), m.start()) for m in HEXADECIMAL.finditer(text)]
    return spans


def key_spans(text: str) -> list[Span]:
    """Private keys from their BEGIN line to their END line, or to the last line of the key if that is missing."""
    spans: list[Span] = []
    for begin in KEY_BEGIN.finditer(text) if "PRIVATE KEY" in text else ():
        mark = KEY_MARK.search(text, begin.end())
        if mark and mark[1] == "END" and 2 * sum(len(run) for run in KEY_RUN.findall(text, begin.end(), mark.start())) >= mark.start() - begin.end():
            spans.append(Span(NOVEL, begin.start(), mark.end(), begin.start()))
        elif (lines := KEY_LINES.match(text, begin.end())) and KEY_RUN.search(lines[0]):
            spans.append(Span(NOVEL, begin.start(), lines.end(), begin.start()))
    return spans


def without_copies(around: str, candidate: str) -> str:
    """The text with blanks in place of the candidate, so that all else keeps its place."""
    return around.replace(candidate, " " * len(candidate))


def least_bytes(candidate: str) -> float:
    """Marginal bytes from which a string counts as random."""
    return NOVELTY * len(candidate) * next((bits for alphabet, bits in ALPHABETS if alphabet.fullmatch(candidate)), 6.0) / 8


def marginal_bytes(candidate: str, before: str, after: str) -> int:
    """Bytes that the candidate adds to its surroundings when compressed, without the frame's fixed part."""
    primer = zstandard.ZstdCompressionDict(PRIMER + after.encode(errors="replace") + before.encode(errors="replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=9, dict_data=primer, write_content_size=False, write_checksum=False, write_dict_id=False)
    return len(compressor.compress(candidate.encode())) - len(compressor.compress(b""))


def is_name(candidate: str) -> bool:
    """Whether a string is made of words, as names in code are. Random letters of both cases hardly ever are."""
    return sum(map(len, NAME_PART.findall(candidate))) >= NAME_SHARE * len(candidate)


def may_be_random(candidate: str) -> bool:
    """Whether a string mixes digits and letters, or letters of both cases, without being a name."""
    kinds = (any(c.isdigit() for c in candidate), any(c.islower() for c in candidate), any(c.isupper() for c in candidate))
    return sum(kinds) >= 2 and not is_name(candidate)


class Taken:
    """Parts of a text that known spans cover, found by bisection."""

    def __init__(self, spans: list[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted((s.start, s.end) for s in spans):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, start: int, end: int) -> bool:
        at = bisect_right(self.ends, start)
        return at < len(self.starts) and self.starts[at] < end


def novel_spans(text: str, known: list[Span]) -> list[Span]:
    """Strings near sensitive words that their surroundings do not explain, apart from the known spans."""
    taken = Taken(known)
    spans, done = [], 0
    for word in SENSITIVE.finditer(text):
        for m in CANDIDATE.finditer(text, max(done, word.start() - NEAR), min(len(text), word.end() + NEAR)):
            start, end = m.span()
            while start > done and CANDIDATE.match(text[start - 1] * 16):
                start -= 1
            while end < len(text) and CANDIDATE.match(text[end] * 16):
                end += 1
            done = max(done, end)
            if start < m.start() and spans and spans[-1].end > start or taken.meets(start, end):
                continue
            candidate = text[start:end]
            if may_be_random(candidate):
                # copies that the edge of the surroundings would cut are read whole
                reach = AROUND + len(candidate)
                before = without_copies(text[max(0, start - reach) : start], candidate)[-AROUND:]
                after = without_copies(text[end : end + reach], candidate)[:AROUND]
                if marginal_bytes(candidate, before, after) >= least_bytes(candidate):
                    spans.append(Span(NOVEL, start, end, start))
    return spans + further_copies(text, spans, taken)


def further_copies(text: str, spans: list[Span], taken: Taken) -> list[Span]:
    """The same strings elsewhere in the text, alone or assigned to a name, where no sensitive word is near."""
    secrets = {text[s.start : s.end] for s in spans}
    known = {s.start for s in spans}
    copies = []
    for m in CANDIDATE.finditer(text) if secrets else ():
        start = m.start() if m[0] in secrets else m.end() - len(m[0].partition("=")[2])
        if text[start : m.end()] in secrets and start not in known and not taken.meets(start, m.end()):
            copies.append(Span(NOVEL, start, m.end(), start))
    return copies


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def find_secrets(text: str) -> list[Span]:
    """All secrets of a text, by start, then kind."""
    spans = base_spans(text) + key_spans(text)
    return in_order(spans + novel_spans(text, spans))


def hide_secrets(text: str, mask: str = "[secret]") -> str:
    """The text with the value of every secret replaced by the mask."""
    out, done = [], 0
    for value, end in sorted((s.value, s.end) for s in find_secrets(text)):
        if value >= done:
            out += [text[done:value], mask]
        done = max(done, end)
    return "".join(out) + text[done:]


def with_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """All columns plus `secrets`, an array of kind, start, end and value start. Null texts have none.

    An input column named secrets is replaced.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,value:int>>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [s._asdict() for s in find_secrets(t)])

    return documents.withColumn("secrets", found(text_or_empty(text)))


def without_secrets(documents: DataFrame) -> DataFrame:
    """The same rows and columns, with secrets in `text` masked and `n_chars`, if there is one, brought up to date."""

    @F.pandas_udf("string")
    def hidden(texts: pd.Series) -> pd.Series:
        clean = texts.map(lambda t: t if t is None else hide_secrets(t))
        give_back_memory()
        return clean

    kind = {f.name: f.dataType for f in documents.schema}
    clean = documents.withColumn("text", hidden("text"))
    return clean.withColumn("n_chars", F.length("text").cast(kind["n_chars"])) if "n_chars" in kind else clean


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the secrets of every document by kind and list where they stand."""
    found = with_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, (ASSIGN, ACCESS, HEX)),
        F.sha2(written(F.filter("secrets", lambda s: s["kind"] != NOVEL)), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
