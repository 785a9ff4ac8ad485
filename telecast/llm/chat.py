"""Conversations as training text: one string each, with the parts to learn from marked.

A turn reads ``<|turn|>role<|text|>text<|end|>``. Neighbouring turns of one
role share a turn, with ``<|more|>`` between their texts. Control strings
inside roles and texts get a backslash after their first character (and one
more if they have some), so the result can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"
#: Strings that a tokenizer may read as control tokens, after their first character.
CONTROL = r"(/?s>|/?INST\]|</?SYS>>|\|[A-Za-z_]+\|>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def _blocks(turns: Column) -> Column:
    """Sorted turns cut wherever the role changes."""
    starts = F.filter(F.sequence(F.lit(1), F.size(turns)), lambda i: (i == 1) | (F.get(turns, i - 1)["role"] != F.get(turns, i - 2)["role"]))
    return F.transform(
        F.array(starts),
        lambda s: F.transform(s, lambda start, i: F.slice(turns, start, F.coalesce(F.get(s, i + 1), F.size(turns) + 1) - start)),
    )[0]


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conv_id with `formatted` and `loss_spans`, from rows of conv_id, turn, role, text.

    Turns are sorted by number, then role and text; a null turn number comes
    first. Repeated rows stay. Null roles and texts count as empty. Other
    columns are ignored. `loss_spans` holds start and length, in characters
    from 0, of every assistant text within `formatted`.
    """
    turn = F.struct("turn", *[escape(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in ("role", "text")])
    merged = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select("conv_id", _blocks(F.col("turns")).alias("blocks"))

    def written(block: Column) -> Column:
        return F.concat(F.lit(TURN), block[0]["role"], F.lit(TEXT), F.array_join(F.transform(block, lambda t: t["text"]), MORE), F.lit(END))

    #: The pieces between which the string can be cut: what stands before each text, and the text.
    pieces = F.flatten(
        F.transform(
            "blocks",
            lambda block: F.transform(
                block,
                lambda t, i: F.struct(
                    F.when(i == 0, F.length(t["role"]) + len(TURN + TEXT)).otherwise(len(MORE)).alias("before"),
                    F.length(t["text"]).alias("length"),
                    F.when(i == F.size(block) - 1, len(END)).otherwise(0).alias("after"),
                    (t["role"] == "assistant").alias("learn"),
                ),
            ),
        )
    )
    none = F.array().cast("array<struct<start:int,length:int>>")
    spans = F.aggregate(
        pieces,
        F.struct(F.lit(0).alias("end"), none.alias("spans")),
        lambda done, p: F.struct(
            (done["end"] + p["before"] + p["length"] + p["after"]).alias("end"),
            F.when(p["learn"], F.concat(done["spans"], F.array(F.struct((done["end"] + p["before"]).alias("start"), p["length"].alias("length"))))).otherwise(done["spans"]).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return merged.select("conv_id", F.array_join(F.transform("blocks", written), "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as array<struct<role, text>> with merged turns apart again."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>", -1), lambda b: b != "")
    parts = F.transform(blocks, lambda b: F.split(F.substr(b, F.lit(len(TURN) + 1)), r"<\|text\|>", 2))
    return F.flatten(F.transform(parts, lambda p: F.transform(F.split(p[1], r"<\|more\|>", -1), lambda t: F.struct(unescape(p[0]).alias("role"), unescape(t).alias("text")))))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, in order, with control strings as they were."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")
