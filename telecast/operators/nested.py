"""Nested JSON documents of any shape: validity, flattening to leaves, report cells.

A document is flattened inside its own row, with no shuffle: the leaves are
an ``array<struct<path, kind, text, in_array>>`` built one nesting level at
a time with higher-order functions. Each level parses an open node twice
with Spark's JSON reader, once into strings (which gives nested values as
compact JSON) and once into variants (which tells strings, booleans and nulls
apart). Leaves pass through later levels unchanged. ``max_nesting_depth``
measures how many levels the documents need.

The reader would write numbers anew (``12345678.9`` as ``1.23456789E7``), so
they are put in quotes first, behind a marker that is taken off the leaves.

Path rules: a top-level member's path is its name; an object member adds
``.name`` and an array element adds ``.i``. Objects and arrays are walked,
except that an array directly inside an array is one leaf, even when empty.
An empty object or array that is not inside an array yields no leaf.

Per-document checks (collisions, duplicate keys) therefore need no grouping
either, and a hot document is just one larger row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telecast.functions.text import clean_cell, extract_parenthesized

_MAP_TEXT = "map<string,string>"
_MAP_VARIANT = "map<string,variant>"
_ARRAY_TEXT = "array<string>"
_ARRAY_VARIANT = "array<variant>"

#: Nesting levels that one expression flattens; deeper documents take several steps.
LEVELS_AT_ONCE = 8

REJECT_REASONS = ("invalid", "not_object", "duplicate_key", "collision")


#: Stands before each number. Where a document has this character itself, _OWN follows it.
_NUMBER, _OWN = "\u0001", "\u0002"
_NEXT_NUMBER = r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


def _with_marked_numbers(doc: Column) -> Column:
    # few documents have the character themselves, and the search for the others is slow
    own = F.regexp_replace(doc, r"(?<!\\)((?:\\\\)*+)\\u0001", r"$1\\u0001\\u0002")
    own = F.when(doc.contains(r"\u0001"), own).otherwise(doc)
    return F.regexp_replace(own, _NEXT_NUMBER, r'$1"\\u0001$2"')


def _without_marks(text: Column) -> Column:
    return F.replace(text, F.lit(_NUMBER + _OWN), F.lit(_NUMBER))


def _as_written(kind: Column, text: Column) -> Column:
    """A leaf's text without markers. In an array's JSON text they are escape sequences."""
    array = F.regexp_replace(text, r'"\\u0001(-?[0-9][0-9.eE+-]*+)"', "$1")
    return (
        F.when(kind == "number", F.substr(text, F.lit(2)))
        .when(kind == "array", F.replace(array, F.lit(r"\u0001\u0002"), F.lit(r"\u0001")))
        .otherwise(_without_marks(text))
    )


def _kind_of(v: Column, text: Column) -> Column:
    def kind(s: Column) -> Column:
        return (
            F.when(s.isNull() | (s == "VOID"), F.lit("null"))
            .when(s == "STRING", F.when(text.rlike(f"^{_NUMBER}[^{_OWN}]"), F.lit("number")).otherwise(F.lit("string")))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array"))
        )

    # only the head of the type name matters; bind it once instead of once per branch
    head = F.substring(F.schema_of_variant(v), 1, 7)
    return F.element_at(F.transform(F.array(head), kind), 1)


def _node(path: Column, kind: Column, text: Column, in_array: bool) -> Column:
    is_open = (kind == "object") | ((kind == "array") & F.lit(not in_array))
    return F.struct(
        path.alias("path"),
        kind.alias("kind"),
        text.alias("text"),
        F.lit(in_array).alias("in_array"),
        is_open.alias("open"),
    )


def _children(n: Column) -> Column:
    members = F.zip_with(
        F.map_entries(F.from_json(n["text"], _MAP_TEXT)),
        F.map_values(F.from_json(n["text"], _MAP_VARIANT)),
        lambda e, v: _node(F.concat_ws(".", n["path"], _without_marks(e["key"])), _kind_of(v, e["value"]), e["value"], False),
    )
    elements = F.transform(
        F.zip_with(
            F.from_json(n["text"], _ARRAY_TEXT),
            F.from_json(n["text"], _ARRAY_VARIANT),
            lambda t, v: F.struct(t.alias("t"), _kind_of(v, t).alias("k")),
        ),
        lambda z, i: _node(F.concat_ws(".", n["path"], i.cast("string")), z["k"], z["t"], True),
    )
    return F.when(n["kind"] == "object", members).otherwise(elements)


def _root(doc: Column) -> Column:
    return F.array(_node(F.lit(None).cast("string"), F.lit("object"), _with_marked_numbers(doc), False))


def _deeper(nodes: Column, levels: int) -> Column:
    for _ in range(levels):
        nodes = F.flatten(F.transform(nodes, lambda n: F.when(n["open"], _children(n)).otherwise(F.array(n))))
    return nodes


def leaf_array(doc: Column | str, max_depth: int) -> Column:
    """All leaves of a JSON object document as an array of (path, kind, text, in_array).

    ``text`` is a string's value, a number as written, ``true``/``false``, ''
    for null, and compact JSON for an array leaf. Raises at run time if the
    document nests deeper than ``max_depth``.
    """
    return _leaves_of(_deeper(_root(F.col(doc) if isinstance(doc, str) else doc), max_depth))


def _leaves_of(nodes: Column) -> Column:
    too_deep = F.raise_error(F.lit("document nests deeper than was flattened")).cast(_LEAF)
    return F.transform(nodes, lambda n: F.when(n["open"], too_deep).otherwise(_as_leaf(n)))


_LEAF = "struct<path:string,kind:string,text:string,in_array:boolean>"


def _as_leaf(n: Column) -> Column:
    return F.struct(
        n["path"].alias("path"),
        n["kind"].alias("kind"),
        F.coalesce(_as_written(n["kind"], n["text"]), F.lit("")).alias("text"),
        n["in_array"].alias("in_array"),
    )


# ---------------------------------------------------------------- fixed-shape records


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Typed form for records of a fixed shape: nested struct fields become ``parent.child`` columns.

    One ``select`` of field references planned from the schema alone, so it
    costs nothing beyond reading the columns. Arrays and maps stay as they are
    (their element counts vary by record; ``leaf_array`` handles those).
    """
    out = []

    def walk(col: Column, name: str, dtype) -> None:
        if isinstance(dtype, StructType) and dtype.fields:
            for f in dtype.fields:
                walk(col.getField(f.name), f"{name}{sep}{f.name}", f.dataType)
        elif not (isinstance(dtype, StructType) and not dtype.fields):
            out.append(col.alias(name))

    for f in df.schema.fields:
        walk(F.col(f"`{f.name}`"), f.name, f.dataType)
    return df.select(*out)


# ---------------------------------------------------------------- nesting depth

_JSON_STRING = r'(?s)"(?:[^"\\]++|\\.)*+"'


def nesting_depth(doc: Column | str) -> Column:
    """Bracket nesting depth of a JSON text: 1 for a flat object.

    Strings are removed first, so brackets inside them do not count; then
    opening and closing brackets are counted up and down.
    """
    d = F.col(doc) if isinstance(doc, str) else doc
    brackets = F.translate(F.regexp_replace(F.regexp_replace(d, _JSON_STRING, ""), r"[^\[\]{}]++", ""), "[]", "{}")
    level = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))

    def step(s: Column, run: Column) -> Column:
        # each run is some opening brackets followed by some closing ones
        top = s["now"] + F.length(F.replace(run, F.lit("}"), F.lit("")))
        return F.struct((top - F.length(F.replace(run, F.lit("{"), F.lit("")))).alias("now"), F.greatest(s["most"], top).alias("most"))

    return F.aggregate(F.regexp_extract_all(brackets, F.lit(r"\{++\}*+|\}++"), F.lit(0)), level, step, lambda s: s["most"])


def max_nesting_depth(docs: DataFrame, doc: str = "doc") -> int:
    """The deepest bracket nesting among the documents that are valid JSON, and 1 at least."""
    ok = docs.filter(F.try_parse_json(F.col(doc)).isNotNull())
    return max(1, int(ok.agg(F.max(nesting_depth(doc))).first()[0] or 1))


# ---------------------------------------------------------------- validity


# Strict JSON reader options: RFC 8259 syntax only.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}
_SYNTAX_PROBE = "struct<_unused_member:string,_syntax_error:string>"


def _object_syntax_ok(text: Column) -> Column:
    opts = dict(STRICT_JSON, mode="PERMISSIVE", columnNameOfCorruptRecord="_syntax_error")
    return F.from_json(text, _SYNTAX_PROBE, opts)["_syntax_error"].isNull()


def is_one_json_value(text: Column) -> Column:
    """Whether the text is one JSON value with nothing after it. False for null.

    In brackets it must count as one element. A stray closing bracket would end
    that array early, so it must also be well-formed as an object's member.
    """
    one_element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(one_element & _object_syntax_ok(F.concat(F.lit('{"v":'), text, F.lit("}"))), F.lit(False))


def with_refusal(docs: DataFrame, name: str, doc: str = "doc") -> DataFrame:
    """Add the reason for which a document is refused before it is flattened, null if there is none."""
    d = F.col(doc)
    one_value = is_one_json_value(d)
    strict = F.try_parse_json(d)
    checked = docs.withColumn("_one", one_value).withColumn("_strict", strict)
    object_syntax_ok = _object_syntax_ok(d)
    array_syntax_ok = F.from_json(d, "array<string>", STRICT_JSON).isNotNull()
    refused = (
        F.when(object_syntax_ok, F.lit("duplicate_key"))
        .when(array_syntax_ok, F.lit("not_object"))
        .otherwise(F.lit("invalid"))
    )
    pre = (
        F.when(~F.col("_one"), F.lit("invalid"))
        .when(F.col("_strict").isNull(), refused)
        .when(~F.schema_of_variant(F.col("_strict")).startswith("OBJECT"), F.lit("not_object"))
    )
    return checked.withColumn(name, pre).drop("_one", "_strict")


def with_validity(docs: DataFrame, doc: str = "doc", max_depth: int | None = None) -> DataFrame:
    """Add ``reason`` (null if valid) and ``_leaves`` (the leaves of a valid document, else null).

    Reasons, first that applies: 'invalid' (not one complete JSON value),
    'not_object', 'duplicate_key' (an object repeats a member name), and
    'collision' (two leaves get the same path, e.g. a member "stats.hp" beside
    stats: {hp}). Three of Spark's readers decide it together:

    - the text is read as the only element of an array and as the only member
      of an object, which fails unless it is exactly one value;
    - the variant parser is strict and refuses repeated member names;
    - the struct reader with strict options and a corrupt-record column says
      whether an object is well-formed JSON while skipping its members, so a
      document refused only for repeated names is told apart from bad syntax.

    The leaves are computed once per document and bound to a lambda variable
    for the collision test, so the plan never repeats the flattening. As many
    levels are flattened as the deepest document has; one scan measures that
    first unless ``max_depth`` is given.
    """
    if max_depth is None:
        max_depth = max_nesting_depth(docs, doc)
    checked = with_refusal(docs, "_pre", doc)
    d = F.col(doc)

    def decide(leaves: Column) -> Column:
        paths = F.transform(leaves, lambda x: x["path"])
        collide = F.size(F.array_distinct(paths)) < F.size(paths)
        reason = F.when(F.col("_pre").isNotNull(), F.col("_pre")).when(collide, F.lit("collision"))
        return F.struct(reason.alias("reason"), F.when(reason.isNull(), leaves).alias("leaves"))

    nodes = F.when(F.col("_pre").isNull(), _root(d))
    while max_depth > LEVELS_AT_ONCE:
        # a generator keeps the optimizer from joining the steps into one huge expression
        checked = checked.withColumn("_nodes", F.explode_outer(F.array(_deeper(nodes, LEVELS_AT_ONCE))))
        nodes = F.col("_nodes")
        max_depth -= LEVELS_AT_ONCE
    bound = F.transform(F.array(_leaves_of(_deeper(nodes, max_depth))), decide)
    verdict = checked.withColumn("_v", F.element_at(bound, 1)).drop("_pre", "_nodes")
    cols = [c for c in verdict.columns if c != "_v"]
    return verdict.select(*cols, F.col("_v.reason").alias("reason"), F.col("_v.leaves").alias("_leaves"))


def rows_where(df: DataFrame, cond: Column) -> DataFrame:
    """Keep rows meeting ``cond`` through a generator instead of a filter.

    A filter would be pushed below the projection that computes its inputs
    and repeat that (expensive) computation; an outer generator evaluates it
    once, and the null check on its output cannot be pushed below it.
    """
    kept = F.explode_outer(F.when(cond, F.array(F.struct(*[F.col(c) for c in df.columns]))))
    return df.select(kept.alias("_r")).filter(F.col("_r").isNotNull()).select("_r.*")


# ---------------------------------------------------------------- report cells


def report_cell(leaf: Column) -> Column:
    """How a leaf shows in the aligned report.

    Strings that are object members show the inside of their first ``(...)``;
    numbers as written; booleans True/False; null None; array leaves compact
    JSON; tabs and line breaks become spaces.
    """
    kind, text = leaf["kind"], leaf["text"]
    shown = (
        F.when((kind == "string") & ~leaf["in_array"], extract_parenthesized(text))
        .when(kind == "boolean", F.when(text == "true", F.lit("True")).otherwise(F.lit("False")))
        .when(kind == "null", F.lit("None"))
        .otherwise(text)
    )
    return clean_cell(shown)


def truthy(leaf: Column) -> Column:
    """False for null, '' (after parenthesis extraction), zero numbers, false and empty nested arrays."""
    kind, text = leaf["kind"], leaf["text"]
    return (
        F.when(kind == "null", F.lit(False))
        .when(kind == "boolean", text == "true")
        .when(kind == "number", F.coalesce(text.try_cast("double") != 0, F.lit(True)))
        .when(kind == "array", text != "[]")
        .when(~leaf["in_array"], extract_parenthesized(text) != "")
        .otherwise(text != "")
    )


def name_cell(leaves: Column, name: str = "name") -> Column:
    """The record's sort name: its ``name`` cell if that is a string, number or boolean, else ''."""
    hit = F.filter(leaves, lambda x: (x["path"] == name) & (x["kind"] != "null"))
    return F.coalesce(F.try_element_at(F.transform(hit, report_cell), F.lit(1)), F.lit(""))
