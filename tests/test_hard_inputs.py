"""Inputs that are rare in real feeds but must not break a job. All rows here are made up."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from telecast.functions.text import parse_int_field, strip_outer_space
from telecast.operators.nested import with_validity
from telecast.session import work_path
from telecast.sinks.files import write_csv
from telecast.sources.files import scan_csv, scan_lines

LINES = "file string, line_no long, value string"


def test_times_with_line_ends_are_no_numbers(spark):
    values = spark.createDataFrame([("80000\r",), ("80000\n",), (" 80000 ",)], "t string")
    assert [r[0] for r in values.select(parse_int_field("t")).collect()] == [None, None, 80000]


def test_long_inner_spaces_strip_fast(spark):
    text = " \x1c a" + " " * 60_000 + "b \t\x1f\n"
    assert spark.createDataFrame([(text,)], "t string").select(strip_outer_space("t")).first()[0] == text.strip()


def test_text_after_a_document_is_invalid(spark):
    texts = {'{"a":1}': None, ' {"a":1} ': None, '{"a":1}]': "invalid", '{"a":1}] x': "invalid", '{"a":1}}': "invalid", '{"a":1},{"b":2}': "invalid", '{"a":1,"a":2}': "duplicate_key", "[1]": "not_object", "[1]]": "invalid", "": "invalid", "7": "not_object", '{"a":1} x': "invalid"}
    got = with_validity(spark.createDataFrame([(t,) for t in texts], "doc string")).collect()
    assert {r.doc: r.reason for r in got} == texts


def test_documents_of_any_depth(spark):
    def nested(depth: int) -> str:
        return json.dumps({"a": nested_value(depth - 1), "s": "[{"})

    def nested_value(depth: int):
        return {"a": nested_value(depth - 1)} if depth else 1

    rows = [(n, nested(n)) for n in (1, 9, 25)]
    leaves = with_validity(spark.createDataFrame(rows, "n int, doc string")).select("n", F.explode("_leaves.path").alias("path")).collect()
    assert {(r.n, r.path) for r in leaves} == {(n, p) for n, _ in rows for p in ("s", ".".join("a" * n))}


def test_numbers_keep_their_text(spark):
    doc = r'''{"a":12345678.9,"b": 0.0001 ,"c":-0.12345678901234567890,"d":[1.50,[1e7,"\"5",-2,"\u00017"]],
        "e":"7, 8","\u0001f":"\u00019","g":"\\u00019","h":{"i":1E+2,"j":"-3"},"k":true,"l":null,"m":"","n":123456789012345678901234567890}'''
    got = spark.createDataFrame([(doc,)], "doc string").transform(with_validity).select(F.explode("_leaves").alias("l")).select("l.*").collect()
    numbers = {"a": "12345678.9", "b": "0.0001", "c": "-0.12345678901234567890", "d.0": "1.50", "h.i": "1E+2", "n": "123456789012345678901234567890"}
    strings = {"e": "7, 8", "\x01f": "\x019", "g": "\\u00019", "h.j": "-3", "m": ""}
    assert {r.path: r.text for r in got if r.kind == "number"} == numbers
    assert {r.path: r.text for r in got if r.kind == "string"} == strings
    assert {(r.path, r.kind, r.text) for r in got if r.kind not in ("number", "string")} == {("d.1", "array", r'[1e7,"\"5",-2,"\u00017"]'), ("k", "boolean", "true"), ("l", "null", "")}


def test_file_names_come_back_unchanged(spark, tmp_path):
    names = ["a b.txt", "a+b.txt", "a%20b.txt", "é.txt"]
    for name in names:
        (tmp_path / name).write_text("x\r\r\n")
    assert {tuple(r) for r in scan_lines(spark, str(tmp_path)).collect()} == {(n, 0, "x\r") for n in names}


def test_csv_keeps_line_ends_inside_fields(spark):
    rows = [(1, "a\nb"), (2, "a\rb"), (3, "a\r\nb"), (4, '"\n"'), (5, ""), (6, None), (7, " x "), (8, "\r"), (9, "plain"), (10, "a,b\n")]
    frame = spark.createDataFrame(rows, "id long, code string")
    path = write_csv(frame, work_path(spark, "csv_line_ends"))
    assert sorted(map(tuple, scan_csv(spark, path, frame.schema).collect())) == rows
