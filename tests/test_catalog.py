"""Catalog jobs against the plain-Python oracle and a hand-worked case."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import catalog_oracle as oracle
from telecast.operators.nested import flatten_structs, max_nesting_depth, nesting_depth, with_refusal, with_validity
from telecast.plans import catalog

from support import dataset

# Invented catalog records (no real creatures): objects, arrays, nulls and parentheses.
GOLDEN = [
    (1, '{"name":"Zed (Ace)","id":1,"tags":["x (y)","z"],"stats":{"hp":0,"len":"2 ft (0.6 m)"},"ok":true,"note":null}'),
    (2, '{"name":"Bo","id":2,"next":[{"to":"lvl (3)"}],"stats":{"hp":0},"ok":null,"extra":{}}'),
    (3, '{"id":0,"tags":[],"ok":false,"blank":"()"}'),
]


def _docs(spark, rows):
    return spark.createDataFrame([(i, "f.json", i, d) for i, d in rows], "doc_id long, file string, pos int, doc string")


def _report(spark, rows):
    valid = with_validity(_docs(spark, rows)).filter(F.col("reason").isNull())
    return [r.line for r in catalog.aligned_report(valid).orderBy("row_no").collect()]


def test_golden_report(spark):
    lines = _report(spark, GOLDEN)
    assert lines[0].split("\t")[0].strip() == "name"
    assert [c.strip() for c in lines[0].split("\t")] == ["name", "id", "next.0.to", "ok", "stats.len", "tags.0", "tags.1"]
    assert [len(c) for c in lines[0].split("\t")] == [9, 7, 14, 10, 14, 11, 11]
    assert all(len(x) == 82 for x in lines)
    assert [c.strip() for c in lines[1].split("\t")] == ["", "0", "", "False", "", "", ""]
    assert [c.strip() for c in lines[2].split("\t")] == ["Ace", "1", "", "True", "0.6 m", "x (y)", "z"]
    assert [c.strip() for c in lines[3].split("\t")] == ["Bo", "2", "3", "None", "", "", ""]


def test_reject_reasons(spark):
    # invented documents, one per way of being rejected or accepted
    rows = [
        (1, '{"a": 1, "a": 2}'),
        (2, '{"a": [1, 2'),
        (3, "[1, 2]"),
        (4, '{"a": 1} x'),
        (5, '{"stats.hp": 1, "stats": {"hp": 2}}'),
        (6, '{"Name": 1, "name": 2}'),
        (7, "{'a': 1}"),
        (8, '{"a": NaN}'),
        (9, '{"a": {"b": 1, "b": 2}}'),
        (10, '{"a": [1], "a.0": 2}'),
        (11, "{}"),
        (12, '[{"a": 1, "a": 2}]'),
        (13, '{"a": "x\u0001"}'),
        (14, '  {"a": 1}\n'),
        (15, '"just text"'),
        (16, '{"a": [1, 2], "b": {"c": {}}, "d": []}'),
    ]
    got = {r.doc_id: r.reason for r in with_validity(_docs(spark, rows)).collect()}
    want = {i: oracle.classify(d)[0] for i, d in rows}
    assert got == want
    assert got[1] == "duplicate_key" and got[5] == "collision" and got[6] is None and got[11] is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_leaves_match_oracle(spark, folder):
    df = spark.read.parquet(os.path.join(dataset(folder), "catalog_docs.parquet"))
    docs = [(r.doc_id, r.doc) for r in df.collect()]
    want_reasons = {}
    want_leaves = set()
    for doc_id, text in docs:
        reason, lv = oracle.classify(text)
        if reason:
            want_reasons[doc_id] = reason
        else:
            want_leaves.update((doc_id, *leaf) for leaf in lv)
    got_reasons = {r.doc_id: r.reason for r in catalog.catalog_rejects(spark, dataset(folder)).collect()}
    assert got_reasons == want_reasons
    got_leaves = {tuple(r) for r in catalog.catalog_leaves(spark, dataset(folder)).collect()}
    assert got_leaves == want_leaves


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_matches_oracle(spark, folder):
    data_dir = dataset(folder)
    df = spark.read.parquet(os.path.join(data_dir, "catalog_docs.parquet"))
    kept, lines, order, prof = oracle.report([(r.doc_id, r.doc) for r in df.collect()])
    got_lines = [(r.row_no, r.line) for r in catalog.catalog_aligned_report(spark, data_dir).orderBy("row_no").collect()]
    assert got_lines == lines
    got_order = sorted((r.doc_id, r.row_no, r.sort_name) for r in catalog.catalog_name_order(spark, data_dir).collect())
    assert got_order == sorted(order)
    got_cols = [(r.position, r.path) for r in catalog.catalog_column_order(spark, data_dir).orderBy("position").collect()]
    assert got_cols == [(i, p) for i, (p, _) in enumerate(kept)]
    got_prof = {r.path: (r.truthy, r.width) for r in catalog.catalog_column_profile(spark, data_dir).collect()}
    assert got_prof == {p: (t, w + 5) for p, (t, w) in prof.items()}
    empty = {r.path for r in catalog.catalog_empty_paths(spark, data_dir).collect()}
    assert empty == {p for p, (t, _) in prof.items() if not t}


def test_wide_records_have_every_kept_column(spark):
    data_dir = dataset("sf0.001")
    kept = [r.path for r in catalog.catalog_column_order(spark, data_dir).collect()]
    rows = catalog.catalog_wide_records(spark, data_dir).collect()
    assert rows and all(sorted(r.cells) == sorted(kept) for r in rows)


def test_link_depth_chains_and_cycles(spark, tmp_path):
    # invented creatures: 1 -> 2 -> 3, 5 <-> 6 cycle feeding 7, 8 alone, 9 with parents 4 and 1
    rows = [
        (1, '{"id": 1, "evolutions": [{"id": 2}, {"id": 9}]}'),
        (2, '{"id": 2, "evolutions": [{"id": 3}]}'),
        (3, '{"id": 3, "evolutions": []}'),
        (4, '{"id": 4, "evolutions": [{"id": 9}]}'),
        (5, '{"id": 5, "evolutions": [{"id": 6}]}'),
        (6, '{"id": 6, "evolutions": [{"id": 5}, {"id": 7}]}'),
        (7, '{"id": 7}'),
        (8, '{"id": 8, "evolutions": [{"id": 99}]}'),
        (9, '{"id": 9}'),
        (10, '{"id": "10"}'),
    ]
    path = str(tmp_path / "catalog_docs.parquet")
    _docs(spark, rows).write.parquet(path)
    got = {r.creature_id: (r.root, r.depth) for r in catalog.catalog_link_depth(spark, str(tmp_path)).collect()}
    assert got == {
        1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (4, 0), 5: (None, None), 6: (None, None),
        7: (None, None), 8: (8, 0), 9: (1, 1),
    }


def test_reports_per_file_match_oracle(spark):
    data_dir = dataset("sf0.001")
    df = spark.read.parquet(os.path.join(data_dir, "catalog_docs.parquet"))
    by_file = {}
    for r in df.collect():
        by_file.setdefault(r.file, []).append((r.doc_id, r.doc))
    want = set()
    for f, docs in by_file.items():
        _, lines, order, _ = oracle.report(docs)
        if order:
            want.update((f, n, line) for n, line in lines)
    got = {tuple(r) for r in catalog.catalog_reports_per_file(spark, data_dir).select("file", "row_no", "line").collect()}
    assert got == want


def test_duplicate_docs(spark, tmp_path):
    # invented document texts with exact and near repeats
    rows = [(1, '{"a":1}'), (2, '{"a":1}'), (3, '{"a": 1}'), (4, "not json"), (5, "not json"), (6, '{"a":1}')]
    docs = _docs(spark, rows)
    path = str(tmp_path)
    docs.write.mode("errorifexists").parquet(os.path.join(path, "catalog_docs.parquet"))
    got = sorted(tuple(r) for r in catalog.catalog_duplicate_docs(spark, path).collect())
    assert got == [(1, 3), (4, 2)]


def test_path_fill_rate(spark):
    data_dir = dataset("sf0.001")
    df = spark.read.parquet(os.path.join(data_dir, "catalog_docs.parquet"))
    docs = [(r.doc_id, r.doc) for r in df.collect()]
    kept, _, order, _ = oracle.report(docs)
    counts = {}
    for _, text in docs:
        reason, lv = oracle.classify(text)
        if reason is None:
            for p, *_ in lv:
                counts[p] = counts.get(p, 0) + 1
    got = {r.path: (r.records, round(r.fill_rate, 9)) for r in catalog.catalog_path_fill_rate(spark, data_dir).collect()}
    assert got == {p: (counts[p], round(counts[p] / len(order), 9)) for p, _ in kept}


def test_html_preview_of_the_report(spark):
    data_dir = dataset("sf0.001")
    df = spark.read.parquet(os.path.join(data_dir, "catalog_docs.parquet"))
    _, lines, _, _ = oracle.report([(r.doc_id, r.doc) for r in df.collect()])
    rows = ""
    for n, line in lines:
        if n < 100 and n % 10 == 0:
            cells = line.strip().split("\t")
            esc = [c.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;") for c in cells]
            rows += "<tr>\n" + "".join(f"<td>{c}</td>\n" for c in esc) + "</tr>\n"
    want = '<html>\n<head>\n<title>TSV to HTML</title>\n</head>\n<body>\n<table border="1">\n' + rows + "</table>\n</body>\n</html>"
    got = [r.html for r in catalog.catalog_html_preview(spark, data_dir).collect()]
    assert got == [want]


def test_nesting_depth_counts_brackets_outside_strings(spark):
    # invented documents: brackets inside strings and escaped quotes must not count
    docs = ['{"a":1}', '{"a":[{"b":"[{x}]"}]}', "{}", '{"a":[[1,[2]],{}]}', '{"k\\\\":"}{"}']
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    assert [r[0] for r in df.select(nesting_depth("doc")).collect()] == [1, 3, 1, 4, 1]
    assert max_nesting_depth(df) == 4
    catalog_df = spark.read.parquet(os.path.join(dataset("sf0.001"), "catalog_docs.parquet"))
    depth = max_nesting_depth(catalog_df)
    got = {tuple(r) for r in catalog.explode_leaves(with_validity(catalog_df, max_depth=depth)).collect()}
    assert got == {tuple(r) for r in catalog.catalog_leaves(spark, dataset("sf0.001")).collect()}


def test_typed_and_schemaless_flattening_agree(spark):
    # invented uniform records: objects of strings and integers only, no nulls or arrays
    rows = [(1, "Zed", 3, "x", 7), (2, "Bo", 4, "y", 0)]
    typed = spark.createDataFrame(rows, "id long, name string, a int, b string, c int").selectExpr(
        "id AS doc_id", "named_struct('name', name, 'stats', named_struct('a', a, 'deep', named_struct('b', b, 'c', c))) AS rec"
    )
    flat = flatten_structs(typed.select("doc_id", "rec.*"))
    got_typed = set()
    for r in flat.collect():
        for k, v in r.asDict().items():
            if k != "doc_id":
                got_typed.add((r.doc_id, k, str(v)))
    docs = typed.select("doc_id", F.to_json("rec").alias("doc"))
    leaves = catalog.explode_leaves(with_validity(docs)).collect()
    assert {(r.doc_id, r.path, r.text) for r in leaves} == got_typed
    assert isinstance(typed.schema["rec"].dataType, StructType)


def test_refusal_needs_no_leaves(spark):
    # made-up documents
    docs = ['{"a": 1}', '{"a": 1, "a": 2}', "[1]", '{"a": 1} 2', '{"a": {"b": 1}, "a.b": 2}']
    refused = with_refusal(spark.createDataFrame(list(enumerate(docs)), "doc_id int, doc string"), "why").orderBy("doc_id")
    assert [r.why for r in refused.collect()] == [None, "duplicate_key", "not_object", "invalid", None]
    assert "_leaves" not in refused.columns
