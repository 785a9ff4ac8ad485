"""Report line jobs against Python's own string handling on small built rows."""

from __future__ import annotations

import html
import os

import pytest

from telecast.plans.reports import html_pages, html_preview, tsv_cells

from support import dataset


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file string, line_no long, value string")


def test_cells_match_python_strip(spark):
    # invented report lines with outer tabs, blank cells, a carriage return and Unicode space
    rows = [
        ("a", 0, "   \tb  \t  \tc  \t   "),
        ("a", 1, ""),
        ("a", 2, "x\ty\r"),
        ("a", 3, "　lead \tmid\x1f"),
    ]
    got = {r.line_no: r.cells for r in tsv_cells(_lines(spark, rows)).collect()}
    for _, n, v in rows:
        assert got[n] == v.strip().split("\t")
    assert got[0] == ["b  ", "  ", "c"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cells_on_tables(spark, folder):
    df = spark.read.parquet(os.path.join(dataset(folder), "report_lines.parquet"))
    want = {(r.file, r.line_no): r.value.strip().split("\t") for r in df.collect()}
    got = {(r.file, r.line_no): r.cells for r in tsv_cells(df).collect()}
    assert got == want


def test_preview_page_shape(spark):
    rows = [("f", i, f"c{i}\t<b>&") for i in range(250)] + [("g", i, f"v{i}") for i in range(11)]
    pages = {r.file: r.html for r in html_preview(_lines(spark, rows)).collect()}
    kept = [f"c{i}\t<b>&" for i in range(0, 100, 10)]
    body = "".join("<tr>\n" + "".join(f"<td>{html.escape(c, quote=False)}</td>\n" for c in k.split("\t")) + "</tr>\n" for k in kept)
    assert pages["f"] == '<html>\n<head>\n<title>TSV to HTML</title>\n</head>\n<body>\n<table border="1">\n' + body + "</table>\n</body>\n</html>"
    assert pages["g"].count("<tr>") == 2


def test_pages_cover_every_line(spark):
    rows = [("f", i, f"r{i}") for i in range(120)]
    got = {(r.file, r.page): r.html for r in html_pages(_lines(spark, rows)).collect()}
    assert sorted(got) == [("f", 0), ("f", 1), ("f", 2)]
    assert got[("f", 2)].count("<tr>") == 20
    assert got[("f", 0)].startswith('<table border="1">\n<tr>\n<td>r0</td>\n</tr>\n')
