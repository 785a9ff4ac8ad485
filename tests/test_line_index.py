"""Lines fetched through a stored index."""

from __future__ import annotations

from telecast.sources.line_index import index_lines, read_line


def test_index_and_single_lines(spark, tmp_path):
    lines = [f"Zeile {i} é" + "x" * (i % 90) + "\r" * (i % 7 == 0) for i in range(2_345)]
    files = {"a b.txt": "\n".join(lines) + "\n", "one+é.txt": "no newline", "blank.txt": "\n\n"}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", 9_000)
        index = index_lines(spark, str(tmp_path), every=100)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {(r["file"], r["line_no"]): (r["byte_offset"], r["value"]) for r in index.collect()}
    want = {("one+é.txt", 0): (0, "no newline"), ("blank.txt", 0): (0, "")}
    want |= {("a b.txt", i): (len("".join(x + "\n" for x in lines[:i]).encode()), lines[i]) for i in range(0, len(lines), 100)}
    assert got == want
    for i in (0, 1, 99, 100, 1_234, 2_344):
        assert read_line(index, "a b.txt", i) == lines[i]
    assert read_line(index, "blank.txt", 1) == "" and read_line(index, "one+é.txt", 0) == "no newline"
    assert [read_line(index, f, i) for f, i in (("a b.txt", 2_345), ("blank.txt", 2), ("one+é.txt", -1), ("none", 0))] == [None] * 4
