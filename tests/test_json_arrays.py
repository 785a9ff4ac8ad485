"""JSON-array files against Python's reader, whatever the size of the ranges."""

from __future__ import annotations

import json
import random

import pytest

from telecast.sources.json_arrays import scan_json_array

GOOD = {
    "empty.json": "[]",
    "spaces.json": " \n[ \t]\n",
    "one.json": '[{"a": 1}]',
    "tricky.json": r'[{"b": "x,]}\"", "a": [1, {"c": "\\"}]}, "a, \"b\" [", 0.10, 12345678.9, 1E5, null, [1, [2, 3]], {}, {"a,b": 1, "A": 2}, "\\\\", -0.0]',
    "lines.json": '[\n{"n": 1},\n{"n": 1}\n]\n',
}
BAD = {
    "no+th ing.json": "", "blank.json": " ", "object.json": '{"a": [1, 2]}', "two.json": "[1] , [2]", "end.json": "[1, 2],", "comma.json": "[1, 2,]", "gap.json": "[1,, 2]",
    "open.json": "[1, 2", "unopened.json": "1, 2]", "string.json": '[1, "a]', "tail.json": "[1, 2] 3", "closed.json": "[1], 2]", "word.json": "[1, nope]", "number.json": "[01]",
}


def read(spark, folder, files):
    for name, text in files.items():
        (folder / name).write_text(text, encoding="utf-8")
    elements, rejected = scan_json_array(spark, str(folder))
    got = {}
    for r in elements.collect():
        got.setdefault(r["file"], {})[r["pos"]] = r
    return got, {r["file"] for r in rejected.collect()}


def assert_read(got, files):
    for name, text in files.items():
        want = json.loads(text)
        rows = got.get(name, {})
        assert sorted(rows) == list(range(len(want))), name
        for pos, value in enumerate(want):
            assert json.loads(rows[pos]["doc"]) == value
            assert rows[pos]["members"] == (sorted(value) if isinstance(value, dict) else None)


def test_elements_keep_their_text_and_bad_files_are_listed(spark, tmp_path):
    got, rejected = read(spark, tmp_path, GOOD | BAD)
    assert_read(got, GOOD)
    assert [got["tricky.json"][i]["doc"] for i in (2, 3, 4, 10)] == ["0.10", "12345678.9", "1E5", "-0.0"]
    assert rejected == set(BAD) and not rejected & set(got)


def test_repeated_member_names_stay(spark, tmp_path):
    got, _ = read(spark, tmp_path, {"a.json": '[{"a": 1, "b": 2, "a": 3}]'})
    assert got["a.json"][0]["members"] == ["a", "a", "b"]


@pytest.mark.parametrize("size", [7, 100, 5_000])
def test_range_size_does_not_matter(spark, tmp_path, size):
    draw = random.Random(size)
    letters = ['"', ",", "\\", "[", "]", "{", "}", "é", "x", "\n", ":"]

    def value(depth):
        kind = draw.randrange(6 if depth < 3 else 3)
        if kind < 2:
            return "".join(draw.choice(letters) for _ in range(draw.randrange(12)))
        if kind == 2:
            return draw.choice([1, 2.5, None, True])
        if kind == 3:
            return [value(depth + 1) for _ in range(draw.randrange(4))]
        return {value(3) if isinstance(value(3), str) else f"k{i}": value(depth + 1) for i in range(draw.randrange(4))}

    files = {f"{i}.json": json.dumps([value(0) for _ in range(60)], ensure_ascii=i % 2 == 0) for i in range(2)}
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", max(size, max(map(len, files.values())) // 12))
        spark.conf.set("spark.sql.files.openCostInBytes", 0)
        got, rejected = read(spark, tmp_path, files)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert not rejected
    assert_read(got, files)
