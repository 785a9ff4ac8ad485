"""Typed nested records as a flat table, against flattening each record in Python."""

from __future__ import annotations

import pytest

from telecast.operators.typed import flatten_records

SCHEMA = "id int, name string, stats struct<hp long, `odd.name` string, deep struct<xs array<array<int>>>>, links array<struct<to string, id long>>, moves array<string>, tags map<string, int>"
ROWS = [
    (1, "a", (0, None, ([[1, None], None, [3]],)), [("b", 2), None, ("", None)], ["x", None, None], {"k": 1}),
    (2, None, None, None, [], None),
    (3, "", (None, "", ([],)), [], [None, "y"], {}),
    (4, None, (None, None, None), [(None, None)] * 5, None, None),
]


def leaves(value, name):
    if isinstance(value, (list, tuple)):
        names = value.__fields__ if hasattr(value, "__fields__") else range(len(value))
        for key, v in zip(names, value):
            yield from leaves(v, f"{name}.{key}")
    elif value is not None:
        yield name, value


def test_equals_flattening_each_record(spark):
    records = spark.createDataFrame(ROWS, SCHEMA)
    flat = flatten_records(records, keys=["id"])
    want = [{k: v for name in records.columns for k, v in leaves(r[name], name)} for r in records.collect()]
    got = [{k: v for k, v in zip(flat.columns, r) if v is not None} for r in flat.collect()]
    assert got == want
    assert set(flat.columns) == {k for r in want for k in r} | {"id", "tags"}
    types = {f.name: f.dataType.simpleString() for f in flat.schema}
    assert types["stats.hp"] == types["links.0.id"] == "bigint" and types["moves.1"] == "string" and types["stats.deep.xs.0.0"] == "int"


def test_no_records_and_records_without_values(spark):
    assert flatten_records(spark.createDataFrame([], SCHEMA), keys=["id", "moves"]).columns == ["id"]
    nothing = flatten_records(spark.createDataFrame([(7, None, None, None, None, None)] * 2, SCHEMA), keys=["id"])
    assert [tuple(r) for r in nothing.collect()] == [(7,)] * 2


def test_too_many_columns_and_equal_names_fail_clearly(spark):
    with pytest.raises(ValueError, match="more than 9 columns"):
        flatten_records(spark.createDataFrame([(["x"] * 10,)], "xs array<string>"), max_columns=9)
    with pytest.raises(ValueError, match="'a.b'"):
        flatten_records(spark.createDataFrame([((1,), 2)], "a struct<b int>, `a.b` int"))
