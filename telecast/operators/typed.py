"""Typed nested records as one flat table: a column per value that some record has."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

MAX_COLUMNS = 20_000


def _field(name: str) -> Callable[[Column], Column]:
    return lambda value: value.getField(name)


def _array_lengths(values: Column, dtype: DataType, path: tuple) -> Iterator[tuple[tuple, Column]]:
    """(path, longest array in the row) of each array type, where `values` holds all values at that place of the schema."""
    if isinstance(dtype, StructType):
        for field in dtype.fields:
            yield from _array_lengths(F.transform(values, _field(field.name)), field.dataType, (*path, field.name))
    elif isinstance(dtype, ArrayType):
        yield path, F.array_max(F.transform(values, F.size))
        yield from _array_lengths(F.flatten(F.filter(values, lambda v: v.isNotNull())), dtype.elementType, (*path, "[]"))


def _values(value: Column, dtype: DataType, name: str, path: tuple, lengths: dict[tuple, int], sep: str) -> Iterator[tuple[str, Column]]:
    if isinstance(dtype, StructType):
        for field in dtype.fields:
            yield from _values(value.getField(field.name), field.dataType, f"{name}{sep}{field.name}", (*path, field.name), lengths, sep)
    elif isinstance(dtype, ArrayType):
        for i in range(lengths[path]):
            yield from _values(F.get(value, F.lit(i)), dtype.elementType, f"{name}{sep}{i}", (*path, "[]"), lengths, sep)
    else:
        yield name, value


def flatten_records(records: DataFrame, keys: Sequence[str] = (), sep: str = ".", max_columns: int = MAX_COLUMNS) -> DataFrame:
    """A struct field adds `.field` to a column's name, and an array element `.i`, counted from 0.

    One pass measures the longest arrays, which gives the columns, and a second
    one finds those that hold a value in some record; the others are dropped.
    Columns keep their types and schema order, and those in `keys` always stay.
    Maps stay one column. Fails if there would be more than `max_columns`, or two
    columns of one name.
    """
    fields = [(f.name, F.col("`" + f.name.replace("`", "``") + "`"), f.dataType) for f in records.schema.fields]
    arrays = [x for name, value, dtype in fields for x in _array_lengths(F.array(value), dtype, (name,))]
    longest = records.agg(*[F.max(length).alias(f"n{i}") for i, (_, length) in enumerate(arrays)]).first() if arrays else ()
    lengths = {path: max(0, n or 0) for (path, _), n in zip(arrays, longest)}
    columns = []
    for name, value, dtype in fields:
        for column in _values(value, dtype, name, (name,), lengths, sep):
            columns.append((*column, name in keys))
            if len(columns) > max_columns:
                raise ValueError(f"the records need more than {max_columns} columns")
    names = [name for name, _, _ in columns]
    if len(set(names)) < len(names):
        raise ValueError(f"two values have the column name {max(names, key=names.count)!r}")
    used = records.agg(*[F.bool_or(value.isNotNull()).alias(f"u{i}") for i, (_, value, _) in enumerate(columns)]).first() if columns else ()
    return records.select(*[value.alias(name) for (name, value, key), found in zip(columns, used) if found or key])
