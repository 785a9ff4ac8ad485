"""Aligned tab-separated reports: a header row and ordered rows padded per column.

A column's width is ``max(header length, longest cell) + pad``. Widths come
from one aggregate (Spark merges the per-column scalar subqueries into one
job), rows are numbered with the distributed ``number_rows``, and every line
of a report has the same length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telecast.functions.text import clean_cell, pad_and_join
from telecast.operators.ordering import number_rows

PAD = 5


def aligned_lines(
    df: DataFrame,
    cells: Sequence[Column],
    headers: Sequence[str],
    order_by: Sequence[Column],
    pad: int = PAD,
) -> DataFrame:
    """(row_no, line): row 0 is the header, rows 1.. the records in ``order_by`` order.

    ``cells`` are the report's column values (any type, shown as text, tabs and
    line breaks turned into spaces); ``order_by`` are sort keys over ``df``.
    """
    k = len(cells)
    body = df.select(
        *[o.alias(f"_o{i}") for i, o in enumerate(order_by)],
        *[clean_cell(c.cast("string")).alias(f"_c{i}") for i, c in enumerate(cells)],
    )
    stats = body.agg(*[F.max(F.length(f"_c{i}")).alias(f"_w{i}") for i in range(k)])
    widths = [
        F.greatest(F.lit(len(h)), F.coalesce(stats.select(f"_w{i}").scalar(), F.lit(0))) + F.lit(pad)
        for i, h in enumerate(headers)
    ]
    numbered = number_rows(body, [F.col(f"_o{i}") for i in range(len(order_by))], start=1)
    lines = numbered.select("row_no", pad_and_join([F.col(f"_c{i}") for i in range(k)], widths).alias("line"))
    head = df.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("row_no"),
        pad_and_join([F.lit(h) for h in headers], widths).alias("line"),
    )
    return head.unionByName(lines)
