"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telecast.session import work_path

#: Space and the five ASCII control characters that count as white space.
ASCII_SPACES = " \t\n\x0b\x0c\r"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """Write the rows once as Parquet in the shared work folder and read them back.

    Later steps then read this table, with only the columns they need, instead
    of computing it again, and a lost executor takes no part of it along.
    `rows_at_once` bounds the batches that Python workers get, for wide rows.
    """
    spark = df.sparkSession
    path, before = work_path(spark, name), spark.conf.get(BATCH_ROWS)
    if rows_at_once:
        spark.conf.set(BATCH_ROWS, str(rows_at_once))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return spark.read.schema(df.schema).parquet(path)


def give_back_memory() -> None:
    """Return memory that this Python worker has freed to the system, after a batch of texts.

    Spark keeps workers from one stage to the next. Without this, each holds
    the most that any batch before needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def remainder_of_id(divisor: int, id_column: str = "doc_id") -> Column:
    """A stable share of the rows: CRC-32 of the id as text, modulo `divisor`. A null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % divisor
