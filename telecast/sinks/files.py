"""File writers. Each writes to a folder given by the caller and returns that folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telecast.functions.text import json_string


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write a table as Parquet; ``partition_by`` splits it into one folder per value."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_back_parquet(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_text_lines(df: DataFrame, path: str, line: str = "line") -> str:
    """Write one text line per row, unordered, as part files."""
    df.select(F.col(line).alias("value")).write.mode("errorifexists").text(path)
    return path


def write_ordered_text(df: DataFrame, path: str, order: str, line: str = "line") -> str:
    """Write the lines as text part files in ``order``.

    The rows are range-sorted, and each range is written by its own task. The
    part files, read by name, give all lines in order.
    """
    df.orderBy(order).select(F.col(line).alias("value")).write.mode("errorifexists").text(path)
    return path


def write_aligned_tsv(report: DataFrame, path: str) -> str:
    """Write an aligned report ``(row_no, line)`` as ordered part files: the header line, then rows in order."""
    return write_ordered_text(report, path, order="row_no")


def write_html_pages(pages: DataFrame, path: str) -> str:
    """Write HTML fragments ``(file, page, html)`` as a table, one row per page.

    One small file per page would flood the file system at scale; a reader
    takes a page by ``(file, page)``.
    """
    return write_parquet(pages.select("file", "page", "html"), path)


def keyed_line(key_json: Column, value: Column) -> Column:
    """``<JSON key>\\t<value>``: the key/value text form of a MapReduce result."""
    return F.concat_ws("\t", key_json, value.cast("string"))


def write_keyed_lines(df: DataFrame, key_cols: Sequence[str], value_col: str, path: str) -> str:
    """Write ``JSON key <tab> value`` lines; one key column is written as a JSON string,
    several as a JSON array of strings and string arrays."""
    if len(key_cols) == 1:
        key = json_string(F.col(key_cols[0]))
    else:
        parts = []
        for k in key_cols:
            dtype = df.schema[k].dataType.simpleString()
            parts.append(F.to_json(F.col(k)) if dtype.startswith("array") else json_string(F.col(k)))
        key = F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))
    return write_text_lines(df.select(keyed_line(key, F.col(value_col)).alias("line")), path)


# CSV options that keep values exactly: outer spaces stay, '' and null stay apart,
# quotes are doubled inside quoted fields.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str) -> str:
    """Write headed CSV files that read back to the same rows with ``sources.scan_csv``."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path
