"""Readers for text lines, headed CSV and tab-separated reports.

All readers take a folder (or file) path and return a DataFrame whose
``file`` column is the file's path relative to that folder.

Line numbers without a global sort: Spark reads a text file in splits and
keeps each split's lines in order inside one task. ``scan_lines`` tags every
line with ``monotonically_increasing_id`` (contiguous within a split), counts
lines per split in a small table with one row per split, turns the counts
into per-file offsets with a window over that small table, and adds them
back. The numbering is the same however the files are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from telecast.functions.text import strip_and_split
from telecast.sinks.files import CSV_OPTIONS


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def relative_path(spark: SparkSession, root: str, col: str = "_path") -> Column:
    """A file's path below the folder that was read."""
    prefix = _qualified(spark, root)
    # file paths in the metadata column are URIs, where a plus sign stands for itself;
    # compare without the scheme's extra slashes
    path = F.url_decode(F.replace(F.col(col), F.lit("+"), F.lit("%2B")))
    bare = prefix.split(":", 1)[1].lstrip("/") if ":" in prefix else prefix.lstrip("/")
    return F.regexp_replace(F.regexp_replace(path, r"^[a-zA-Z]+:/*", ""), "^" + _quote(bare) + "/?", "")


def _quote(text: str) -> str:
    return "".join("\\" + c if c in r"\.^$|?*+()[]{}" else c for c in text)


def scan_lines(spark: SparkSession, root: str, strip_cr: bool = True) -> DataFrame:
    """(file, line_no, value): every line of every text file under ``root``, 0-based per file.

    Lines split at ``\\n`` only, so a carriage return inside a line stays;
    with ``strip_cr`` a trailing carriage return is removed.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(root, lineSep="\n")
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_mid"),
            "value",
        )
    )
    splits = raw.groupBy("_path", "_start").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_start", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    lines = raw.join(offsets, ["_path", "_start"])
    value = F.regexp_replace("value", r"\r\z", "") if strip_cr else F.col("value")
    return lines.select(
        relative_path(spark, root).alias("file"),
        (F.col("_off") + F.col("_mid") - F.col("_first")).cast("long").alias("line_no"),
        value.alias("value"),
    )


def scan_tsv(spark: SparkSession, root: str, strip: bool = True) -> DataFrame:
    """(file, line_no, cells): tab-separated files with no quoting and any number of cells."""
    lines = scan_lines(spark, root)
    return lines.select("file", "line_no", strip_and_split("value", strip=strip).alias("cells"))


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headed CSV files read by header name with a declared schema.

    Outer spaces are kept, an empty quoted field reads as '' and an empty
    unquoted field as null, matching ``sinks.write_csv``.
    """
    opts = dict(CSV_OPTIONS)
    # a quoted empty field would otherwise equal the null marker after parsing
    opts["emptyValue"] = _EMPTY
    opts["enforceSchema"] = "false"
    opts["mode"] = "FAILFAST"
    # a quoted field may hold line ends, so only whole files are read at once
    opts["multiLine"] = "true"
    df = spark.read.options(**opts).schema(schema).csv(path)
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = F.when(c == _EMPTY, F.lit("")).otherwise(c)
        out.append(c.alias(f.name))
    return df.select(*out)


def scan_csv_layouts(spark: SparkSession, root: str, schema: StructType, most_columns: int = 100) -> DataFrame:
    """Headed CSV files whose columns come in any order, read by the names in each file's own header.

    A column that a file lacks is null there; columns outside the schema are
    left out. Files may differ in any way, as all are read in one pass: first
    as cells by position, then by the position that the file's header gives
    each name. A file with over `most_columns` columns stops the job. Text and
    nulls are kept as `scan_csv` keeps them.
    """
    cells = [f"c{i}" for i in range(most_columns + 1)]
    options = {**CSV_OPTIONS, "header": "false", "emptyValue": _EMPTY, "multiLine": "true", "recursiveFileLookup": "true"}
    raw = spark.read.options(**options).schema(", ".join(f"{c} string" for c in cells)).csv(root)
    rows = raw.select(F.col("_metadata.file_path").alias("_path"), F.monotonically_increasing_id().alias("_mid"), F.array(*cells).alias("_cells"))
    # a file is read by one task from its start, so its header has its smallest number
    headers = rows.groupBy("_path").agg(F.min(F.struct("_mid", "_cells")).alias("_header"))
    too_wide = F.raise_error(F.concat(F.lit(f"over {most_columns} columns in "), F.col("_path"))).cast("int")
    places = [F.when(F.col("_header._cells")[most_columns].isNotNull(), too_wide).otherwise(F.array_position("_header._cells", f.name)).alias(f"_at_{i}") for i, f in enumerate(schema)]
    # one short row per file; Spark's own estimate takes the cells for the smaller side and gathers all of them in the driver
    headers = F.broadcast(headers.select("_path", F.col("_header._mid").alias("_first"), *places))
    placed = rows.join(headers, "_path").filter("_mid > _first")

    def cell(i: int) -> Column:
        value = F.try_element_at("_cells", F.nullif(F.col(f"_at_{i}"), F.lit(0)).cast("int"))
        return F.when(value == _EMPTY, F.lit("")).otherwise(value)

    return placed.select(*[cell(i).cast(f.dataType).alias(f.name) for i, f in enumerate(schema)])


_EMPTY = "\u0000"
