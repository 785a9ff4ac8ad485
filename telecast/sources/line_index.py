"""A stored index of text files, so that one line is read without the lines before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telecast.session import stored
from telecast.sources.files import relative_path


def index_lines(spark: SparkSession, root: str, every: int = 100) -> DataFrame:
    """(file, path, line_no, byte_offset, value): every hundredth line of each file and where its first byte is.

    Only a newline ends a line. Each range of a file counts its own lines and
    bytes; the ranges before it come from a table with one row per range, so the
    index does not depend on how the files are split.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(root, lineSep="\n")
    place = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("place")]
    lines = raw.select(*place, "value", (F.octet_length("value") + 1).cast("long").alias("size"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = lines.groupBy("path", "start").agg(F.min("place").alias("first"), F.count("*").alias("n"), F.sum("size").alias("bytes"))
    before = earlier.partitionBy("path").orderBy("start")
    ranges = ranges.select("path", "start", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("lines"), F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes"))
    own = F.coalesce(F.sum("size").over(earlier.partitionBy("path", "start").orderBy("place")), F.lit(0))
    placed = lines.withColumn("own", own).join(ranges, ["path", "start"])
    placed = placed.select(relative_path(spark, root, "path").alias("file"), "path", (F.col("lines") + F.col("place") - F.col("first")).alias("line_no"), (F.col("bytes") + F.col("own")).alias("byte_offset"), "value")
    return stored(placed.filter(F.col("line_no") % every == 0), "line_index")


def read_line(index: DataFrame, file: str, line_no: int) -> str | None:
    """One line of a file, from the bytes between two index entries. Null if the file has no such line."""
    spark = index.sparkSession
    of_file = index.filter((F.col("file") == file)).select("path", "line_no", "byte_offset")
    start = of_file.filter(F.col("line_no") <= line_no).orderBy(F.desc("line_no")).first()
    if line_no < 0 or start is None:
        return None
    after = of_file.filter(F.col("line_no") > line_no).orderBy("line_no").first()
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(start["path"]))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    end = after["byte_offset"] if after else files.getFileStatus(path).getLen()
    stream = files.open(path)
    try:
        stream.seek(start["byte_offset"])
        lines = spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream, end - start["byte_offset"]).split(b"\n")
    finally:
        stream.close()
    if lines[-1] == b"":
        lines.pop()
    wanted = line_no - start["line_no"]
    return lines[wanted].decode("utf-8", "replace") if wanted < len(lines) else None
