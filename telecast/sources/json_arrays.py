"""JSON-array files of any size, read by many tasks.

Spark's text reader cuts the files at every comma, in ranges of bytes like any
other text. Whether a comma separates two elements depends on all that comes
before it: it must lie outside of strings, one bracket deep. Each range works
out its brackets twice, as if it began outside and inside a string. A small
table with one row per range then tells how each range really begins, and the
pieces between two separating commas are joined to one element again. An
element's text stays as it is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telecast.operators.nested import is_one_json_value
from telecast.session import stored
from telecast.sources.files import relative_path

_RANGE = ["path", "start"]
_SPACE = r"[ \t\n\r]*+"


def _depth(text: Column) -> Column:
    """Opening less closing brackets outside of strings, for a text that starts outside of one."""
    plain = F.regexp_replace(text, r'"[^"]*+("|\z)', "")
    return F.regexp_count(plain, F.lit(r"[\[{]")) - F.regexp_count(plain, F.lit(r"[\]}]"))


def _pieces(spark: SparkSession, root: str) -> DataFrame:
    """The text between commas. `quotes`, `depth` and `depth_in` run up to each piece's end within its range."""
    raw = spark.read.option("recursiveFileLookup", "true").text(root, lineSep=",")
    pieces = raw.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("piece"), "value")
    text = F.regexp_replace("value", r"(?s)\\.", "")
    rest = F.regexp_replace(text, r'\A[^"]*+("|\z)', "")
    pieces = pieces.select("*", F.regexp_count(text, F.lit('"')).alias("q"), _depth(text).alias("out"), _depth(rest).alias("in"))
    so_far = Window.partitionBy(*_RANGE).orderBy("piece")
    pieces = pieces.withColumn("quotes", F.sum("q").over(so_far))
    begins_inside = (F.col("quotes") - F.col("q")) % 2 == 1
    depth = F.sum(F.when(begins_inside, F.col("in")).otherwise(F.col("out"))).over(so_far)
    depth_in = F.sum(F.when(begins_inside, F.col("out")).otherwise(F.col("in"))).over(so_far)
    return stored(pieces.select(*_RANGE, "piece", "value", "quotes", depth.alias("depth"), depth_in.alias("depth_in")), "json_pieces")


def _before(column: Column) -> Column:
    """Sum over the earlier ranges of the same file."""
    return F.coalesce(F.sum(column).over(Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _elements(pieces: DataFrame) -> DataFrame:
    """(path, pos, text): the text between separating commas."""
    last = pieces.groupBy(*_RANGE).agg(F.max_by(F.struct("quotes", "depth", "depth_in"), "piece").alias("end"))
    last = last.select(*_RANGE, "end", (_before(F.col("end.quotes")) % 2 == 1).alias("inside"))
    depth = F.when(F.col("inside"), F.col("end.depth_in")).otherwise(F.col("end.depth"))
    begins = last.select(*_RANGE, "inside", _before(depth).alias("level"))
    placed = pieces.join(begins, _RANGE)
    level = F.col("level") + F.when(F.col("inside"), F.col("depth_in")).otherwise(F.col("depth"))
    separates = (level == 1) & ((F.col("quotes") + F.col("inside").cast("int")) % 2 == 0)
    placed = placed.select(*_RANGE, "piece", "value", separates.cast("long").alias("separates"))

    earlier = placed.groupBy(*_RANGE).agg(F.sum("separates").alias("n")).select(*_RANGE, _before(F.col("n")).alias("earlier"))
    within = F.sum("separates").over(Window.partitionBy(*_RANGE).orderBy("piece")) - F.col("separates")
    numbered = placed.withColumn("within", within).join(earlier, _RANGE).withColumn("pos", F.col("earlier") + F.col("within"))
    parts = F.array_sort(F.collect_list(F.struct("start", "piece", "value")))
    return numbered.groupBy("path", "pos").agg(F.array_join(F.transform(parts, lambda p: p["value"]), ",").alias("text"))


def scan_json_array(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Files holding one JSON array each -> (elements (file, pos, doc, members), rejected files (file, reason)).

    `doc` is the element as written, `members` the sorted top-level member names
    of an object, null for other elements. A file that is not exactly one JSON
    array is rejected whole, an empty file too.
    """
    pieces = _pieces(spark, root)
    sizes = pieces.groupBy("path").agg(F.sum(F.octet_length("value") + 1).alias("bytes"))
    texts = stored(_elements(pieces), "json_elements")
    last = texts.groupBy("path").agg(F.max("pos").alias("last"))
    bare = F.when(F.col("pos") == 0, F.regexp_replace("text", rf"\A{_SPACE}\[", "")).otherwise(F.col("text"))
    bare = F.when(F.col("pos") == F.col("last"), F.regexp_replace(bare, rf"\]{_SPACE}\z", "")).otherwise(bare)
    opens = (F.col("pos") > 0) | F.col("text").rlike(rf"\A{_SPACE}\[")
    closes = (F.col("pos") < F.col("last")) | F.col("text").rlike(rf"\]{_SPACE}\z")
    cut = texts.join(last, "path").select("path", "pos", bare.alias("doc"), (opens & closes).alias("whole"), (F.col("last") == 0).alias("single"))
    nothing = F.col("single") & F.col("doc").rlike(rf"\A{_SPACE}\z")
    good = cut.groupBy("path").agg(F.bool_and(F.col("whole") & (nothing | is_one_json_value(F.col("doc")))).alias("good"))

    # a comma at the very end leaves no piece behind it, but a byte more than the pieces account for
    file = relative_path(spark, root, "path").alias("file")
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    files = found.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
    complete = F.coalesce(F.col("good") & (F.col("bytes") == F.col("size") + 1), F.lit(False))
    accepted = stored(files.join(sizes, "path").join(good, "path").filter(complete).select("path"), "json_files")
    # Spark lists empty files too, but no reader gives a row for them
    listed = spark.createDataFrame([(name,) for name in found.inputFiles()], "path string").select(file)
    rejected = listed.join(accepted.select(file), "file", "left_anti").withColumn("reason", F.lit("not_one_json_array"))
    doc = F.regexp_replace("doc", rf"\A{_SPACE}|{_SPACE}\z", "").alias("doc")
    kept = cut.filter(~nothing).join(accepted, "path", "left_semi").select(file, F.col("pos").cast("int").alias("pos"), doc)
    members = F.when(F.col("doc").startswith("{"), F.array_sort(F.json_object_keys("doc")))
    return kept.withColumn("members", members), rejected
