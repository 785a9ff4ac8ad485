"""Jobs over tab-separated report files stored as lines (``report_lines``).

A report line is a row of cells joined by tabs and padded with spaces. The
jobs strip a line's outer white space before splitting it, as a reader of
the file by eye would; inner padding stays. HTML output escapes ``&``, ``<``
and ``>``.

Grouping for HTML is bounded by construction: a preview holds at most ten
lines per file and a page at most fifty, so no task ever collects a whole
large file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telecast.functions.text import html_row, strip_and_split
from telecast.operators.ordering import row_at, stride_sample
from telecast.session import read_table, work_path
from telecast.sinks.files import write_html_pages, write_parquet
from telecast.sources.files import scan_lines

PAGE_HEAD = '<html>\n<head>\n<title>TSV to HTML</title>\n</head>\n<body>\n<table border="1">\n'
PAGE_TAIL = "</table>\n</body>\n</html>"
TABLE_HEAD = '<table border="1">\n'
TABLE_TAIL = "</table>\n"
LINES_PER_PAGE = 50

# Unicode white space, as Python's str.strip() sees it, for the DuckDB statements.
_WS_SQL = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_CELLS_SQL = f"string_split(regexp_replace(value, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'), chr(9))"
_ESCAPED_CELLS_SQL = f"list_transform({_CELLS_SQL}, lambda c: replace(replace(replace(c, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'))"
_TR_SQL = f"'<tr>' || chr(10) || array_to_string(list_transform({_ESCAPED_CELLS_SQL}, lambda c: '<td>' || c || '</td>' || chr(10)), '') || '</tr>' || chr(10)"


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tab-separated report lines table, as stored."""
    return read_table(spark, data_dir, "report_lines")


def tsv_cells(lines: DataFrame) -> DataFrame:
    """(file, line_no, cells): each line stripped of outer white space and split at tabs."""
    return lines.select("file", "line_no", strip_and_split("value").alias("cells"))


def report_tsv_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report line split into its cells."""
    return tsv_cells(report_lines(spark, data_dir))


REPORT_TSV_CELLS_SQL = f"SELECT file, line_no, {_CELLS_SQL} AS cells FROM report_lines"


def _ordered_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Concatenate each group's ``tr`` blocks in line order (groups are bounded)."""
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "tr")))
    return rows.groupBy(*keys).agg(F.array_join(F.transform(ordered, lambda r: r["tr"]), "").alias("_rows"))


def html_preview(lines: DataFrame, limit: int = 100, step: int = 10) -> DataFrame:
    """(file, html): one page per file with every ``step``-th of its first ``limit`` lines."""
    sampled = stride_sample(lines, step=step, limit=limit).select("file", "line_no", html_row(strip_and_split("value")).alias("tr"))
    return _ordered_rows(sampled, ["file"]).select("file", F.concat(F.lit(PAGE_HEAD), "_rows", F.lit(PAGE_TAIL)).alias("html"))


def report_html_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview every report file as a small HTML page, written one page per file."""
    pages = html_preview(report_lines(spark, data_dir))
    pages.select("file", F.col("html").alias("value")).write.partitionBy("file").text(work_path(spark, "report_html_preview"))
    return pages


def preview_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file, html): a small HTML page for each tab-separated file of a folder, also written as a table."""
    pages = html_preview(scan_lines(spark, folder))
    path = write_parquet(pages, work_path(spark, "preview_files"))
    return spark.read.schema(pages.schema).parquet(path)


REPORT_HTML_PREVIEW_SQL = f"""
SELECT file, '<html>' || chr(10) || '<head>' || chr(10) || '<title>TSV to HTML</title>' || chr(10) || '</head>' || chr(10)
       || '<body>' || chr(10) || '<table border="1">' || chr(10)
       || string_agg({_TR_SQL}, '' ORDER BY line_no) || '</table>' || chr(10) || '</body>' || chr(10) || '</html>' AS html
FROM report_lines WHERE line_no < 100 AND line_no % 10 = 0 GROUP BY file
"""


def html_pages(lines: DataFrame, per_page: int = LINES_PER_PAGE) -> DataFrame:
    """(file, page, html): every line of every file, as bordered tables of ``per_page`` lines."""
    rows = lines.select(
        "file",
        F.floor(F.col("line_no") / per_page).cast("int").alias("page"),
        "line_no",
        html_row(strip_and_split("value")).alias("tr"),
    )
    return _ordered_rows(rows, ["file", "page"]).select(
        "file", "page", F.concat(F.lit(TABLE_HEAD), "_rows", F.lit(TABLE_TAIL)).alias("html")
    )


def report_html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every report file in full as HTML fragments, one per page of fifty lines.

    The fragments are written as a table with one row per (file, page) rather
    than one small file per page, which would flood the file system at scale.
    """
    path = write_html_pages(html_pages(report_lines(spark, data_dir)), work_path(spark, "report_html_pages"))
    return spark.read.parquet(path)


REPORT_HTML_PAGES_SQL = f"""
SELECT file, (line_no // 50)::INTEGER AS page,
       '<table border="1">' || chr(10) || string_agg({_TR_SQL}, '' ORDER BY line_no) || '</table>' || chr(10) AS html
FROM report_lines GROUP BY 1, 2
"""


def report_line_at(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The line at position ``n`` of every report file (1 is the first record)."""
    return row_at(report_lines(spark, data_dir), n).select("file", "value")


REPORT_LINE_AT_SQL = "SELECT file, value FROM report_lines WHERE line_no = 1"


def stride_sample_lines(spark: SparkSession, data_dir: str, step: int = 10) -> DataFrame:
    """Every ``step``-th line of every report file, with no line limit."""
    return stride_sample(report_lines(spark, data_dir), step=step, limit=None).select("file", "line_no", "value")


STRIDE_SAMPLE_LINES_SQL = "SELECT file, line_no, value FROM report_lines WHERE line_no % 10 = 0"


def report_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: header column names, line count, and lines whose cell count differs from the header's.

    Cell counts are pre-aggregated per (file, count) before meeting the
    one-row-per-file header, so a huge file is never shuffled line by line.
    """
    cells = tsv_cells(report_lines(spark, data_dir)).withColumn("_n", F.size("cells"))
    header = cells.filter(F.col("line_no") == 0).select(
        "file", F.transform("cells", lambda c: F.trim(c)).alias("columns"), F.col("_n").alias("_hn")
    )
    shapes = cells.groupBy("file", "_n").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(F.col("line_no") > 0).alias("_data")
    )
    joined = shapes.join(header, "file", "left")
    per_file = joined.groupBy("file").agg(
        F.sum("_lines").alias("lines"),
        F.sum(F.when(F.col("_n") != F.col("_hn"), F.col("_data")).otherwise(F.lit(0))).alias("short_lines"),
    )
    return per_file.join(header.select("file", "columns"), "file", "left").select(
        "file", "columns", F.col("lines").cast("long"), F.col("short_lines").cast("long")
    )


REPORT_FILE_COLUMNS_SQL = f"""
WITH c AS (SELECT file, line_no, {_CELLS_SQL} AS cells FROM report_lines),
h AS (SELECT file, list_transform(cells, lambda x: trim(x, ' ')) AS columns, len(cells) AS hn FROM c WHERE line_no = 0)
SELECT c.file, any_value(h.columns) AS columns, COUNT(*)::BIGINT AS lines,
       COUNT(*) FILTER (WHERE c.line_no > 0 AND len(c.cells) <> h.hn)::BIGINT AS short_lines
FROM c LEFT JOIN h ON c.file = h.file GROUP BY c.file
"""
