"""Jobs over the nested creature catalog (``catalog_docs``): one JSON object per row.

The flow mirrors a single-file report job turned into a table job:

1. ``validated_docs`` checks every document and flattens the valid ones into
   their leaves inside the row (no shuffle).
2. The column profile (which paths ever hold a truthy value and how wide
   their cells are) is one partial aggregation grouped by path.
3. The kept columns, in report order, become a small array (one entry per
   column, bounded by the schema width, not by the data) that is handed to
   each record as a scalar subquery, so every record is widened and padded
   on the executors.
4. Records are ranked by their displayed name with the distributed
   ``number_rows`` and written as one ordered text file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telecast.operators.columns import column_catalog, column_profile, discover_paths, drop_empty_columns
from telecast.operators.nested import name_cell, report_cell, rows_where, with_validity
from telecast.operators.ordering import number_rows
from telecast.operators.partitioning import spread_for_cpu
from telecast.operators.typed import flatten_records
from telecast.plans.reports import html_preview
from telecast.session import cut_lineage, read_table, stored, work_path
from telecast.sinks.files import write_aligned_tsv, write_parquet
from telecast.sources.json_arrays import scan_json_array

LEAF_COLUMNS = ["doc_id", "path", "kind", "text", "in_array"]


def catalog_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog documents, spread over all cores when the table is small."""
    return spread_for_cpu(read_table(spark, data_dir, "catalog_docs"))


def validated_docs(docs: DataFrame) -> DataFrame:
    """Docs with ``reason`` (null when valid) and ``_leaves`` (the valid doc's leaves)."""
    return with_validity(docs)


def valid_docs(docs: DataFrame) -> DataFrame:
    return rows_where(validated_docs(docs), F.col("reason").isNull())


def rejected_docs(checked: DataFrame) -> DataFrame:
    return rows_where(checked, F.col("reason").isNotNull()).select("doc_id", "file", "pos", "doc", "reason")


def checked_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated and flattened catalog, checkpointed for jobs that read it more than once."""
    return cut_lineage(validated_docs(catalog_docs(spark, data_dir)))


def explode_leaves(valid: DataFrame, keys=("doc_id",)) -> DataFrame:
    """One row per leaf: (keys..., path, kind, text, in_array).

    ``explode_outer`` plus a null check after it, because the filter Spark
    infers for a plain ``explode`` would be pushed down and flatten twice.
    """
    rows = valid.select(*keys, F.explode_outer("_leaves").alias("l")).filter(F.col("l").isNotNull())
    return rows.select(*keys, "l.*")


# ---------------------------------------------------------------- rejects and leaves


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are not valid JSON objects or whose flattened paths collide.

    The rejected documents are written to a quarantine table with their text.
    """
    rejects = rejected_docs(validated_docs(catalog_docs(spark, data_dir)))
    path = write_parquet(rejects, work_path(spark, "catalog_rejects"))
    return spark.read.parquet(path).select("doc_id", "reason")


def catalog_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leaf value of every valid document with its dotted path."""
    return explode_leaves(validated_docs(catalog_docs(spark, data_dir)))


def catalog_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each leaf path and the number of valid documents carrying it."""
    return discover_paths(explode_leaves(valid_docs(catalog_docs(spark, data_dir))))


def catalog_kind_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths whose non-null leaves have more than one JSON kind."""
    leaves = explode_leaves(valid_docs(catalog_docs(spark, data_dir))).filter(F.col("kind") != "null")
    agg = leaves.groupBy("path").agg(F.array_sort(F.collect_set("kind")).alias("kinds"), F.count(F.lit(1)).alias("records"))
    return agg.filter(F.size("kinds") >= 2)


# ---------------------------------------------------------------- column profile and order


def catalog_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per path: whether any cell is truthy, and the report width of the column."""
    return column_profile(explode_leaves(valid_docs(catalog_docs(spark, data_dir))))


def catalog_empty_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths the report drops because no record has a truthy value there."""
    return catalog_column_profile(spark, data_dir).filter(~F.col("truthy")).select("path")


def catalog_path_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept report column: how many valid records have a leaf there, and that share.

    Tells which columns of the aligned report are mostly empty padding.
    """
    valid = checked_table(spark, data_dir).filter(F.col("reason").isNull())
    records = valid.agg(F.count(F.lit(1))).scalar()
    kept = discover_paths(drop_empty_columns(explode_leaves(valid)))
    return kept.withColumn("fill_rate", F.col("records").cast("double") / records)


def catalog_column_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept report columns in report order: name first, then code-point order."""
    cat = column_catalog(catalog_column_profile(spark, data_dir))
    return cat.select(F.explode("columns").alias("c")).select(F.col("c.position").cast("int").alias("position"), "c.path")


# ---------------------------------------------------------------- widened records and the report


def _cells_map(leaves: Column) -> Column:
    return F.map_from_entries(F.transform(leaves, lambda x: F.struct(x["path"], report_cell(x))))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    A lambda re-evaluates every outside expression it mentions for each
    element, and the optimizer may inline a column's expression into a
    lambda; binding the value to a lambda variable keeps it computed once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def with_cells(df: DataFrame) -> DataFrame:
    """Add ``_cells``, the record's path -> report cell map."""
    return df.withColumn("_cells", _cells_map(F.col("_leaves")))


def catalog_wide_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid record widened to all kept columns ('' where it has no leaf)."""
    valid = checked_table(spark, data_dir).filter(F.col("reason").isNull())
    columns = column_catalog(column_profile(explode_leaves(valid))).select("columns").scalar()
    # the scalar subquery becomes a column first: subqueries cannot sit inside lambdas
    valid = with_cells(valid.withColumn("_cols", columns))
    paths = F.transform("_cols", lambda c: c["path"])
    values = _let(
        F.col("_cells"), lambda m: F.transform("_cols", lambda c: F.coalesce(F.element_at(m, c["path"]), F.lit("")))
    )
    return valid.select("doc_id", F.map_from_arrays(paths, values).alias("cells"))


def catalog_name_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records ranked by their displayed name, ties in doc_id order."""
    valid = valid_docs(catalog_docs(spark, data_dir)).select("doc_id", name_cell(F.col("_leaves")).alias("sort_name"))
    ranked = number_rows(valid, [F.col("sort_name"), F.col("doc_id")], start=1)
    return ranked.select("doc_id", "row_no", "sort_name")


def _record_line(columns: Column, cells: Column) -> Column:
    def line(m: Column) -> Column:
        padded = F.transform(columns, lambda c: F.rpad(F.coalesce(F.element_at(m, c["path"]), F.lit("")), c["width"], " "))
        return F.array_join(padded, "\t")

    return _let(cells, line)


def _header_line(columns: Column) -> Column:
    return F.array_join(F.transform(columns, lambda c: F.rpad(c["path"], c["width"], " ")), "\t")


def aligned_report(valid: DataFrame, ties: Sequence[str] = ("doc_id",)) -> DataFrame:
    """(row_no, line) for the whole catalog: header at 0, records by name, then by the columns in `ties`. No rows without a record."""
    # the one-row column catalog is checkpointed: header and records both read it
    columns = cut_lineage(column_catalog(column_profile(explode_leaves(valid, keys=ties)))).select("columns").scalar()
    # the scalar subquery becomes a column first: subqueries cannot sit inside lambdas
    records = with_cells(valid.withColumn("_cols", columns)).select(
        *ties, name_cell(F.col("_leaves")).alias("sort_name"), _record_line(F.col("_cols"), F.col("_cells")).alias("line")
    )
    body = number_rows(records, [F.col("sort_name"), *[F.col(t) for t in ties]], start=1).select("row_no", "line")
    head = valid.limit(1).select(columns.alias("_cols")).select(
        F.lit(0).cast("long").alias("row_no"), _header_line(F.col("_cols")).alias("line")
    )
    return head.unionByName(body)


def elements_report(elements: DataFrame) -> DataFrame:
    """One aligned report of catalog records (file, pos, doc), as `catalog_aligned_report` writes it; equal names keep file and position order.

    Invalid records are quarantined with their file and position.
    """
    checked = stored(validated_docs(elements.select("file", "pos", "doc")), "catalog_records")
    write_parquet(checked.filter(F.col("reason").isNotNull()).drop("_leaves"), work_path(elements.sparkSession, "catalog_quarantine"))
    report = stored(aligned_report(checked.filter(F.col("reason").isNull()), ties=("file", "pos")), "catalog_report_lines")
    write_aligned_tsv(report, work_path(elements.sparkSession, "catalog_files_report"))
    return report


def report_of_files(spark: SparkSession, root: str) -> DataFrame:
    """From a folder of JSON-array files to one aligned report. Files that are not one JSON array are listed and left out."""
    elements, rejected = scan_json_array(spark, root)
    write_parquet(rejected, work_path(spark, "catalog_rejected_files"))
    return elements_report(elements)


def catalog_aligned_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten, prune, order, widen and pad the catalog into one report.

    Invalid documents are quarantined; the report is written as text part files
    in row order, with one header line at the start.
    """
    checked = checked_table(spark, data_dir)
    write_parquet(rejected_docs(checked), work_path(spark, "catalog_quarantine"))
    report = aligned_report(checked.filter(F.col("reason").isNull()))
    write_aligned_tsv(report, work_path(spark, "catalog_aligned_report"))
    return report


def catalog_html_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog report previewed as HTML: every tenth of its first hundred lines."""
    report = catalog_aligned_report(spark, data_dir)
    lines = report.select(F.lit("catalog_report.tsv").alias("file"), F.col("row_no").alias("line_no"), F.col("line").alias("value"))
    page = html_preview(lines).select("html")
    page.select(F.col("html").alias("value")).write.text(work_path(spark, "catalog_html_preview"))
    return page


def catalog_reports_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """One aligned report per source file, each deciding its own columns, widths and order.

    The per-file column catalogs are joined to the records on ``file``;
    adaptive execution splits a file that holds a large share of the records.
    Row numbers restart in each file and are computed without a window over a
    whole file.
    """
    checked = checked_table(spark, data_dir)
    write_parquet(rejected_docs(checked), work_path(spark, "catalog_quarantine"))
    valid = checked.filter(F.col("reason").isNull())
    # one row per file, read by the records and by the header lines: checkpointed once
    catalogs = cut_lineage(
        column_catalog(column_profile(explode_leaves(valid, keys=("file", "doc_id")), keys=("file",)), keys=("file",))
    )
    records = with_cells(valid.join(catalogs, "file")).select(
        "file",
        "doc_id",
        name_cell(F.col("_leaves")).alias("sort_name"),
        _record_line(F.col("columns"), F.col("_cells")).alias("line"),
    )
    body = number_rows(records, [F.col("file"), F.col("sort_name"), F.col("doc_id")], partition_by=["file"], start=1)
    heads = catalogs.select("file", F.lit(0).cast("long").alias("row_no"), _header_line(F.col("columns")).alias("line"))
    report = heads.unionByName(body.select("file", "row_no", "line"))
    # range-sorted by (file, row_no): each file's folder holds its lines as part files in order
    report.orderBy("file", "row_no").select("file", F.col("line").alias("value")).write.partitionBy("file").text(
        work_path(spark, "catalog_reports_per_file")
    )
    return report


def typed_table(records: DataFrame, key: str = "doc_id") -> DataFrame:
    """Typed nested records as one flat table, written with a column per value, and returned as (key, cells).

    `cells` maps every column to the record's value as text, or to null.
    """
    flat = stored(flatten_records(records, keys=[key]), "catalog_typed_table")
    names = [c for c in flat.columns if c != key]
    values = F.array(*[F.col(f"`{c}`").cast("string") for c in names]).cast("array<string>")
    return flat.select(key, F.map_from_arrays(F.array(*map(F.lit, names)).cast("array<string>"), values).alias("cells"))


# ---------------------------------------------------------------- duplicates and links


def catalog_duplicate_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document texts stored more than once (valid or not), byte for byte.

    A first pass groups 64-bit hashes only (narrow rows); the exact text
    comparison then runs on the documents whose hash repeats.
    """
    docs = catalog_docs(spark, data_dir).select("doc_id", "doc", F.xxhash64("doc").alias("_h"))
    repeated = docs.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select("_h")
    candidates = docs.join(repeated, "_h", "left_semi")
    agg = candidates.groupBy("_h", "doc").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_doc_id"))
    return agg.filter(F.col("copies") >= 2).select("first_doc_id", "copies")


CATALOG_DUPLICATE_DOCS_SQL = """
SELECT MIN(doc_id)::BIGINT AS first_doc_id, COUNT(*)::BIGINT AS copies FROM catalog_docs GROUP BY doc HAVING COUNT(*) >= 2
"""


def catalog_link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain root and depth of every creature, following evolution links backwards.

    Pointer jumping: each round replaces a node's ancestor by the ancestor's
    ancestor, doubling the distance covered, so a chain of length L needs
    about log2(L) rounds, each one join on the node table. Nodes whose walk
    never reaches a root (on or behind a cycle) get null root and depth.
    Every round is checkpointed to cut the lineage.
    """
    leaves = explode_leaves(checked_table(spark, data_dir))
    integral = (F.col("kind") == "number") & F.col("text").rlike(r"^-?[0-9]+$")
    ids = leaves.filter((F.col("path") == "id") & integral).select("doc_id", F.col("text").try_cast("long").alias("node")).filter("node IS NOT NULL")
    nodes = ids.select("node").distinct()
    targets = leaves.filter(F.col("path").rlike(r"^evolutions\.[0-9]+\.id$") & integral).select(
        "doc_id", F.col("text").try_cast("long").alias("child")
    )
    edges = ids.join(targets, "doc_id").select(F.col("node").alias("parent"), "child").distinct()
    edges = edges.join(nodes.withColumnRenamed("node", "child"), "child", "left_semi")
    parent = edges.groupBy("child").agg(F.min("parent").alias("anc"))
    state = (
        nodes.join(parent.withColumnRenamed("child", "node"), "node", "left")
        .select(
            "node",
            "anc",
            F.when(F.col("anc").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
            F.when(F.col("anc").isNull(), F.col("node")).alias("root"),
        )
    )
    state = cut_lineage(state)
    pending = state.filter(F.col("root").isNull()).count()
    while pending:
        look = state.select(F.col("anc").alias("_anc"), F.col("dist").alias("_dist"), F.col("root").alias("_root"), F.col("node").alias("_n"))
        # only nodes still on their way are joined; each has an ancestor, so no null key gathers in one task
        on_way = state.filter(F.col("root").isNull()).join(look, F.col("anc") == F.col("_n"))
        moved = on_way.select("node", F.when(F.col("_root").isNull(), F.col("_anc")).alias("anc"), (F.col("dist") + F.col("_dist")).alias("dist"), F.col("_root").alias("root"))
        state = state.filter(F.col("root").isNotNull()).unionByName(moved)
        state = cut_lineage(state)
        now = state.filter(F.col("root").isNull()).count()
        if now == pending:
            break
        pending = now
    return state.select(
        F.col("node").alias("creature_id"),
        "root",
        F.when(F.col("root").isNotNull(), F.col("dist")).cast("int").alias("depth"),
    )
