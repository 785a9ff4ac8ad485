"""telecast: Spark jobs for a broadcaster's schedule, viewing and catalog data.

The package is organised by what each module holds:

- ``functions``: Column -> Column expressions (text cleaning, time of day,
  HTML and JSON text helpers).
- ``operators``: DataFrame -> DataFrame building blocks (filters, counts,
  top-k, ordering, nested JSON flattening, report columns).
- ``sources`` / ``sinks``: readers and writers for lines, CSV, TSV, JSON
  arrays, aligned reports, HTML pages and keyed text lines.
- ``plans``: the end-to-end jobs, one function per job taking
  ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the ingest and counting
  jobs, restartable from their checkpoints.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
