"""Writers: Parquet tables, text lines, keyed count lines, CSV, aligned reports, HTML."""

from telecast.sinks.files import (
    read_back_parquet,
    write_aligned_tsv,
    write_csv,
    write_html_pages,
    write_keyed_lines,
    write_ordered_text,
    write_parquet,
    write_text_lines,
)

__all__ = [
    "read_back_parquet",
    "write_aligned_tsv",
    "write_csv",
    "write_html_pages",
    "write_keyed_lines",
    "write_ordered_text",
    "write_parquet",
    "write_text_lines",
]
