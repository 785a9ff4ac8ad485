"""Column -> Column expressions built from Spark's own functions."""

from telecast.functions.text import (
    clean_cell,
    extract_parenthesized,
    html_escape,
    html_row,
    json_string,
    pad_and_join,
    parse_int_field,
    split_tags,
    strip_and_split,
    strip_outer_space,
)
from telecast.functions.timeofday import hour_of, in_closed, in_half_open, valid_hhmmss

__all__ = [
    "clean_cell",
    "extract_parenthesized",
    "html_escape",
    "html_row",
    "json_string",
    "pad_and_join",
    "parse_int_field",
    "split_tags",
    "strip_and_split",
    "strip_outer_space",
    "hour_of",
    "in_closed",
    "in_half_open",
    "valid_hhmmss",
]
