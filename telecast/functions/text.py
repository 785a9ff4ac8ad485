"""Text expressions: tag lists, integer fields, cell display, HTML and JSON text.

Every function returns a Column built from Spark's built-in functions, so it
runs inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of a report line: Unicode white space
# plus the four ASCII separator controls (0x1c-0x1f) that also count as space.
# Each run of spaces is tried once, from its start, so long inner runs cost no more.
_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]++|(?<![\s\x1c-\x1f])[\s\x1c-\x1f]++\z"

# The inside of the first "(...)" on one line.
PAREN_PATTERN = r"\(([^)\n]*)\)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tags(c: Column | str, null_as_empty: bool = True) -> Column:
    """Split a comma-separated tag list at every comma, keeping spaces and order.

    Empty text gives ``[""]``. With ``null_as_empty`` a null list also gives
    ``[""]``; otherwise it stays null.
    """
    c = _col(c)
    if null_as_empty:
        c = F.coalesce(c, F.lit(""))
    return F.split(c, ",", -1)


def parse_int_field(c: Column | str) -> Column:
    """Text to INT: outer spaces trimmed, an optional sign, digits, leading zeros allowed.

    Anything else (``7:30``, ``NaN``, empty, out of INT range) gives null.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))


def extract_parenthesized(c: Column | str) -> Column:
    """Replace text by the inside of its first ``(...)`` on one line; leave it alone otherwise."""
    c = _col(c)
    return F.when(c.rlike(PAREN_PATTERN), F.regexp_extract(c, PAREN_PATTERN, 1)).otherwise(c)


def clean_cell(c: Column | str) -> Column:
    """Turn tabs and line breaks into spaces so a cell cannot break a TSV line."""
    return F.regexp_replace(_col(c), r"[\t\n\r]", " ")


def pad_and_join(cells: Sequence[Column], widths: Sequence[Column | int]) -> Column:
    """Left-align each cell to its width with spaces and join the cells with tabs."""
    padded = []
    for cell, width in zip(cells, widths):
        w = F.lit(width) if isinstance(width, int) else width
        cell = F.coalesce(cell, F.lit(""))
        padded.append(F.rpad(cell, F.greatest(w, F.length(cell)), " "))
    return F.concat_ws("\t", *padded)


def strip_outer_space(c: Column | str) -> Column:
    """Strip leading and trailing white space (spaces, tabs, CR, Unicode space)."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def strip_and_split(c: Column | str, strip: bool = True) -> Column:
    """Split a tab-separated line into cells, after stripping its outer white space."""
    c = _col(c)
    if strip:
        c = strip_outer_space(c)
    return F.split(c, "\t", -1)


def html_escape(c: Column | str) -> Column:
    """Escape ``&``, ``<`` and ``>`` for HTML text."""
    c = _col(c)
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def html_row(cells: Column | str, escape: bool = True) -> Column:
    """One ``<tr>`` block: a newline after the row tag and after every ``<td>`` cell."""

    def td(x: Column) -> Column:
        return F.concat(F.lit("<td>"), html_escape(x) if escape else x, F.lit("</td>\n"))

    return F.concat(F.lit("<tr>\n"), F.array_join(F.transform(_col(cells), td), ""), F.lit("</tr>\n"))


def json_string(c: Column | str) -> Column:
    """A string as JSON text: quoted, with quotes, backslashes and controls escaped."""
    # to_json(array(x)) gives '[<json of x>]'; drop the brackets
    return F.regexp_replace(F.to_json(F.array(_col(c))), r"^\[|\]$", "")
