"""Row filters and match expressions: time windows, title letters, genre tags.

The morning count weighs each airing by the number of (letter, tag) pairs it
matches: every letter found in the lower-cased title times every tag equal to
an element of the genre list. The weight is computed as one expression
instead of exploding the pairs, so the count stays a single partial
aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telecast.functions.timeofday import in_closed, in_half_open

# Letters looked for in program titles.
TITLE_LETTERS = ("j", "q", "z")
# Genre tags looked for in the genre list, matched exactly and by case.
GENRE_TAGS = ("Sitcom", "Talk", "Politics", "Spanish", "Community", "Martial arts")

MORNING = (70000, 90000)  # 07:00:00 inclusive to 09:00:00 exclusive
EVENING = (200000, 230000)  # 20:00:00 to 23:00:00, both inclusive


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filter_time_half_open(df: DataFrame, col: str, lo: int = MORNING[0], hi: int = MORNING[1]) -> DataFrame:
    """Keep rows with ``lo <= col < hi``."""
    return df.filter(in_half_open(col, lo, hi))


def filter_time_closed(df: DataFrame, col: str, lo: int = EVENING[0], hi: int = EVENING[1]) -> DataFrame:
    """Keep rows with ``lo <= col <= hi``."""
    return df.filter(in_closed(col, lo, hi))


def letters_found(title: Column | str, letters: Sequence[str] = TITLE_LETTERS) -> Column:
    """The given letters that occur in the lower-cased title, each once, in the given order."""
    low = F.lower(_col(title))
    return F.filter(F.array(*[F.lit(x) for x in letters]), lambda x: F.contains(low, x))


def tags_found(tags_col: Column | str, tags: Sequence[str] = GENRE_TAGS) -> Column:
    """The given tags equal to some element of the array, each once, in the given order."""
    arr = _col(tags_col)
    return F.filter(F.array(*[F.lit(t) for t in tags]), lambda t: F.coalesce(F.array_contains(arr, t), F.lit(False)))


def filter_contains_any(df: DataFrame, col: str, needles: Sequence[str] = TITLE_LETTERS) -> DataFrame:
    """Keep rows whose lower-cased text holds at least one needle."""
    low = F.lower(F.col(col))
    cond = F.lit(False)
    for n in needles:
        cond = cond | F.contains(low, F.lit(n))
    return df.filter(cond)


def filter_tags_any(df: DataFrame, col: str, tags: Sequence[str] = GENRE_TAGS) -> DataFrame:
    """Keep rows whose array holds at least one tag, matched exactly."""
    return df.filter(F.coalesce(F.arrays_overlap(F.col(col), F.array(*[F.lit(t) for t in tags])), F.lit(False)))


def match_weight(
    title: Column | str,
    genres: Column | str,
    letters: Sequence[str] = TITLE_LETTERS,
    tags: Sequence[str] = GENRE_TAGS,
) -> Column:
    """Number of (letter, tag) pairs an airing matches; 0 when either side matches nothing."""
    return (F.size(letters_found(title, letters)) * F.size(tags_found(genres, tags))).cast("long")
