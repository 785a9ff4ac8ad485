"""Jobs over the typed schedule feed (``airings``): one row per airing.

Genre lists are the feed's comma-separated text split at every comma with no
trimming, so ``"News, Talk"`` holds ``" Talk"``, which is not the tag
``Talk``. Tags match exactly and by case; title letters match after Unicode
lower-casing. The morning window is 07:00:00 inclusive to 09:00:00 exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telecast.functions.text import split_tags
from telecast.functions.timeofday import in_half_open, valid_hhmmss
from telecast.operators.filters import GENRE_TAGS, MORNING, TITLE_LETTERS, letters_found, match_weight, tags_found
from telecast.operators.intervals import at_moment, latest_on_air, with_latest_end
from telecast.operators.similar import similar_texts
from telecast.session import read_table, stored


def airings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed schedule feed table, as stored."""
    return read_table(spark, data_dir, "airings")


def with_genre_list(df: DataFrame, null_as_empty: bool = True) -> DataFrame:
    return df.withColumn("genres", split_tags("genres", null_as_empty=null_as_empty))


def morning_counts(
    rows: DataFrame,
    lo: int = MORNING[0],
    hi: int = MORNING[1],
    letters: Sequence[str] = TITLE_LETTERS,
    tags: Sequence[str] = GENRE_TAGS,
    weight: str = "matches",
) -> DataFrame:
    """(title, air_date, genres, n) over rows with typed title, genres array, air_date, air_time.

    ``weight='matches'`` counts each airing once per (letter, tag) pair it
    matches; ``weight='rows'`` counts each matching airing once. Rows of weight
    0 are filtered before the shuffle, and the sum is a partial aggregate.
    """
    w = match_weight("title", "genres", letters, tags)
    df = rows.filter(in_half_open("air_time", lo, hi)).withColumn("_w", w).filter(F.col("_w") > 0)
    measure = F.sum("_w") if weight == "matches" else F.count(F.lit(1))
    return df.groupBy("title", "air_date", "genres").agg(measure.cast("long").alias("n"))


def morning_airing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The morning title-letter and genre count over the typed feed."""
    return morning_counts(with_genre_list(airings(spark, data_dir)))


# Letters and tags as DuckDB tables, cross-joined to count the pairs directly.
_PAIRS_CTE = """
letters(letter) AS (VALUES ('j'), ('q'), ('z')),
tags(tag) AS (VALUES ('Sitcom'), ('Talk'), ('Politics'), ('Spanish'), ('Community'), ('Martial arts'))
"""

MORNING_AIRING_COUNTS_SQL = f"""
WITH {_PAIRS_CTE},
a AS (SELECT airing_id, title, air_date, string_split(coalesce(genres, ''), ',') AS genres FROM airings
      WHERE air_time >= 70000 AND air_time < 90000),
pairs AS (SELECT a.title, a.air_date, a.genres FROM a, letters, tags
          WHERE contains(lower(a.title), letters.letter) AND list_contains(a.genres, tags.tag))
SELECT title, air_date, genres, COUNT(*)::BIGINT AS n FROM pairs GROUP BY title, air_date, genres
"""


def morning_airings(spark: SparkSession, data_dir: str, lo: int = MORNING[0], hi: int = MORNING[1]) -> DataFrame:
    """Airings starting in the morning window; the time filter reaches the Parquet scan."""
    return airings(spark, data_dir).filter(in_half_open("air_time", lo, hi)).select("airing_id", "air_time")


MORNING_AIRINGS_SQL = """
SELECT airing_id, air_time FROM airings WHERE air_time >= 70000 AND air_time < 90000
"""


def title_letter_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airings whose title holds j, q or z in any case, with the letters found."""
    df = airings(spark, data_dir).select("airing_id", letters_found("title").alias("letters"))
    return df.filter(F.size("letters") > 0)


TITLE_LETTER_MATCHES_SQL = """
SELECT airing_id, letters FROM (
  SELECT airing_id, list_filter(['j', 'q', 'z'], lambda x: contains(lower(title), x)) AS letters FROM airings)
WHERE len(letters) > 0
"""


def genre_tag_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airings whose genre list holds a chosen tag, with the tags found in tag order."""
    df = with_genre_list(airings(spark, data_dir), null_as_empty=False)
    df = df.select("airing_id", tags_found("genres").alias("tags"))
    return df.filter(F.coalesce(F.size("tags"), F.lit(0)) > 0)


GENRE_TAG_MATCHES_SQL = """
SELECT airing_id, tags FROM (
  SELECT airing_id, list_filter(['Sitcom', 'Talk', 'Politics', 'Spanish', 'Community', 'Martial arts'],
                                lambda t: list_contains(string_split(genres, ','), t)) AS tags
  FROM airings WHERE genres IS NOT NULL)
WHERE len(tags) > 0
"""


def _pair_flags(df: DataFrame, letters: Sequence[str], tags: Sequence[str]):
    low = F.lower(F.col("title"))
    has_letter = {x: F.contains(low, F.lit(x)) for x in letters}
    has_tag = {t: F.coalesce(F.array_contains(F.col("genres"), F.lit(t)), F.lit(False)) for t in tags}
    return has_letter, has_tag


def letter_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morning matches per (letter, tag) pair.

    All 18 pair counts come from one global aggregation of ``count_if`` flags
    (a partial aggregate per task and a final merge of one row per task); the
    counts are then unpivoted and zero pairs dropped. No row is exploded.
    """
    df = with_genre_list(airings(spark, data_dir)).filter(in_half_open("air_time", *MORNING))
    has_letter, has_tag = _pair_flags(df, TITLE_LETTERS, GENRE_TAGS)
    aggs, pairs = [], []
    for i, x in enumerate(TITLE_LETTERS):
        for j, t in enumerate(GENRE_TAGS):
            name = f"_p{i}_{j}"
            aggs.append(F.count_if(has_letter[x] & has_tag[t]).alias(name))
            pairs.append(F.struct(F.lit(x).alias("letter"), F.lit(t).alias("tag"), F.col(name).alias("n")))
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*").filter(F.col("n") > 0)


LETTER_GENRE_PAIRS_SQL = f"""
WITH {_PAIRS_CTE},
a AS (SELECT title, string_split(coalesce(genres, ''), ',') AS genres FROM airings
      WHERE air_time >= 70000 AND air_time < 90000)
SELECT letter, tag, COUNT(*)::BIGINT AS n FROM a, letters, tags
WHERE contains(lower(a.title), letter) AND list_contains(a.genres, tag) GROUP BY letter, tag
"""


def morning_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morning airings with a title letter, counted once per genre tag they carry."""
    df = with_genre_list(airings(spark, data_dir)).filter(in_half_open("air_time", *MORNING))
    df = df.filter(F.size(letters_found("title")) > 0)
    _, has_tag = _pair_flags(df, TITLE_LETTERS, GENRE_TAGS)
    wide = df.agg(*[F.count_if(has_tag[t]).alias(f"_t{j}") for j, t in enumerate(GENRE_TAGS)])
    rows = [F.struct(F.lit(t).alias("tag"), F.col(f"_t{j}").alias("airings")) for j, t in enumerate(GENRE_TAGS)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*").filter(F.col("airings") > 0)


MORNING_TAG_COUNTS_SQL = f"""
WITH {_PAIRS_CTE},
a AS (SELECT airing_id, title, string_split(coalesce(genres, ''), ',') AS genres FROM airings
      WHERE air_time >= 70000 AND air_time < 90000
        AND (contains(lower(title), 'j') OR contains(lower(title), 'q') OR contains(lower(title), 'z')))
SELECT tag, COUNT(*)::BIGINT AS airings FROM a, tags WHERE list_contains(a.genres, tag) GROUP BY tag
"""


def airings_by_title_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airings per (title, date, exact genre list), no filter."""
    df = with_genre_list(airings(spark, data_dir))
    return df.groupBy("title", "air_date", "genres").agg(F.count(F.lit(1)).alias("n"))


AIRINGS_BY_TITLE_DATE_SQL = """
SELECT title, air_date, string_split(coalesce(genres, ''), ',') AS genres, COUNT(*)::BIGINT AS n
FROM airings GROUP BY 1, 2, 3
"""


def genre_order_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles listed with the same genres in different orders, which splits their counts."""
    df = airings(spark, data_dir).filter(F.col("genres").isNotNull()).withColumn("genres", split_tags("genres"))
    agg = df.groupBy("title", F.array_sort("genres").alias("genre_set")).agg(
        F.count_distinct("genres").alias("variants"), F.count(F.lit(1)).alias("airings")
    )
    return agg.filter(F.col("variants") >= 2)


GENRE_ORDER_VARIANTS_SQL = """
WITH a AS (SELECT title, string_split(genres, ',') AS genres FROM airings WHERE genres IS NOT NULL)
SELECT title, list_sort(genres) AS genre_set, COUNT(DISTINCT genres)::BIGINT AS variants,
       COUNT(*)::BIGINT AS airings
FROM a GROUP BY 1, 2 HAVING COUNT(DISTINCT genres) >= 2
"""


def schedule_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles on one channel that differ only by letter case or outer spaces.

    Such spellings are counted as different programs by the title-keyed
    counts; ``title_key`` is the lower-cased, space-trimmed title.
    """
    df = airings(spark, data_dir).withColumn("title_key", F.lower(F.trim("title")))
    agg = df.groupBy("channel", "title_key").agg(
        F.count_distinct("title").alias("variants"), F.count(F.lit(1)).alias("airings")
    )
    return agg.filter(F.col("variants") >= 2)


SCHEDULE_TITLE_VARIANTS_SQL = """
SELECT channel, lower(trim(title, ' ')) AS title_key, COUNT(DISTINCT title)::BIGINT AS variants, COUNT(*)::BIGINT AS airings
FROM airings GROUP BY 1, 2 HAVING COUNT(DISTINCT title) >= 2
"""


def times_on_air(feed: DataFrame) -> DataFrame:
    """(airing_id, channel, begins, ends) in seconds since 1970, of airings with a real date and time and a positive duration."""
    day = F.when(F.col("air_date").rlike("^[0-9]{8}$"), F.try_to_date("air_date", "yyyyMMdd"))
    time = F.col("air_time")
    seconds = F.floor(time / 10_000) * 3_600 + F.floor(time / 100) % 100 * 60 + time % 100
    begins = F.datediff(day, F.lit("1970-01-01").cast("date")).cast("long") * 86_400 + seconds
    usable = feed.filter(day.isNotNull() & valid_hhmmss("air_time") & (F.col("duration_min") >= 1))
    return usable.select("airing_id", "channel", begins.alias("begins"), (begins + F.col("duration_min").cast("long") * 60).alias("ends"))


def channel_gaps_and_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airings that start later (a gap) or earlier (a clash) than the latest end of all earlier airings of their channel.

    Airings without a real date and time or a positive duration are left out.
    """
    on_air = times_on_air(airings(spark, data_dir))
    swept = with_latest_end(on_air, group="channel", start="begins", end="ends", tie="airing_id")
    late = F.col("begins") - F.col("latest_end")
    starts_at = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("begins"))
    return swept.filter(late != 0).select(
        "airing_id", "channel", starts_at.alias("starts_at"), F.when(late > 0, "gap").otherwise("clash").alias("kind"), F.abs(late).alias("seconds")
    )


CHANNEL_GAPS_AND_CLASHES_SQL = """
WITH a AS (
  SELECT airing_id, channel, starts_at, starts_at + to_minutes(duration_min) AS ends_at FROM (
    SELECT *, CASE WHEN regexp_full_match(air_date, '[0-9]{8}') AND air_time >= 0
                   THEN try_strptime(air_date || lpad(air_time::VARCHAR, 6, '0'), '%Y%m%d%H%M%S') END AS starts_at
    FROM airings WHERE duration_min >= 1)
  WHERE starts_at IS NOT NULL
), b AS (
  SELECT *, max(ends_at) OVER (PARTITION BY channel ORDER BY starts_at, airing_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM a
)
SELECT airing_id, channel, starts_at, CASE WHEN starts_at > latest THEN 'gap' ELSE 'clash' END AS kind,
       abs(date_diff('second', latest, starts_at))::BIGINT AS seconds
FROM b WHERE starts_at <> latest
"""


def airing_audience(views: DataFrame, feed: DataFrame) -> DataFrame:
    """(airing_id, views, viewers) of every airing, from viewing events (event_id, viewer_id, channel, event_ts).

    A view belongs to the airing on its channel at that moment. Of several, the
    one that started last has it, then the one with the greatest id. Each event
    and each known viewer counts once per airing.
    """
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.date_trunc("SECOND", "event_ts").cast("timestamp_ntz"))
    watched = views.select("event_id", "viewer_id", "channel", seconds.alias("at"))
    first, last = watched.agg(F.min("at"), F.max("at")).first()
    programme = latest_on_air(times_on_air(feed), first or 0, last or 0)
    counts = (
        at_moment(watched, programme)
        .groupBy("airing_id")
        .agg(F.count_distinct("event_id").alias("views"), F.count_distinct("viewer_id").alias("viewers"))
    )
    return feed.select("airing_id").join(counts, "airing_id", "left").fillna(0, ["views", "viewers"])


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of titles that one or two edits turn into each other, with how many airings each has."""
    counts = stored(airings(spark, data_dir).groupBy("title").agg(F.count(F.lit(1)).alias("airings")), "titles")
    pairs = similar_texts(counts, "title").select(F.col("a").alias("title_a"), F.col("b").alias("title_b"), "edits")
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("title").alias(f"title_{side}"), F.col("airings").alias(f"airings_{side}")), f"title_{side}")
    return pairs.select("title_a", "title_b", "edits", "airings_a", "airings_b")
