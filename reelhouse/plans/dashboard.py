"""The dashboard's frame and analytics.

The dashboard links listings to nominations by cleaned title (so remakes share
awards and nominations of unlisted titles vanish), filters the wide frame by
year range, minimum rating, genre substrings and a winners-only switch, and
aggregates the filtered rows for its pages.  The grain of the frame is
(listing, matched nomination): counts, means and sums are weighted by
nominations on purpose, while distinct counts are not.

All filters are Column expressions, so Catalyst pushes what it can into the
scan and the rest stays in whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import (
    boolean_flag, mean_rating_2dp, percent_2dp, split_tokens, title_key,
)
from reelhouse.schemas import AWARD_COLUMNS, DASHBOARD_COLUMNS, LISTING_COLUMNS
from reelhouse.sources import tables

WINNER_LABEL = "Oscar Winner"
NON_WINNER_LABEL = "Non-Winner"


# ------------------------------------------------------------ the frame

def award_side(awards: DataFrame, winner_col: Column) -> DataFrame:
    """Award columns of the dashboard frame plus the title key of the film."""
    cols = []
    for c in AWARD_COLUMNS:
        if c == "year":
            cols.append(F.col("year").alias("oscar_year"))
        elif c == "winner":
            cols.append(winner_col.alias("winner"))
        else:
            cols.append(F.col(c))
    return awards.select(*cols, title_key("film").alias("_film_key"))


def merge_by_title(catalogue: DataFrame, awards: DataFrame) -> DataFrame:
    """Left join of catalogue rows to award rows on equal non-NULL title keys.

    ``awards`` already carries the dashboard's award columns (see
    ``award_side``).  Unmatched catalogue rows get NULL award columns and
    winner 0.
    """
    left = catalogue.select(*LISTING_COLUMNS, title_key("movie_name").alias("movie_name_clean"))
    right = awards.where(F.col("_film_key").isNotNull())
    joined = left.join(right, left["movie_name_clean"] == right["_film_key"], "left")
    return joined.select(
        *[F.col(c) for c in DASHBOARD_COLUMNS if c != "winner"],
        F.coalesce(F.col("winner"), F.lit(0)).cast("int").alias("winner"),
    ).select(*DASHBOARD_COLUMNS)


def build_frame(listing_rows: DataFrame, award_feed: DataFrame) -> DataFrame:
    """The dashboard frame over the current catalogue and current awards."""
    catalogue = tables.current_listings(listing_rows)
    awards = award_side(tables.current_awards(award_feed), boolean_flag("winner"))
    return merge_by_title(catalogue, awards)


def build_frame_by_id(listing_rows: DataFrame, award_feed: DataFrame) -> DataFrame:
    """Opt-in variant linking nominations to films by film id."""
    catalogue = tables.current_listings(listing_rows).select(
        *LISTING_COLUMNS, title_key("movie_name").alias("movie_name_clean"))
    awards = award_side(tables.current_awards(award_feed), boolean_flag("winner")).drop("_film_key")
    right = awards.where(F.col("filmid").isNotNull())
    joined = catalogue.join(right, catalogue["movie_id"] == right["filmid"], "left")
    return joined.select(
        *[F.col(c) for c in DASHBOARD_COLUMNS if c != "winner"],
        F.coalesce(F.col("winner"), F.lit(0)).cast("int").alias("winner"),
    ).select(*DASHBOARD_COLUMNS)


_FRAMES: dict = {}


def cached_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard frame of a data folder, persisted and built once for the files that it holds.

    Every dashboard page reads the same frame, so it is kept (memory, then
    disk) instead of being rebuilt per page; lost blocks are recomputed from
    lineage.
    """
    key = (spark.sparkContext.applicationId, data_dir)
    files = tables.feed_files(spark, data_dir)
    known, frame = _FRAMES.get(key, (None, None))
    if known != files:
        if frame is not None:
            frame.unpersist()
            tables.refresh_feeds(spark, data_dir)
        frame = build_frame(tables.listings(spark, data_dir), tables.award_rows(spark, data_dir))
        frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
        _FRAMES[key] = (files, frame)
    return frame


# ------------------------------------------------------------ the filter

@dataclass(frozen=True)
class Filters:
    """Sidebar filter values.  ``year_to=None`` means the latest catalogue year."""

    year_from: int = 2000
    year_to: int | None = None
    min_rating: float = 7.0
    genres: Sequence[str] = field(default_factory=tuple)
    only_winners: bool = False


def year_bounds(m: DataFrame) -> DataFrame:
    """Least and greatest known release year of the frame."""
    return m.agg(F.min("year").cast("int").alias("year_min"),
                 F.max("year").cast("int").alias("year_max"))


def genre_condition(genre: Column, options: Sequence[str] | Column) -> Column:
    """Genre contains at least one option as a case-sensitive substring.

    ``options`` is a Python list (one filter) or an array Column (one filter
    per row).  An empty selection passes every row, NULL genre included.
    """
    if isinstance(options, Column):
        return (F.size(options) == 0) | F.exists(options, lambda o: genre.contains(o))
    if not options:
        return F.lit(True)
    cond = None
    for o in options:
        t = genre.contains(F.lit(o))
        cond = t if cond is None else (cond | t)
    return cond


def filter_condition(year_from, year_to, min_rating, options, only_winners) -> Column:
    """The sidebar filter as one predicate.  Arguments are values or Columns."""
    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)
    cond = (F.col("year").between(lit(year_from), lit(year_to))
            & (F.col("rating") >= lit(min_rating).cast("double"))
            & genre_condition(F.col("genre"), options))
    winners = lit(only_winners)
    return cond & (~winners | (F.col("winner") == 1))


def filter_movies(m: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """Rows of the frame that pass the filter; repeats kept.

    The default upper year is the frame's latest year, a scalar subquery
    evaluated by Spark rather than collected here.
    """
    year_to = filters.year_to
    if year_to is None:
        year_to = m.select(F.max("year")).scalar()
    cond = filter_condition(filters.year_from, year_to, float(filters.min_rating),
                            list(filters.genres), bool(filters.only_winners))
    return m.where(F.coalesce(cond, F.lit(False)))


def genre_options(m: DataFrame) -> DataFrame:
    """Distinct tokens of the genre lists with every U+0020 removed, sorted."""
    stripped = F.regexp_replace(F.col("genre"), " ", "")
    return (m.where(F.col("genre").isNotNull())
            .select(F.explode(F.split(stripped, ",", -1)).alias("genre"))
            .distinct().orderBy(F.col("genre").asc()))


# ------------------------------------------------------------- overview

def overview_kpis(f: DataFrame) -> DataFrame:
    """Rows, mean rating (2 places), total votes and wins of the filtered rows."""
    return f.agg(
        F.count(F.lit(1)).cast("long").alias("movies"),
        mean_rating_2dp("rating").alias("avg_rating"),
        F.coalesce(F.sum("votes"), F.lit(0)).cast("long").alias("total_votes"),
        F.coalesce(F.sum("winner"), F.lit(0)).cast("long").alias("oscar_wins"),
    )


def ratings_by_win_status(f: DataFrame) -> DataFrame:
    """Distinct (title key, rating, win status) samples with a rating."""
    status = F.when(F.col("winner") == 1, WINNER_LABEL).otherwise(NON_WINNER_LABEL)
    return (f.where(F.col("rating").isNotNull())
            .select("movie_name_clean", F.col("rating").cast("double").alias("rating"),
                    status.alias("win_status"))
            .distinct())


def winning_movies_per_year(f: DataFrame) -> DataFrame:
    """Distinct winning titles per release year, ascending."""
    return (f.where((F.col("winner") == 1) & F.col("year").isNotNull())
            .groupBy("year").agg(F.countDistinct("movie_name_clean").cast("long").alias("oscar_wins"))
            .orderBy(F.col("year").asc()))


def dashboard_genre_tokens(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per genre piece, trimmed of space separators; empties kept."""
    return (df.where(F.col("genre").isNotNull())
            .select(*keep, F.explode(split_tokens(F.col("genre"), "zs")).alias("genre")))


def genre_title_counts(base: DataFrame, selected: Sequence[str] = ()) -> DataFrame:
    """Per genre token: distinct titles and distinct winning titles.

    Two distinct counts would plan an Expand that doubles the rows; instead
    each (token, title) pair is reduced to whether it ever won, and the pairs
    are then counted and summed.
    """
    tokens = dashboard_genre_tokens(base.where(F.col("movie_name_clean").isNotNull()),
                                    ["movie_name_clean", "winner"])
    if selected:
        tokens = tokens.where(F.col("genre").isin(list(selected)))
    per_title = tokens.groupBy("genre", "movie_name_clean").agg(
        F.max(F.when(F.col("winner") == 1, 1).otherwise(0)).alias("_won"))
    return per_title.groupBy("genre").agg(
        F.count(F.lit(1)).cast("long").alias("total_movies"),
        F.sum("_won").cast("long").alias("oscar_winners"))


def genre_success_rate(m: DataFrame, filters: Filters = Filters(), top: int = 10) -> DataFrame:
    """Share of distinct titles that won, per genre token.

    The base is the filtered frame, or the whole frame when winners-only is
    on.  With a genre selection the exactly matching tokens are kept; without
    one the ``top`` best rates.
    """
    base = m if filters.only_winners else filter_movies(m, filters)
    counts = genre_title_counts(base, list(filters.genres))
    rated = counts.select("genre", "total_movies", "oscar_winners",
                          percent_2dp(F.col("oscar_winners"), F.col("total_movies")).alias("success_rate"))
    limit = len(set(filters.genres)) if filters.genres else top
    return rated.orderBy(F.col("success_rate").desc(), F.col("genre").asc()).limit(limit)


# ---------------------------------------------------------- people pages

def director_stats(f: DataFrame) -> DataFrame:
    return f.groupBy("director").agg(
        F.countDistinct("movie_id").cast("long").alias("movies"),
        mean_rating_2dp("rating").alias("avg_rating"),
        F.sum("votes").cast("long").alias("total_votes"),
        F.sum("winner").cast("long").alias("oscar_wins"))


def director_summary(f: DataFrame) -> DataFrame:
    """Per director string (lists unsplit, NULL a group): films, mean, votes, wins."""
    return director_stats(f).orderBy(F.col("avg_rating").desc_nulls_last(), "director")


def top_directors(f: DataFrame, min_movies: int = 2, k: int = 10) -> DataFrame:
    """The k best rounded mean ratings among directors with enough films."""
    stats = director_stats(f).where(F.col("movies") >= min_movies)
    return (stats.select("director", "avg_rating", F.col("movies").alias("total_movies"))
            .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("director").asc_nulls_last())
            .limit(k))


def actor_rows(f: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per star piece (split at commas, trimmed of Zs; empties kept)."""
    return (f.where(F.col("star").isNotNull())
            .select(*keep, F.explode(split_tokens(F.col("star"), "zs")).alias("actor")))


def actor_summary(f: DataFrame) -> DataFrame:
    """Per actor name: films, mean rating, votes and wins; no order."""
    rows = actor_rows(f, ["movie_id", "rating", "votes", "winner"])
    return rows.groupBy("actor").agg(
        F.countDistinct("movie_id").cast("long").alias("movies"),
        mean_rating_2dp("rating").alias("avg_rating"),
        F.sum("votes").cast("long").alias("total_votes"),
        F.sum("winner").cast("long").alias("oscar_wins"))


def top_actors_by_wins(f: DataFrame, k: int = 10) -> DataFrame:
    """The k actors whose films won most often, ties by name."""
    rows = actor_rows(f, ["movie_id", "winner"])
    stats = rows.groupBy("actor").agg(
        F.countDistinct("movie_id").cast("long").alias("total_movies"),
        F.sum("winner").cast("long").alias("oscar_wins"))
    return stats.orderBy(F.col("oscar_wins").desc(), F.col("actor").asc()).limit(k)


# ------------------------------------------------------- approximations

def approx_distinct_per_group(rows: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Approximate distinct ``value`` per group, by one sketch of 2^14 registers.

    The sketch lists its values while they are few, so small groups are exact;
    large ones stay within about 1% of the truth.
    """
    sketch = F.hll_sketch_agg(F.col(value), F.lit(14))
    return rows.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).cast("long").alias(out))


def approx_winning_titles_per_year(f: DataFrame) -> DataFrame:
    """Approximate distinct winning titles per release year."""
    rows = f.where((F.col("winner") == 1) & F.col("year").isNotNull())
    return (approx_distinct_per_group(rows, ["year"], "movie_name_clean", "oscar_wins")
            .orderBy("year"))


def approx_genre_title_counts(m: DataFrame) -> DataFrame:
    """Approximate distinct titles and winning titles per genre token, all tokens."""
    tokens = dashboard_genre_tokens(m, ["movie_name_clean", "winner"])
    total = approx_distinct_per_group(tokens, ["genre"], "movie_name_clean", "total_movies")
    winners = approx_distinct_per_group(tokens.where(F.col("winner") == 1), ["genre"],
                                        "movie_name_clean", "oscar_winners")
    return (total.join(winners, "genre", "left")
            .select("genre", "total_movies",
                    F.coalesce(F.col("oscar_winners"), F.lit(0)).cast("long").alias("oscar_winners")))


# ---------------------------------------------------- one-request drill down

def search_titles(m: DataFrame, text: str) -> DataFrame:
    """Films whose lower-cased title matches ``%text%`` (% and _ wildcards), best first."""
    if not text:
        return m.select("movie_id", "movie_name", "year", "rating", "votes").limit(0)
    pattern = "%" + text.lower().replace("\\", "\\\\") + "%"
    return (m.where(F.lower(F.col("movie_name")).like(pattern))
            .select("movie_id", "movie_name", "year", "rating", "votes").distinct()
            .orderBy(F.col("rating").desc_nulls_last()))


def movie_detail_for(m: DataFrame, movie_id: str) -> DataFrame:
    """The detail card of one film (at most one row)."""
    return (m.where(F.col("movie_id") == movie_id)
            .select("movie_id", "movie_name", "year", "rating", "genre", "director", "star")
            .distinct().limit(1))


def movie_awards_for(m: DataFrame, movie_id: str) -> DataFrame:
    """Winning nomination rows of one film, labelled by canonical category."""
    label = F.coalesce(F.nullif(F.col("canonicalcategory"), F.lit("")), F.col("category"))
    return (m.where((F.col("movie_id") == movie_id) & (F.col("winner") == 1))
            .select(label.alias("label"), "canonicalcategory", "category", "year"))


def director_filmography_for(f: DataFrame, director: str) -> DataFrame:
    """Distinct films of one exact director string, newest first."""
    return (f.where(F.col("director") == director).select("movie_name", "year", "rating")
            .distinct().orderBy(F.col("year").desc_nulls_last()))


def actor_filmography_for(f: DataFrame, actor: str) -> DataFrame:
    """Distinct films with one exact (Zs-trimmed) star token, newest first."""
    tokens = split_tokens(F.col("star"), "zs")
    return (f.where(F.col("star").isNotNull() & F.array_contains(tokens, actor))
            .select("movie_name", "year", "rating").distinct()
            .orderBy(F.col("year").desc_nulls_last()))
