"""Dashboard answers for every logged filter request.

Each request carries its own filter (year range, minimum rating, genre
options, winners-only), so the naive plan pairs every request with every row
of the dashboard frame.  None of the plans below does that:

* Sums over a filtered frame (overviews) of requests without genre options
  are two lookups in a prefix-sum table over (year, rating threshold,
  winners-only).  Ratings are decimal(2,1), so the table has at most
  (year span + 1) x 101 x 2 rows whatever the data volume.
* Requests with genre options are summed over cells: rows are summed per (signature, year, rating, winners-only), where a genre list's
  signature is the set of requested options it contains, found through a
  substring index.  Signatures come from the small option vocabulary, so a
  request's work is bounded by the domain, not by the data volume.
* Distinct-title counts per genre token (genre success) are looked up in
  the token's sums over all ranges of years and ratings.
* Title search joins each distinct text to films through its rarest n-gram and
  then checks the whole pattern on the candidates.
* Director, actor and film pages are plain equi-joins on the chosen name or
  id.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.columns import (
    half_up_fraction, like_contains_pattern, percent_2dp, split_tokens, tenths,
)
from reelhouse.plans.dashboard import (
    actor_rows, dashboard_genre_tokens, filter_condition, genre_condition,
)
from reelhouse.plans.people import in_blocks, sums_by_filter
from reelhouse.plans.title_ranges import range_cells, titles_in_ranges
from reelhouse.session import freeze
from reelhouse.sources.sinks import bucket_count

EXPLORER_PAGE = "Movie Explorer"
DIRECTORS_PAGE = "Directors"
ACTORS_PAGE = "Actors"
OVERVIEW_PAGE = "Overview"


def request_condition(prefix: str = "") -> Column:
    """The filter of each request (columns ``prefix + name``) as a row predicate."""
    def c(name: str) -> Column:
        return F.col(prefix + name)
    return F.coalesce(
        filter_condition(c("year_from"), c("year_to"), c("min_rating"), c("genres"),
                         F.coalesce(c("only_winners"), F.lit(False))),
        F.lit(False))


def rating_threshold(r: Column) -> Column:
    """Smallest k in 0..100 with k/10 >= r, so that ``rating >= r`` <=> tenths >= k.

    A decimal(2,1) rating compares to a double after conversion to the
    nearest double, which is what ``k / 10.0`` computes, so this is exact.
    """
    rc = F.least(F.greatest(r, F.lit(-1.0)), F.lit(11.0))
    k0 = F.ceil(rc * 10).cast("long")
    k1 = (F.when((k0 - 1) / F.lit(10.0) >= rc, k0 - 1)
          .when(k0 / F.lit(10.0) < rc, k0 + 1).otherwise(k0))
    k = F.least(F.greatest(k1, F.lit(0)), F.lit(100))
    return F.when(r.isNull() | F.isnan(r), F.lit(100)).otherwise(k).cast("int")


def _year_span(m: DataFrame) -> DataFrame:
    return m.where(F.col("year").isNotNull()).agg(
        F.min("year").alias("_ymin"), F.max("year").alias("_ymax"))


def explode_years(requests: DataFrame, m: DataFrame) -> DataFrame:
    """One row per (request, year in its range that the frame can hold)."""
    ymin = _year_span(m).select("_ymin").scalar()
    ymax = _year_span(m).select("_ymax").scalar()
    lo = F.greatest(F.col("year_from"), ymin)
    hi = F.least(F.col("year_to"), ymax)
    return (requests.where(lo <= hi)
            .withColumn("year", F.explode(F.sequence(lo, hi))))


# ------------------------------------------------------------- overviews

_MEASURES = ["_rows", "_tenths", "_votes", "_wins"]


def _measures(df: DataFrame) -> list[Column]:
    return [F.count(F.lit(1)).alias("_rows"), F.sum(tenths("rating")).alias("_tenths"),
            F.sum("votes").alias("_votes"), F.sum("winner").alias("_wins")]


def prefix_table(m: DataFrame) -> DataFrame:
    """P(year, k, w): sums over rows with release year <= year, tenths >= k.

    w = 1 restricts to winning rows.  Built on a dense grid from one year
    before the first known year to the last, and k in 0..100, so any request
    lookup is an equi-join.
    """
    rows = (m.where(F.col("year").isNotNull() & F.col("rating").isNotNull())
            .withColumn("_k", tenths("rating").cast("int"))
            .withColumn("_w", F.explode(F.when(F.col("winner") == 1, F.array(F.lit(0), F.lit(1)))
                                        .otherwise(F.array(F.lit(0))))))
    cells = rows.groupBy("year", "_k", "_w").agg(*_measures(rows))
    span = _year_span(m)
    grid = (span.select(F.explode(F.sequence(F.col("_ymin") - 1, F.col("_ymax"))).alias("year"))
            .withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(100))))
            .withColumn("_w", F.explode(F.array(F.lit(0), F.lit(1)))))
    dense = grid.join(cells, ["year", "_k", "_w"], "left").fillna(0, subset=_MEASURES)
    by_rating = Window.partitionBy("year", "_w").orderBy(F.col("_k").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    by_year = Window.partitionBy("_k", "_w").orderBy(F.col("year").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    suffix = dense.select("year", "_k", "_w", *[F.sum(c).over(by_rating).alias(c) for c in _MEASURES])
    return suffix.select("year", "_k", "_w", *[F.sum(c).over(by_year).alias(c) for c in _MEASURES])


def _prefix_overviews(plain: DataFrame, m: DataFrame) -> DataFrame:
    """Overview sums of requests without genre options: P(hi) - P(lo - 1)."""
    span = _year_span(m)
    ymin = span.select("_ymin").scalar()
    ymax = span.select("_ymax").scalar()
    p = prefix_table(m)
    keyed = plain.select(
        "request_id",
        F.least(F.col("year_to"), ymax).alias("_hi"),
        (F.greatest(F.col("year_from"), ymin) - 1).alias("_lo"),
        rating_threshold(F.col("min_rating")).alias("_k"),
        F.when(F.coalesce(F.col("only_winners"), F.lit(False)), 1).otherwise(0).alias("_w"))
    bounds = keyed.select("request_id", "_k", "_w", (F.col("_hi") > F.col("_lo")).alias("_nonempty"),
                          F.explode(F.array(
                              F.struct(F.col("_hi").alias("year"), F.lit(1).alias("_sign")),
                              F.struct(F.col("_lo").alias("year"), F.lit(-1).alias("_sign")))).alias("_b"))
    bounds = bounds.select("request_id", "_k", "_w", "_nonempty", "_b.year", "_b._sign")
    looked = bounds.join(p, ["year", "_k", "_w"], "left")
    sums = looked.groupBy("request_id").agg(*[
        F.sum(F.when(F.col("_nonempty"), F.col("_sign") * F.coalesce(F.col(c), F.lit(0)))
              .otherwise(F.lit(0))).alias(c) for c in _MEASURES])
    return sums


def option_matches(lists: DataFrame, options: DataFrame) -> DataFrame:
    """(genre, _opt) for every genre list that contains the option as a substring.

    A substring index: each distinct genre list is cut into its substrings of
    the lengths that options actually have, and joined to the options on
    equality.  The work is bounded by the lists' lengths, never by pairing
    every list with every option.
    """
    lengths = options.select(F.collect_set(F.length("_opt"))).scalar()
    g = F.col("genre")

    def cut(n):
        starts = F.sequence(F.lit(1), F.length(g) - n + 1)
        pieces = F.transform(starts, lambda i: F.substring(g, i, n))
        return F.when(n == 0, F.array(F.lit(""))).when(n <= F.length(g), pieces) \
            .otherwise(F.array().cast("array<string>"))

    with_lengths = lists.select("genre", lengths.alias("_lengths"))
    pieces = F.array_distinct(F.flatten(F.transform(F.col("_lengths"), cut)))
    index = with_lengths.select("genre", F.explode(pieces).alias("_opt"))
    return index.join(options, "_opt", "inner").select("genre", "_opt")


def _optioned_overviews(optioned: DataFrame, m: DataFrame) -> DataFrame:
    """Overview sums of requests with genre options.

    Each distinct genre list gets its signature: the sorted set of requested
    options it contains (found through the substring index).  Rows are
    summed per (signature, year, rating tenths, winners-only) cell; the number
    of signatures is bounded by the option vocabulary, so the cells are
    bounded by the domain, not by the data.  Cells are dealt to parts, each part
    is summed under every filter, and the parts' sums are added up.
    """
    asks = freeze(optioned.select(
        "request_id", "year_from", "year_to", F.col("min_rating").alias("least"), F.col("genres").alias("options"),
        F.coalesce(F.col("only_winners"), F.lit(False)).alias("winners")).dropna())
    options = asks.select(F.explode("options").alias("_opt")).distinct()
    rows = (m.where(F.col("year").isNotNull() & F.col("rating").isNotNull() & F.col("genre").isNotNull())
            .withColumn("_t", tenths("rating"))
            .withColumn("won", F.explode(F.when(F.col("winner") == 1, F.array(F.lit(False), F.lit(True)))
                                         .otherwise(F.array(F.lit(False))))))
    signatures = (option_matches(rows.select("genre").distinct(), options)
                  .groupBy("genre").agg(F.array_sort(F.collect_set("_opt")).alias("_sig")))
    # Any genre list of a signature stands for all of them, as they contain the same options.
    cells = (rows.join(signatures, "genre", "inner")
             .groupBy("_sig", "year", "_t", "won").agg(*_measures(rows), F.min("genre").alias("genre")))
    part = F.pmod(F.xxhash64("_sig", "year"), F.lit(bucket_count(m.sparkSession))).cast("string")
    sums = sums_by_filter(in_blocks(cells.select(
        part.alias("person"), "won", "year", F.col("_t").alias("rating"), "genre", F.col("_rows").alias("movies"), F.col("_rows").alias("rows"),
        F.col("_tenths").alias("tenths"), F.col("_votes").alias("votes"), F.col("_wins").alias("wins"))), asks)
    return sums.groupBy("request_id").agg(*[F.sum(c[1:]).alias(c) for c in _MEASURES])


def filter_request_overviews(requests: DataFrame, m: DataFrame) -> DataFrame:
    """Overview numbers of every request under its own filter."""
    has_options = F.size(F.col("genres")) > 0
    plain = requests.where(~has_options)
    optioned = requests.where(has_options)
    sums = _prefix_overviews(plain, m).unionByName(_optioned_overviews(optioned, m))
    joined = requests.select("request_id").join(sums, "request_id", "left")
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("long")
    return joined.select(
        "request_id",
        rows.alias("movies"),
        half_up_fraction(F.coalesce(F.col("_tenths"), F.lit(0)), rows * 10, 2).alias("avg_rating"),
        F.coalesce(F.col("_votes"), F.lit(0)).cast("long").alias("total_votes"),
        F.coalesce(F.col("_wins"), F.lit(0)).cast("long").alias("oscar_wins"))


# ----------------------------------------------------------- genre success

def _rank_rates(counts: DataFrame) -> DataFrame:
    """Rate, order and cut per request: top 10, or as many as selected."""
    rated = counts.withColumn("success_rate", percent_2dp(F.col("oscar_winners"), F.col("total_movies")))
    w = Window.partitionBy("request_id").orderBy(F.col("success_rate").desc(), F.col("genre").asc())
    limit = F.when(F.size("genres") > 0, F.size(F.array_distinct("genres"))).otherwise(F.lit(10))
    return (rated.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= limit)
            .select("request_id", "genre", "total_movies", "oscar_winners", "success_rate"))


def _token_places(m: DataFrame) -> DataFrame:
    """Per genre token, title and year: the best rating in tenths, of all rows and of winning ones."""
    tokens = dashboard_genre_tokens(
        m.where(F.col("movie_name_clean").isNotNull() & F.col("year").isNotNull()
                & F.col("rating").isNotNull()),
        ["movie_name_clean", "year", "rating", "winner"])
    t = tenths("rating").cast("int")
    return tokens.groupBy("genre", F.col("movie_name_clean").alias("title"), "year").agg(
        F.max(t).alias("best"), F.max(F.when(F.col("winner") == 1, t)).alias("best_win"))


def request_genre_success(requests: DataFrame, m: DataFrame) -> DataFrame:
    """Genre success rates of every overview request under its filter and selection.

    The request's genre options are also its selection, and a token equal to
    a selected option always contains it, so the substring filter never
    removes a selected token's row; only the year range and the minimum
    rating remain.  Distinct titles per token in a (year, rating) range are
    then one look into the token's sums over all ranges.  Winners-only
    requests read the whole frame, so their counts are one aggregate per
    token.
    """
    overview = requests.where(F.col("page") == OVERVIEW_PAGE).select(
        "request_id", "year_from", "year_to", "min_rating", "genres",
        F.coalesce(F.col("only_winners"), F.lit(False)).alias("only_winners"))

    # winners-only: whole frame; one row per token, stored since it is read twice
    whole = freeze(genre_title_counts_whole(m))
    winners_only = overview.where(F.col("only_winners"))
    with_sel = (winners_only.where(F.size("genres") > 0)
                .withColumn("genre", F.explode(F.array_distinct("genres")))
                .join(whole, "genre", "inner"))
    top = (whole.withColumn("success_rate", percent_2dp(F.col("oscar_winners"), F.col("total_movies")))
           .orderBy(F.col("success_rate").desc(), F.col("genre").asc()).limit(10)
           .drop("success_rate").withColumn("_all_tokens", F.lit(True)))
    without_sel = (winners_only.where(F.size("genres") == 0).withColumn("_all_tokens", F.lit(True))
                   # at most 10 rows by construction
                   .join(F.broadcast(top), "_all_tokens", "inner").drop("_all_tokens"))
    part_whole = with_sel.unionByName(without_sel).select(
        "request_id", "genre", "total_movies", "oscar_winners")

    # filtered: one look per request and token
    places = _token_places(m).persist(StorageLevel.MEMORY_AND_DISK)  # read three times, until the cells are stored
    cells = freeze(range_cells(places))
    places.unpersist()
    filtered = overview.where(~F.col("only_winners")).select(
        "request_id", "genres", "year_from", "year_to", rating_threshold(F.col("min_rating")).alias("rating"))
    selected = filtered.where(F.size("genres") > 0).withColumn("genre", F.explode(F.array_distinct("genres")))
    unselected = filtered.where(F.size("genres") == 0).crossJoin(cells.select("genre").distinct())
    # Options that no title has as a token have no counts.
    asks = selected.join(cells.select("genre").distinct(), "genre", "left_semi").unionByName(unselected).drop("genres")
    part_filtered = titles_in_ranges(cells, asks).select(
        "request_id", "genre", F.col("titles").alias("total_movies"), F.col("wins").alias("oscar_winners"))

    counts = part_whole.unionByName(part_filtered).join(
        overview.select("request_id", "genres"), "request_id", "inner")
    return _rank_rates(counts)


def genre_title_counts_whole(m: DataFrame) -> DataFrame:
    """Distinct titles and winning titles per genre token over the whole frame."""
    tokens = dashboard_genre_tokens(m.where(F.col("movie_name_clean").isNotNull()),
                                    ["movie_name_clean", "winner"])
    return (tokens.groupBy("genre", "movie_name_clean")
            .agg(F.max(F.when(F.col("winner") == 1, 1).otherwise(0)).alias("_won"))
            .groupBy("genre").agg(F.count(F.lit(1)).cast("long").alias("total_movies"),
                                  F.sum("_won").cast("long").alias("oscar_winners")))


# ------------------------------------------------------------------ search

def _films(m: DataFrame) -> DataFrame:
    return m.select("movie_id", "movie_name", "year", "rating", "votes").distinct()


def _grams(text: Column, n: Column | int) -> Column:
    """All different substrings of length n of a text that has n characters or more."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))),
                                        lambda i: F.substring(text, i, n)))


def search_movies(requests: DataFrame, m: DataFrame) -> DataFrame:
    """Films whose lower-cased title matches each explorer request's text.

    The pattern is ``%text%`` with % and _ as the only wildcards.  Every match
    contains the longest wildcard-free piece of the text and so all its n-grams
    (n = min(3, its length)).  An index keeps the titles' n-grams that some text
    has; each text meets only the films with its rarest one, and the whole
    pattern is checked on those.  Equal texts are searched once.  Texts made
    only of wildcards use the empty gram, which every title carries.
    """
    asks = (requests.where((F.col("page") == EXPLORER_PAGE) & F.col("search_text").isNotNull()
                           & (F.col("search_text") != ""))
            .select("request_id", F.lower("search_text").alias("_text")))
    pieces = F.split(F.col("_text"), "[%_]", -1)
    longest = F.aggregate(pieces, F.lit(""),
                          lambda acc, p: F.when(F.length(p) > F.length(acc), p).otherwise(acc))
    texts = asks.select("_text").distinct().withColumn("_piece", longest).withColumn("_n", F.least(F.length("_piece"), F.lit(3)))
    wanted = freeze(texts.select("_text", "_n", F.explode(_grams(F.col("_piece"), F.col("_n"))).alias("_gram")))

    films = _films(m).withColumn("_lname", F.lower("movie_name")).where("_lname is not null")
    lengths = [r["_n"] for r in wanted.select("_n").distinct().collect()]  # some of 0, 1, 2 and 3
    if not lengths:
        return _films(m).select(F.lit(0).cast("long").alias("request_id"), "*").limit(0)

    def grams_of(n: int) -> Column:
        found = F.transform(_grams(F.col("_lname"), n), lambda g: F.struct(F.lit(n).alias("_n"), g.alias("_gram")))
        return F.when(F.length("_lname") >= n, found).otherwise(F.array())

    grams = F.explode(F.flatten(F.array(*map(grams_of, lengths))))
    # The index is small but its matches are many, so it is dealt to as many tasks as the session shuffles to.
    index = freeze(films.select("movie_id", grams.alias("_g")).select("movie_id", "_g.*")
                   .join(wanted.select("_n", "_gram").distinct(), ["_n", "_gram"], "left_semi")
                   .repartition(bucket_count(m.sparkSession), "movie_id"))
    holders = index.groupBy("_n", "_gram").agg(F.count(F.lit(1)).alias("_films"))
    # A gram that no title has is the rarest of all, and leads to no film.
    rarest = wanted.join(holders, ["_n", "_gram"], "left").groupBy("_text", "_n").agg(
        F.min_by("_gram", F.struct(F.coalesce("_films", F.lit(0)), "_gram")).alias("_gram"))
    plain = ~F.col("_text").rlike("[%_]")
    matches = F.when(plain, F.col("_lname").contains(F.col("_text"))).otherwise(F.expr("_lname LIKE _pattern"))
    matched = (rarest.join(index, ["_n", "_gram"]).select("_text", like_contains_pattern(F.col("_text")).alias("_pattern"), "movie_id")
               .join(films, "movie_id").where(matches))
    # Films are put in order once for each text, and kept so, since the same text in many requests makes very many rows.
    best_first = matched.select("_text", "movie_id", "movie_name", "year", "rating", "votes").orderBy(
        F.desc_nulls_last("rating")).persist(StorageLevel.MEMORY_AND_DISK)
    return best_first.join(F.broadcast(asks), "_text").select("request_id", "movie_id", "movie_name", "year", "rating", "votes")


def movie_labels(search_results: DataFrame) -> DataFrame:
    """One film per (request, pick-list label): the lowest rated, then smallest id."""
    year_text = F.when(F.col("year").isNull(), F.lit("(n/a)")).otherwise(
        F.concat(F.lit("("), F.col("year").cast("string"), F.lit(")")))
    labelled = search_results.withColumn("display", F.concat(F.col("movie_name"), F.lit(" "), year_text))
    pick = F.min(F.struct(F.col("rating").isNotNull().alias("_rated"), F.col("rating"),
                          F.col("movie_id")))
    return (labelled.groupBy("request_id", "display").agg(pick.alias("_pick"))
            .select("request_id", "display", F.col("_pick.movie_id").alias("movie_id")))


# -------------------------------------------------------------- drill down

def movie_detail(requests: DataFrame, m: DataFrame) -> DataFrame:
    """The detail card of the film chosen in each request."""
    films = m.select("movie_id", "movie_name", "year", "rating", "genre", "director", "star").distinct()
    chosen = requests.where(F.col("movie_id").isNotNull()).select("request_id", "movie_id")
    return chosen.join(films, "movie_id", "inner").select(
        "request_id", "movie_id", "movie_name", "year", "rating", "genre", "director", "star")


def movie_awards(requests: DataFrame, m: DataFrame) -> DataFrame:
    """Winning nomination rows of the film chosen in each request."""
    chosen = requests.where(F.col("movie_id").isNotNull()).select("request_id", "movie_id")
    wins = m.where(F.col("winner") == 1).select("movie_id", "canonicalcategory", "category", "year")
    label = F.coalesce(F.nullif(F.col("canonicalcategory"), F.lit("")), F.col("category"))
    return chosen.join(wins, "movie_id", "inner").select(
        "request_id", label.alias("label"), "canonicalcategory", "category", "year")


_FILTER_COLS = ["year_from", "year_to", "min_rating", "genres", "only_winners"]


def director_filmography(requests: DataFrame, m: DataFrame) -> DataFrame:
    """Films of each directors-page request's director under its filter."""
    asks = (requests.where((F.col("page") == DIRECTORS_PAGE) & F.col("director").isNotNull())
            .select("request_id", "director", *[F.col(c).alias("_r_" + c) for c in _FILTER_COLS]))
    rows = m.select("director", "movie_name", "year", "rating", "genre", "winner")
    joined = asks.join(rows, "director", "inner").where(request_condition("_r_"))
    return (joined.select("request_id", "movie_name", "year", "rating").distinct()
            .orderBy(F.col("request_id").asc(), F.col("year").desc_nulls_last()))


def actor_filmography(requests: DataFrame, m: DataFrame) -> DataFrame:
    """Films of each actors-page request's actor under its filter."""
    # Stored, so that Spark knows how few they are and takes them to the films.
    asks = freeze(requests.where((F.col("page") == ACTORS_PAGE) & F.col("actor").isNotNull())
                  .select("request_id", "actor", *[F.col(c).alias("_r_" + c) for c in _FILTER_COLS]))
    rows = actor_rows(m, ["movie_name", "year", "rating", "genre", "winner"])
    joined = asks.join(rows, "actor", "inner").where(request_condition("_r_"))
    return (joined.select("request_id", "movie_name", "year", "rating").distinct()
            .orderBy(F.col("request_id").asc(), F.col("year").desc_nulls_last()))


__all__ = [
    "filter_request_overviews", "request_genre_success", "search_movies", "movie_labels",
    "movie_detail", "movie_awards", "director_filmography", "actor_filmography",
    "split_tokens",
]
