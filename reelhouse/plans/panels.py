"""Every panel of every logged dashboard request, computed once and stored.

Many requests ask the same thing, so each panel is computed for one request out
of those with equal parameters: a panel of the sidebar filter alone for each
distinct filter, a filmography for each filter and person, a search for each
text.  ``answers`` links every request to the one that stands for it, and a
panel's rows are stored under that one's id, sorted by it and in the order the
page shows them, so that a lookup reads few row groups.

Panels of people list most people of the filtered catalogue.  They start from
one row per film with its number of frame rows and wins, so no film is counted
apart for each nomination, and meet all filters block by block.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.columns import half_up_fraction, split_tokens, tenths
from reelhouse.plans import requests
from reelhouse.plans.dashboard import NON_WINNER_LABEL, WINNER_LABEL, genre_condition
from reelhouse.plans.density import density_of_counts
from reelhouse.plans.people import in_blocks, sums_by_filter
from reelhouse.plans.requests import ACTORS_PAGE, DIRECTORS_PAGE, EXPLORER_PAGE, OVERVIEW_PAGE
from reelhouse.plans.warehouse import write_all
from reelhouse.session import freeze

FILTER = ["year_from", "year_to", "min_rating", "genres", "only_winners"]


# -------------------------------------------------------- equal requests

def alike(asked: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """One request out of each set with equal ``keys``, and ``request_id, answer_id`` of all.

    Genre choices are equal as sets.  The one with the smallest id stands for its set.
    """
    same = [F.array_sort(F.array_distinct("genres")) if k == "genres" else
            F.coalesce("only_winners", F.lit(False)) if k == "only_winners" else F.col(k) for k in keys]
    keyed = asked.withColumn("_key", F.struct(*(c.alias(k) for c, k in zip(same, keys, strict=True))))
    first = keyed.groupBy("_key").agg(F.min("request_id").alias("answer_id"))
    links = keyed.join(first, "_key").select("request_id", "answer_id")
    return asked.join(first.select(F.col("answer_id").alias("request_id")), "request_id", "left_semi"), links


def for_every_request(asked: DataFrame, keys: list[str], answer) -> DataFrame:
    """``answer(requests)`` computed once for requests with equal ``keys``, repeated for each of them."""
    few, links = alike(asked, keys)
    answered = answer(few).withColumnRenamed("request_id", "answer_id")
    # Stored, so that Spark knows how few the links are and takes them to the answers, which can be very many.
    return freeze(links).join(answered, "answer_id").drop("answer_id")


# --------------------------------------------------------- people's panels

def film_totals(m: DataFrame) -> DataFrame:
    """One row per film of the frame with its number of rows (``_rows``) and of wins (``_wins``).

    The frame is stored by title, so with the title among the keys its rows are added up where they are.
    """
    return m.groupBy("movie_name_clean", "movie_id", "director", "star", "year", "rating", "votes", "genre").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("winner").alias("_wins"))


def _person_summaries(asked: DataFrame, films: DataFrame, person: str, score: Callable | None) -> DataFrame:
    """Films, mean rating, votes and wins of each ``person`` under each request's filter.

    ``films`` has a row per film and person, with ``_times`` the person is named.
    A person's films are counted by what filters look at, and the counts, at most
    as many as there are years, ratings and genre lists, answer every filter.  With
    ``score`` at least the ten people of highest score are given for each request.
    """
    known = films.where("year is not null and rating is not null")
    # Winners-only filters see only the winning rows of a film.
    seen = F.explode(F.when(F.col("_wins") > 0, F.array(
        F.struct(F.lit(False).alias("won"), F.col("_rows").alias("rows")), F.struct(F.lit(True).alias("won"), F.col("_wins").alias("rows"))))
        .otherwise(F.array(F.struct(F.lit(False).alias("won"), F.col("_rows").alias("rows")))))
    rows = F.col("_seen.rows") * F.col("_times")
    dealt = in_blocks(known.select(F.col(person).alias("person"), "year", "rating", "votes", "genre", "_rows", "_wins", "_times"))
    cells = dealt.withColumn("_seen", seen).groupBy(
        "_block", "person", F.col("_seen.won").alias("won"), "year", tenths("rating").alias("rating"), "genre").agg(
        F.count(F.lit(1)).alias("movies"), F.sum(rows).alias("rows"), F.sum(tenths("rating") * rows).alias("tenths"),
        F.sum(F.col("votes").cast("long") * rows).alias("votes"), F.sum(F.col("_wins") * F.col("_times")).alias("wins"))
    # Stored, so that Spark knows how few the filters are and takes them to the people.
    asks = freeze(asked.select("request_id", "year_from", "year_to", F.col("min_rating").alias("least"), F.col("genres").alias("options"),
                               F.coalesce("only_winners", F.lit(False)).alias("winners")).dropna())
    return sums_by_filter(cells, asks, score).select(
        "request_id", F.col("person").alias(person), "movies", half_up_fraction(F.col("tenths"), F.col("rows") * 10, 2).alias("avg_rating"),
        F.col("votes").alias("total_votes"), F.col("wins").alias("oscar_wins"))


def director_summaries(asked: DataFrame, m: DataFrame, score: Callable | None = None) -> DataFrame:
    """The directors table of each request: director lists as they are, NULL one of them."""
    return _person_summaries(asked, film_totals(m).withColumn("_times", F.lit(1)), "director", score)


def actor_summaries(asked: DataFrame, m: DataFrame, score: Callable | None = None) -> DataFrame:
    """The actors table of each request; a name repeated in one film's list counts its rows again, not the film."""
    # A generator of one element keeps the optimizer from splitting the list again for each use.
    films = film_totals(m).where("star is not null").withColumn("_cast", F.explode(F.array(split_tokens("star", "zs"))))
    named = films.withColumn("actor", F.explode(F.array_distinct("_cast"))).withColumn(
        "_times", F.size(F.filter("_cast", lambda name: name == F.col("actor"))))
    return _person_summaries(asked, named, "actor", score)


def _best(summary: DataFrame, order: list[Column], k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("request_id").orderBy(*order))
    return summary.withColumn("_place", place).where(F.col("_place") <= k).drop("_place")


def best_directors(asked: DataFrame, m: DataFrame) -> DataFrame:
    """Each request's ten best-rated directors with at least two films."""
    def rating(movies, rows, tenths, votes, wins):  # hundredths, rounded as the table shows them
        return np.where(movies >= 2, (200 * tenths + 10 * rows) // (20 * rows), -1)

    return _best(director_summaries(asked, m, rating).where(F.col("movies") >= 2),
                 [F.desc_nulls_last("avg_rating"), F.asc_nulls_last("director")], 10).select(
        "request_id", "director", "avg_rating", F.col("movies").alias("total_movies"))


def winning_actors(asked: DataFrame, m: DataFrame) -> DataFrame:
    """Each request's ten actors whose films won most often."""
    return _best(actor_summaries(asked, m, lambda movies, rows, tenths, votes, wins: wins), [F.desc("oscar_wins"), F.asc("actor")], 10).select(
        "request_id", "actor", F.col("movies").alias("total_movies"), "oscar_wins")


# ------------------------------------------------------- titles of a filter

def _alike_titles(m: DataFrame, kind: list[Column], place: list[Column]) -> DataFrame:
    """Titles counted by ``kind`` and by all the places where a row of that kind has them.

    Titles with the same places pass the same filters, so their number is all a
    filter needs; kinds and places come from years, ratings and genre lists.
    """
    names = [f"_k{i}" for i in range(len(kind))]
    per_title = m.groupBy("movie_name_clean", *(c.alias(n) for c, n in zip(kind, names, strict=True))).agg(
        F.array_sort(F.collect_set(F.struct(*place))).alias("_places"))
    return per_title.groupBy(*names, "_places").agg(F.count(F.lit(1)).alias("_titles"))


def _asks_by_year(asked: DataFrame, m: DataFrame) -> DataFrame:
    return requests.explode_years(asked.select("request_id", *FILTER), m).select(
        "request_id", F.col("year").alias("_year"), "year_from", "year_to", requests.rating_threshold(F.col("min_rating")).alias("_least"),
        F.col("genres").alias("_options"), F.coalesce("only_winners", F.lit(False)).alias("_winners"))


def _suits(genre: Column) -> Column:
    return F.coalesce(genre_condition(genre, F.col("_options")), F.lit(False))


def rating_densities(asked: DataFrame, m: DataFrame) -> DataFrame:
    """The rating curves of each request: the density of its distinct titles' ratings per win status."""
    rated = m.where("rating is not null and year is not null")
    cells = _alike_titles(rated, [tenths("rating"), F.col("winner") == 1], [F.col("year"), F.col("genre")])
    in_years = cells.select("*", F.explode(F.array_distinct(F.transform("_places", lambda p: p.year))).alias("_year"))
    # A title of several years is counted at the first one that the filter lets through.
    first = F.array_min(F.transform(F.filter("_places", lambda p: p.year.between(F.col("year_from"), F.col("year_to"))
                                             & _suits(p.genre)), lambda p: p.year))
    found = in_years.join(_asks_by_year(asked, m), "_year").where(
        (F.col("_k0") >= F.col("_least")) & (~F.col("_winners") | F.col("_k1")) & (F.col("_year") == first))
    counts = found.groupBy("request_id", F.when(F.col("_k1"), WINNER_LABEL).otherwise(NON_WINNER_LABEL).alias("win_status"),
                           (F.col("_k0") / 10.0).alias("rating")).agg(F.sum("_titles").alias("titles"))
    return density_of_counts(counts, ["request_id", "win_status"], "rating", "titles")


def winning_titles_per_year(asked: DataFrame, m: DataFrame) -> DataFrame:
    """Distinct winning titles per release year of each request's filtered frame."""
    wins = m.where("winner = 1 and year is not null and rating is not null and movie_name_clean is not null")
    cells = _alike_titles(wins, [F.col("year")], [tenths("rating").alias("rating"), F.col("genre")]).withColumnRenamed("_k0", "_year")
    passes = F.exists("_places", lambda p: (p.rating >= F.col("_least")) & _suits(p.genre))
    return (cells.join(_asks_by_year(asked, m), "_year").where(passes)
            .groupBy("request_id", F.col("_year").alias("year")).agg(F.sum("_titles").alias("oscar_wins")))


# ------------------------------------------------------------- option sets

def genre_success_by_option_set(asked: DataFrame, m: DataFrame) -> DataFrame:
    """Genre success once for each distinct filter of the overview requests, every genre with its place."""
    overview = asked.where(F.col("page") == OVERVIEW_PAGE)
    few, links = alike(overview, FILTER)
    sizes = links.groupBy("answer_id").agg(F.count(F.lit(1)).alias("requests"))
    rates = requests.request_genre_success(few, m).withColumnRenamed("request_id", "answer_id")
    place = F.row_number().over(Window.partitionBy("answer_id").orderBy(F.desc("success_rate"), F.asc("genre")))
    return rates.join(sizes, "answer_id").select(
        F.col("answer_id").alias("first_request_id"), "requests", place.alias("place"), "genre", "total_movies",
        "oscar_winners", "success_rate")


# ------------------------------------------------------------ all the panels

def build_panels(asked: DataFrame, m: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Rows of every panel with their ``answer_id``, and ``request_id, panel, answer_id`` of every request and panel."""
    frames, answers = {}, []

    def page(name: str, keys: list[str], panels) -> None:
        few, links = alike(asked.where(F.col("page") == name), keys)
        built = panels(freeze(few))
        names = F.explode(F.array(*map(F.lit, built)))
        answers.append(links.select("request_id", names.alias("panel"), "answer_id"))
        for panel, (rows, order) in built.items():
            frames[panel] = rows.withColumnRenamed("request_id", "answer_id").orderBy("answer_id", *order)

    def searches(few: DataFrame) -> dict:
        found = freeze(requests.search_movies(few, m))
        return {"search_movies": (found, [F.desc_nulls_last("rating")]), "movie_labels": (requests.movie_labels(found), ["display"])}

    def directors(few: DataFrame) -> dict:
        summary = freeze(director_summaries(few, m))
        return {"director_summary": (summary, [F.desc_nulls_last("avg_rating")]),
                "top_directors": (best_directors(few, m), [F.desc_nulls_last("avg_rating"), F.asc_nulls_last("director")])}

    def actors(few: DataFrame) -> dict:
        summary = freeze(actor_summaries(few, m))
        return {"actor_summary": (summary, ["actor"]),
                "top_actors_by_wins": (winning_actors(few, m), [F.desc("oscar_wins"), "actor"])}

    newest = [F.desc_nulls_last("year")]
    page(OVERVIEW_PAGE, FILTER, lambda few: {
        "overview_kpis": (requests.filter_request_overviews(few, m), []),
        "rating_density": (rating_densities(few, m), ["win_status", "i"]),
        "winning_movies_per_year": (winning_titles_per_year(few, m), ["year"]),
        "genre_success_rate": (requests.request_genre_success(few, m), [F.desc("success_rate"), "genre"])})
    page(EXPLORER_PAGE, ["search_text"], searches)
    page(EXPLORER_PAGE, ["movie_id"], lambda few: {
        "movie_detail": (requests.movie_detail(few, m), []), "movie_awards": (requests.movie_awards(few, m), ["label"])})
    page(DIRECTORS_PAGE, FILTER, directors)
    page(DIRECTORS_PAGE, [*FILTER, "director"], lambda few: {
        "director_filmography": (requests.director_filmography(few, m), newest)})
    page(ACTORS_PAGE, FILTER, actors)
    page(ACTORS_PAGE, [*FILTER, "actor"], lambda few: {
        "actor_filmography": (requests.actor_filmography(few, m), newest)})
    links = answers[0]
    for more in answers[1:]:
        links = links.unionByName(more)
    return frames, links


def serve_requests(asked: DataFrame, m: DataFrame, out_dir: str) -> DataFrame:
    """Store every panel and the table ``answers`` below ``out_dir``; return the number of rows of each request's panels."""
    spark = asked.sparkSession
    frames, answers = build_panels(asked, m)
    write_all({**frames, "answers": answers}, out_dir)
    sizes = None
    for panel in frames:
        size = spark.read.parquet(os.path.join(out_dir, panel)).groupBy("answer_id").agg(
            F.count(F.lit(1)).alias("rows")).withColumn("panel", F.lit(panel))
        sizes = size if sizes is None else sizes.unionByName(size)
    return spark.read.parquet(os.path.join(out_dir, "answers")).join(sizes, ["answer_id", "panel"], "left").select(
        "request_id", "panel", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def stored_panel(spark: SparkSession, out_dir: str, panel: str, request_id: int) -> DataFrame:
    """The stored rows of one request's panel, in the page's order."""
    answers = spark.read.parquet(os.path.join(out_dir, "answers"))
    found = answers.where((F.col("request_id") == request_id) & (F.col("panel") == panel)).first()
    rows = spark.read.parquet(os.path.join(out_dir, panel))
    return rows.where(F.col("answer_id") == (found.answer_id if found else None)).drop("answer_id")
