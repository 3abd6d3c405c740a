"""Warehouse joins and reports.

The joins reproduce the warehouse's answers, including the fan-out that its
repeated film, ceremony and nominee rows cause.  Where a report only counts a
fan-out, it is computed as a product of per-key counts instead of
materialising the quadratic join; where it only needs existence, it uses a
semi join instead of join-then-distinct.  Sorted outputs spell out the NULL
placement; where the sort column has few values, a second one breaks ties, so
that the range partitions of the sort can split them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import title_key
from reelhouse.operators.checks import key_violations as _key_violations
from reelhouse.operators.checks import length_violations, orphan_rows
from reelhouse.operators.lists import explode_zipped
from reelhouse.plans.warehouse import Warehouse
from reelhouse.schemas import AWARD_LIMITS, LISTING_LIMITS


# ------------------------------------------------------------------ joins

def film_ratings(wh: Warehouse) -> DataFrame:
    """film and catalogue rating of every films row (left join on film id)."""
    movies = wh.imdb_movies.select(F.col("movie_id").alias("filmid"), "rating")
    return (wh.films.join(movies, "filmid", "left").select("film", "rating")
            .orderBy(F.col("film").asc_nulls_last()))


def ceremony_nominations(wh: Warehouse) -> DataFrame:
    """Every ceremonies row with every nomination of its ceremony.

    The output is quadratic per ceremony (n ceremony rows times m nominations),
    but ceremonies repeats a row for each nomination of a class.  Equal rows are
    therefore counted, joined and sorted once and repeated at the very end, so
    what is shuffled grows with the nominations and not with the output.
    """
    noms = wh.nominations.select("ceremony", "nomid", "winner")
    alike = wh.ceremonies.groupBy("ceremony", "year", "class").agg(F.count(F.lit(1)).alias("_rows"))
    order = [F.col("ceremony").asc_nulls_last(), F.col("nomid")]
    # A fixed number of parts: Spark would join small ones, however many rows come out of them.
    parts = 16 * wh.nominations.sparkSession.sparkContext.defaultParallelism
    return (alike.join(noms, "ceremony", "left").repartitionByRange(parts, *order).sortWithinPartitions(*order)
            .select("ceremony", "year", "class", "nomid", "winner", F.explode(F.sequence(F.lit(1), F.col("_rows").cast("int"))))
            .drop("col"))


def category_nominations(wh: Warehouse) -> DataFrame:
    """Every category with each of its nominations; categories without any kept."""
    noms = wh.nominations.select("category_id", "nomid", "winner")
    return (wh.categories.join(noms, "category_id", "left")
            .select("category", "canonicalcategory", "nomid", "winner"))


def nominee_nominations(wh: Warehouse) -> DataFrame:
    """Every nominees row with each nomination of exactly its unsplit id text."""
    noms = wh.nominations.select("nomineeids", "nomid", "winner")
    return (wh.nominees.join(noms, "nomineeids", "left")
            .select("name", "nominee_type", "nomid", "winner"))


def film_nomination_details(wh: Warehouse) -> DataFrame:
    """Distinct (film, year, category, nomid, winner) of nominated films.

    films repeats each film once per nomination; since the output is
    distinct, the films rows are made distinct before the joins so the fan-out
    is never built.
    """
    films = wh.films.distinct()
    noms = wh.nominations.select("filmid", "nomid", "winner", "category_id")
    cats = wh.categories.select("category_id", "category")
    joined = (films.join(noms, "filmid", "left").join(cats, "category_id", "left"))
    return (joined.select("film", "year", "category", "nomid", "winner").distinct()
            .orderBy(F.col("film").asc_nulls_last()))


def _director_links(wh: Warehouse) -> DataFrame:
    return (wh.movie_directors
            .join(wh.imdb_movies.select("movie_id", "movie_name"), "movie_id", "inner")
            .join(wh.directors, "director_id", "inner"))


def movies_with_directors(wh: Warehouse) -> DataFrame:
    return (_director_links(wh).select("movie_id", "movie_name", "director")
            .orderBy(F.col("movie_name").asc_nulls_last()))


def directors_with_movies(wh: Warehouse) -> DataFrame:
    return (_director_links(wh).select("director_id", "director", "movie_name")
            .orderBy(F.col("director").asc_nulls_last()))


def _star_links(wh: Warehouse) -> DataFrame:
    return (wh.movie_stars
            .join(wh.imdb_movies.select("movie_id", "movie_name"), "movie_id", "inner")
            .join(wh.stars, "star_id", "inner"))


def movies_with_stars(wh: Warehouse) -> DataFrame:
    return (_star_links(wh).select("movie_id", "movie_name", "star")
            .orderBy(F.col("movie_name").asc_nulls_last()))


def stars_with_movies(wh: Warehouse) -> DataFrame:
    return (_star_links(wh).select("star_id", "star", "movie_name")
            .orderBy(F.col("star").asc_nulls_last()))


def _genre_links(wh: Warehouse) -> DataFrame:
    return (wh.movie_genres
            .join(wh.imdb_movies.select("movie_id", "movie_name"), "movie_id", "inner")
            .join(wh.genres, "genre_id", "inner"))


def movies_with_genres(wh: Warehouse) -> DataFrame:
    return (_genre_links(wh).select("movie_id", "movie_name", "genre")
            .orderBy(F.col("movie_name").asc_nulls_last()))


def genres_with_movies(wh: Warehouse) -> DataFrame:
    return (_genre_links(wh).select("genre_id", "genre", "movie_name")
            .orderBy(F.col("genre").asc_nulls_last(), F.col("movie_name").asc_nulls_last()))


# ---------------------------------------------------------------- reports

def film_nominations(wh: Warehouse) -> DataFrame:
    """Distinct (film, year, category, winner) over inner joins, by film, category."""
    films = wh.films.distinct()
    noms = wh.nominations.select("filmid", "winner", "category_id")
    cats = wh.categories.select("category_id", "category")
    joined = films.join(noms, "filmid", "inner").join(cats, "category_id", "inner")
    return (joined.select("film", "year", "category", "winner").distinct()
            .orderBy(F.col("film").asc_nulls_last(), F.col("category").asc_nulls_last()))


def movie_director_list(wh: Warehouse, sort: bool = True) -> DataFrame:
    """movie_name and director per film-director link; unsorted for timing."""
    out = _director_links(wh).select("movie_name", "director")
    return out.orderBy(F.col("movie_name").asc_nulls_last()) if sort else out


def nominations_per_film(wh: Warehouse) -> DataFrame:
    """Nominations per title as the warehouse's films-to-nominations join counts.

    Each films row contributes the number of nominations of its film id, so a
    film id with n nominations contributes n * n.  That is computed as
    (films rows per title and id) x (nominations per id), summed per title,
    without building the n * n join.
    """
    per_id = wh.nominations.where(F.col("filmid").isNotNull()).groupBy("filmid").agg(
        F.count(F.lit(1)).alias("_noms"))
    film_rows = wh.films.groupBy("film", "filmid").agg(F.count(F.lit(1)).alias("_rows"))
    joined = film_rows.join(per_id, "filmid", "left")
    return (joined.groupBy("film")
            .agg(F.sum(F.col("_rows") * F.coalesce(F.col("_noms"), F.lit(0)))
                 .cast("long").alias("total_nominations"))
            .orderBy(F.col("total_nominations").desc(), "film"))


def nominations_per_film_deduped(wh: Warehouse) -> DataFrame:
    """Nominations per title, each nomination counted once."""
    ids = wh.films.select("film", "filmid").distinct()
    noms = wh.nominations.select("filmid", "nomid")
    joined = ids.join(noms, "filmid", "left")
    return (joined.groupBy("film")
            .agg(F.countDistinct("nomid").cast("long").alias("total_nominations"))
            .orderBy(F.col("total_nominations").desc(), "film"))


def wins_per_ceremony_year(wh: Warehouse) -> DataFrame:
    """Wins per ceremony year, counted once per ceremonies row of the ceremony.

    Computed as (wins per ceremony) x (ceremonies rows per ceremony and year),
    which equals the warehouse's join count without the quadratic join.
    """
    wins = (wh.nominations.where(F.col("winner") == F.lit(True))
            .groupBy("ceremony").agg(F.count(F.lit(1)).alias("_wins")))
    rows = wh.ceremonies.groupBy("ceremony", "year").agg(F.count(F.lit(1)).alias("_rows"))
    joined = rows.join(wins, "ceremony", "inner")
    return (joined.groupBy("year")
            .agg(F.sum(F.col("_rows") * F.col("_wins")).cast("long").alias("wins"))
            .orderBy(F.col("wins").desc()))


def wins_per_ceremony_year_deduped(wh: Warehouse) -> DataFrame:
    """Winning nominations per ceremony year, each counted once."""
    years = wh.ceremonies.select("ceremony", "year").distinct()
    wins = wh.nominations.where(F.col("winner") == F.lit(True)).select("ceremony", "nomid")
    joined = years.join(wins, "ceremony", "inner")
    return (joined.groupBy("year").agg(F.countDistinct("nomid").cast("long").alias("wins"))
            .orderBy(F.col("wins").desc()))


def top_rated_nominated(wh: Warehouse) -> DataFrame:
    """Distinct (movie_name, rating) of films with a films row, best first, NULLs first."""
    nominated = wh.films.select(F.col("filmid").alias("movie_id"))
    return (wh.imdb_movies.join(nominated, "movie_id", "left_semi")
            .select("movie_name", "rating").distinct()
            .orderBy(F.col("rating").desc_nulls_first(), "movie_name"))


def multi_director_movies(wh: Warehouse) -> DataFrame:
    """Titles with more than one director link, counted by title."""
    joined = wh.imdb_movies.select("movie_id", "movie_name").join(
        wh.movie_directors, "movie_id", "inner")
    return (joined.groupBy("movie_name").agg(F.count(F.lit(1)).alias("director_count"))
            .where(F.col("director_count") > 1))


def winning_film_ids(wh: Warehouse) -> DataFrame:
    return (wh.nominations.where(F.col("winner") == F.lit(True))
            .select(F.col("filmid").alias("movie_id")))


def stars_in_winning_films(wh: Warehouse) -> DataFrame:
    """Distinct names of stars linked to a film with a win (semi joins only)."""
    linked = wh.movie_stars.join(winning_film_ids(wh), "movie_id", "left_semi")
    return (wh.stars.join(linked.select("star_id"), "star_id", "left_semi")
            .select("star").distinct())


def above_average_movies(wh: Warehouse) -> DataFrame:
    """Films rated strictly above the exact mean rating, best first.

    ``rating * n > sum`` compares exactly in decimal arithmetic, where the
    rounded ``avg`` could flip a tie.  The totals are a scalar subquery.
    """
    movies = wh.imdb_movies
    total = movies.select(F.sum("rating")).scalar()
    n = movies.select(F.count("rating")).scalar()
    return (movies.where(F.col("rating") * n > total).select("movie_name", "rating")
            .orderBy(F.col("rating").desc_nulls_last(), "movie_name"))


def category_frequency(wh: Warehouse) -> DataFrame:
    """Nominations per raw category label, most frequent first."""
    per_id = wh.nominations.groupBy("category_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_id.join(wh.categories.select("category_id", "category"), "category_id")
    return (joined.groupBy("category").agg(F.sum("_n").cast("long").alias("nomination_count"))
            .orderBy(F.col("nomination_count").desc()))


# ---------------------------------------------------- function equivalents

def nomination_count_by_film(wh: Warehouse) -> DataFrame:
    """True nominations per film id (catalogue or nominated), 0 when none."""
    counts = (wh.nominations.where(F.col("filmid").isNotNull())
              .groupBy(F.col("filmid").alias("film_id"))
              .agg(F.count(F.lit(1)).alias("_n")))
    ids = (wh.imdb_movies.select(F.col("movie_id").alias("film_id"))
           .unionByName(counts.select("film_id"))
           .where(F.col("film_id").isNotNull()).distinct())
    return (ids.join(counts, "film_id", "left")
            .select("film_id", F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("nomination_count")))


def movies_by_director(wh: Warehouse) -> DataFrame:
    """Per director link, the catalogue film it names."""
    return (wh.movie_directors.join(wh.imdb_movies.select("movie_id", "movie_name"), "movie_id")
            .select("director_id", "movie_id", "movie_name"))


def movie_stars_by_movie(wh: Warehouse) -> DataFrame:
    """Per star link, the star's name; links to nameless ids drop out."""
    return (wh.movie_stars.join(wh.stars, "star_id")
            .select("movie_id", "star_id", F.col("star").alias("star_name")))


def oscar_winners(wh: Warehouse) -> DataFrame:
    """(film, category) per winning nomination and films row of its film.

    The warehouse's function repeats a win once per films row; callers that
    want a list take distinct rows.
    """
    wins = wh.nominations.where(F.col("winner") == F.lit(True)).select("filmid", "category_id")
    joined = (wins.join(wh.films.select("filmid", "film"), "filmid", "inner")
              .join(wh.categories.select("category_id", "category"), "category_id", "inner"))
    return joined.select("film", "category")


def person_award_records(wh: Warehouse) -> DataFrame:
    """Each nominee's own nominations and wins; a shared nomination counts in full for each person.

    Ids and names are paired by position.  A person's name is the smallest one
    paired with the id in a nomination that names people, not a film.
    """
    people = ~F.coalesce(F.col("name") == F.col("film"), F.lit(False))
    named = wh.awards.where(F.col("nomineeids").isNotNull()).withColumn("_people", people)
    pairs = explode_zipped(named, ["nomineeids", "name"], ["person_id", "_name"], ["nomid", "ceremony", "winner", "_people"])
    # One row for each award and person, so that an id repeated in one award counts once.
    once = pairs.where("person_id <> ''").groupBy("person_id", "nomid").agg(
        F.min(F.when(F.col("_people") & (F.col("_name") != ""), F.col("_name"))).alias("_name"),
        F.max("ceremony").alias("ceremony"), F.max("winner").alias("winner"))
    return once.groupBy("person_id").agg(
        F.min("_name").alias("name"), F.count(F.lit(1)).alias("nominations"), F.count_if("winner").alias("wins"),
        F.min("ceremony").cast("int").alias("first_ceremony"), F.max("ceremony").cast("int").alias("last_ceremony"))


# ----------------------------------------------------------------- checks

def key_violations(wh: Warehouse) -> DataFrame:
    """Repeated or NULL nomination ids and catalogue film ids in the raw feeds."""
    return (_key_violations(wh.award_rows, "nomid", "award_rows")
            .unionByName(_key_violations(wh.listing_rows, "movie_id", "listings")))


def orphan_nominations(wh: Warehouse) -> DataFrame:
    """Nominations naming a film id absent from imdb_movies."""
    return orphan_rows(wh.nominations, wh.imdb_movies, "filmid", "movie_id").select("nomid", "filmid")


def award_link_audit(wh: Warehouse) -> DataFrame:
    """Per current award, whether its film id and its title lead to the same catalogue film.

    Films are counted per title before they meet the awards, and the film with
    the award's id is looked up alone, so remakes multiply no rows.
    """
    catalogue = wh.catalogue.select("movie_id", title_key("movie_name").alias("_key"))
    titles = catalogue.where("_key is not null").groupBy("_key").agg(F.count(F.lit(1)).alias("title_films"))
    by_id = catalogue.select(F.col("movie_id").alias("filmid"), F.col("_key").alias("_id_key"), F.lit(True).alias("id_listed"))
    return (wh.awards.select("nomid", "film", "filmid", title_key("film").alias("_key"))
            .join(titles, "_key", "left").join(by_id, "filmid", "left")
            .select("nomid", "film", "filmid", F.coalesce("id_listed", F.lit(False)).alias("id_listed"),
                    F.coalesce("title_films", F.lit(0)).cast("long").alias("title_films"),
                    F.coalesce(F.col("_id_key") == F.col("_key"), F.lit(False)).alias("same_film")))


def type_violations(wh: Warehouse) -> DataFrame:
    """Raw values longer than the declared limits of the two source tables."""
    return (length_violations(wh.listing_rows, LISTING_LIMITS, "listings")
            .unionByName(length_violations(wh.award_rows, AWARD_LIMITS, "award_rows")))


def award_corrections(award_feed: DataFrame) -> DataFrame:
    """Nominations whose winner differs between their first and latest load.

    Columns: nomid, first_loaded_at, first_winner, latest_loaded_at,
    latest_winner, loads (rows of the feed for the nomination).  One
    aggregate per nomid, combined map-side.
    """
    per_nom = award_feed.groupBy("nomid").agg(
        F.min_by(F.struct("loaded_at", "winner"), "loaded_at").alias("_first"),
        F.max_by(F.struct("loaded_at", "winner"), "loaded_at").alias("_last"),
        F.count(F.lit(1)).alias("loads"))
    changed = ~F.col("_first.winner").eqNullSafe(F.col("_last.winner"))
    return per_nom.where(changed).select(
        "nomid", F.col("_first.loaded_at").alias("first_loaded_at"),
        F.col("_first.winner").alias("first_winner"),
        F.col("_last.loaded_at").alias("latest_loaded_at"),
        F.col("_last.winner").alias("latest_winner"), F.col("loads").cast("long"))
