"""The award and catalogue warehouse.

Raw award rows are split into ceremonies, films, categories, nominees and
nominations; catalogue listings into directors, stars, genres, their link
tables and one row per film.  Three of the award tables deliberately keep one
row per nomination (a ceremony, film or nominee repeats once per nomination),
which is what the reports downstream count.

Every builder is a pure DataFrame function.  ``Warehouse`` holds the built
tables of one input; ``write_award_tables`` and ``write_catalogue_tables``
store them.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.keys import assign_ids
from reelhouse.operators.lists import explode_list, explode_zipped
from reelhouse.schemas import IMDB_MOVIE_COLUMNS
from reelhouse.sources import tables


# ---------------------------------------------------------------- awards

def build_ceremonies(awards: DataFrame) -> DataFrame:
    """ceremony, year, class per nomination; repeats kept."""
    return awards.select("ceremony", "year", "class")


def build_films(awards: DataFrame) -> DataFrame:
    """filmid, film, year per nomination that names a film id; repeats kept."""
    return awards.where(F.col("filmid").isNotNull()).select("filmid", "film", "year")


def build_categories(awards: DataFrame) -> DataFrame:
    """Distinct (category, canonicalcategory) pairs with dense ids.

    NULL is a value of its own in either column; ids follow category, then
    canonicalcategory, ascending by code point with NULLs last.
    """
    pairs = awards.select("category", "canonicalcategory").distinct()
    numbered = assign_ids(
        pairs,
        [F.col("category").asc_nulls_last(), F.col("canonicalcategory").asc_nulls_last()],
        "category_id")
    return numbered.select(F.col("category_id").cast("int"), "category", "canonicalcategory")


def build_nominees(awards: DataFrame) -> DataFrame:
    """nomineeids (unsplit), name and FILM/PERSON type per nomination with ids."""
    film_named = F.coalesce(F.col("name") == F.col("film"), F.lit(False))
    return (awards.where(F.col("nomineeids").isNotNull())
            .select("nomineeids", "name",
                    F.when(film_named, "FILM").otherwise("PERSON").alias("nominee_type")))


def build_nominations(awards: DataFrame, categories: DataFrame) -> DataFrame:
    """Nominations with their category id, looked up on both category columns.

    The lookup is a plain equality, so an award with a NULL in either column
    finds no category and has no row.  The category table is one row per
    distinct pair, far smaller than the awards; AQE broadcasts it when its
    measured size is under the broadcast threshold.
    """
    cats = categories.select("category_id", "category", "canonicalcategory")
    joined = awards.join(cats, ["category", "canonicalcategory"], "inner")
    return joined.select("nomid", "ceremony", "category_id", "nomineeids", "filmid", "winner")


# ------------------------------------------------------------- catalogue

def _people(listing_rows: DataFrame, names: str, ids: str) -> DataFrame:
    pairs = explode_zipped(listing_rows, [names, ids], ["_name", "_id"], [])
    kept = pairs.where(F.col("_name").isNotNull() & (F.col("_name") != "")
                       & F.col("_id").isNotNull() & (F.col("_id") != ""))
    # Which of several paired names an id keeps is not defined by the lists;
    # the smallest is a deterministic choice.
    return kept.groupBy(F.col("_id")).agg(F.min("_name").alias("_name"))


def build_directors(listing_rows: DataFrame) -> DataFrame:
    """One row per director id named by a name paired with it by position."""
    people = _people(listing_rows, "director", "director_id")
    return people.select(F.col("_id").alias("director_id"), F.col("_name").alias("director"))


def build_movie_directors(listing_rows: DataFrame) -> DataFrame:
    """Distinct (movie_id, director_id) links from the id lists."""
    return explode_list(listing_rows, "director_id", "director_id", ["movie_id"]).distinct()


def build_stars(listing_rows: DataFrame) -> DataFrame:
    """One row per star id named by a name paired with it by position."""
    people = _people(listing_rows, "star", "star_id")
    return people.select(F.col("_id").alias("star_id"), F.col("_name").alias("star"))


def build_movie_stars(listing_rows: DataFrame) -> DataFrame:
    """Distinct (movie_id, star_id) links from the id lists."""
    return explode_list(listing_rows, "star_id", "star_id", ["movie_id"]).distinct()


def genre_tokens(listing_rows: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre) tokens: comma split, space trim, no empties."""
    return explode_list(listing_rows, "genre", "genre", ["movie_id"]).distinct()


def build_genres(listing_rows: DataFrame) -> DataFrame:
    """Distinct genre tokens with dense ids in code point order."""
    names = explode_list(listing_rows, "genre", "genre", []).distinct()
    numbered = assign_ids(names, [F.col("genre").asc()], "genre_id")
    return numbered.select(F.col("genre_id").cast("int"), "genre")


def build_movie_genres(listing_rows: DataFrame, genres: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre_id) links through the genre table."""
    tokens = genre_tokens(listing_rows)
    return tokens.join(genres, "genre", "inner").select("movie_id", "genre_id").distinct()


def build_imdb_movies(listing_rows: DataFrame) -> DataFrame:
    """One row per film id from its latest listing."""
    return tables.current_listings(listing_rows.select(*IMDB_MOVIE_COLUMNS, "scraped_at")).select(*IMDB_MOVIE_COLUMNS)


# ---------------------------------------------------------------- holder

@dataclass
class Warehouse:
    """The warehouse tables built from one catalogue feed and one award feed.

    Tables are built lazily and, with ``cache=True``, persisted the first time
    they are used, because most reports read the same few tables.
    """

    listing_rows: DataFrame
    award_rows: DataFrame
    cache: bool = False
    _built: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, cache: bool = False) -> "Warehouse":
        return cls(tables.listings(spark, data_dir), tables.award_rows(spark, data_dir), cache)

    def release(self) -> None:
        """Free the storage of persisted tables; they are computed again if still used."""
        for df in self._built.values():
            df.unpersist()

    def _get(self, name, build):
        if name not in self._built:
            df = build()
            if self.cache:
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._built[name] = df
        return self._built[name]

    @property
    def awards(self) -> DataFrame:
        """Current awards: one row per nomid, latest loaded_at."""
        return self._get("awards", lambda: tables.current_awards(self.award_rows))

    @property
    def catalogue(self) -> DataFrame:
        """Current catalogue: one row per movie_id, latest scraped_at."""
        return self._get("catalogue", lambda: tables.current_listings(self.listing_rows))

    @property
    def ceremonies(self) -> DataFrame:
        return self._get("ceremonies", lambda: build_ceremonies(self.awards))

    @property
    def films(self) -> DataFrame:
        return self._get("films", lambda: build_films(self.awards))

    @property
    def categories(self) -> DataFrame:
        return self._get("categories", lambda: build_categories(self.awards))

    @property
    def nominees(self) -> DataFrame:
        return self._get("nominees", lambda: build_nominees(self.awards))

    @property
    def nominations(self) -> DataFrame:
        return self._get("nominations", lambda: build_nominations(self.awards, self.categories))

    @property
    def directors(self) -> DataFrame:
        return self._get("directors", lambda: build_directors(self.listing_rows))

    @property
    def movie_directors(self) -> DataFrame:
        return self._get("movie_directors", lambda: build_movie_directors(self.listing_rows))

    @property
    def stars(self) -> DataFrame:
        return self._get("stars", lambda: build_stars(self.listing_rows))

    @property
    def movie_stars(self) -> DataFrame:
        return self._get("movie_stars", lambda: build_movie_stars(self.listing_rows))

    @property
    def genres(self) -> DataFrame:
        return self._get("genres", lambda: build_genres(self.listing_rows))

    @property
    def movie_genres(self) -> DataFrame:
        return self._get("movie_genres", lambda: build_movie_genres(self.listing_rows, self.genres))

    @property
    def imdb_movies(self) -> DataFrame:
        """Taken from the catalogue if that is at hand; otherwise people and genres are left out from the start."""
        return self._get("imdb_movies", lambda: self.catalogue.select(*IMDB_MOVIE_COLUMNS) if "catalogue" in self._built
                         else build_imdb_movies(self.listing_rows))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


AWARD_TABLES = ["ceremonies", "films", "categories", "nominees", "nominations"]
CATALOGUE_TABLES = ["directors", "movie_directors", "stars", "movie_stars", "genres",
                    "movie_genres", "imdb_movies"]


def write_all(frames: dict[str, DataFrame], out_dir: str) -> None:
    """Write each frame to ``out_dir/<name>``, all write jobs submitted together."""
    if not frames:
        return
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        writes = [pool.submit(df.write.mode("overwrite").parquet, os.path.join(out_dir, name))
                  for name, df in frames.items()]
        for write in writes:
            write.result()


def write_tables(wh: Warehouse, names: list[str], out_dir: str) -> dict[str, str]:
    """Write warehouse tables as Parquet folders below ``out_dir``.

    The order matters where one table's ids feed another: categories before
    nominations, genres before movie_genres.  The later table is built from
    the stored earlier one, so its ids are exactly the ones written.
    """
    spark = wh.award_rows.sparkSession
    paths = {}
    stored = Warehouse(wh.listing_rows, wh.award_rows, cache=False)
    stored._built.update(wh._built)
    # Every award table reads the current awards; keep them for this job.
    kept = []
    if any(n in AWARD_TABLES for n in names) and "awards" not in wh._built:
        stored._built["awards"] = tables.current_awards(wh.award_rows).persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(stored._built["awards"])
    # Tables built from another stored table wait for it; the rest are
    # independent jobs, written side by side.
    needs = {"nominations": "categories", "movie_genres": "genres"}
    later = [n for n in names if needs.get(n) in names]
    for wave in ([n for n in names if n not in later], later):
        frames = {}
        for name in wave:
            if name == "nominations" and "categories" in paths:
                frames[name] = build_nominations(stored.awards, spark.read.parquet(paths["categories"]))
            elif name == "movie_genres" and "genres" in paths:
                frames[name] = build_movie_genres(wh.listing_rows, spark.read.parquet(paths["genres"]))
            else:
                frames[name] = stored.table(name)
        write_all(frames, out_dir)
        paths.update({name: os.path.join(out_dir, name) for name in wave})
    for df in kept:
        df.unpersist()
    return paths


def normalise_awards(spark: SparkSession, award_feed: DataFrame, out_dir: str) -> DataFrame:
    """Write the five award tables; return the stored nominations table."""
    wh = Warehouse(spark.createDataFrame([], "movie_id string"), award_feed)
    paths = write_tables(wh, AWARD_TABLES, out_dir)
    return spark.read.parquet(paths["nominations"])


def normalise_catalogue(spark: SparkSession, listing_rows: DataFrame, out_dir: str) -> DataFrame:
    """Write the seven catalogue tables; return the stored imdb_movies table."""
    wh = Warehouse(listing_rows, spark.createDataFrame([], "nomid string"))
    paths = write_tables(wh, CATALOGUE_TABLES, out_dir)
    return spark.read.parquet(paths["imdb_movies"])


def scan_table(wh: Warehouse, name: str, columns: list[str] | None = None, **equals) -> DataFrame:
    """A warehouse table, optionally looked up by column values and projected.

    ``scan_table(wh, "imdb_movies", ["movie_name"], movie_id="tt1")`` is the
    lookup-by-key of one film.  The predicates and the projection are plain
    DataFrame operations, so on stored tables they reach the Parquet scan.
    """
    df = wh.table(name)
    for column, value in equals.items():
        df = df.where(F.col(column).isNull() if value is None else F.col(column) == F.lit(value))
    return df.select(*columns) if columns else df
