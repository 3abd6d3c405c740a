"""The warehouse's lookup functions as Spark SQL functions.

``register_sql_functions`` exposes the matching reports as temporary views and
defines four SQL functions that look up rows in them, so they can be called
from SQL text, per row, laterally or in subqueries:

* ``get_nomination_count(film_id)`` -> INT: nominations of a film id (0 if none)
* ``get_movies_by_director(director_id)`` -> TABLE(movie_id, movie_name)
* ``get_movie_stars(movie_id)`` -> TABLE(star_id, star_name)
* ``get_oscar_winners()`` -> TABLE(film, category), one row per winning
  nomination and films row of its film

Spark plans the function bodies like any subquery, so calling them for many
ids decorrelates into joins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelhouse.plans import reports

LOOKUP_VIEWS = {
    "film_nomination_counts": reports.nomination_count_by_film,
    "director_filmographies": reports.movies_by_director,
    "movie_casts": reports.movie_stars_by_movie,
    "winning_titles": reports.oscar_winners,
}

# name, parameter, result type, result
LOOKUPS = [
    ("get_nomination_count", "wanted STRING", "INT",
     "coalesce((SELECT any_value(nomination_count) FROM film_nomination_counts WHERE film_id = wanted), 0)"),
    ("get_movies_by_director", "wanted STRING", "TABLE (movie_id STRING, movie_name STRING)",
     "SELECT movie_id, movie_name FROM director_filmographies WHERE director_id = wanted"),
    ("get_movie_stars", "wanted STRING", "TABLE (star_id STRING, star_name STRING)",
     "SELECT star_id, star_name FROM movie_casts WHERE movie_id = wanted"),
    ("get_oscar_winners", "", "TABLE (film STRING, category STRING)", "TABLE winning_titles"),
]


def register_sql_functions(spark: SparkSession, wh) -> None:
    """Register the reports' views and the four SQL functions in the session."""
    for name, report in LOOKUP_VIEWS.items():
        report(wh).createOrReplaceTempView(name)
    for name, parameter, kind, result in LOOKUPS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameter}) RETURNS {kind} RETURN {result}")
