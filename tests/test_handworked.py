"""A hand-worked catalogue and award feed with answers worked out on paper.

The rows are made up for the test.  They hit the warehouse's quirks: repeated
film and ceremony rows, a NULL category that drops a nomination, parallel
name and id lists shifted by a comma inside a name, an id without a name,
title matching across remakes, and loose winner text.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.columns import winner_flag
from reelhouse.plans import dashboard, edits, reports
from reelhouse.plans.dashboard import Filters
from reelhouse.plans.warehouse import Warehouse

T0 = dt.datetime(2026, 1, 1)

LISTINGS = [
    # movie_id, name, year, genre, rating, director, director_id, star, star_id, votes
    ("tt1", "Alpha", 2001, "Drama, Music", "8.0", "Ann", "d1", "Sam, Lee", "s1, s2", 100),
    ("tt2", "Alpha", 2010, "Musical", "7.0", "Bo", "d2", "Sam", "s1", 10),
    ("tt3", "Beta", 2005, "Drama, Film Noir", "9.0", "Ann, Bo", "d1,d2", "Kim, Jr., Lee", "s3, s2", 50),
    ("tt4", "Gamma", 1999, None, None, "Cy", "d3,d4", None, None, None),
]

AWARDS = [
    # nomid, ceremony, year, canonical, category, film, filmid, name, nomineeids, winner
    ("a1", 74, "2001", "PICTURE", "PICTURE", "Alpha", "tt1", "Alpha", "p1", True),
    ("a2", 74, "2001", "LEAD", "ACTOR", "Alpha", "tt1", "Sam", "s1", None),
    ("a3", 74, "2001", "LEAD", "ACTOR", "Delta", "tt9", "Max", "s9", False),
    ("a4", 78, "2005", None, "SCORE", "Beta", "tt3", "Jo", "p2", True),
    ("a5", 78, "2005", "HONORARY", "HONORARY", None, None, "Pat", None, True),
]

LISTING_SCHEMA = ("movie_id string, movie_name string, year int, certificate string, runtime string, "
                  "genre string, rating decimal(2,1), director string, director_id string, star string, "
                  "star_id string, votes int, gross_in_dollars bigint, scraped_at timestamp")
AWARD_SCHEMA = ("nomid string, ceremony int, year string, class string, canonicalcategory string, "
                "category string, film string, filmid string, name string, nomineeids string, "
                "winner boolean, loaded_at timestamp")


CHANGE_SCHEMA = ("change_id bigint, batch_id bigint, requested_at timestamp, action string, "
                 "movie_id string, movie_name string, certificate string, runtime string, "
                 "rating decimal(2,1), votes int, gross_in_dollars bigint, director_id string, "
                 "director string, star_id string, nomineeids string, name string, nominee_type string")
CHANGE_FIELDS = ["movie_id", "movie_name", "certificate", "runtime", "rating", "votes",
                 "gross_in_dollars", "director_id", "director", "star_id", "nomineeids", "name",
                 "nominee_type"]


def change(change_id, batch_id, action, at=T0, **fields):
    """One change request row; fields the action does not use stay NULL."""
    return (change_id, batch_id, at, action, *[fields.get(f) for f in CHANGE_FIELDS])


@pytest.fixture(scope="module")
def wh(spark):
    listing_rows = [(m, n, y, None, None, g, None if r is None else Decimal(r), d, di, s, si, v, None, T0)
                    for m, n, y, g, r, d, di, s, si, v in LISTINGS]
    award_rows = [(i, c, y, None, cc, cat, f, fi, n, ni, w, T0)
                  for i, c, y, cc, cat, f, fi, n, ni, w in AWARDS]
    return Warehouse(spark.createDataFrame(listing_rows, LISTING_SCHEMA),
                     spark.createDataFrame(award_rows, AWARD_SCHEMA))


@pytest.fixture(scope="module")
def frame(wh):
    return dashboard.build_frame(wh.listing_rows, wh.award_rows)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_award_tables(wh):
    assert wh.ceremonies.count() == 5
    assert wh.films.count() == 4
    assert rows(wh.categories, "category_id", "category", "canonicalcategory") == [
        (1, "ACTOR", "LEAD"), (2, "HONORARY", "HONORARY"), (3, "PICTURE", "PICTURE"), (4, "SCORE", None)]
    assert rows(wh.nominees, "nomineeids", "nominee_type") == [
        ("p1", "FILM"), ("p2", "PERSON"), ("s1", "PERSON"), ("s9", "PERSON")]
    assert rows(wh.nominations, "nomid") == [("a1",), ("a2",), ("a3",), ("a5",)]


def test_people_tables(wh):
    assert rows(wh.directors, "director_id", "director") == [("d1", "Ann"), ("d2", "Bo"), ("d3", "Cy")]
    assert wh.movie_directors.count() == 6
    assert rows(wh.stars, "star_id", "star") == [("s1", "Sam"), ("s2", "Jr."), ("s3", "Kim")]
    assert wh.movie_stars.count() == 5
    assert rows(wh.genres, "genre") == [("Drama",), ("Film Noir",), ("Music",), ("Musical",)]
    assert wh.movie_genres.count() == 5
    assert wh.imdb_movies.count() == 4


def test_fan_out_reports(wh):
    assert rows(reports.nominations_per_film(wh), "film", "total_nominations") == [
        ("Alpha", 4), ("Beta", 0), ("Delta", 1)]
    assert rows(reports.nominations_per_film_deduped(wh), "film", "total_nominations") == [
        ("Alpha", 2), ("Beta", 0), ("Delta", 1)]
    assert rows(reports.wins_per_ceremony_year(wh), "year", "wins") == [("2001", 3), ("2005", 2)]
    assert rows(reports.wins_per_ceremony_year_deduped(wh), "year", "wins") == [("2001", 1), ("2005", 1)]
    assert rows(reports.multi_director_movies(wh), "movie_name", "director_count") == [
        ("Alpha", 2), ("Beta", 2), ("Gamma", 2)]
    assert rows(reports.above_average_movies(wh), "movie_name") == [("Beta",)]
    counts = dict(rows(reports.nomination_count_by_film(wh), "film_id", "nomination_count"))
    assert counts["tt1"] == 2 and counts["tt3"] == 0 and counts["tt9"] == 1
    assert rows(reports.oscar_winners(wh), "film", "category") == [("Alpha", "PICTURE")] * 2


def test_joins(wh):
    def found(df):
        return sorted(map(tuple, df.collect()), key=str)

    ratings = [tuple(r) for r in reports.film_ratings(wh).collect()]
    assert ratings == [("Alpha", Decimal("8.0"))] * 2 + [("Beta", Decimal("9.0")), ("Delta", None)]
    # Three ceremony rows with three nominations, and two rows with one.
    assert reports.ceremony_nominations(wh).count() == 3 * 3 + 2
    assert found(reports.category_nominations(wh).select("category", "nomid")) == [
        ("ACTOR", "a2"), ("ACTOR", "a3"), ("HONORARY", "a5"), ("PICTURE", "a1"), ("SCORE", None)]
    assert found(reports.nominee_nominations(wh).select("name", "nomid")) == [
        ("Alpha", "a1"), ("Jo", None), ("Max", "a3"), ("Sam", "a2")]
    assert found(reports.film_nomination_details(wh)) == [
        ("Alpha", "2001", "ACTOR", "a2", None), ("Alpha", "2001", "PICTURE", "a1", True),
        ("Beta", "2005", None, None, None), ("Delta", "2001", "ACTOR", "a3", False)]
    assert found(reports.movies_with_directors(wh).select("movie_id", "director")) == [
        ("tt1", "Ann"), ("tt2", "Bo"), ("tt3", "Ann"), ("tt3", "Bo"), ("tt4", "Cy")]
    assert found(reports.genres_with_movies(wh).select("genre", "movie_name")) == [
        ("Drama", "Alpha"), ("Drama", "Beta"), ("Film Noir", "Beta"), ("Music", "Alpha"), ("Musical", "Alpha")]


def test_equal_ceremony_rows_are_repeated_after_the_sort(wh):
    joined = reports.ceremony_nominations(wh)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Sort [")
    plain = wh.ceremonies.join(wh.nominations.select("ceremony", "nomid", "winner"), "ceremony", "left")
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(
        map(tuple, plain.select(*joined.columns).collect()), key=str)
    assert [r.ceremony for r in joined.collect()] == [74] * 9 + [78] * 2


def test_reports(wh):
    def found(df):
        return [tuple(r) for r in df.collect()]

    assert found(reports.film_nominations(wh)) == [
        ("Alpha", "2001", "ACTOR", None), ("Alpha", "2001", "PICTURE", True), ("Delta", "2001", "ACTOR", False)]
    assert found(reports.top_rated_nominated(wh)) == [("Beta", Decimal("9.0")), ("Alpha", Decimal("8.0"))]
    # Two films named Alpha have one director each: the report counts by title.
    assert sorted(found(reports.multi_director_movies(wh))) == [("Alpha", 2), ("Beta", 2), ("Gamma", 2)]
    assert found(reports.above_average_movies(wh)) == [("Beta", Decimal("9.0"))]
    assert found(reports.category_frequency(wh))[0] == ("ACTOR", 2)
    # The comma inside "Kim, Jr." shifts the names, so s2 is called "Jr." as well as "Lee"; the smaller name stays.
    assert found(reports.stars_in_winning_films(wh).orderBy("star")) == [("Jr.",), ("Sam",)]


def test_small_groups_have_exact_distinct_counts(spark):
    sizes = {"a": 1, "b": 19, "c": 20, "d": 1000}
    values = spark.createDataFrame([(k, f"title {i}") for k, n in sizes.items() for i in range(n)] * 2, "k string, v string")
    got = {r.k: r.n for r in dashboard.approx_distinct_per_group(values, ["k"], "v", "n").collect()}
    assert {k: got[k] for k in "abc"} == {"a": 1, "b": 19, "c": 20}
    assert abs(got["d"] - 1000) <= 20


def test_guarded_delete_logs_blocked_rows(spark, wh):
    changes = spark.createDataFrame(
        [change(1, 1, "delete_film", movie_id="tt1"), change(2, 1, "delete_film", movie_id="tt3")],
        CHANGE_SCHEMA)
    films = edits.delete_films_guarded(wh, changes)
    assert rows(films, "filmid") == [("tt1",), ("tt1",), ("tt9",)]
    log = edits.audit_log(wh, changes).collect()
    assert [r["status"] for r in log] == ["FAILED", "FAILED"]
    assert [r["log_id"] for r in log] == [2, 1]


@pytest.mark.parametrize("text,flag", [
    ("True", 1), (" YES ", 1), ("y", 1), ("1.0", 1), ("untrue", 1), ("not a winner", 1),
    (None, 0), ("", 0), ("0.0", 0), ("t", 0), ("won", 0), ("FALSE", 0), ("\tno\t", 0),
])
def test_winner_text(spark, text, flag):
    df = spark.createDataFrame([(text,)], "w string")
    assert df.select(winner_flag("w").alias("f")).first()["f"] == flag


def test_dashboard_frame(frame):
    assert frame.count() == 6
    assert rows(frame.where(F.col("movie_id") == "tt2"), "nomid") == [("a1",), ("a2",)]
    assert rows(dashboard.genre_options(frame), "genre") == [
        ("Drama",), ("FilmNoir",), ("Music",), ("Musical",)]


def test_filters(frame):
    assert dashboard.filter_movies(frame).count() == 5
    assert dashboard.filter_movies(frame, Filters(genres=("Music",))).count() == 4
    assert dashboard.filter_movies(frame, Filters(genres=("FilmNoir",))).count() == 0
    assert dashboard.filter_movies(frame, Filters(only_winners=True)).count() == 3


def test_overview_and_years(frame):
    f = dashboard.filter_movies(frame)
    k = dashboard.overview_kpis(f).first()
    assert (k["movies"], k["avg_rating"], k["total_votes"], k["oscar_wins"]) == (5, 7.8, 270, 3)
    assert rows(dashboard.winning_movies_per_year(f), "year", "oscar_wins") == [
        (2001, 1), (2005, 1), (2010, 1)]


def test_people_pages(frame):
    f = dashboard.filter_movies(frame)
    d = {r["director"]: (r["movies"], r["avg_rating"], r["total_votes"], r["oscar_wins"])
         for r in dashboard.director_summary(f).collect()}
    assert d == {"Ann, Bo": (1, 9.0, 50, 1), "Ann": (1, 8.0, 200, 1), "Bo": (1, 7.0, 20, 1)}
    a = {r["actor"]: (r["movies"], r["avg_rating"], r["total_votes"], r["oscar_wins"])
         for r in dashboard.actor_summary(f).collect()}
    assert a == {"Sam": (2, 7.5, 220, 2), "Lee": (2, 8.33, 250, 2),
                 "Kim": (1, 9.0, 50, 1), "Jr.": (1, 9.0, 50, 1)}


def test_single_request_pages(spark, frame):
    from reelhouse.functions.sql import register_sql_functions
    assert [r["movie_id"] for r in dashboard.search_titles(frame, "AL_H").collect()] == ["tt1", "tt2"]
    assert dashboard.search_titles(frame, "").count() == 0
    assert dashboard.movie_detail_for(frame, "tt3").first()["director"] == "Ann, Bo"
    assert rows(dashboard.movie_awards_for(frame, "tt3"), "label") == [("SCORE",)]
    f = dashboard.filter_movies(frame)
    assert rows(dashboard.director_filmography_for(f, "Ann"), "movie_name", "year") == [("Alpha", 2001)]
    assert [r["year"] for r in dashboard.actor_filmography_for(f, "Sam").collect()] == [2010, 2001]
    assert dashboard.actor_filmography_for(f, " Sam").count() == 0


def test_sql_functions(spark, wh):
    from reelhouse.functions.sql import register_sql_functions
    register_sql_functions(spark, wh)
    assert spark.sql("SELECT get_nomination_count('tt1') AS n").first()["n"] == 2
    assert spark.sql("SELECT get_nomination_count(NULL) AS n").first()["n"] == 0
    assert sorted(r["movie_id"] for r in spark.sql("SELECT * FROM get_movies_by_director('d1')").collect()) == ["tt1", "tt3"]
    assert sorted(r["star_name"] for r in spark.sql("SELECT * FROM get_movie_stars('tt1')").collect()) == ["Jr.", "Sam"]
    assert spark.sql("SELECT DISTINCT * FROM get_oscar_winners()").collect() == [("Alpha", "PICTURE")]


def test_insert_ignore_keeps_existing_rows(spark):
    from reelhouse.operators.keys import insert_ignore
    target = spark.createDataFrame([("k1", "old")], "k string, v string")
    rows_in = spark.createDataFrame([("k1", "new"), ("k2", "b"), ("k2", "a")], "k string, v string")
    assert rows(insert_ignore(target, rows_in, ["k"]), "k", "v") == [("k1", "old"), ("k2", "a")]


def test_stage_raw_reports_bad_values(spark):
    from reelhouse.sources.csv_export import stage_raw
    df = spark.createDataFrame([("1999.0", "ok"), ("19x5", "ok"), ("2000", "too long")], "year string, t string")
    typed, bad = stage_raw(df, {"year": "int", "t": "string"}, {"t": 5})
    assert rows(typed, "year", "t") == [(1999, "ok")]
    assert rows(bad, "column", "value") == [("t", "too long"), ("year", "19x5")]


def test_scan_table_lookup(wh):
    from reelhouse.plans.warehouse import scan_table
    assert [tuple(r) for r in scan_table(wh, "imdb_movies", ["movie_name"], movie_id="tt3").collect()] == [("Beta",)]
    assert scan_table(wh, "films", filmid="tt1").count() == 2
