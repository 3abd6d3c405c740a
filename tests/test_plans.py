"""Plan shape: no Python in the hot path, no shuffle in clustered joins, bounds."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import clustered, dashboard, jobs, reports, warehouse
from reelhouse.plans.dashboard import Filters

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOB_NAMES = ["nominations_per_film", "wins_per_ceremony_year", "stars_in_winning_films", "filter_movies",
             "genre_success_rate", "director_summary", "actor_summary", "rating_density",
             "filter_request_overviews", "request_genre_success", "search_movies", "movie_labels",
             "audit_log", "build_award_dashboard_frame", "approx_genre_title_counts"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_evaluation(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_filters_reach_the_scan(spark, small_dir):
    df = jobs.warehouse_of(spark, small_dir).award_rows.where(F.col("ceremony") == 3).select("nomid")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ceremony), EqualTo(ceremony,3)]" in text
    assert "ReadSchema: struct<nomid:string,ceremony:int>" in text


def test_clustered_joins_do_not_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        base = tempfile.mkdtemp(prefix="clustered-test-")
        summary, stored = clustered.write_clustered_tables(jobs.warehouse_of(spark, small_dir),
                                                           os.path.join(base, "tables"))
        assert summary.count() == 7
        joined = stored.films.join(stored.nominations, "filmid")
        text = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in text and "Exchange hashpartitioning(filmid" not in text
        links = stored.movie_directors.join(stored.imdb_movies, "movie_id")
        assert "Exchange hashpartitioning(movie_id" not in plan_text(links)
        assert reports.stars_in_winning_films(stored).count() == \
            reports.stars_in_winning_films(jobs.warehouse_of(spark, small_dir)).count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_approximate_counts_within_bounds(spark, medium_dir):
    m = jobs.frame_of(spark, medium_dir)
    approx = {r["genre"]: (r["total_movies"], r["oscar_winners"])
              for r in dashboard.approx_genre_title_counts(m).collect()}
    exact = {r["genre"]: (r["total_movies"], r["oscar_winners"])
             for r in dashboard.genre_title_counts(m).collect()}
    assert set(approx) == set(exact)
    for g, (t, w) in exact.items():
        for a, e in zip(approx[g], (t, w)):
            assert (a == e) if e < 20 else abs(a - e) <= 0.05 * e
    f = dashboard.filter_movies(m, Filters())
    years = {r["year"]: r["oscar_wins"] for r in dashboard.winning_movies_per_year(f).collect()}
    approx_years = {r["year"]: r["oscar_wins"] for r in dashboard.approx_winning_titles_per_year(f).collect()}
    assert set(years) == set(approx_years)
    assert all((approx_years[y] == e) if e < 20 else abs(approx_years[y] - e) <= 0.05 * e
               for y, e in years.items())


def test_sort_orders(spark, medium_dir):
    wh = jobs.warehouse_of(spark, medium_dir)
    films = [r["film"] for r in reports.film_ratings(wh).collect()]
    known = [f for f in films if f is not None]
    assert known == sorted(known) and films[len(known):] == [None] * (len(films) - len(known))
    ratings = [r["rating"] for r in reports.top_rated_nominated(wh).collect()]
    nulls = ratings.count(None)
    assert ratings[:nulls] == [None] * nulls and ratings[nulls:] == sorted(ratings[nulls:], reverse=True)
    counts = [r["total_nominations"] for r in reports.nominations_per_film(wh).collect()]
    assert counts == sorted(counts, reverse=True)
    log = [r["log_id"] for r in jobs.audit_log(spark, medium_dir).collect()]
    assert log == sorted(log, reverse=True) and sorted(log) == list(range(1, len(log) + 1))


def test_film_facts_leave_people_out_from_the_start(spark, small_dir):
    """A persisted table keeps all columns that it was made with, so unused ones must not get in."""
    wh = warehouse.Warehouse.from_dir(spark, small_dir, cache=True)
    plan = wh.imdb_movies._jdf.queryExecution().executedPlan().toString()
    assert "movie_id#" in plan and "director#" not in plan
    assert sorted(wh.imdb_movies.collect(), key=str) == sorted(wh.catalogue.select(*wh.imdb_movies.columns).collect(), key=str)
    wh.release()
