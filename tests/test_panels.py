"""Every stored panel against the dashboard's own answer to the same request."""

from __future__ import annotations

import re

import pytest

from reelhouse.plans import dashboard, jobs, panels, requests
from reelhouse.session import freeze, scratch_dir
from reelhouse.sources import tables
from tests.reads import counted, shuffles


@pytest.fixture(scope="module")
def asked(spark, small_dir):
    """The logged requests, and some with rare filters made up for the test."""
    rows = tables.filter_requests(spark, small_dir)
    odd = [("Overview", 1900, 2100, 0.0, [], False), ("Overview", 2030, 2010, 5.0, [], False), ("Overview", 1990, 2020, 6.05, ["", "Drama"], True),
           ("Overview", 2000, 2026, 4.0, ["Drama", "Comedy", "Drama"], False), ("Overview", 2000, 2026, 4.0, ["Comedy", "Drama"], False),
           ("Directors", 1900, 2100, 0.0, [], True), ("Directors", 1950, 2026, 3.0, ["Com", "dy"], False), ("Directors", 2030, 2040, 1.0, [], False),
           ("Actors", 1900, 2100, 0.0, ["Drama"], True), ("Actors", 1960, 2026, 2.0, [], False), ("Elsewhere", 1900, 2100, 0.0, [], False)]
    more = spark.createDataFrame([(10_000 + i, *r) for i, r in enumerate(odd)],
                                 "request_id long, page string, year_from int, year_to int, min_rating double, genres array<string>, only_winners boolean")
    return rows.unionByName(more, allowMissingColumns=True).persist()


@pytest.fixture(scope="module")
def frame(spark, small_dir):
    return jobs.frame_of(spark, small_dir)


@pytest.fixture(scope="module")
def served(spark, asked, frame):
    out = scratch_dir(spark, "panels")
    return out, {(r.request_id, r.panel): r.rows for r in panels.serve_requests(asked, frame, out).collect()}


PAGES = {
    "Overview": {"overview_kpis", "rating_density", "winning_movies_per_year", "genre_success_rate"},
    "Movie Explorer": {"search_movies", "movie_labels", "movie_detail", "movie_awards"},
    "Directors": {"director_summary", "director_filmography", "top_directors"},
    "Actors": {"actor_summary", "actor_filmography", "top_actors_by_wins"},
}


def test_each_request_has_the_panels_of_its_page(asked, served):
    want = {(r.request_id, p) for r in asked.select("request_id", "page").collect() for p in PAGES.get(r.page, ())}
    assert set(served[1]) == want


def test_equal_requests_are_computed_once(asked):
    few, links = panels.alike(asked.where("request_id in (10003, 10004)"), panels.FILTER)
    assert [r.request_id for r in few.collect()] == [10003]
    assert {tuple(r) for r in links.collect()} == {(10003, 10003), (10004, 10003)}


@pytest.mark.parametrize("summaries", [panels.director_summaries, panels.actor_summaries])
def test_pairs_of_people_and_filters_are_not_shuffled(asked, frame, summaries):
    plan = summaries(asked, frame)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in re.split("NestedLoopJoin|CartesianProduct", plan)[0]


@pytest.mark.parametrize("job", [jobs.actor_summary_by_request, jobs.top_actors_by_request])
def test_answers_are_not_shuffled_to_their_requests(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(answer_id" not in plan


def test_found_films_are_put_in_order_before_they_are_repeated(asked, frame):
    found = jobs.requests.search_movies(asked, frame)
    ratings = [r.rating for r in found.collect()]
    assert ratings == sorted(ratings, key=lambda r: (r is None, -(r or 0)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange rangepartitioning" not in plan.split("InMemoryTableScan")[0]


def test_filters_with_genres_are_not_repeated_for_each_year(asked, frame):
    plan = jobs.requests.filter_request_overviews(asked, frame)._jdf.queryExecution().executedPlan().toString()
    assert "sequence(greatest(year_from" not in plan and "Join [year#" in plan
    assert "_opt#" not in plan.split("NestedLoopJoin")[0]


def test_only_chosen_actors_films_are_compared(asked, frame):
    plan = jobs.requests.actor_filmography(asked, frame)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(actor" not in plan and "hashpartitioning(movie_name" not in plan


def test_genre_choices_need_no_awards(spark, small_dir, frame):
    options = jobs.genre_options(spark, small_dir)
    assert options.collect() == dashboard.genre_options(frame).collect()
    assert "award_rows" not in " ".join(options.inputFiles())


def test_a_block_hands_on_only_its_leaders(asked, frame):
    ask = asked.where("request_id = 10009")
    wins = panels.actor_summaries(ask, frame, lambda movies, rows, tenths, votes, wins: wins)
    everyone = panels.actor_summaries(ask, frame)
    blocks = 4 * int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assert everyone.count() > 10 * blocks >= wins.count()
    assert wins.exceptAll(everyone).isEmpty()


def test_labels_are_made_once_for_equal_texts(spark, small_dir, monkeypatch):
    searched, search = [], jobs.requests.search_movies
    monkeypatch.setattr(jobs.requests, "search_movies", lambda few, m: searched.append(few) or search(few, m))
    jobs.movie_labels(spark, small_dir)
    texts = [r.search_text for r in searched[0].select("search_text").collect()]
    assert len(texts) == len({t and t.lower() for t in texts})


def test_missing_parameters_are_equal(spark):
    rows = spark.createDataFrame([(1, None, "x"), (2, None, "x"), (3, "a", "x")], "request_id long, director string, page string")
    few, links = panels.alike(rows, ["director"])
    assert few.count() == 2 and links.count() == 3


def test_option_sets_keep_the_rates_of_their_requests(spark, small_dir, asked, frame):
    sets = panels.genre_success_by_option_set(asked, frame).collect()
    rates = {(r.request_id, r.genre): tuple(r)[2:] for r in jobs.requests.request_genre_success(asked, frame).collect()}
    assert {(r.first_request_id, r.genre) for r in sets} <= set(rates)
    assert all(rates[r.first_request_id, r.genre] == (r.total_movies, r.oscar_winners, r.success_rate) for r in sets)
    assert sum(r.requests for r in sets) == len(rates)
    one = sorted((r.place, -r.success_rate, r.genre) for r in sets if r.first_request_id == 10003)
    assert [p for p, *_ in one] == list(range(1, len(one) + 1)) and one == sorted(one, key=lambda r: r[1:])


def test_genre_success_reads_the_frame_once_for_each_kind_of_filter(spark, asked, frame):
    few = asked.where("page = 'Overview'").limit(20)
    rows, seen = counted(freeze(frame))
    assert requests.request_genre_success(few, rows).count() > 0
    assert seen.value <= 2 * frame.count()


def test_people_are_shuffled_once_after_their_films(asked, frame):
    few = asked.where("page = 'Actors'").limit(20)
    stored = freeze(frame)
    # Films by title, people by block, and the filters.
    assert shuffles(panels.actor_summaries(few, stored)) <= 3
    assert shuffles(panels.director_summaries(few, stored)) <= 3
