"""The model of winning films against Newton's method in numpy."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import numpy as np
import pytest

from reelhouse.plans import jobs, win_model

FILMS = "movie_id string, rating decimal(2,1), votes int, year int, genres array<string>, won int"


def solved(rows, penalty):
    """Probabilities at the minimum of the penalised mean log loss, found with Newton's method."""
    def column(values):
        known = [v for v in values if v is not None]
        mean = sum(known) / len(known) if known else 0.0
        x = np.array([mean if v is None else v for v in values], float)
        return (x - x.mean()) / x.std() if x.std() > 1e-9 else x * 0

    measures = [column([r[1] and float(r[1]) for r in rows]),
                column([None if r[2] is None else math.log1p(max(r[2], 0)) for r in rows]), column([r[3] for r in rows])]
    genres = sorted({g for r in rows for g in r[4]})
    x = np.column_stack([np.ones(len(rows)), *measures, *([float(g in r[4]) for r in rows] for g in genres)])
    y = np.array([r[5] for r in rows], float)
    ridge = np.diag([0.0] + [2 * penalty] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) / len(y) + ridge @ w
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + ridge, slope)
    return 1 / (1 + np.exp(-x @ w))


def test_probabilities_are_those_at_the_minimum(spark):
    chance = random.Random(6)
    rows = []
    for i in range(800):
        rating, votes = chance.choice([None, *range(30, 99)]), chance.choice([None, -5, *(10 ** k for k in range(7))])
        genres = chance.sample(["Drama", "Crime", "War", "FilmNoir"], chance.randrange(4))
        luck = (rating or 60) / 30 + ("War" in genres) - 5 + chance.gauss(0, 1)
        rows.append((f"t{i}", None if rating is None else rating / 10, votes, chance.choice([None, 1950, 1999, 2020]), genres, int(luck > 0)))
    table = spark.createDataFrame([(m, r and Decimal(str(r)), *rest) for m, r, *rest in rows], FILMS)
    found = {r.movie_id: r.win_probability for r in win_model.score(table, win_model.fit(table)).collect()}
    want = solved(rows, 0.0005)
    assert all(found[r[0]] == pytest.approx(p, rel=1e-3) for r, p in zip(rows, want, strict=True))


def test_one_outcome_and_no_films(spark):
    lost = spark.createDataFrame([("a", None, 1, 2000, ["War"], 0), ("b", None, None, None, [], 0)], FILMS)
    assert [r.win_probability for r in win_model.score(lost, win_model.fit(lost)).collect()] == [0.0, 0.0]
    won = spark.createDataFrame([("a", None, 1, 2000, ["War"], 1)], FILMS)
    assert [r.win_probability for r in win_model.score(won, win_model.fit(won)).collect()] == [1.0]
    none = spark.createDataFrame([], FILMS)
    assert win_model.score(none, win_model.fit(none)).count() == 0


def test_stored_model_scores_the_catalogue(spark, small_dir):
    scored = jobs.film_win_model(spark, small_dir)
    wh = jobs.warehouse_of(spark, small_dir)
    assert scored.columns == ["movie_id", "won", "win_probability"] and scored.count() == wh.catalogue.count()
    means = scored.selectExpr("avg(won) AS won", "avg(win_probability) AS p").first()
    assert means.won == pytest.approx(means.p, rel=1e-6)  # holds at the minimum, as the intercept is free
