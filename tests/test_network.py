"""The co-star network on small graphs, worked by hand or solved with numpy."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelhouse.plans import jobs


def links(spark, rows):
    return spark.createDataFrame(rows, "star_a string, star_b string, films long")


def test_films_add_up_to_all_pairs(spark, medium_dir):
    wh = jobs.warehouse_of(spark, medium_dir)
    pairs = wh.movie_stars.groupBy("movie_id").count().selectExpr("sum(count * (count - 1) / 2) AS n").first().n
    stored = jobs.build_actor_network(spark, medium_dir)
    assert stored.selectExpr("sum(films) AS n").first().n == pairs
    nodes = spark.read.parquet(stored.inputFiles()[0].rsplit("/", 2)[0] + "/nodes")
    assert nodes.count() == wh.movie_stars.select("star_id").distinct().count()


def solved_ranks(rows):
    """The ranks by one dense linear solve."""
    stars = sorted({s for a, b, _ in rows for s in (a, b)})
    at = {s: i for i, s in enumerate(stars)}
    films = np.zeros((len(stars), len(stars)))
    for a, b, n in rows:
        films[at[a], at[b]] = films[at[b], at[a]] = n
    system = np.eye(len(stars)) - 0.85 * films / films.sum(axis=0)
    return dict(zip(stars, np.linalg.solve(system, np.full(len(stars), 0.15 / len(stars))), strict=True))
