"""Vector operators against all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from reelhouse.llm import neighbours, vector_duplicates

ODD = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] + [1.0] * 15), (9004, [None] + [1.0] * 15)]
SCHEMA = "vec_id long, embedding array<double>"


def clustered(seed, groups, members, noise):
    chance = np.random.default_rng(seed)
    centres = chance.standard_normal((groups, 16))
    return np.repeat(centres, members, axis=0) + noise * chance.standard_normal((groups * members, 16))


def test_groups_match_all_pairs(spark):
    vectors = clustered(1, 30, 8, 0.2)
    vectors[5] = vectors[4]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(vectors))
    for _ in group:
        group = np.where(linked, group, len(group)).min(axis=1)
    source = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + ODD, SCHEMA)
    got = {r.id: (r.n_links, r.component_id) for r in vector_duplicates.vector_groups(source, 0.95).collect()}
    want = {i: (int(linked[i].sum()) - 1, int(group[i])) for i in range(len(vectors))}
    assert got == want | {i: (0, i) for i, _ in ODD}


def test_nearest_find_nine_in_ten(spark):
    vectors = clustered(2, 50, 30, 0.5)
    source = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + ODD, SCHEMA)
    got = neighbours.nearest(source, F.col("vec_id") % 20 == 0, 20).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    found = 0
    for query in range(0, len(vectors), 20):
        mine = sorted((r["rank"], r.id, r.score) for r in got if r.query_id == query)
        assert [m[0] for m in mine] == list(range(1, 21))
        assert np.allclose([m[2] for m in mine], scores[query, [m[1] for m in mine]])
        found += len({m[1] for m in mine} & set(np.argsort(-scores[query])[:20].tolist()))
    assert found >= 0.9 * 20 * len(range(0, len(vectors), 20))


def test_nearest_of_vectors_whose_lengths_differ(spark):
    chance = np.random.default_rng(3)
    vectors = clustered(3, 200, 20, 0.5) * np.exp(chance.standard_normal((4000, 1)))
    source = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    got = {(r.query_id, r.id) for r in neighbours.nearest(source, F.col("vec_id") % 20 == 0, 20).collect()}
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    want = {(q, int(i)) for q in range(0, len(vectors), 20) for i in np.argsort(-scores[q])[:20]}
    assert len(got & want) >= 0.9 * len(want)


def test_nearest_in_a_table_far_larger_than_its_chunks(spark, monkeypatch):
    # small chunks and few landmarks leave as much to the graph as a large table does
    monkeypatch.setattr(neighbours, "CHUNK", 40)
    monkeypatch.setattr(neighbours, "LANDMARKS", 10)
    vectors = np.random.default_rng(6).standard_normal((6000, 12))
    source = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    got = {(r.query_id, r.id) for r in neighbours.nearest(source, F.col("vec_id") % 20 == 0, 20).collect()}
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    want = {(q, int(i)) for q in range(0, len(vectors), 20) for i in np.argsort(-scores[q])[:20]}
    assert len(got & want) >= 0.98 * len(want)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (20, [1.0, 1.0])], SCHEMA)
    got = [(r.query_id, r["rank"], r.id) for r in neighbours.nearest(few, F.col("vec_id") % 20 == 0).collect()]
    assert sorted(got) == [(0, 1, 1), (0, 2, 20), (20, 1, 1), (20, 2, 0)]
    none = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest(none, F.col("vec_id") % 20 == 0).count() == 0
    assert vector_duplicates.vector_groups(none).count() == 0


def test_repeated_rows_count_once(spark):
    vectors = clustered(9, 6, 10, 0.5).tolist()
    source = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], SCHEMA)
    other = spark.createDataFrame([(1, [100.0, *vectors[1][1:]])], SCHEMA)  # sorts after the first vector of its id
    once, again = ([tuple(r) for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()]
                   for df in (source, source.union(source).union(other)))
    assert len(once) == 60 and again == once
