"""Approximate nearest neighbours by a neighbour graph (NN-descent) and greedy search.

The graph starts from several orders of the vectors by random hyperplanes,
within which near vectors mostly stand close together.  Each round of
NN-descent then joins every vector with its neighbours, in both directions:
vectors that share a neighbour are compared, and each keeps its best, until few
lists of neighbours change.  Two vectors that have met at a shared neighbour are
not compared there again, so later rounds cost only what has changed.  A query enters the graph at a few landmarks and at
its own vector, and follows the edges of the best vectors found so far until it
has followed those of all of them.

Nearness is the largest inner product.  One more component brings all indexed
vectors to the same length, so that the graph may treat it as a distance.  That
component is 0 in a query, so that a search ranks by the inner product of the
given vectors, however much their lengths differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import stored
from reelhouse.llm.vectors import comparable, matrix

NEAR = "array<struct<score:double,node:long>>"
EDGES = 32  # neighbours kept of each vector
BACK = 16  # of the vectors that name it as a neighbour
ORDERS, CHUNK = 4, 2048
SETTLED = 0.02  # share of neighbour lists that may still change in the last round
LANDMARKS = 1000
BEAM, EXPANDED = 192, 48
STEPS = 1 << 20


def pack(vectors: np.ndarray) -> pa.Array:
    """Each row of whole numbers as bytes, which Spark moves and joins without looking into them."""
    return pa.array([v.tobytes() for v in vectors.astype("<i4")], pa.binary())


def unpack(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(len(column), -1).astype(np.float64)


def highest(scores: np.ndarray, size: int) -> np.ndarray:
    """Column numbers of the ``size`` highest scores of each row, in no order."""
    size = min(size, scores.shape[1])
    return np.argpartition(-scores, size - 1, axis=1)[:, :size]


def neighbour_lists(node: np.ndarray, other: np.ndarray, score: np.ndarray, size: int) -> pa.RecordBatch:
    """``node, near``: the ``size`` best scored others of each node, each once, best first."""
    order = np.lexsort((other, score, node))[::-1]
    node, other, score = node[order], other[order], score[order]
    repeated = np.append(False, (node[1:] == node[:-1]) & (other[1:] == other[:-1]))
    real = ~repeated & (score > -np.inf)
    node, other, score = node[real], other[real], score[real]
    names, starts, counts = np.unique(-node, return_index=True, return_counts=True)
    kept = np.arange(len(node)) - np.repeat(starts, counts) < size
    ends = np.append(0, np.cumsum(np.minimum(counts, size))).astype(np.int32)
    items = pa.StructArray.from_arrays([pa.array(score[kept]), pa.array(other[kept])], ["score", "node"])
    return pa.RecordBatch.from_arrays([pa.array(-names), pa.ListArray.from_arrays(pa.array(ends), items)], ["node", "near"])


def merged(lists: DataFrame) -> DataFrame:
    """``node, near``: the best of all lists of each node."""
    everything = lists.groupBy("node").agg(F.sort_array(F.flatten(F.collect_list("near")), asc=False).alias("all"))
    # a pair has one score wherever it is computed, so repeats stand side by side
    once = F.filter("all", lambda x, i: (i == 0) | (x.node != F.get("all", i - 1).node))
    return everything.select("node", F.slice(once, 1, EDGES).alias("near"))


def first_neighbours(nodes: DataFrame, turn: int) -> DataFrame:
    """``node, near``: the best neighbours among those that stand near in one random order of ``nodes``."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = unpack(batch["vector"])
                planes = np.random.default_rng(turn).standard_normal((vectors.shape[1], 62))
                codes = (vectors @ planes > 0) @ (1 << np.arange(62, dtype=np.int64))
                yield pa.RecordBatch.from_arrays([batch["node"], batch["vector"], pa.array(codes)], ["node", "vector", "code"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.slice(start, CHUNK)
                vectors, names = unpack(part["vector"]), part["node"].to_numpy()
                scores = vectors @ vectors.T
                np.fill_diagonal(scores, -np.inf)
                top = highest(scores, EDGES)
                yield neighbour_lists(np.repeat(names, top.shape[1]), names[top].ravel(),
                                      np.take_along_axis(scores, top, axis=1).ravel(), EDGES)

    coded = nodes.select("node", "vector").mapInArrow(code, "node long, vector binary, code long")
    return (coded.repartitionByRange("code", "node").sortWithinPartitions("code", "node")
            .select("node", "vector").mapInArrow(compare, f"node long, near {NEAR}"))


def edges(graph: DataFrame) -> DataFrame:
    """``node, other`` for the neighbours of each node and the nearest of those that name it."""
    named = graph.select("node", F.explode("near").alias("to")).select(
        "node", F.col("to.node").alias("other"), F.col("to.score").alias("score"))
    nearest = Window.partitionBy("other").orderBy(F.desc("score"), "node")
    back = named.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= BACK)
    return named.select("node", "other").union(back.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct()


def with_vectors(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, others, vectors`` from ``pairs(node, other)``."""
    return (pairs.join(nodes.select(F.col("node").alias("other"), "vector"), "other").groupBy("node")
            .agg(F.collect_list(F.struct("other", "vector")).alias("found"))
            .select("node", F.col("found.other").alias("others"), F.col("found.vector").alias("vectors")))


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For pairs of neighbours of a node that have not met there: each other's nearest, where a list has room for them."""
    for batch in batches:
        for start in range(0, len(batch), 512):
            found = []
            for row in zip(*(batch[c][start:start + 512] for c in ("others", "vectors", "floors", "met")), strict=True):
                other, floor, met = (x.values.to_numpy(zero_copy_only=False) for x in (row[0], row[2], row[3]))
                vector = unpack(row[1].values)
                scores = vector @ vector.T
                np.fill_diagonal(scores, -np.inf)
                scores[np.logical_and.outer(met, met) | (scores < floor[:, None])] = -np.inf
                one, two = np.nonzero(scores > -np.inf)
                found.append((other[one], other[two], scores[one, two]))
            yield neighbour_lists(*map(np.concatenate, zip(*found, strict=True)), EDGES)


def meetings(around: DataFrame, past: DataFrame | None, graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """``others, vectors, floors, met`` of every node with a neighbour that ``past`` does not have.

    ``floors`` are the lowest scores that the full lists of the others hold;
    ``met`` says which others were neighbours in ``past``.
    """
    before = past.withColumnRenamed("around", "before") if past else around.select("node", F.array().cast("array<long>").alias("before"))
    known = around.join(before, "node", "left").withColumn("before", F.coalesce("before", F.array().cast("array<long>")))
    pairs = known.where(F.size(F.array_except("around", "before")) > 0).select(
        "node", "before", F.explode("around").alias("other")).select("node", "other", F.array_contains("before", F.col("other")).alias("met"))
    lowest = graph.select("node", F.when(F.size("near") >= EDGES, F.element_at("near", -1).score).alias("floor"))
    sides = nodes.join(lowest, "node", "left").select(
        F.col("node").alias("other"), "vector", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
    found = pairs.join(sides, "other").groupBy("node").agg(F.collect_list(F.struct("other", "vector", "floor", "met")).alias("found"))
    return found.select(F.col("found.other").alias("others"), F.col("found.vector").alias("vectors"),
                        F.col("found.floor").alias("floors"), F.col("found.met").alias("met"))


def neighbourhoods(graph: DataFrame) -> DataFrame:
    return stored(edges(graph).groupBy("node").agg(F.collect_list("other").alias("around")))


def build_graph(nodes: DataFrame) -> DataFrame:
    """``node, near`` for every row of ``nodes(node, vector)``, whose vectors have one length."""
    found = first_neighbours(nodes, 0)
    for turn in range(1, ORDERS):
        found = found.union(first_neighbours(nodes, turn))
    graph, around = stored(merged(found)), None
    few = SETTLED * nodes.count()
    while True:
        past, around = around, neighbourhoods(graph)
        more = meetings(around, past, graph, nodes).mapInArrow(compare_neighbours, f"node long, near {NEAR}")
        old, graph = graph, stored(merged(graph.union(more)))
        if graph.join(old, ["node", "near"], "left_anti").count() <= few:
            return graph


def search_graph(queries: DataFrame, nodes: DataFrame, graph: DataFrame) -> DataFrame:
    """``node, near``: the best nodes found for every row of ``queries(node, vector)``, which enter at their node too."""
    # a sample of fixed size
    marks = nodes.orderBy(F.xxhash64("node")).limit(LANDMARKS).collect()
    state = "node long, vector binary, near array<long>, fresh array<long>, seen array<long>"
    names = [r.node for r in marks]
    places = np.array([np.frombuffer(r.vector, "<i4") for r in marks], np.float64)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                top = highest(unpack(batch["vector"]) @ places.T, EXPANDED - 1)
                fresh = [list({node, *(names[i] for i in row)}) for node, row in zip(batch["node"].to_pylist(), top, strict=True)]
                near = pa.array(fresh, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch["node"], batch["vector"], near, near, near], ["node", "vector", "near", "fresh", "seen"])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vector, seen, others, vectors in zip(*(batch[c] for c in ("vector", "seen", "others", "vectors")), strict=True):
                other = others.values.to_numpy()
                scores = unpack(vectors.values) @ np.frombuffer(vector.as_py(), "<i4").astype(np.float64)
                near = other[np.lexsort((other, -scores))[:BEAM]].tolist()
                past = seen.as_py()
                fresh = [n for n in near if n not in past][:EXPANDED]
                rows.append((near, fresh, past + fresh))
            if rows:
                lists = [pa.array(c, pa.list_(pa.int64())) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([batch["node"], batch["vector"], *lists], ["node", "vector", "near", "fresh", "seen"])

    around = neighbourhoods(graph)
    going, finished = stored(queries.select("node", "vector").mapInArrow(enter, state)), []
    while not going.isEmpty():
        step = going.select("node", F.explode("fresh").alias("at")).join(around.withColumnRenamed("node", "at"), "at")
        pairs = step.select("node", F.explode("around").alias("other")).union(
            going.select("node", F.explode("near").alias("other"))).distinct()
        found = stored(going.join(with_vectors(pairs, nodes), "node").select(
            "node", "vector", "seen", "others", "vectors").mapInArrow(look, state))
        finished.append(found.where(F.size("fresh") == 0))
        going = found.where(F.size("fresh") > 0)
    return reduce(DataFrame.union, finished, going).select("node", "near")


def nearest(rows: DataFrame, queries: Column, count: int = 20,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``count`` nearest other rows found for every row of ``rows`` where ``queries`` holds.

    Returns ``query_id, rank, id, score``, nearest first, ties to the smaller
    id; ``score`` is the inner product of the given vectors in double
    precision.  Null and zero vectors, those with null or non-finite
    components and rows without an id take no part.  All vectors that do have
    one length.  Equal vectors are one node of the graph.  Repeated rows count
    once; of several vectors under one id, the one that sorts first counts.
    """
    chosen = rows.where(queries).select(id_col).distinct()
    good = stored(comparable(rows, id_col, vector_col).where("vector is not null")
                  .groupBy("id").agg(F.min("vector").alias("vector")))
    order = Window.partitionBy("vector").orderBy("id")
    copies = good.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count + 1)
    distinct = stored(copies.groupBy("vector").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids")))
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    longest = distinct.agg(F.max(square)).first()[0] or 0.0

    def level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole numbers, whose products and sums are exact: a pair has one score wherever it is computed."""
        for batch in batches:
            if len(batch):
                vectors = matrix(batch["vector"])
                rest = np.sqrt(np.maximum(longest - (vectors ** 2).sum(axis=1), 0))
                whole = np.rint(np.column_stack([vectors, rest]) * (STEPS / longest ** 0.5))
                yield pa.RecordBatch.from_arrays([batch["node"], pack(whole)], ["node", "vector"])

    def aim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries at one length, which leaves the order of their inner products as it is."""
        for batch in batches:
            if len(batch):
                vectors = matrix(batch["vector"])
                vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                whole = np.rint(np.column_stack([vectors, np.zeros(len(vectors))]) * STEPS)
                yield pa.RecordBatch.from_arrays([batch["node"], pack(whole)], ["node", "vector"])

    nodes = stored(distinct.select("node", "vector").mapInArrow(level, "node long, vector binary"))
    asked = good.join(chosen.select(F.col(id_col).alias("id")), "id")
    # equal queries are searched once
    wanted = distinct.join(asked.select("vector").distinct(), "vector", "left_semi").select("node", "vector")
    found = search_graph(wanted.mapInArrow(aim, "node long, vector binary"), nodes, build_graph(nodes))
    hits = (found.select(F.col("node").alias("query"), F.explode("near").alias("node"))
            .join(distinct.select("node", "ids", F.col("vector").alias("there")), "node")
            .join(distinct.select(F.col("node").alias("query"), F.col("vector").alias("here")), "query")
            .withColumn("score", F.aggregate(F.zip_with("here", "there", lambda a, b: a * b), F.lit(0.0), lambda a, x: a + x))
            .select("query", F.explode("ids").alias("id"), "score"))
    member = asked.join(distinct.select("vector", F.col("node").alias("query")), "vector").select("query", F.col("id").alias("query_id"))
    rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (member.join(hits, "query").where("id <> query_id").withColumn("rank", F.row_number().over(rank))
            .where(F.col("rank") <= count).select("query_id", "rank", "id", "score"))
