"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors are rotated and split into blocks of dimensions.  Two vectors
whose squared distance is within a budget differ, in at least one block, by no
more than that block's proportional share.  So each block is joined by range:
a grid over two of its coordinates brings together all vectors that can be
that close, the block's distance picks the candidates, and every candidate is
verified exactly.  A pair counts only in the first block that finds it.

Cells with many vectors are cut into tiles of bounded size.  Links are counted
where they are found and only a spanning forest of them is passed on, so a
large group of near copies never becomes a table of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import stored
from reelhouse.llm.graph import components
from reelhouse.llm.vectors import comparable, matrix

BLOCKS = 4
TILE = 20_000
SLACK = 1e-9
FORWARD = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))  # half of the neighbouring cells, and the cell itself


class Subspaces:
    """A fixed rotation of unit vectors, cut into blocks that share a squared distance in proportion."""

    def __init__(self, size: int, similarity: float):
        self.turn = np.linalg.qr(np.random.default_rng(5).standard_normal((size, size)))[0]
        edges = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
        self.spans = [slice(a, b) for a, b in zip(edges, edges[1:], strict=False)]
        self.budgets = [(2 - 2 * similarity) * (s.stop - s.start) / size + SLACK for s in self.spans]

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self.turn


def placements(distinct: DataFrame, similarity: float) -> DataFrame:
    """Every vector in its own cell of each block, and as a visitor in half of the cells around it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                space = Subspaces(int(size), similarity)
                turned = space.rotate(matrix(rows["vector"]))
                for number, (span, budget) in enumerate(zip(space.spans, space.budgets, strict=True)):
                    cells = np.floor(turned[:, span][:, [0, -1]] / (budget ** 0.5 * (1 + 1e-6))).astype(np.int32)
                    for visitor, steps in ((False, FORWARD[:1]), (True, FORWARD)):
                        for x, y in steps:
                            yield pa.RecordBatch.from_arrays([
                                rows["node"], rows["copies"], rows["vector"],
                                *(pa.array(np.full(len(rows), v, np.int32)) for v in (size, number)),
                                pa.array(cells[:, 0] + np.int32(x)), pa.array(cells[:, 1] + np.int32(y)),
                                pa.array(np.full(len(rows), visitor)), pa.array(np.full(len(rows), (x, y) == (0, 0)))],
                                ["node", "copies", "vector", "size", "block", "x", "y", "visitor", "home"])

    return distinct.mapInArrow(run, "node long, copies long, vector array<double>, size int, block int, x int, y int, "
                                    "visitor boolean, home boolean")


def joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels of groups (each its smallest member) after linking ``a`` with ``b``."""
    while True:
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels != labels[labels]).any():
            labels = labels[labels]
        if (labels[a] == labels[b]).all():
            return labels


def tile_links(tile: pa.Table, similarity: float) -> pa.Table:
    """For each vector of a tile that has links in it: how many, and a member of its group."""
    tile = tile.combine_chunks()
    number = tile["block"][0].as_py()
    vectors = matrix(tile["vector"])
    space = Subspaces(vectors.shape[1], similarity)
    turned = space.rotate(vectors)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    node, copies = tile["node"].to_numpy(), tile["copies"].to_numpy()
    visitor, home = (tile[c].to_numpy(zero_copy_only=False) for c in ("visitor", "home"))
    owners, visitors = np.flatnonzero(~visitor), np.flatnonzero(visitor)
    part = turned[:, space.spans[number]].astype(np.float32)
    norm = (part * part).sum(axis=1)
    links, labels = np.zeros(len(node), np.int64), np.arange(len(node))
    for start in range(0, len(owners), 256):
        some = owners[start:start + 256]
        apart = norm[some][:, None] + norm[visitors] - 2 * part[some] @ part[visitors].T
        a, b = np.nonzero(apart <= space.budgets[number] + 1e-5)
        a, b = some[a], visitors[b]
        once = ~home[b] | (node[b] < node[a])
        a, b = a[once], b[once]
        for first in range(0, len(a), 50_000):
            i, j = a[first:first + 50_000], b[first:first + 50_000]
            close = np.einsum("ij,ij->i", unit[i], unit[j]) >= similarity
            i, j = i[close], j[close]
            near = [((turned[i, s] - turned[j, s]) ** 2).sum(axis=1) <= limit
                    for s, limit in zip(space.spans[:number + 1], space.budgets, strict=False)]
            new = near[-1] & ~np.any(near[:-1], axis=0) if number else near[-1]
            i, j = i[new], j[new]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            if len(i):
                labels = joined(labels, i, j)
    linked = np.flatnonzero(links)
    return pa.table({"node": node[linked], "links": links[linked], "other": node[labels[linked]]})


def vector_groups(rows: DataFrame, similarity: float = 0.95,
                  id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links and group of every row of ``rows`` by cosine similarity in double precision.

    Returns ``id, n_links`` (other rows at ``similarity`` or more) and
    ``component_id``, the smallest id reachable over links.  Vectors that are
    null, zero or hold null or non-finite components, and rows without an id,
    link with nothing, and vectors of different lengths not with each other.
    Exact copies are folded into one vector before the join.
    """
    every = comparable(rows, id_col, vector_col)
    distinct = stored(every.where("vector is not null").groupBy("vector").agg(F.min("id").cast("long").alias("node"), F.count("*").alias("copies")))
    placed = placements(distinct, similarity)
    cell = ["size", "block", "x", "y"]
    # one row per cell of the grid over the unit ball: its size is bounded by the similarity alone
    tiles = placed.groupBy(cell).agg(
        F.ceil(F.count_if(~F.col("visitor")) / TILE).alias("owner_parts"),
        F.ceil(F.count_if("visitor") / TILE).alias("visitor_parts")).where("owner_parts > 0 and visitor_parts > 0")
    own = F.when(F.col("visitor"), F.col("visitor_parts")).otherwise(F.col("owner_parts"))
    other = F.when(F.col("visitor"), F.col("owner_parts")).otherwise(F.col("visitor_parts"))
    cut = (placed.join(F.broadcast(tiles), cell)
           .withColumn("own", F.pmod(F.xxhash64("node"), own))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), other - 1)))
           .withColumn("owner_part", F.when(F.col("visitor"), F.col("other")).otherwise(F.col("own")))
           .withColumn("visitor_part", F.when(F.col("visitor"), F.col("own")).otherwise(F.col("other"))))
    found = stored(cut.groupBy(*cell, "owner_part", "visitor_part").applyInArrow(
        lambda tile: tile_links(tile, similarity), "node long, links long, other long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = (distinct.join(links, "node", "left").join(groups, "node", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return every.join(named, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", F.col("id").cast("long")).alias("component_id"))
