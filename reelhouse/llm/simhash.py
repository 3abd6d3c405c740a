"""Near-duplicate texts by SimHash fingerprints and a Gray-order index.

A fingerprint has one bit per bit of its shingles' hashes: set when more than
half of the hashes have it set.  Fingerprints within ``distance`` bits are
linked, and linked texts form groups.

Finding the links never compares all pairs.  The 64 bits are cut into
``distance + 4`` blocks; two fingerprints that differ in at most ``distance``
bits agree on some choice of four whole blocks.  Each such choice is an upper
node of the index: a mask and the bits that its members share.  By
construction a node's members differ in few bits, so its size has a fixed
bound whatever the data.  Within a node, fingerprints stand in Gray order,
where neighbours share most bits; ranges of them are joined into a tree whose
inner nodes keep the bits that all members share, and a descent from the root
drops every pair of ranges whose shared bits already differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import keyed_texts, utf8
from reelhouse.llm.graph import components

BITS = 64
SEED = 42
AGREEING_BLOCKS = 4


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of the word shingles of ``text`` (A-Z lower-cased, ASCII white space splits).

    Fewer words than ``width`` make one shingle; no word gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
                if len(words) > width else [b" ".join(words)])
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, bits`` per row of ``docs(doc_id, text)``; ``bits`` is the fingerprint as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, width) for t in utf8(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "bits"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, bits long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the reflected Gray sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of the distinct 64-bit ``values`` that differ in at most ``distance`` bits.

    A value has a bounded number of such partners, so the pairs grow in
    proportion to the values.
    """
    leaves = values[np.argsort(gray_rank(values), kind="stable")]
    levels = [(leaves, leaves)]  # bits that all members have set, bits that any member has set
    while len(levels[-1][0]) > 1:
        every, some = (np.append(x, x[-1:]) if len(x) % 2 else x for x in levels[-1])
        levels.append((every[::2] & every[1::2], some[::2] | some[1::2]))
    left = right = np.zeros(1, np.int64)
    for every, some in reversed(levels[:-1]):
        inner = left == right
        left, right = (np.concatenate(x) for x in (
            (2 * left, 2 * left, 2 * left + 1, 2 * left[~inner] + 1),
            (2 * right, 2 * right + 1, 2 * right + 1, 2 * right[~inner])))
        real = right < len(every)
        left, right = left[real], right[real]
        real = left < len(every)
        left, right = left[real], right[real]
        apart = (every[left] & ~some[right]) | (every[right] & ~some[left])
        near = np.bitwise_count(apart) <= distance
        left, right = left[near], right[near]
    pair = left != right
    return leaves[left[pair]], leaves[right[pair]]


def upper_nodes(distance: int) -> list[int]:
    """Masks (as signed longs) of all choices of agreeing blocks."""
    count = distance + AGREEING_BLOCKS
    edges = [round(i * BITS / count) for i in range(count + 1)]
    spans = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    return [m - (1 << BITS if m >> (BITS - 1) else 0)
            for m in map(sum, combinations(spans, AGREEING_BLOCKS))]


def close_fingerprints(bits: DataFrame, distance: int) -> DataFrame:
    """``(a, b)``: pairs of different values of ``bits`` within ``distance`` bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column("members"):
                a, b = close_pairs(members.values.to_numpy().view(np.uint64), distance)
                if len(a):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    nodes = F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(m).alias("shared"))
                                for i, m in enumerate(upper_nodes(distance))))).alias("node")
    return (bits.select("bits", nodes).groupBy("node").agg(F.collect_list("bits").alias("members"))
            .where(F.size("members") > 1).select("members").mapInArrow(run, "a long, b long"))


def simhash_groups(docs: DataFrame, width: int = 3, distance: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs``.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id among all texts reachable over links.  Null and empty texts
    have fingerprint 0 and link like any other; rows with equal ids each keep
    their row; a group without any id has a null component.  Texts with equal
    fingerprints are folded into one value before links are sought.
    """
    marked = fingerprints(keyed_texts(docs, id_col, text_col), width).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    linked = components(close_fingerprints(distinct, distance))
    root = F.coalesce("component", "bits")
    grouped = distinct.join(linked, distinct.bits == linked.node, "left").select(
        "bits", "first", root.alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "root").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
