"""Best-fit packing of tokenised documents into sequences of fixed length.

A grouping genetic algorithm works on whole sequences rather than single
documents: a crossover takes well-filled sequences of one solution into
another, removes those that share a document with them, and puts the displaced
documents back by best fit.  Documents are dealt to blocks of bounded size;
for each block several islands evolve their own solutions, and the best of each
island migrates to the next one between rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zlib import crc32

from reelhouse.llm.common import keyed_texts, stored

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TABLE_WORDS = 300_000
BLOCK = 16_384
ISLANDS, ROUNDS, GENERATIONS = 3, 2, 8


class TokenTable(dict):
    """Ids of words with the space before them: no token goes on past a single space."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.codec = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= TABLE_WORDS:
            self.clear()
        self[word] = np.array(self.codec.encode_ordinary(word), "<u4").tobytes()
        return self[word]

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit numbers."""
        if "  " in text or text[:1] == " " or text[-1:] == " ":  # a run of spaces is cut by what follows it
            return np.array(self.codec.encode_ordinary(text), "<u4").tobytes()
        first, *rest = text.split(" ")
        return b"".join(map(self.__getitem__, chain([first] if first else [], [" " + w for w in rest])))


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], end: int, length: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: every document's tokens and end id, in pieces of at most ``length``.

    Only the first piece of a longer document may be shorter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, last = TokenTable(ranks), np.uint32(end).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = table.encode(text or "") + last
                size = len(ids) // 4
                cuts = [0, *range(size % length or length, size, length), size]
                rows += [(doc_id, i, a, b - a, crc32(ids[4 * a:4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [batch["doc_id"].type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                                             if rows else [pa.array([], k) for k in kinds], names)

    texts = keyed_texts(docs)
    return texts.mapInArrow(run, f"doc_id {dict(texts.dtypes)['doc_id']}, piece int, start long, length long, ids_crc32 long")


def best_fit(items: list[int], sizes: list[int], bins: list[list[int]], room: list[int], capacity: int) -> None:
    """Put each item into the fullest bin that still takes it, opening new bins at need."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    for number, free in enumerate(room):
        by_room[free].append(number)
    open_rooms = sum(1 << free for free, found in enumerate(by_room) if found)
    for item in items:
        size = sizes[item]
        fitting = open_rooms >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            number = by_room[free].pop()
            if not by_room[free]:
                open_rooms ^= 1 << free
        else:
            free, number = capacity, len(bins)
            bins.append([])
            room.append(capacity)
        bins[number].append(item)
        room[number] = free = free - size
        by_room[free].append(number)
        open_rooms |= 1 << free


def crossover(mother: list[list[int]], father: list[list[int]], sizes: list[int], capacity: int,
              chance: np.random.Generator) -> list[list[int]]:
    """The mother's solution with well-filled bins of the father's in it."""
    fill = np.array([sum(sizes[i] for i in b) for b in father])
    wanted = np.flatnonzero((fill >= np.quantile(fill, 0.5)) & (chance.random(len(father)) < 0.5))
    injected = [father[i] for i in wanted]
    inside = set(chain.from_iterable(injected))
    kept, displaced = [], []
    for group in mother:
        if inside.isdisjoint(group):
            kept.append(group[:])
        else:
            displaced += [i for i in group if i not in inside]
    bins = [b[:] for b in injected] + kept
    displaced.sort(key=sizes.__getitem__, reverse=True)
    best_fit(displaced, sizes, bins, [capacity - sum(sizes[i] for i in b) for b in bins], capacity)
    return bins


def quality(bins: list[list[int]], sizes: list[int]) -> tuple[int, int]:
    """Smaller is better: fewer bins, then more unevenly filled ones, which later crossovers can empty."""
    return len(bins), -sum(sum(sizes[i] for i in b) ** 2 for b in bins)


def evolve(sizes: list[int], elites: list[list[int]], capacity: int, seed: int) -> list[int]:
    """Bin of each item after some generations from the ``elites`` and an island's own first solutions."""
    chance = np.random.default_rng(seed)
    least = -(-sum(sizes) // capacity)
    population = []
    for numbers in elites:
        bins: list[list[int]] = [[] for _ in range(max(numbers, default=-1) + 1)]
        for item, number in enumerate(numbers):
            bins[number].append(item)
        population.append(bins)
    while len(population) < 3:
        spread = len(population) * 40 + seed % 7  # the first is best fit in falling order, the others stray from it
        order = np.argsort(-(np.array(sizes) + chance.integers(0, spread + 1, len(sizes))), kind="stable")
        bins = []
        best_fit(order.tolist(), sizes, bins, [], capacity)
        population.append(bins)
    for _ in range(GENERATIONS):
        population.sort(key=lambda b: quality(b, sizes))
        if len(population[0]) == least:
            break
        mother, father = population[0], population[1 + int(chance.integers(len(population) - 1))]
        population[-1] = crossover(mother, father, sizes, capacity, chance)
    best = min(population, key=lambda b: quality(b, sizes))
    numbers = [0] * len(sizes)
    for number, group in enumerate(best):
        for item in group:
            numbers[item] = number
    return numbers


def pack_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """``pieces`` (with a ``length`` column) with the ``sequence_id`` and ``offset`` where each was packed.

    Sequences hold at most ``length`` tokens and have no gaps.  Full pieces
    are sequences of their own.
    """
    short = pieces.where(F.col("length") < length)
    count = -(-short.count() // BLOCK)
    columns = [F.col(c) for c in pieces.columns]
    blocks = stored(short.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(max(count, 1))))
                    .groupBy("block").agg(F.collect_list(F.struct(*columns)).alias("items")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, island, sizes, elites in zip(*(batch[c].to_pylist() for c in ("block", "island", "sizes", "elites")), strict=True):
                bins = evolve(sizes, elites, length, ISLANDS * block + island)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([island], pa.int32()), pa.array([bins], pa.list_(pa.int32())), pa.array([max(bins) + 1])],
                    ["block", "island", "bins", "used"])

    islands = blocks.select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                            F.col("items.length").alias("sizes"))
    # a number, since the planner would join small partitions whose rows take long to solve
    tasks = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    elites = islands.withColumn("elites", F.array().cast("array<array<int>>"))
    for turn in range(ROUNDS):
        solved = stored(elites.repartition(tasks, "block", "island").mapInArrow(run, "block long, island int, bins array<int>, used long"))
        if turn < ROUNDS - 1:
            own = solved.select("block", "island", "bins")
            moved = solved.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), "bins")
            elites = islands.join(own.union(moved).groupBy("block", "island").agg(F.collect_list("bins").alias("elites")), ["block", "island"])
    chosen = solved.groupBy("block").agg(F.min_by("bins", F.struct("used", "island")).alias("bins"))
    placed = (blocks.join(chosen, "block").select("block", F.explode(F.arrays_zip("items", "bins")).alias("one"))
              .groupBy("block", "one.bins").agg(F.collect_list("one.items").alias("items")))
    # a sequence holds at most as many pieces as tokens
    before = F.aggregate(F.slice("items.length", 1, F.col("at")), F.lit(0).cast("long"), lambda a, x: a + x)
    packed = (placed.select("block", "bins", "items", F.posexplode("items").alias("at", "item"))
              .select("item.*", (-1 - F.col("block") * (1 << 20) - F.col("bins")).alias("sequence_id"), before.alias("offset")))
    full = pieces.where(F.col("length") == length).select(
        *columns, F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.union(full)


def pack_texts(docs: DataFrame, ranks: dict[bytes, int], end: int = 2, length: int = 1024) -> DataFrame:
    """Tokens of every row of ``docs(doc_id, text)`` packed into sequences of at most ``length``.

    ``ranks`` is a byte-level vocabulary; ``end`` follows each document.  Null
    and empty texts are an end alone.  One row per piece of a document, with
    its place in the document and in its sequence.
    """
    return pack_pieces(stored(token_pieces(docs, ranks, end, length)), length)
