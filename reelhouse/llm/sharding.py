"""Documents dealt to shards so that every shard matches the mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked.  Rank
``r`` of ``n`` stands for the fraction ``(r + 1/2) / n`` of its source.  All rows
sorted by that fraction interleave the sources in proportion, so any stretch
of the order holds each source's share, and cutting the order into equal
stretches gives shards whose row counts differ by one at most.

Ranks come from range partitioning: each partition numbers its own rows, and
one small row of counts for each partition and source tells where its numbers
start.  A source that holds most rows is spread over many partitions like any
other, and nothing but counts is ever joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import stored


def ranked(rows: DataFrame, groups: Sequence[str], order: Sequence[Column], rank: str, total: str) -> DataFrame:
    """``rows`` with the rank (from 0) of each within its group by ``order``, and the group's number of rows.

    Nulls in ``groups`` are a group of their own.
    """
    keys = [*map(F.col, groups), *order]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_place", F.monotonically_increasing_id())
                    .withColumn("_part", F.shiftright("_place", 33)))
    whole = Window.partitionBy(*groups)
    counts = (placed.groupBy("_part", *groups).agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
              .select(F.col("_part").alias("_of_part"), *(F.col(g).alias(f"_of_{g}") for g in groups), F.sum("_rows").over(whole).alias(total),
                      (F.sum("_rows").over(whole.orderBy("_part")) - F.col("_rows") - F.col("_first")).alias("_shift")))
    same = F.col("_part") == F.col("_of_part")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    return placed.join(counts, same).select(
        *rows.columns, (F.col("_place") + F.col("_shift")).alias(rank), total)


def interleave(docs: DataFrame, shards: int, source_col: str = "source", id_col: str = "doc_id", seed: int = 42) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's place in its shard, gapless from 0.

    Every column of ``docs`` travels through two sorts, so pass only what the
    shards need; columns named ``shard`` and ``slot`` are replaced.  Null and
    empty sources are sources of their own.  Repeated rows, rows without an id
    and ties of the shuffle are dealt like any others; copies of a text are not
    kept together.  An empty table stays empty; with fewer rows than shards,
    some shards are empty.
    """
    given = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(F.struct(*given).alias("row"), F.col(source_col).alias("source"),
                       F.xxhash64(F.lit(seed), F.col(id_col)).alias("shuffled"),
                       F.monotonically_increasing_id().alias("read"))
    mixed = ranked(rows, ["source"], [F.col("shuffled"), F.col("read")], "rank", "size")
    fraction = ((F.col("rank") + 0.5) / F.col("size")).alias("fraction")
    order = [F.col(c) for c in ("fraction", "shuffled", "read")]
    laid = ranked(mixed.select("row", fraction, "shuffled", "read"), [], order, "at", "rows")
    # The shard is floor(at * shards / rows), so shard s starts at ceil(s * rows / shards).
    shard = F.expr(f"at * {shards} div rows")
    start = F.expr(f"(shard * rows + {shards - 1}) div {shards}")
    return laid.withColumn("shard", shard).select(
        "row.*", F.col("shard").cast("int").alias("shard"), (F.col("at") - start).alias("slot"))


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write the rows of ``interleave`` as one folder ``shard=<n>`` for each shard, its files in slot order."""
    dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
