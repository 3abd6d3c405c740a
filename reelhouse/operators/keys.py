"""Keyed reductions and dense id assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import freeze


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Per key, the row with the greatest ``order_col`` (all columns kept).

    Rows equal in key and order column must be copies, so which of them wins
    does not matter.  ``max_by`` is an ordinary aggregate: Spark combines it
    map-side before the shuffle, which keeps a hot key from landing whole on
    one task.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    packed = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_col))
    return (df.groupBy(*keys).agg(packed.alias("_latest"))
            .select(*[F.col(k) for k in keys],
                    *[F.col(f"_latest.{c}").alias(c) for c in others]))


def null_last_struct(cols: Sequence[str]) -> Column:
    """A struct that orders like the columns with NULLs after values.

    Spark orders NULL struct fields first; a leading ``isNull`` flag per field
    puts them last, so ``min`` of this struct picks the smallest row with
    NULLs last.
    """
    fields = []
    for c in cols:
        fields.append(F.col(c).isNull().alias(f"_{c}_null"))
        fields.append(F.col(c).alias(c))
    return F.struct(*fields)


def smallest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the smallest whole row, NULLs last (deterministic)."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    packed = F.min(null_last_struct(others)).alias("_smallest")
    return (df.groupBy(*keys).agg(packed)
            .select(*keys, *[F.col(f"_smallest.{c}").alias(c) for c in others]))


def assign_ids(df: DataFrame, order: Sequence[Column | str], id_col: str,
               start: int = 1) -> DataFrame:
    """Number rows densely ``start, start+1, ...`` in ``order``.

    Rows must be distinct in the ordering columns.  The rows are range
    partitioned on the order, each partition numbers its rows locally, and the
    per-partition counts (one small row per partition) become offsets.  No
    step moves all rows to one task, unlike a window without a partition.
    The numbered rows are written to the shared folder, so this runs one job when called.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = (tagged.withColumn("_part", F.shiftright(F.col("_mid"), 33))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    # The counts and the numbering must see the same partitions; evaluating
    # the range exchange twice could partition differently, so freeze them.
    tagged = freeze(tagged)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(_cumulative_window()) - F.col("_n")).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return (numbered.withColumn(id_col, (F.col("_offset") + F.col("_pos") + F.lit(start)))
            .drop("_mid", "_part", "_pos", "_offset"))


def _cumulative_window():
    from pyspark.sql import Window
    # One row per input partition: the partition count bounds this window.
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def insert_ignore(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append rows whose key is new; existing rows win, one row per new key.

    Of several new rows with one key, the smallest whole row (NULLs last) is
    kept, so the result does not depend on partitioning.
    """
    keys = list(keys)
    fresh = smallest_per_key(rows.select(*target.columns), keys)
    fresh = fresh.join(target.select(*keys).distinct(), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))
