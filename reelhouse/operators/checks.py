"""Integrity checks that stand in for declared keys, references and types.

Parquet tables enforce none of these, so the jobs check them with set
operations: duplicate keys by aggregation, dangling references by an anti
join, over-long text by a length predicate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str, table: str) -> DataFrame:
    """Key values held by more than one row, plus one row for NULL keys.

    Columns: table, key_value, rows.  Counting is a map-side combined
    aggregate, so a hot key is not a skew problem.
    """
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    bad = counts.where(F.col("key_value").isNull() | (F.col("rows") > 1))
    return bad.select(F.lit(table).alias("table"), "key_value", "rows")


def orphan_rows(child: DataFrame, parent: DataFrame, child_key: str,
                parent_key: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row."""
    parents = parent.select(F.col(parent_key).alias(child_key)).where(F.col(child_key).isNotNull())
    return child.where(F.col(child_key).isNotNull()).join(parents, child_key, "left_anti")


def length_violations(df: DataFrame, limits: Mapping[str, int], table: str) -> DataFrame:
    """Non-NULL values longer than their column's limit, counted per value.

    Columns: table, column, value, length, rows.  Lengths are in characters
    (code points).
    """
    parts = []
    for column, limit in limits.items():
        v = F.col(column)
        parts.append(
            df.where(v.isNotNull() & (F.length(v) > limit))
            .groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table"), F.lit(column).alias("column"), "value",
                    F.length("value").cast("int").alias("length"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def any_over_limit(limits: Mapping[str, int]):
    """Row predicate: some column of ``limits`` exceeds its length."""
    cond = F.lit(False)
    for column, limit in limits.items():
        cond = cond | F.coalesce(F.length(F.col(column)) > limit, F.lit(False))
    return cond


def repeated_within(df: DataFrame, group: Sequence[str], key: Sequence[str]) -> DataFrame:
    """Groups (e.g. batches) in which some key value occurs more than once; a NULL repeats no other NULL."""
    return (df.dropna(subset=list(key)).groupBy(*group, *key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select(*group).distinct())
