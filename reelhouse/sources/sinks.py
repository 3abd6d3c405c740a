"""Writing warehouse tables, plain or arranged for repeated joins.

``write_clustered`` stores a table bucketed (and sorted) on its join key, so
joins between tables bucketed the same way on the same key read matching
buckets side by side and need no shuffle; a flag column such as ``winner``
can also become a directory partition so filters on it prune whole folders.
Bucketed tables need the session catalog, so they are saved as external
tables whose files live below the given folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Materialise a query as a Parquet table and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_clustered(df: DataFrame, name: str, keys: Sequence[str], path: str, buckets: int,
                    partition_by: Sequence[str] = ()) -> DataFrame:
    """Save ``df`` as table ``name`` bucketed and sorted by ``keys`` at ``path``.

    Rows are first hash-partitioned on the keys into ``buckets`` partitions
    (the hash bucketing uses), so each bucket is written by one task as one
    file per directory partition, instead of one file per task and bucket.
    Rows without a key belong to one bucket, so they are dealt out evenly and
    written as several files of it.
    """
    keyless = F.col(keys[0]).isNull()
    dealt = df.where(~keyless).repartition(buckets, *keys).unionByName(df.where(keyless).repartition(buckets))
    writer = (dealt.write.mode("overwrite").format("parquet")
              .option("path", path).bucketBy(buckets, *keys).sortBy(*keys))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when two tables hold the same multiset of rows.

    Rows of ``a`` count up and those of ``b`` down, so each table is read and shuffled once.
    """
    both = a.withColumn("_count", F.lit(1)).unionByName(b.select(*a.columns, F.lit(-1).alias("_count")))
    return both.groupBy(*a.columns).agg(F.sum("_count").alias("_more")).where("_more <> 0").isEmpty()


def bucket_count(spark: SparkSession) -> int:
    """Buckets for clustered tables: the session's shuffle partition count.

    With equal counts, a bucketed side can also meet a shuffled side without
    re-partitioning the bucketed one.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
