"""Streaming "latest row per key" upserts of the snapshot feeds.

Catalogue scrapes and award loads keep arriving, some late and some twice.
The target table holds, per key, the row with the greatest time stamp seen so
far, so arrival order, late rows and repeats do not matter.

Each micro-batch merges its rows with the table that the one before it left
and stores the result as a new version, ``<table>/batch=<id>/written=<ns>``.
Nothing is overwritten: a micro-batch that is replayed after a failure starts
from the same earlier version and stores another copy of the same result, and
readers take the latest version.  Storage rules may expire older ones.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from reelhouse.operators.keys import latest_per_key


def read_feed_stream(spark: SparkSession, path: str, schema: StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of a feed as a stream, in arrival order.

    ``path`` names a folder of part files or a single file, or is a pattern.
    Files of any age count, however late they arrive.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A pattern may match a file as well as a folder; a plain path must be a folder.
    return reader.parquet(path if "[" in path or "*" in path else f"{path[:-1]}[{path[-1]}]")


def read_upserted(spark: SparkSession, table_dir: str, schema: StructType,
                  before: int | None = None) -> DataFrame:
    """The keyed table as its latest micro-batch left it, or the latest one ``before`` a given micro-batch."""
    stored = StructType(list(schema)).add("batch", LongType()).add("written", LongType())
    versions = spark.read.schema(stored).parquet(table_dir)
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    last = versions.agg(F.max(F.struct("batch", "written")).alias("last")).first()["last"]
    if last is None:
        return spark.createDataFrame([], schema)
    return (versions.where((F.col("batch") == last["batch"]) & (F.col("written") == last["written"]))
            .select(*schema.fieldNames()))


def start_upsert(rows: DataFrame, keys: Sequence[str], order_col: str, table_dir: str,
                 checkpoint_dir: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start the upsert of a stream into the keyed table at ``table_dir``."""
    schema = rows.schema

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            batch = batch.unionByName(read_upserted(batch.sparkSession, table_dir, schema, before=batch_id))
        latest_per_key(batch, keys, order_col).write.parquet(
            f"{table_dir}/batch={batch_id}/written={time.time_ns()}")

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_upsert(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], order_col: str,
               table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all files of the feed that earlier runs have not seen, then return the table."""
    rows = read_feed_stream(spark, path, schema, max_files_per_trigger)
    start_upsert(rows, keys, order_col, table_dir, checkpoint_dir).awaitTermination()
    return read_upserted(spark, table_dir, schema)
