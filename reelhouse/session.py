"""Spark session helpers.

Jobs never pick a machine-local folder for intermediate or output data: they
write below the folder the cluster names in ``spark.checkpoint.dir``.  The
builder here sets that option only when the caller has not, which is what a
local run or a test needs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "reelhouse",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    AQE stays on so joins are re-planned at run time and skewed partitions are
    split; the session time zone is UTC because every feed stamps UTC times.
    ``checkpoint_dir`` is used only when the session names no
    ``spark.checkpoint.dir``; without either, checkpoints go below the table
    warehouse folder, which a cluster places on shared storage.
    ``shuffle_partitions`` is left to the cluster's settings unless given.
    ``driver_memory`` takes effect only when this call starts the JVM (local
    runs); on a cluster it is set at submit time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir or os.path.join(
            spark.conf.get("spark.sql.warehouse.dir"), "reelhouse-checkpoints"))
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output.

    ``spark.checkpoint.dir`` when it is set, otherwise the session's table
    warehouse folder (``spark.sql.warehouse.dir``), which a cluster also
    places on shared storage.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base


def freeze(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    Later reads see exactly the same rows, also after executors are lost, and
    the lineage ends at the written files.
    """
    path = scratch_dir(df.sparkSession, "frozen")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
