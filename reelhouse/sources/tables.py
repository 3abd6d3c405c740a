"""Raw feed tables and their current state.

The catalogue feed holds one row per scrape of a film page and the award feed
one row per load of a nomination, so both carry repeats and corrections.  The
"current" views keep, per key, the row with the latest time stamp.  They are
built with a single aggregate whose partial (map-side) phase collapses every
key inside each input partition, so a film scraped millions of times costs one
row per partition in the shuffle instead of a hot reducer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators.keys import latest_per_key


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, by name."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def feed_files(spark: SparkSession, data_dir: str) -> frozenset[str]:
    """The files that hold the catalogue and award feeds now."""
    return frozenset(file for name in ("listings", "award_rows")
                     for file in read_table(spark, data_dir, name).inputFiles())


def refresh_feeds(spark: SparkSession, data_dir: str) -> None:
    """Let everything persisted from the feeds' folders be read anew; plans match persisted data by path."""
    for name in ("listings", "award_rows"):
        spark.catalog.refreshByPath(os.path.join(data_dir, f"{name}.parquet"))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def award_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "award_rows")


def change_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_requests")


def filter_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filter_requests")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines")


def current_listings(listing_rows: DataFrame) -> DataFrame:
    """One row per movie_id: its listing with the greatest scraped_at."""
    return latest_per_key(listing_rows, ["movie_id"], "scraped_at")


def current_awards(award_feed: DataFrame) -> DataFrame:
    """One row per nomid: its row with the greatest loaded_at."""
    return latest_per_key(award_feed, ["nomid"], "loaded_at")
