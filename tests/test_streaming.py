"""The latest-snapshot stream survives restarts, late rows and repeats."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from reelhouse.streaming import upsert

SCHEMA = StructType([StructField("movie_id", StringType()), StructField("votes", IntegerType()),
                     StructField("scraped_at", TimestampType())])
T0 = dt.datetime(2026, 3, 1)


def at(days):
    return T0 + dt.timedelta(days=days)


def write_file(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "staging", name))
    src = os.path.join(folder, "staging", name)
    part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.rename(os.path.join(src, part), os.path.join(folder, "feed", f"{name}.parquet"))


def test_restart_with_late_and_repeated_rows(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    os.makedirs(os.path.join(base, "feed"))
    batches = [
        [("m1", 10, at(1)), ("m2", 5, at(1)), ("m1", 11, at(3))],
        [("m1", 12, at(5)), ("m1", 12, at(5))],                     # a repeat
        [("m1", 7, at(2)), ("m3", 1, at(4))],                       # late, older snapshot of m1
        [("m2", 6, at(9)), ("m3", 2, at(4))],                       # same time: a copy in real feeds
    ]
    table = os.path.join(base, "table")
    checkpoint = os.path.join(base, "checkpoint")
    brute = {}
    for i, rows in enumerate(batches):
        write_file(spark, base, f"part{i}", [r for r in rows if not (i == 3 and r[0] == "m3")])
        for mid, votes, ts in rows:
            if i == 3 and mid == "m3":
                continue
            if mid not in brute or ts > brute[mid][1]:
                brute[mid] = (votes, ts)
        # each round is a fresh start of the query from the same checkpoint
        rows_in = upsert.read_feed_stream(spark, os.path.join(base, "feed"), SCHEMA, 1)
        upsert.start_upsert(rows_in, ["movie_id"], "scraped_at", table, checkpoint).awaitTermination()
        got = {r["movie_id"]: (r["votes"], r["scraped_at"])
               for r in upsert.read_upserted(spark, table, SCHEMA).collect()}
        assert got == brute and upsert.read_upserted(spark, table, SCHEMA).count() == len(brute)
    assert brute["m1"] == (12, at(5))


def test_job_resumes_where_it_stopped(spark, small_dir):
    from reelhouse.plans import jobs
    from reelhouse.sources import tables
    base = tempfile.mkdtemp(prefix="stream-job-")
    feed = os.path.join(base, "award_rows.parquet")
    first, second = tables.award_rows(spark, small_dir).randomSplit([0.5, 0.5], seed=1)
    first.coalesce(1).write.parquet(feed)
    assert_same(jobs.nomination_stream_upsert(spark, base), tables.current_awards(first))
    seen = [os.path.join(feed, f) for f in os.listdir(feed) if f.endswith(".parquet")]
    second.coalesce(1).write.mode("append").parquet(feed)
    want = tables.current_awards(first.unionByName(second))
    for path in seen:  # a file that was read before is not opened again
        with open(path, "wb") as out:
            out.write(b"unreadable")
    schema = first.schema
    tables_read = tables.read_table
    try:
        tables.read_table = lambda *_: spark.createDataFrame([], schema)
        assert_same(jobs.nomination_stream_upsert(spark, base), want)
        assert_same(jobs.nomination_stream_upsert(spark, base), want)
    finally:
        tables.read_table = tables_read


def assert_same(got, want):
    assert got.count() == want.count() == got.select("nomid").distinct().count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_next_call_sees_new_rows(spark, small_dir):
    from reelhouse.plans import jobs
    from reelhouse.sources import tables
    base = tempfile.mkdtemp(prefix="growing-feed-")
    films = tables.listings(spark, small_dir)
    films.write.parquet(os.path.join(base, "listings.parquet"))
    tables.award_rows(spark, small_dir).write.parquet(os.path.join(base, "award_rows.parquet"))
    before = jobs.imdb_movies(spark, base).count(), jobs.build_award_dashboard_frame(spark, base).count()
    new = films.limit(1).selectExpr(
        "'tt-new' AS movie_id", *[f"`{c}`" for c in films.columns if c != "movie_id"])
    new.withColumn("movie_name", new.movie_id).write.mode("append").parquet(os.path.join(base, "listings.parquet"))
    after = jobs.build_award_dashboard_frame(spark, base).count(), jobs.imdb_movies(spark, base).count()
    assert after == (before[1] + 1, before[0] + 1)
