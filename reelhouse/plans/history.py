"""Periods in which a film's catalogue facts held.

The film that is scraped most holds a large part of all listings, so its rows are
never brought together in one task.  Listings are dealt to partitions by ranges of
film and time and read there in order, stretch by stretch.  Only the first and the
last period of a stretch can go on in another one; those few are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.schemas import LISTING_COLUMNS
from reelhouse.session import freeze

FACTS = [c for c in LISTING_COLUMNS if c not in ("movie_id", "votes")]


def _repeats(columns: list[pa.Array]) -> np.ndarray:
    """Whether each row equals the one before in all ``columns``; NULL equals NULL.  The first row does not."""
    same = np.ones(len(columns[0]), dtype=bool)
    same[:1] = False
    for column in columns:
        codes = column.dictionary_encode("encode").indices.to_numpy()
        same[1:] &= codes[1:] == codes[:-1]
    return same


def periods(rows: DataFrame, key: str, time: str, facts: Sequence[str], latest: Sequence[str]) -> DataFrame:
    """One row for each period in which ``facts`` of a ``key`` stayed the same.

    Columns: key, facts, ``latest`` (values of the period's last row), snapshots,
    valid_from, valid_to (NULL for the last period).  NULL equals NULL.  Rows with
    equal key and time are copies and count once; rows without a key have no periods.
    """
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            copies = _repeats([batch.column(key), batch.column(time)])
            copies[0] = (batch.column(key)[0], batch.column(time)[0]) == before  # they may go on from the last batch
            before = batch.column(key)[-1], batch.column(time)[-1]
            single = batch.filter(pa.array(~copies))
            if not single.num_rows:
                continue
            starts = np.flatnonzero(~_repeats([single.column(c) for c in (key, *facts)]))
            ends = np.append(starts[1:], single.num_rows)
            first, last = single.take(pa.array(starts)), single.take(pa.array(ends - 1))
            # A period ends where the key's next one starts.
            follows = np.append(_repeats([first.column(key)])[1:], False)
            valid_to = first.column(time).take(pa.array(np.arange(1, len(starts) + 1), mask=~follows))
            place = np.arange(len(starts))
            yield pa.RecordBatch.from_arrays(
                [first.column(key), *(first.column(c) for c in facts), *(last.column(c) for c in latest), pa.array(ends - starts),
                 first.column(time), valid_to, pa.array(place == 0), pa.array(place == len(starts) - 1)], found_columns)

    found_columns = [key, *facts, *latest, "snapshots", "valid_from", "valid_to", "_first", "_last"]
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    kinds |= {"snapshots": "long", "valid_from": kinds[time], "valid_to": kinds[time], "_first": "boolean", "_last": "boolean"}
    ordered = rows.where(F.col(key).isNotNull()).select(key, time, *facts, *latest).repartitionByRange(key, time).sortWithinPartitions(key, time)
    found = freeze(ordered.mapInArrow(stretches, ", ".join(f"`{c}` {kinds[c]}" for c in found_columns)))

    # A stretch's first period goes on from the last one of the stretch before if their facts are equal.
    along = Window.partitionBy(key).orderBy("valid_from")
    same = F.col("_first") & F.col("_facts").eqNullSafe(F.lag("_facts").over(along))
    edges = found.where("_first or _last").select(
        key, F.struct(*facts).alias("_facts"), F.struct(*latest).alias("_latest"), "snapshots", "valid_from",
        F.when(F.col("_last"), F.lead("valid_from").over(along)).otherwise(F.col("valid_to")).alias("valid_to"), "_first").withColumn(
        "_period", F.sum((~same).cast("long")).over(along))
    joined = edges.groupBy(key, "_period").agg(
        F.min_by("_facts", "valid_from").alias("_facts"), F.max_by("_latest", "valid_from").alias("_latest"),
        F.sum("snapshots").alias("snapshots"), F.max_by("valid_to", "valid_from").alias("valid_to"), F.min("valid_from").alias("valid_from"))
    columns = found_columns[:-2]
    return found.where("not _first and not _last").select(*columns).unionByName(
        joined.select(key, "_facts.*", "_latest.*", "snapshots", "valid_from", "valid_to").select(*columns))


def film_fact_history(listing_rows: DataFrame) -> DataFrame:
    """Each film's facts with the period in which they held; votes change too often to count as a fact."""
    return periods(listing_rows, "movie_id", "scraped_at", FACTS, ["votes"])
