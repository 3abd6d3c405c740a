"""Warehouse tables stored for repeated joins and winner filters.

Films and nominations are bucketed by film id, nominations also partitioned
by winner; imdb_movies, movie_directors and movie_stars by movie id;
directors by director id and stars by star id.  With equal bucket counts the
reports that join on those keys read both sides bucket by bucket with no
exchange, and a filter on winner reads only its partition.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.sinks import bucket_count, same_rows, write_clustered

# table -> (bucket keys, directory partitions)
LAYOUT = {
    "films": (["filmid"], []),
    "nominations": (["filmid"], ["winner"]),
    "imdb_movies": (["movie_id"], []),
    "movie_directors": (["movie_id"], []),
    "directors": (["director_id"], []),
    "movie_stars": (["movie_id"], []),
    "stars": (["star_id"], []),
}


def write_clustered_tables(wh: Warehouse, base_dir: str, prefix: str | None = None,
                           verify: bool = True) -> tuple[DataFrame, Warehouse]:
    """Write the seven clustered tables; return (table, rows) and a warehouse over them.

    With ``verify`` each stored table is read back and compared, as a
    multiset, with the table it was written from; a difference raises.
    """
    spark = wh.award_rows.sparkSession
    prefix = prefix or f"clustered_{uuid.uuid4().hex[:8]}"
    buckets = bucket_count(spark)
    stored = Warehouse(wh.listing_rows, wh.award_rows)
    stored._built.update({"awards": wh.awards, "catalogue": wh.catalogue,
                          "categories": wh.categories, "ceremonies": wh.ceremonies,
                          "nominees": wh.nominees, "genres": wh.genres,
                          "movie_genres": wh.movie_genres})

    def write(name: str) -> DataFrame:
        keys, parts = LAYOUT[name]
        source = wh.table(name)
        table = write_clustered(source, f"{prefix}_{name}", keys, os.path.join(base_dir, name), buckets, parts)
        table = table.select(*source.columns)
        if verify and not same_rows(source, table):
            raise RuntimeError(f"clustered table {name} does not hold the rows it was written from")
        return table

    # Independent jobs, written side by side.
    with ThreadPoolExecutor(max_workers=len(LAYOUT)) as pool:
        stored._built.update(zip(LAYOUT, pool.map(write, LAYOUT), strict=True))
    summary = None
    for name in LAYOUT:
        part = stored.table(name).agg(F.count(F.lit(1)).cast("long").alias("rows")) \
            .select(F.lit(name).alias("table"), "rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary, stored
