"""What each filter removes in every order in which the filters can be applied.

Filters that fail the same documents hide one another: what a filter removes
depends on those before it.  The sets of filters already applied are the
states of a subset lattice; an edge leads from a state to the one with one
more filter, and an order of the filters is a path from the empty set to the
full one.

Documents matter only by the set of filters they fail, so each part of the
corpus shrinks to one row of counts for each such set.  From those rows every
edge gets its removals once.  A step of an order is an edge on its path, and
the sum over all orders weighs each edge by the number of paths through it:
those that reach its start times those that leave its end.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import stored

COUNTS = ("rows", "good", "toxic")
WORD_BREAKS = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_rules(text: Column) -> dict[str, Column]:
    """Failure conditions of texts: too short, repetitive, shouting, holding odd symbols."""
    words = F.array_remove(F.split(text, WORD_BREAKS), "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_profiles(docs: DataFrame, labels: DataFrame, rules: Mapping[str, Column], part_col: str) -> DataFrame:
    """``part, failed, rows, good, toxic``: documents of each part by the set of filters that they fail.

    Bit ``i`` of ``failed`` is the ``i``-th of ``rules``, conditions on the column
    ``text`` of ``docs(doc_id, text, ...)``; the next bit is set for a document
    whose text another one with a smaller id has, anywhere in the table.  Null
    texts count as empty and null parts as the empty string.  A row without an id
    comes after all ids and has no label.  Of repeated rows with one id, none
    comes before another.  ``labels(doc_id, quality, toxic)`` may repeat an id.
    """
    failed = sum((F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules.values())), F.lit(0))
    text = F.coalesce("text", F.lit(""))
    read = stored(docs.select("doc_id", F.coalesce(part_col, F.lit("")).alias("part"), text.alias("text"))
                  .select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest")))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    sums = [F.sum(c).alias(c) for c in COUNTS]
    none = F.lit(0).cast("long")
    # One row for each id and text, then one for each text and part: copies are counted, never gathered.
    by_id = (read.join(marks, "doc_id", "left")
             .select("part", "failed", "digest", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"),
                     F.lit(1).alias("rows"), F.coalesce("good", none).alias("good"), F.coalesce("toxic", none).alias("toxic"))
             .groupBy("doc_id", "part", "failed", "digest").agg(*sums))
    by_part = by_id.groupBy("digest", "part", "failed").agg(
        *sums, F.min(F.struct("doc_id", *COUNTS)).alias("first"))
    lowest = by_part.groupBy("digest").agg(F.min("first.doc_id").alias("lowest"))
    holds_first = F.col("first.doc_id") == F.col("lowest")
    copy = 1 << len(rules)
    split = by_part.join(lowest, "digest").select("part", F.explode(F.array(
        F.struct("failed", *(F.when(holds_first, F.col(f"first.{c}")).otherwise(0).alias(c) for c in COUNTS)),
        F.struct((F.col("failed") + copy).alias("failed"),
                 *((F.col(c) - F.when(holds_first, F.col(f"first.{c}")).otherwise(0)).alias(c) for c in COUNTS)),
    )).alias("share"))
    return split.select("part", "share.*").groupBy("part", "failed").agg(*sums)


def edge_weights(n: int) -> dict[tuple[int, int], int]:
    """``(state, filter)`` of every edge, and the number of orders of ``n`` filters that take it."""
    full = (1 << n) - 1
    reach, leave = {0: 1}, {full: 1}
    for state in range(1, full + 1):
        reach[state] = sum(reach[state ^ 1 << f] for f in range(n) if state >> f & 1)
    for state in reversed(range(full)):
        leave[state] = sum(leave[state | 1 << f] for f in range(n) if not state >> f & 1)
    return {(state, f): reach[state] * leave[state | 1 << f]
            for state in range(full) for f in range(n) if not state >> f & 1}


def order_steps(profiles: DataFrame, filters: str) -> DataFrame:
    """One row for each part, order of ``filters`` and step, zeros included.

    ``profiles`` comes from ``failure_profiles``, whose bits ``filters`` names, one
    letter each.  ``shapley`` is what the step's filter removes, summed over all
    orders.  The table of orders grows with the factorial of the filters: five
    have 120, eight 40,320.
    """
    spark = profiles.sparkSession
    weights = edge_weights(len(filters))
    edges = F.inline(F.array(*(
        F.struct(F.lit(s).alias("before"), F.lit(f).alias("filter"), F.lit(1 << f).alias("bit"), F.lit(w).cast("long").alias("weight"))
        for (s, f), w in weights.items())))
    paths = spark.createDataFrame(
        [("".join(filters[f] for f in order), step + 1, sum(1 << f for f in order[:step]), f)
         for order in permutations(range(len(filters))) for step, f in enumerate(order)],
        "filter_order string, step int, before int, filter int")
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    earlier = F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(condition: Column, count: str = "rows") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    # A part has at most 2^n profiles, so each meets every edge of the fixed lattice.
    on_edge = profiles.select("*", edges).groupBy("part", "before", "filter").agg(
        total(~fails & ~earlier).alias("kept"), total(fails & ~earlier).alias("removed"),
        total(fails & earlier).alias("redundant"), total(F.col("failed") == F.col("bit")).alias("unique_fails"),
        total(fails & ~earlier, "good").alias("good_lost"), total(fails & ~earlier, "toxic").alias("toxic_lost"),
        (total(fails & ~earlier) * F.first("weight")).alias("weighted"))
    shapley = on_edge.groupBy("part", "filter").agg(F.sum("weighted").alias("shapley"))
    return on_edge.join(shapley, ["part", "filter"]).join(F.broadcast(paths), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
