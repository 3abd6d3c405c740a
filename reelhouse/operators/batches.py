"""Ordered acceptance of change batches.

Batches apply in ascending ``batch_id`` order and a batch is rejected when it
claims a key that an earlier *accepted* batch already added.  Whether that
earlier batch was accepted depends in turn on its predecessors, so the
decision is a chain.  It is resolved set-wise in rounds: per key, the
earliest claimant that is not rejected is found with one aggregate; a batch
that is that claimant for all its keys is accepted, and a batch that has a key
whose earliest claimant is an accepted earlier batch is rejected.  Every
round decides at least the earliest undecided batch, and in practice one or
two rounds decide all.  The state of each round is small; it is written to the
shared folder, so plans do not grow with the rounds and a lost executor
repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import freeze

UNDECIDED, ACCEPTED, REJECTED = 0, 1, 2


def resolve_in_order(claims: DataFrame, candidates: DataFrame) -> DataFrame:
    """Accepted batches among ``candidates`` given the keys they claim.

    ``claims`` has columns batch_id and _key (any comparable type), one row
    per (batch, key); ``candidates`` the batch_id of every batch that passed
    its own checks.  Claims of other batches are ignored, since a rejected
    batch adds nothing.  Returns batch_id of the accepted batches.
    """
    # Both inputs are small (one row per batch and key); freezing them keeps
    # every round from re-reading the feeds they were derived from.  The
    # candidates are kept first so that restricting the claims reuses them.
    batches = freeze(candidates.select("batch_id").distinct())
    claims = freeze(claims.select("batch_id", "_key").distinct()
                    .join(batches, "batch_id", "left_semi"))
    claiming = claims.select("batch_id").distinct().withColumn("_claims", F.lit(True))
    # A batch that claims no key conflicts with nothing.
    status = freeze(batches.join(claiming, "batch_id", "left").select(
        "batch_id",
        F.when(F.col("_claims"), F.lit(UNDECIDED)).otherwise(F.lit(ACCEPTED)).alias("_status")))
    while True:
        undecided = status.where(F.col("_status") == UNDECIDED).limit(1).count()
        if undecided == 0:
            break
        live = claims.join(status.where(F.col("_status") != REJECTED), "batch_id")
        first = live.groupBy("_key").agg(F.min("batch_id").alias("_first"))
        firsts = first.join(status.select(F.col("batch_id").alias("_first"),
                                          F.col("_status").alias("_first_status")), "_first")
        mine = claims.join(status.where(F.col("_status") == UNDECIDED), "batch_id") \
            .join(firsts, "_key")
        verdict = mine.groupBy("batch_id").agg(
            F.max(F.when((F.col("_first") < F.col("batch_id"))
                         & (F.col("_first_status") == ACCEPTED), 1).otherwise(0)).alias("_lost"),
            F.min(F.when(F.col("_first") == F.col("batch_id"), 1).otherwise(0)).alias("_won"))
        decided = verdict.select(
            "batch_id",
            F.when(F.col("_lost") == 1, F.lit(REJECTED))
            .when(F.col("_won") == 1, F.lit(ACCEPTED))
            .otherwise(F.lit(UNDECIDED)).alias("_new"))
        status = freeze(status.join(decided, "batch_id", "left")
                        .select("batch_id", F.coalesce(F.col("_new"), F.col("_status")).alias("_status")))
    return status.where(F.col("_status") == ACCEPTED).select("batch_id")
