"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on all that the one before
it kept.  All but the last return the columns of ``documents``.

Null and empty texts are not toxic, have no known language and so end with the
second stage.  Rows that are equal in id and text count as one from the third
stage on; rows that share only the id each keep their own text.  Of equal or
near-equal texts, that with the smallest id stays, one without an id only if
there is no other.  An empty table passes all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import language, packing, repeats, simhash, toxicity
from reelhouse.llm.common import stored, table, text_hash
from reelhouse.llm.jobs import byte_ranks


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without those whose text has its hash in ``rejected(doc_id)``."""
    return docs.join(rejected.select(F.col("doc_id").alias("rejected_hash")).distinct(),
                     text_hash() == F.col("rejected_hash"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not score as toxic, by a lexicon learned from the folder's labels."""
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    lexicon = toxicity.learn_lexicon(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = toxicity.score_toxicity(docs.select(text_hash().alias("doc_id"), "text"), lexicon)
    return without(docs, scored.where("score >= 0.5"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language: those without letters go, and those where no language makes up a third.

    The share of a language does not depend on the length of the text, so short ones stay.
    """
    profiles = language.learn_profiles(docs)
    found = language.language_mix(docs.select(text_hash().alias("doc_id"), "text"), profiles)
    share = F.coalesce(F.array_max(F.map_values("mix")), F.lit(0.0))
    return without(docs, found.where((F.col("lang_pred") == language.UNKNOWN) | (share < 1 / 3)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id; one without an id comes last."""
    last = (1 << 63) - 1
    name = F.struct(F.coalesce("doc_id", F.lit(last)).alias("id"), text_hash().alias("hash"))
    groups = simhash.simhash_groups(docs.select(name.alias("doc_id"), "text"), width=3, distance=2)
    kept = groups.where("doc_id = component_id").select(
        F.col("doc_id.id").alias("kept_id"), F.col("doc_id.hash").alias("kept_hash")).distinct()
    return docs.join(kept, (F.coalesce("doc_id", F.lit(last)) == F.col("kept_id")) & (text_hash() == F.col("kept_hash")),
                     "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that earlier ones hold."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    return repeats.remove_repeats(docs, 50, others=others).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of at most 1024."""
    return packing.pack_texts(docs, byte_ranks(), end=2, length=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written before the next one reads it."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
