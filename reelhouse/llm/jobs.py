"""One function per job: the operators of this subpackage applied to a data folder.

Each takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet``.  Jobs
that need a public tokenizer's vocabulary take the folder of the vocabulary
files as ``vocabularies``, by default the one ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import base64
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (
    filter_audit, language, likelihood, neighbours, packing, phrases, pieces, repeats, sharding, simhash, toxicity,
    vector_duplicates,
)
from reelhouse.llm.common import id_fold, table


def vocabulary(name: str, folder: str | None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(table(spark, folder, "documents"), width=3, distance=2)


def piece_round_trips(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    model = vocabulary("piece_bpe_32k.model", vocabularies)
    coded = pieces.decode_ids(pieces.encode_texts(table(spark, folder, "documents"), model), model)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one id fold in five teaches nothing."""
    docs = table(spark, folder, "documents")
    profiles = language.learn_profiles(docs.where(id_fold(5) != 0))
    return language.language_mix(docs, profiles).select(
        "doc_id", (id_fold(5) == 0).alias("held_out"), "lang_pred", "score", "mix")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of one id fold in five teach nothing."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(id_fold(5) != 0).select("doc_id", "toxic")
    lexicon = toxicity.learn_lexicon(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id", (id_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Log10 probability of every document; one id fold in seven teaches nothing."""
    scored = likelihood.score_texts(table(spark, folder, "documents"), id_fold(7) != 2,
                                    vocabulary("piece_bpe_32k.model", vocabularies), class_col="lang")
    return scored.select("doc_id", (id_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, at a cosine of 0.95 or more."""
    groups = vector_duplicates.vector_groups(table(spark, folder, "embeddings"), 0.95)
    return groups.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                         (F.col("id") == F.col("component_id")).alias("kept"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of one row in twenty, by inner product."""
    rows = table(spark, folder, "embeddings")
    return neighbours.nearest(rows, F.col("vec_id") % 20 == 0).withColumnRenamed("id", "vec_id")


def byte_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The byte-level vocabulary ``byte_bpe_50k``, as ranks."""
    lines = vocabulary("byte_bpe_50k.tiktoken", folder).splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def packed_documents(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Every document's tokens, packed into sequences of at most 1024."""
    return packing.pack_texts(table(spark, folder, "documents"), byte_ranks(vocabularies), end=2, length=1024)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that earlier ones hold."""
    return repeats.remove_repeats(table(spark, folder, "documents"), 50).drop("text", "text_hash")


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language, of two to five words."""
    return phrases.collocations(table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in 24 shards that match the mixture of sources.

    Only sizes and checksums travel with the ids, so texts are read once and never moved.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.interleave(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, at every step of every order."""
    profiles = filter_audit.failure_profiles(table(spark, folder, "documents"), table(spark, folder, "labels"),
                                             filter_audit.text_rules(F.col("text")), "source")
    return filter_audit.order_steps(profiles, "ABCDE")
