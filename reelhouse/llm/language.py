"""Language identification of texts that may mix languages.

A language's profile is the smoothed frequency of byte trigrams within words,
kept in a fixed number of buckets.  For a text, every word has a likelihood
under each profile, and expectation-maximisation finds the proportions of the
languages that best explain all of its words.  Languages join the explaining
set one at a time, the strongest first, for as long as the likelihood gains
more than the penalty for a further proportion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import blocks, keyed_texts

BUCKETS = 1 << 17
BLOCK_BYTES = 1 << 20
STEPS = 6
UNKNOWN = "und"
LETTERS = bytes(c if chr(c).islower() or c >= 128 else 32 for c in range(256))


@dataclass(frozen=True)
class Profiles:
    languages: list[str]
    logs: np.ndarray  # language x bucket; bucket 0 stands for no trigram


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every trigram of the texts, where each word begins, and each word's text."""
    parts = [b"  " + t.lower().encode().translate(LETTERS) + b"  " for t in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    wide = data.astype(np.uint32)
    mixed = wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA6B) + wide[2:] * np.uint32(0xC2B2AE35)
    mixed ^= mixed >> np.uint32(15)
    codes = (mixed * np.uint32(0x2C1B3C6D) >> np.uint32(15)).astype(np.int32)
    letter = data != 32
    codes[~letter[1:-1]] = 0
    starts = np.flatnonzero(letter[1:] & ~letter[:-1])
    owner = np.searchsorted(np.cumsum([len(p) for p in parts]), starts, side="right")
    return codes, starts, owner


def learn_profiles(docs: DataFrame, per_language: int = 5000, id_col: str = "doc_id",
                   text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """Profiles of all languages in ``lang_col``, from about ``per_language`` texts of each.

    Rows without text or language teach nothing.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    shares = {r.lang: min(1.0, per_language / r["count"]) for r in known.groupBy("lang").count().collect()}
    if not shares:
        return Profiles([], np.zeros((0, BUCKETS), np.float32))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                codes = trigrams([text])[0]
                seen.setdefault(lang, np.zeros(BUCKETS, np.uint32))
                seen[lang] += np.bincount(codes, minlength=BUCKETS).astype(np.uint32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.string()), pa.array([x.tobytes() for x in seen.values()], pa.binary())],
            ["lang", "counts"])

    # one row per language from each of few tasks: its size has a fixed bound
    rows = known.sampleBy("lang", shares, seed=7).repartition(8).mapInArrow(
        count, "lang string, counts binary").collect()
    languages = sorted({r.lang for r in rows})
    total = np.zeros((len(languages), BUCKETS))
    for r in rows:
        total[languages.index(r.lang)] += np.frombuffer(r.counts, np.uint32)
    total[:, 0] = 0
    smooth = total + 0.1
    logs = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)
    logs[:, 0] = 0
    return Profiles(languages, logs)


def proportions(likelihood: np.ndarray, owner: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's proportions of its ``allowed`` languages, and its log-likelihood.

    ``likelihood`` has a row for each word, ``owner`` the text (ascending) of each.
    """
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    texts = owner[first]
    size = np.diff(np.append(first, len(owner)))[:, None]
    share = np.zeros(allowed.shape)
    share[texts] = allowed[texts] / allowed[texts].sum(axis=1, keepdims=True)
    fit = np.zeros(len(allowed))
    for _ in range(STEPS):
        joint = likelihood * share[owner]
        total = joint.sum(axis=1, keepdims=True)
        fit[texts] = np.add.reduceat(np.log(total[:, 0]), first)
        share[texts] = np.add.reduceat(joint / total, first, axis=0) / size
    return share, fit


def identify(texts: list[str], profiles: Profiles) -> tuple[np.ndarray, np.ndarray]:
    """Proportion of every language in each text, and the number of words; no word: zeros."""
    count = len(profiles.languages)
    codes, starts, owner = trigrams(texts)
    words = np.bincount(owner, minlength=len(texts))
    result = np.zeros((len(texts), count))
    if not len(starts) or not count:
        return result, words
    logs = np.stack([np.add.reduceat(row[codes], starts) for row in profiles.logs], axis=1).astype(np.float64)
    likelihood = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -30))
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    texts_here = owner[first]
    # one language alone needs no iteration; the others follow in the order of their evidence
    alone = np.full((len(texts), count), -np.inf)
    alone[texts_here] = np.add.reduceat(np.log(likelihood), first, axis=0)
    best = alone.argmax(axis=1)
    evidence = np.zeros((len(texts), count))
    evidence[texts_here] = np.add.reduceat(likelihood / likelihood.sum(axis=1, keepdims=True), first, axis=0)
    evidence[np.arange(len(texts)), best] = np.inf
    order = np.argsort(-evidence, axis=1, kind="stable")
    result[texts_here, best[texts_here]] = 1
    fit = alone[np.arange(len(texts)), best]
    growing = words > 1
    for size in range(2, count + 1):
        member = growing[owner]
        if not member.any():
            break
        allowed = np.zeros((len(texts), count))
        np.put_along_axis(allowed, order[:, :size], 1.0, axis=1)
        share, now = proportions(likelihood[member], owner[member], allowed)
        growing &= now - fit > 0.5 * np.log(np.maximum(words, 2)) + 1
        result[growing], fit[growing] = share[growing], now[growing]
    return result, words


def language_mix(docs: DataFrame, profiles: Profiles,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Languages of every row of ``docs``.

    Returns ``doc_id, lang_pred, score`` and ``mix``, the proportion of each
    language found.  ``score`` is the main language's proportion, drawn towards
    even odds where the text has few words.  A text that is null or has no
    letter is ``und`` with score 0 and an empty mix.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*profiles.languages, UNKNOWN])
        for batch in batches:
            for start, end in blocks((len(t or "") + 4 for t in batch.column("text").to_pylist()), BLOCK_BYTES):
                part = batch.slice(start, end - start)
                texts = [t or "" for t in part.column("text").to_pylist()]
                share, words = identify(texts, profiles)
                lettered = np.array([any(map(str.isalpha, t)) for t in texts]) & (len(names) > 1)
                # letters that form no word of the profiles' alphabet leave all languages equal
                pick = np.where(lettered, share.argmax(axis=1) if share.size else 0, len(names) - 1)
                top = share.max(axis=1, initial=0)
                score = np.where(lettered, (top * words + 0.5) / (words + 0.5 * max(len(names) - 1, 1)), 0.0)
                mix = [[(str(n), float(s)) for n, s in zip(names, row, strict=False) if s > 0] for row in share]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[pick].tolist(), pa.string()), pa.array(score),
                     pa.array(mix, pa.map_(pa.string(), pa.float64()))],
                    ["doc_id", "lang_pred", "score", "mix"])

    texts = keyed_texts(docs, id_col, text_col)
    return texts.mapInArrow(run, f"doc_id {dict(texts.dtypes)['doc_id']}, lang_pred string, "
                                 "score double, mix map<string,double>")
