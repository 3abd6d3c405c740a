"""Removal of passages that earlier documents already hold.

A byte goes if a string of ``width`` bytes over it also starts in a document
with a smaller id.  Looking up every such string would move the corpus many
times over, so strings are handled in runs: neighbouring strings that share
their smallest inner hash.  Within a repeated passage all documents form the
same runs, and a whole run is settled by one lookup.  Only runs that share that
smallest hash but differ, as at both ends of a passage, are sent again as text
and compared string by string.  All lookups compare 64-bit hashes, grouped in
buckets whose number follows the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import blocks, stored, text_hash, utf8

GRAM = 20
RUN = 100  # strings in a run at most, so that their number fits in a byte
PAGE = 1 << 15  # bytes of a page, so that a place on it fits in two
BLOCK_BYTES = 1 << 20
BUCKET_BYTES = 12 << 20
BASE = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(11).integers(1 << 63, size=256, dtype=np.uint64)


class Hashes:
    """Hashes of any substring of ``data`` in constant time."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, BASE, np.uint64)
        inverse = np.full(len(data) + 1, pow(BASE, -1, 1 << 64), np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = np.cumprod(inverse)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(LETTERS[data] * np.cumprod(powers)[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(29))


def starts_of(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it in any of the columns; the first row does."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def string_runs(data: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of strings in texts that end at ``ends``: smallest inner hash, hash of the run's text, first and last start."""
    if len(data) < width:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    hashes = Hashes(data)
    places = np.arange(len(data) - GRAM + 1)
    low, reach = hashes.of(places, places + GRAM), 1
    while 2 * reach <= width - GRAM + 1:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    rest = width - GRAM + 1 - reach
    low = np.minimum(low[:len(low) - rest], low[rest:])
    places = np.arange(len(low))
    text = np.searchsorted(ends, places, side="right")
    inside = places + width <= ends[text]
    places, low, text = places[inside], low[inside], text[inside]
    row = np.arange(len(places))
    since = row - np.maximum.accumulate(np.where(starts_of(low, text), row, 0))
    fresh = np.flatnonzero(since % RUN == 0)
    last = places[np.append(fresh[1:], len(places)) - 1] if len(fresh) else places[:0]
    first = places[fresh]
    return low[fresh], hashes.of(first, last + width), first, last


def dealt(low: np.ndarray, buckets: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """One row of arrays per bucket, by the smallest inner hash."""
    bucket = (low >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    names, starts = np.unique(bucket[order], return_index=True)
    ends = pa.array(np.append(starts, len(order)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(names.astype(np.int64)), *(pa.ListArray.from_arrays(ends, c.take(pa.array(order))) for c in columns.values())],
        ["bucket", *columns])


def flat(table: pa.Table, name: str) -> pa.Array:
    """All values of a column of arrays."""
    return pa.concat_arrays([c.flatten() for c in table[name].chunks])


def seen_runs(table: pa.Table) -> pa.Table:
    """The runs of a bucket that an earlier document holds, and those that need a closer look."""
    group, item, doc = (flat(table, c).to_numpy() for c in ("group", "item", "doc_id"))
    order = np.lexsort((doc, item, group))
    group, item, doc = group[order], item[order], doc[order]
    new_group, new_item = starts_of(group), starts_of(group, item)
    held = doc > doc[new_item][np.cumsum(new_item) - 1]
    number, first = np.cumsum(new_group) - 1, np.flatnonzero(new_group)
    mixed = (np.add.reduceat(new_item, first, dtype=np.int64) > 1) & (np.minimum.reduceat(doc, first) < np.maximum.reduceat(doc, first))
    told = np.flatnonzero(held | mixed[number])
    order, held, doc = order[told], held[told], doc[told]
    mark, page, place, more = (flat(table, c).to_numpy()[order] for c in ("mark", "page", "place", "more"))
    start = page * np.int32(PAGE) + place
    return pa.table({"doc_id": doc, "mark": mark, "first": start, "last": start + more, "closer": ~held})


def seen_strings(table: pa.Table, width: int) -> pa.Table:
    """The ranges of strings that an earlier document holds, from the texts of a bucket's runs."""
    group, doc, mark, start = (flat(table, c).to_numpy() for c in ("group", "doc_id", "mark", "start"))
    texts = flat(table, "run")
    order = np.argsort(group, kind="stable")
    sizes = pc.binary_length(texts).to_numpy()[order].astype(np.int64)
    first = np.flatnonzero(starts_of(group[order]))
    bounds = np.append(first, len(order))
    found = []
    for a, b in blocks(np.add.reduceat(sizes, first).tolist(), BLOCK_BYTES):
        rows = order[bounds[a]:bounds[b]]
        size = sizes[bounds[a]:bounds[b]]
        data = np.frombuffer(b"".join(texts.take(pa.array(rows)).to_pylist()), np.uint8)
        run = np.repeat(np.arange(len(rows)), size - width + 1)
        skipped = run * (width - 1)
        at = np.arange(len(run)) + skipped
        item, owner = Hashes(data).of(at, at + width), doc[rows][run]
        by_item = np.lexsort((owner, item))
        new = starts_of(item[by_item])
        held = np.zeros(len(run), bool)
        held[by_item] = owner[by_item] > owner[by_item][new][np.cumsum(new) - 1]
        edge = starts_of(run, held)
        begin = np.flatnonzero(edge)
        end = np.append(begin[1:], len(run)) - 1
        begin, end = begin[held[begin]], end[held[begin]]
        row = rows[run[begin]]
        offset = start[row] - (np.cumsum(size) - size)[run[begin]]
        found.append((doc[row], mark[row], at[begin] + offset, at[end] + offset))
    doc, mark, begin, end = (np.concatenate(c) for c in zip(*found, strict=True))
    return pa.table({"doc_id": doc, "mark": mark, "near_first": begin.astype(np.int32), "near_last": end.astype(np.int32)})


def in_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BLOCK_BYTES`` of text."""
    for batch in batches:
        for start, end in blocks(pc.binary_length(batch["text"]).to_pylist(), BLOCK_BYTES):
            if end > start and len(batch):
                yield batch.slice(start, end - start)


def remove_repeats(docs: DataFrame, width: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   others: tuple[str, ...] = ()) -> DataFrame:
    """Every row of ``docs`` without the passages that documents with smaller ids hold.

    Returns ``doc_id, text_hash`` (XXH64 of the given text), ``text, n_bytes,
    n_removed, n_spans``, ``kept_sha256`` (of the remaining bytes) and the columns
    named in ``others`` as they are.  Texts are judged as UTF-8 bytes and as they were
    given; ``text`` leaves out letters of which only a part remains.  Null texts
    count as empty.  Rows with equal ids do not affect each other, and rows
    without an id stay whole.  Ids are whole numbers.
    """
    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                        F.struct(F.lit(0).alias("_"), *others).alias("others"))
    size = given.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    # A mark tells texts with equal ids apart; where an id has one text, it stays zero and takes no room.
    shared = stored(given.where("doc_id is not null").groupBy(F.col("doc_id").alias("shared_id")).agg(
        F.min(text_hash()).alias("a"), F.max(text_hash()).alias("b")).where("a < b").select("shared_id"))
    texts = given.join(shared, F.col("doc_id") == F.col("shared_id"), "left").select(
        "doc_id", F.when(F.col("doc_id").isNull() | F.col("shared_id").isNotNull(), text_hash()).otherwise(0).alias("mark"),
        "text", "others")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches):
            every = utf8(batch["text"])
            ends = np.cumsum([len(t) for t in every])
            low, whole, first, last = string_runs(np.frombuffer(b"".join(every), np.uint8), ends, width)
            if len(low):
                text = np.searchsorted(ends, first, side="right")
                start = first - np.append(0, ends)[text]
                yield dealt(low, buckets, {
                    "group": pa.array(low.astype(np.uint32).view(np.int32)), "item": pa.array(whole.view(np.int64)),
                    "doc_id": batch["doc_id"].take(pa.array(text)), "mark": batch["mark"].take(pa.array(text)),
                    "page": pa.array((start // PAGE).astype(np.int32)), "place": pa.array((start % PAGE).astype(np.int16)),
                    "more": pa.array((last - first).astype(np.int8))})

    def doubtful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches):
            parts, rows, starts = [], [], []
            for row, (text, first, last, closer) in enumerate(zip(
                    utf8(batch["text"]), batch["first"], batch["last"], batch["closer"], strict=True)):
                if first.is_valid:
                    look = closer.values.to_numpy(zero_copy_only=False)
                    for a, b in zip(first.values.to_numpy()[look].tolist(), last.values.to_numpy()[look].tolist(), strict=True):
                        parts.append(text[a:b + width])
                        rows.append(row)
                        starts.append(a)
            if parts:
                low = string_runs(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]), width)[0]
                yield dealt(low, buckets, {
                    "group": pa.array(low.astype(np.uint32).view(np.int32)), "doc_id": batch["doc_id"].take(pa.array(rows)),
                    "mark": batch["mark"].take(pa.array(rows)), "start": pa.array(starts, pa.int32()), "run": pa.array(parts, pa.binary())})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches):
            rows = []
            for text, first, last, closer, near_first, near_last in zip(utf8(batch["text"]), *(
                    batch[c] for c in ("first", "last", "closer", "near_first", "near_last")), strict=True):
                edge = np.zeros(len(text) + 1, np.int64)
                if first.is_valid:
                    clear = ~closer.values.to_numpy(zero_copy_only=False)
                    np.add.at(edge, first.values.to_numpy()[clear], 1)
                    np.add.at(edge, last.values.to_numpy()[clear] + width, -1)
                if near_first.is_valid:
                    np.add.at(edge, near_first.values.to_numpy(), 1)
                    np.add.at(edge, near_last.values.to_numpy() + width, -1)
                gone = np.cumsum(edge)[:-1] > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((kept.decode(errors="ignore"), len(text), int(gone.sum()),
                             int((gone & ~np.append(False, gone[:-1])[:len(gone)]).sum()), sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], *map(pa.array, zip(*rows, strict=True)), batch["others"]],
                                             ["doc_id", "text_hash", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256", "others"])

    def per_text(found: DataFrame, *columns: str) -> DataFrame:
        return found.groupBy("doc_id", "mark").agg(*(F.collect_list(c).alias(c) for c in columns))

    coarse = texts.where("doc_id is not null").select("doc_id", "mark", "text").mapInArrow(
        runs, "bucket long, `group` array<int>, item array<long>, doc_id array<long>, mark array<long>, page array<int>, "
              "place array<smallint>, more array<tinyint>").groupBy("bucket").applyInArrow(
        seen_runs, "doc_id long, mark long, first int, last int, closer boolean")
    # Both readers of these rows take all columns, so that the texts are shuffled once for both.
    looked_up = texts.join(per_text(coarse, "first", "last", "closer"), ["doc_id", "mark"], "left")
    fine = looked_up.mapInArrow(
        doubtful, "bucket long, `group` array<int>, doc_id array<long>, mark array<long>, start array<int>, run array<binary>").groupBy(
        "bucket").applyInArrow(lambda t: seen_strings(t, width), "doc_id long, mark long, near_first int, near_last int")
    whole = looked_up.join(per_text(fine, "near_first", "near_last"), ["doc_id", "mark"], "left").withColumn("text_hash", text_hash())
    kind = given.schema["others"].dataType.simpleString()
    return whole.mapInArrow(cut, "doc_id long, text_hash long, text string, n_bytes long, n_removed long, n_spans long, "
                                 f"kept_sha256 string, others {kind}").select(
        "doc_id", "text_hash", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256", *(F.col(f"others.{c}").alias(c) for c in others))
