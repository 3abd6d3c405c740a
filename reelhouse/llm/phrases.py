"""Phrases whose words occur together more often than their parts explain.

Every word of a text starts a suffix of at most five words.  Sorted, the
suffixes that share their leading words stand side by side, and their number is
how often those words occur as a phrase.

* A table of fixed size counts words and neighbouring words by hash.  Where it
  stays below the least frequency, no phrase can be frequent, so suffixes end
  there and most of them shrink to a word or vanish.
* Equal suffixes are added up, then dealt to partitions by range, that is, by
  their leading words: a word that starts very many suffixes is divided by the
  words after it.
* Each partition runs a multikey three-way quicksort: a pivot word splits
  the suffixes into smaller, equal and larger ones, the equal part is a phrase
  with its count and is split further by the next word.  Parts below the least
  frequency are abandoned.  Only phrases at the two ends of a partition's range
  can go on in another partition; their shares are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import blocks, stored, utf8

BREAKS = b".,;:!?\n\x0b\x0c\r"
CLEAN = bytes(10 if b in BREAKS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
BLOCK = 1 << 20  # bytes of text handled at a time
SLOTS = 1 << 22  # of the table of hashed counts
RANGE = 1 << 19  # suffixes dealt to one partition
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so that multiplying keeps values apart


class Words:
    """The words of some texts: ``text`` has a space after each, ``starts`` where they begin and a last entry for the end.

    ``follows[i]`` tells whether word ``i + 1`` is in the same piece of text as word ``i``.
    """

    def __init__(self, texts: list[bytes]):
        raw = np.frombuffer((b"\n".join(texts) + b"\n").translate(CLEAN), np.uint8)
        gap = (raw == 32) | (raw == 10)
        after = np.concatenate(([True], gap[:-1]))
        keep = np.flatnonzero(~(gap & after))
        text = raw[keep]
        ends = np.flatnonzero(gap[keep])
        text[ends] = 32
        self.text = text
        self.starts = np.concatenate(([0], ends + 1))
        firsts = keep[self.starts[:-1]]
        piece = np.cumsum(raw == 10, dtype=np.int32)[firsts]
        self.follows = np.append(piece[1:] == piece[:-1], False)[:len(ends)]

    def slots(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of each word, and of each word with the next one, in the table of hashed counts."""
        words = strings(self.text, self.starts).dictionary_encode()
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in words.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
        single = hashes[words.indices.to_numpy()]
        pair = (single * MIX) ^ np.append(single[1:], np.uint64(0))[:len(single)]
        shift = np.uint64(64 - SLOTS.bit_length() + 1)
        return (single * MIX) >> shift, (pair * MIX) >> shift


def strings(text: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """The stretches of ``text`` between neighbouring ``offsets``."""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text))


def word_blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    """The words of ``batch(lang, text)``, block by block, each of one language."""
    for lang in pc.unique(batch.column("lang")).to_pylist():
        texts = utf8(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))
        for first, last in blocks(map(len, texts), BLOCK):
            words = Words(texts[first:last])
            if len(words.follows):
                yield lang, words


def maybe_frequent(texts: DataFrame, least: int) -> bytes:
    """One bit for each slot: words or pairs of words that fall there may occur ``least`` times.

    Counts are kept in one byte, in units that make ``least`` fit, and stop
    there; rounding up keeps a frequent word from being missed.
    """
    unit = -(-least // 255)
    enough = -(-least // unit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            for _, words in word_blocks(batch):
                single, pair = words.slots()
                for slots in single, pair[words.follows]:
                    np.add.at(counts, slots, np.uint32(1))
            np.minimum(counts, least, out=counts)  # more makes no difference, and could pass 32 bits
        table = ((counts + np.uint32(unit - 1)) // np.uint32(unit)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([table.tobytes()])], ["counts"])

    def add(a: bytes, b: bytes) -> bytes:
        if not a or not b:
            return a or b
        total = np.frombuffer(a, np.uint8) + np.frombuffer(b, np.uint8).astype(np.uint16)
        return np.minimum(total, enough).astype(np.uint8).tobytes()

    # Tables are added up in a tree of tasks, so no task and not the driver holds many of them.
    tables = texts.mapInArrow(count, "counts binary").rdd.map(lambda row: bytes(row.counts))
    table = tables.treeAggregate(b"", add, add, depth=3) or bytes(SLOTS)
    return np.packbits(np.frombuffer(table, np.uint8) >= enough).tobytes()


def suffixes(texts: DataFrame, longest: int, frequent: bytes) -> DataFrame:
    """``lang, suffix, n``: the words from each word on, as far as they can be frequent, with a space after each.

    Every word starts one suffix; that of a rare word is empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(np.frombuffer(frequent, np.uint8)).astype(bool)
        for batch in batches:
            for lang, words in word_blocks(batch):
                single, pair = words.slots()
                goes_on = words.follows & table[pair]
                length = table[single].astype(np.int64)
                reach = length.astype(bool)
                for step in range(longest - 1):
                    reach = reach & np.append(goes_on[step:], np.zeros(step, bool))[:len(reach)]
                    length += reach
                kept = np.flatnonzero(length)
                begin, end = words.starts[kept], words.starts[kept + length[kept]]
                offsets = np.concatenate(([0], np.cumsum(end - begin)))
                letters = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], end - begin)
                found = strings(words.text[letters], offsets).value_counts()
                suffix, n = found.field("values"), found.field("counts")
                rare = len(length) - len(kept)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * (len(n) + 1)), pa.concat_arrays([suffix, pa.array([""])]),
                     pa.concat_arrays([n, pa.array([rare])])], ["lang", "suffix", "n"])

    return (texts.mapInArrow(run, "lang string, suffix string, n long")
            .groupBy("lang", "suffix").agg(F.sum("n").alias("n")))


def frequent_runs(words: np.ndarray, n: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``(row, length, count)`` of every run of leading words that rows of ``words`` share ``least`` times or more.

    A multikey three-way quicksort of row numbers.  ``words`` has one column for
    each word of a suffix, -1 after its end, and ``n`` how often the suffix occurs.
    """
    parts = [(np.arange(len(words)), 0)]
    while parts:
        rows, depth = parts.pop()
        if n[rows].sum() < least:
            continue
        word = words[rows, depth]
        pivot = word[len(word) // 2]
        equal = rows[word == pivot]
        parts += [(rows[word < pivot], depth), (rows[word > pivot], depth)]
        if pivot < 0:
            continue
        count = int(n[equal].sum())
        if count >= least:
            yield int(equal[0]), depth + 1, count
            if depth + 1 < words.shape[1]:
                parts.append((equal, depth + 1))


def frequent_phrases(texts: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Phrases of at most ``longest`` words that occur ``least`` times or more, and the number of all words.

    Returns ``lang, phrase, f`` (words joined by a space) and ``lang, n``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)  # of a range of bounded size
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        for lang in pc.unique(rows["lang"]).to_pylist():
            part = rows.filter(pc.equal(rows["lang"], lang))
            suffix, n = part["suffix"].combine_chunks(), part["n"].to_numpy()
            pieces = pc.split_pattern(suffix, " ")  # ends with an empty string
            coded = pieces.flatten().dictionary_encode()
            names = coded.dictionary.to_pylist()
            places = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
            ids, count = coded.indices.to_numpy(), np.diff(places) - 1
            words = np.full((len(n), longest), -1, np.int32)
            for column in range(longest):
                has = count > column
                words[has, column] = ids[places[:-1][has] + column]
            # Phrases that the first or last suffix begins with may go on in another partition.
            ends = pc.min_max(suffix).as_py()
            open_phrases = {tuple(end.split(" ")[:k]) for end in ends.values() for k in range(1, end.count(" ") + 1)}
            found = []
            number = {name: i for i, name in enumerate(names)}
            for phrase in open_phrases:
                same = np.all(words[:, :len(phrase)] == [number[w] for w in phrase], axis=1)
                found.append((" ".join(phrase), int(n[same].sum())))
            for row, length, total in frequent_runs(words, n, least):
                phrase = tuple(names[i] for i in words[row, :length])
                if phrase not in open_phrases:
                    found.append((" ".join(phrase), total))
            if found:
                phrases, totals = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(phrases), pa.array(totals)],
                                                 ["lang", "phrase", "f"])

    counted = stored(suffixes(texts, longest, maybe_frequent(texts, least)))
    ranges = counted.count() // RANGE + 1
    runs = (counted.where("suffix <> ''").repartitionByRange(ranges, "lang", "suffix")
            .mapInArrow(run, "lang string, phrase string, f long"))
    return (runs.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least),
            counted.groupBy("lang").agg(F.sum("n").alias("n")))


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, covered: int = 100,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language, by how much their parts attract each other.

    Letters A-Z are lower-cased; ``.,;:!?`` and line breaks end a piece, and phrases
    stay within pieces.  A phrase that occurs ``a`` times among ``n`` words is cut
    in two parts that occur ``l`` and ``r`` times; its score is 1000 * a * n / (l * r),
    rounded down, at the cut where that is lowest (of equal ones, the first).  A
    phrase goes if a longer one that holds it occurs at least ``covered`` percent as
    often.  Columns: lang, rank (from 1), phrase, a, l, r, n, score; ties by ``a``,
    then phrase.

    Null texts count as empty and texts without a language as ``und``.  Repeated
    rows count again.  A table without words, or without frequent phrases, gives no
    rows.  One text is handled in one piece, at about thirty times its size.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    phrases, totals = frequent_phrases(texts, longest, least)
    phrases = stored(phrases.withColumn("words", F.split("phrase", " ", -1)))

    def joined(first: str, length: str) -> str:
        return f"array_join(slice(words, {first}, {length}), ' ')"

    longer = phrases.where("size(words) > 1")
    parts = longer.select("lang", "phrase", F.col("f").alias("a"), "words",
                          F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr(joined("1", "k")).alias("left"), F.expr(joined("k + 1", "size(words)")).alias("right"))
    single = phrases.select("lang", "phrase", "f")
    cuts = (parts.join(single.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
            .join(single.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
            .join(totals, "lang"))
    # Decimals of 38 digits keep products exact that pass 64 bits.
    score = F.expr("(1000 * cast(a as decimal(19)) * cast(n as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    # Every phrase inside a longer one, with the most frequent of those around it.
    inner = longer.where("size(words) > 2").select("lang", F.col("f").alias("around"), "words", F.explode(
        F.expr("sequence(2, size(words) - 1)")).alias("length")).select(
        "lang", "around", "words", "length", F.explode(F.expr("sequence(1, size(words) - length + 1)")).alias("first")).select(
        "lang", "around", F.expr(joined("first", "length")).alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("around").alias("around"))
    left = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < covered * F.col("cut.a")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    return left.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")
