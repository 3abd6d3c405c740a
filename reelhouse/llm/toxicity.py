"""Toxicity scores from a learned lexicon, misspellings included.

The lexicon holds the words and word stems that labelled toxic texts use and
clean ones do not.  Its terms form a trie; a Levenshtein automaton runs over
the trie and catches every word within one edit of a term.  A word that clean
texts also use is never taken for a misspelling.  Hits add up within a window
of words, and hits between quotation marks count less, so that a text which
quotes an insult scores below one that makes it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import keyed_texts

WORD = re.compile(r"\w+")
QUOTES = re.compile(r"[\"“”„«»]")
STEM = range(4, 13)
FUZZY_LENGTH = 5  # shorter terms must match exactly
MISSPELLED, QUOTED = 0.5, 0.4
WINDOW = 40
TABLE_WORDS = 300_000


@dataclass
class Lexicon:
    terms: list[str]
    known: frozenset[str] = frozenset()  # words of clean texts that only look like misspelled terms


@dataclass
class Automaton:
    """All words within one edit of a term, as a deterministic automaton that is built where it is used."""

    terms: Iterable[str]
    children: list[dict[str, int]] = field(default_factory=lambda: [{}])
    ends: dict[int, int] = field(default_factory=dict)
    steps: dict[tuple[int, str], int] = field(default_factory=dict)

    def __post_init__(self):
        for term in self.terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = int(len(term) >= FUZZY_LENGTH)
        self.states: list[dict[int, int]] = []
        self.names: dict[tuple, int] = {}
        self.start = self.name({0: 0})

    def name(self, state: dict[int, int]) -> int:
        """Number of a state: trie nodes with their edits so far, skipped term letters included."""
        for node, edits in list(state.items()):
            if edits == 0:
                for child in self.children[node].values():
                    state.setdefault(child, 1)
        key = tuple(sorted(state.items()))
        if key not in self.names:
            self.names[key] = len(self.states)
            self.states.append(state)
        return self.names[key]

    def step(self, number: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, edits in self.states[number].items():
            child = self.children[node].get(letter)
            if child is not None:
                after[child] = min(edits, after.get(child, 2))
            if edits == 0:
                for other in (node, *self.children[node].values()):
                    after[other] = min(1, after.get(other, 2))
        self.steps[number, letter] = self.name(after)
        return self.steps[number, letter]

    def edits(self, word: str) -> int | None:
        """0 if ``word`` starts with a term, 1 if it is within one edit of one, else None."""
        state = self.start
        for letter in word:
            following = self.steps.get((state, letter))
            state = self.step(state, letter) if following is None else following
            nodes = self.states[state]
            if not nodes:
                return None
            if any(edits == 0 and node in self.ends for node, edits in nodes.items()):
                return 0
        return 1 if any(self.ends.get(node) for node in self.states[state]) else None


class Weights(dict):
    """Weight of each word met so far; most weigh nothing."""

    def __init__(self, lexicon: Lexicon):
        super().__init__()
        self.lexicon, self.automaton = lexicon, Automaton(lexicon.terms)

    def __missing__(self, word: str) -> float:
        if len(self) >= TABLE_WORDS:
            self.clear()
        edits = self.automaton.edits(word)
        weight = {None: 0.0, 0: 1.0, 1: 0.0 if word in self.lexicon.known else MISSPELLED}[edits]
        self[word] = weight
        return weight


def toxicity(text: str, weights: Weights) -> float:
    """Score of one text: 0 without a hit, 0.5 for a single exact one, towards 1 with more."""
    text = text.lower()
    hits = np.fromiter(map(weights.__getitem__, WORD.findall(text)), np.float32)
    places = np.flatnonzero(hits)
    if not len(places):
        return 0.0
    if QUOTES.search(text):
        starts = [m.start() for m in WORD.finditer(text)]
        marks = np.array([m.start() for m in QUOTES.finditer(text)])
        before = np.searchsorted(marks, [starts[i] for i in places])
        hits[places[(before % 2 == 1) & (before < len(marks))]] *= QUOTED
    total = np.append(0, np.cumsum(hits[places]))
    strongest = (total[np.searchsorted(places, places + WINDOW)] - total[:-1]).max()
    return float(strongest / (strongest + 1))


def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest hash of three words in a row, which near copies of a text mostly share."""
    for batch in batches:
        smallest = []
        for text in batch["text"].to_pylist():
            words = text.split()
            smallest.append(min((crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(len(words) - 2, 1))), default=0))
        yield pa.RecordBatch.from_arrays([batch["text"], batch["label"], pa.array(smallest, pa.int64())],
                                         ["text", "label", "signature"])


def learn_lexicon(labelled: DataFrame, sample: int = 20_000, support: float = 0.01,
                  text_col: str = "text", label_col: str = "toxic") -> Lexicon:
    """Lexicon from about ``sample`` rows of ``labelled``, whose label is 1 for toxic texts.

    Near copies teach once, or words of a text with many copies would pass for
    terms.  A term occurs in at least the share ``support`` of the toxic texts, and is
    at least 50 times as frequent there as in clean ones.  Rows without text
    or label teach nothing; without toxic rows the lexicon is empty.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where(
        "text is not null and label in (0, 1)")
    total = rows.count()
    rows = (rows.where(F.pmod(F.xxhash64("text"), F.lit(max(total, 1))) < sample)
            .mapInArrow(signed, "text string, label int, signature long")
            .groupBy("signature", "label").agg(F.min("text").alias("text")).checkpoint())
    size = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if not size.get(1):
        return Lexicon([])

    def stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                words = set(WORD.findall(text.lower()))
                seen[label].update({w[:n] for w in words for n in STEM if n <= len(w)})
        names = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in seen)],
            ["stem", "clean", "toxic"])

    odds = (F.col("toxic") / size[1]) / ((F.col("clean") + 0.5) / (size.get(0, 0) + 1))
    found = (rows.mapInArrow(stems, "stem string, clean long, toxic long").groupBy("stem")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where((F.col("toxic") >= max(3, support * size[1])) & (odds >= 50))
             .collect())  # bounded: few stems can reach the least share of a bounded sample
    terms: list[str] = []
    for row in sorted(found, key=lambda r: (-r.toxic, -len(r.stem), r.stem)):
        if not any(row.stem.startswith(t) or t.startswith(row.stem) for t in terms):
            terms.append(row.stem)

    def lookalikes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, met = Automaton(terms), set()
        for batch in batches:
            for text in batch["text"].to_pylist():
                met.update(WORD.findall(text.lower()))
        yield pa.RecordBatch.from_arrays([pa.array([w for w in met if automaton.edits(w) == 1], pa.string())], ["word"])

    known = rows.where("label = 0").mapInArrow(lookalikes, "word string").distinct().collect()
    return Lexicon(sorted(terms), frozenset(r.word for r in known))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` (0 to 1) of every row of ``docs``; null and empty texts score 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = Weights(lexicon)
        for batch in batches:
            scores = [toxicity(t or "", weights) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    texts = keyed_texts(docs, id_col, text_col)
    return texts.mapInArrow(run, f"doc_id {dict(texts.dtypes)['doc_id']}, score double")
