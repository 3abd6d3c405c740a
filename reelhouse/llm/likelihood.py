"""Likelihood of whole texts under a subword lattice.

The pieces of an existing subword vocabulary, each with a unigram probability,
span a lattice over every word; a forward recursion in log space adds up all
of its segmentations.  The words of the training texts are edges of the
lattice as well, by discounted counts, first for all texts and then for each
class of texts (such as a language).  A document's probability is marginal over
segmentations and classes.

Every distinct word is scored once.  Documents are read in blocks; each block
lists its words, whose scores come back to it by a join.  Which document uses
which word stays in one row of the block and takes no part in that join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from math import log, log10

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import blocks, stored, utf8

BLOCK_BYTES = 1 << 24
LATTICE_LETTERS = 1 << 18  # of the words whose lattices are held at a time
DISCOUNT = 0.7
END = b""  # the token that ends each text; no word is empty
MARK = "▁"
CODE_BITS = 21  # of a Unicode code point


def word_blocks(docs: DataFrame, classes: list[str]) -> DataFrame:
    """Rows of ``docs(doc_id, text, learn, class)`` as blocks of words.

    One row per word of a block: ``block, place, word`` and ``held``, with
    ``count * len(classes) + class`` for each class of training texts that has
    the word.  One row more per block, with a null word, names its
    ``documents`` and lists their words: ``spans`` counts the documents that
    use the word of each place, ``users`` are their positions and ``times``
    says how often each uses it.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch["text"])
            for start, end in blocks(map(len, texts), BLOCK_BYTES):
                yield block(texts[start:end], batch.slice(start, end - start))

    def block(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        number = defaultdict(count().__next__)
        tokens = [np.fromiter(map(number.__getitem__, [*t.lower().split(), END]), np.int64) for t in texts]
        pairs, times = np.unique(np.concatenate(tokens) * len(texts) + np.repeat(
            np.arange(len(texts)), [len(t) for t in tokens]), return_counts=True)
        word, user = pairs // len(texts), pairs % len(texts)
        learn = np.array(rows["learn"].to_pylist(), bool)[user]
        group = np.array([classes.index(c) for c in rows["class"].to_pylist()])[user]
        keys, at = np.unique(word[learn] * len(classes) + group[learn], return_inverse=True)
        held = np.bincount(at, times[learn], len(keys)).astype(np.int64) * len(classes) + keys % len(classes)
        ends = np.searchsorted(keys // len(classes), np.arange(len(number) + 1)).astype(np.int32)
        # unique to this block; blocks are written to storage before they are used
        name = np.random.default_rng().integers(1 << 62)
        size = len(number)

        def once(values: object, of: pa.DataType) -> pa.Array:
            """Null for every word, then ``values`` in the block's own row."""
            return pa.concat_arrays([pa.nulls(size, pa.list_(of)), pa.array([values], pa.list_(of))])

        return pa.RecordBatch.from_arrays([
            pa.array(np.full(size + 1, name)),
            pa.array(np.arange(size + 1, dtype=np.int32)),
            pa.array([*number, None], pa.binary()),
            pa.ListArray.from_arrays(pa.array(np.append(ends, ends[-1])), pa.array(held)),
            once(rows["doc_id"].to_pylist(), rows["doc_id"].type),
            once(np.bincount(word, minlength=size).astype(np.int32), pa.int32()),
            once(user.astype(np.int32), pa.int32()),
            once(times.astype(np.int32), pa.int32()),
        ], ["block", "place", "word", "held", "documents", "spans", "users", "times"])

    return docs.mapInArrow(run, f"block long, place int, word binary, held array<long>, documents array<{kind}>, "
                                "spans array<int>, users array<int>, times array<int>")


class Lattice:
    """All segmentations of words into the pieces of a vocabulary.

    Pieces are found through a trie: an array of sorted keys, each a node and
    the letter that leaves it, beside the nodes that these lead to.  Many words
    are laid end to end and followed at once.
    """

    def __init__(self, pieces: list[str]):
        nodes = {"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        keys = np.array([nodes[n[:-1]] << CODE_BITS | ord(n[-1]) for n in nodes if n], np.int64)
        order = np.argsort(keys)
        self.keys, self.leads = keys[order], order + 1
        self.piece = np.full(len(nodes), -1)
        self.piece[[nodes[p] for p in pieces]] = np.arange(len(pieces))
        number = {p: i for i, p in enumerate(pieces)}
        self.bytes = np.array([number[f"<0x{b:02X}>"] for b in range(256)])

    def edges(self, words: list[str], logs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where marked words end, and the pieces within them: start, end, number and log-probability.

        Positions run through all words, each followed by one position for its
        end.  Edges are ordered by how many letters of their word lie before
        their own end.  A letter that no piece ends with is spelled in byte
        pieces, which have no number (-1).
        """
        codes = np.frombuffer("".join(f"{MARK}{w}\0" for w in words).encode("utf-32-le"), "<u4").astype(np.int64)
        last = np.cumsum([len(w) + 2 for w in words]) - 1
        depth = np.arange(len(codes)) - np.repeat(np.append(0, last[:-1] + 1), np.diff(last, prepend=-1))
        codes[last] = (1 << CODE_BITS) - 1  # no letter, so no piece passes the end of a word
        start = at = np.arange(len(codes))
        node, found = np.zeros(len(codes), np.int64), []
        while len(start):
            key = node << CODE_BITS | codes[at]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[place] == key
            start, at, node = start[on], at[on] + 1, self.leads[place[on]]
            piece = self.piece[node]
            found.append((start[piece >= 0], at[piece >= 0], piece[piece >= 0]))
        start, end, piece = map(np.concatenate, zip(*found, strict=True))
        bare = depth > 0
        bare[end] = False
        bare = np.flatnonzero(bare)
        letters, which = np.unique(codes[bare - 1], return_inverse=True)
        spelled = np.array([logs[self.bytes[list(chr(c).encode())]].sum() for c in letters])
        start, end = np.append(start, bare - 1), np.append(end, bare)
        cost = np.append(logs[piece], spelled[which] if len(bare) else [])
        piece = np.append(piece, np.full(len(bare), -1))
        order = np.lexsort((end, depth[end]))
        start, end, piece, cost = start[order], end[order], piece[order], cost[order]
        steps = np.searchsorted(depth[end], np.arange(1, depth.max() + 2))
        return last, steps, start, end, piece, cost

    def forward(self, edges: tuple[np.ndarray, ...]) -> np.ndarray:
        """Log-probability of what lies before each position of its word, summed over all segmentations."""
        last, steps, start, end, _, cost = edges
        total = np.zeros(last[-1] + 1)
        first = np.flatnonzero(np.diff(end, prepend=-1))  # of the edges that share an end
        cuts = np.searchsorted(first, steps)
        for low, high, a, b in zip(steps[:-1], steps[1:], cuts[:-1], cuts[1:], strict=True):
            total[end[first[a:b]]] = np.logaddexp.reduceat(total[start[low:high]] + cost[low:high], first[a:b] - low)
        return total

    def scores(self, words: list[str], logs: np.ndarray) -> np.ndarray:
        """Log-probability of each word."""
        found = [np.zeros(0)]
        for low, high in blocks(map(len, words), LATTICE_LETTERS):
            edges = self.edges(words[low:high], logs)
            found.append(self.forward(edges)[edges[0]])
        return np.concatenate(found)

    def expected(self, words: list[str], logs: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the segmentations of all ``words``."""
        seen = np.zeros(len(logs))
        for low, high in blocks(map(len, words), LATTICE_LETTERS):
            edges = last, steps, start, end, piece, cost = self.edges(words[low:high], logs)
            total = self.forward(edges)
            share = np.exp(total[start] + cost - total[end])
            rest = np.zeros(len(total))  # share of all segmentations that pass each position
            rest[last] = 1
            for a, b in zip(steps[-2::-1], steps[:0:-1], strict=True):
                share[a:b] *= rest[end[a:b]]
                rest[start[a:b]] += share[a:b]  # edges of one step never share a start
            seen += np.bincount(piece[piece >= 0], share[piece >= 0], len(logs))
        return seen


def letters(words: pa.Array) -> list[str]:
    return [w.decode(errors="replace") for w in words.to_pylist()]


def learn_lattice(words: DataFrame, model: bytes, steps: int = 2) -> tuple[Lattice, np.ndarray]:
    """The pieces of a SentencePiece ``model`` and their log-probabilities, from the ranks in the vocabulary and then
    ``steps`` rounds of expectation-maximisation over the distinct ``words``."""
    codec = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [codec.id_to_piece(i) for i in range(codec.get_piece_size()) if not codec.is_control(i) and not codec.is_unknown(i)]
    lattice = Lattice(names)
    counts = 1 / (10 + np.arange(len(names)))
    for _ in range(steps):
        logs = np.log(counts / counts.sum())

        def run(batches: Iterator[pa.RecordBatch], logs: np.ndarray = logs) -> Iterator[pa.RecordBatch]:
            seen = np.zeros(len(logs))
            for batch in batches:
                seen += lattice.expected(letters(batch["word"]), logs)
            piece = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(seen[piece])], ["piece", "n"])

        counts = np.full(len(names), 0.01)
        # bounded by the vocabulary
        for row in words.mapInArrow(run, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect():
            counts[row.piece] += row.n
    return lattice, np.log(counts / counts.sum())


def score_texts(docs: DataFrame, learn: Column, model: bytes, class_col: str | None = None,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every row of ``docs``, learning from those where ``learn`` holds.

    Tokens are the words between ASCII white space, A-Z lower-cased, and one
    end per text.  Returns ``doc_id, n_tokens, n_known`` (tokens that
    occur in training texts), ``train_tokens``, ``base_score`` (word counts
    plus one, no context) and ``score``.  Null and empty texts are an end
    alone.  ``class_col`` only shapes what is learned: a text's own class is
    not used to score it.  Without any training text, scores are those of the
    pieces alone.
    """
    kind = F.coalesce(F.col(class_col).cast("string"), F.lit("")) if class_col else F.lit("")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"), kind.alias("class"))
    classes = sorted(r[0] for r in rows.select("class").distinct().collect()) or [""]
    wide = len(classes)
    spread = stored(word_blocks(rows, classes))

    held = spread.where("word is not null").select("word", F.explode_outer("held").alias("held"))
    counts = held.groupBy("word", (F.col("held") % wide).alias("class")).agg(F.sum(F.floor(F.col("held") / wide)).alias("n"))
    words = stored(counts.groupBy("word").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                                              F.collect_list(F.col("n") * wide + F.col("class")).alias("held")))
    types = words.where("n > 0").count()
    class_tokens, class_types = np.zeros(wide), np.zeros(wide)
    each = words.select(F.explode("held").alias("held")).groupBy((F.col("held") % wide).alias("class"))
    for row in each.agg(F.sum(F.floor(F.col("held") / wide)).alias("n"), F.count("*").alias("words")).collect():
        class_tokens[row["class"]], class_types[row["class"]] = row.n, row.words
    tokens = int(class_tokens.sum())
    lattice, logs = learn_lattice(words.where("n > 0 and length(word) > 0").select("word"), model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # logarithms throughout, as a long word's probability is too small for a double
            spelled = lattice.scores(letters(batch["word"]), logs)
            spelled[[w == END for w in batch["word"].to_pylist()]] = -log(types + 2)
            if tokens:
                spelled = np.logaddexp(known(batch["n"].to_numpy()), np.log(DISCOUNT * types) + spelled) - log(tokens)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("word", "n", "held")), pa.array(spelled)],
                                             ["word", "n", "held", "common"])

    def known(n: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):  # the logarithm of no count is -inf, which adds nothing
            return np.log(np.maximum(n - DISCOUNT, 0))

    scored = words.mapInArrow(run, "word binary, n long, held array<long>, common double")
    floor = log10(tokens + types + 1)

    def total(own: pa.Table, words: pa.Table) -> pa.Table:
        names, spans, users, times = (own[c].combine_chunks().flatten() for c in ("documents", "spans", "users", "times"))
        words = words.sort_by("place").combine_chunks()
        word = np.repeat(np.arange(len(words)), spans.to_numpy())
        user, times = users.to_numpy(), times.to_numpy()
        n, common = words["n"].to_numpy(), words["common"].to_numpy()
        held = words["held"].combine_chunks()
        holder = np.repeat(np.arange(len(words)), held.value_lengths().to_numpy())
        number, group = np.divmod(held.flatten().to_numpy(), wide)

        def add(x: np.ndarray) -> np.ndarray:
            return np.bincount(user, times * x[word], len(names))

        score = np.full(len(names), -np.inf)
        for k in np.flatnonzero(class_tokens) if tokens else [0]:
            within, share = common, 0.0
            if tokens:
                within = common + log(DISCOUNT * class_types[k])
                mine = holder[group == k]
                within[mine] = np.logaddexp(known(number[group == k]), within[mine])
                within -= log(class_tokens[k])
                share = log(class_tokens[k] / tokens)
            score = np.logaddexp(score, add(within) + share)
        used = add(np.ones(len(words)))
        return pa.table({"doc_id": names, "n_tokens": used.astype(np.int64), "n_known": add(n > 0).astype(np.int64),
                         "base_score": add(np.log10(n + 1.0)) - used * floor, "score": score / log(10)})

    id_type = dict(rows.dtypes)["doc_id"]
    own = spread.where("word is null").select(
        F.col("block").alias("home"), "documents", "spans", "users", "times")
    back = spread.where("word is not null").select("block", "place", "word").join(scored, "word").drop("word")
    return (own.groupBy("home").cogroup(back.groupBy("block"))
            .applyInArrow(total, f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double")
            .withColumn("train_tokens", F.lit(tokens).cast("long")))
