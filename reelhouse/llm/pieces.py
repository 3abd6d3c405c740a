"""SentencePiece encoding and decoding through a table of distinct chunks.

No piece of the vocabulary goes on past the start of a run of white-space
markers, so a text falls into marked words that are segmented independently.
Each distinct marked word is segmented once and its ids are put back at every
position where it stands.  The table stays with a Python worker between tasks;
it holds a bounded number of words, and starting it afresh changes no result.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from reelhouse.llm.common import blocks, keyed_texts

MARK = "▁"
CHUNK = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
TABLE_WORDS = 300_000
BLOCK_CHARS = 1 << 21  # of texts encoded together


class ChunkTable:
    """Ids of marked words for one vocabulary whose normaliser leaves text as it is."""

    def __init__(self, model: bytes):
        self.codec = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.codec.id_to_piece(i) for i in range(self.codec.get_piece_size())]
        if any(MARK in name.lstrip(MARK) for name in names):
            raise ValueError("a piece of this vocabulary crosses a white-space marker")
        self.end = np.int32(self.codec.eos_id()).tobytes()
        self.ids: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text and the end id, as 32-bit integers."""
        chunks = [CHUNK.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        new = {c for words in chunks for c in words if c not in self.ids}
        if len(self.ids) + len(new) > TABLE_WORDS:
            self.ids.clear()
            new = {c for words in chunks for c in words}
        self.learn(list(new))
        return [b"".join(map(self.ids.__getitem__, words)) + self.end for words in chunks]

    def learn(self, chunks: list[str]) -> None:
        # the codec puts a marker before each text, so one is taken off here
        for chunk, ids in zip(chunks, self.codec.encode([c[1:] for c in chunks], num_threads=1), strict=True):
            self.ids[chunk] = array("i", ids).tobytes()
        if MARK in self.ids:  # nothing is left of it to encode
            self.ids[MARK] = np.int32(self.codec.piece_to_id(MARK)).tobytes()


@lru_cache(maxsize=1)
def chunk_table(model: bytes) -> ChunkTable:
    return ChunkTable(model)


def encode_texts(docs: DataFrame, model: bytes,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` per row of ``docs``: the ids of the whole text, then the end id.

    ``model`` is the content of a SentencePiece model file.  Null and empty
    texts have the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = chunk_table(model).encode
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for first, last in blocks(map(len, texts), BLOCK_CHARS):
                rows = encode(texts[first:last])
                ends = np.cumsum([0, *map(len, rows)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), ids], ["doc_id", "ids"])

    texts = keyed_texts(docs, id_col, text_col)
    return texts.mapInArrow(run, f"doc_id {dict(texts.dtypes)['doc_id']}, ids array<int>")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded(doc_id, ids)`` with the ``text`` that its ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = chunk_table(model).codec.decode
        for batch in batches:
            texts = pa.array([decode(ids.values.to_pylist()) if ids.values else ""
                              for ids in batch.column("ids")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(
        run, f"doc_id {dict(encoded.dtypes)['doc_id']}, ids array<int>, text string")
