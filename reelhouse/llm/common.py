"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import shared_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text``, so that other columns are neither read nor shuffled."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def id_fold(folds: int, id_col: str = "doc_id") -> Column:
    """CRC-32 of the id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def text_hash(text_col: str = "text") -> Column:
    """64-bit hash of a text; null counts as empty.  With the id it names a row even where ids repeat."""
    return F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def utf8(column: pa.Array) -> list[bytes]:
    """The values of a string column as UTF-8 bytes, null as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def blocks(sizes: Iterable[int], limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose sizes sum to at most ``limit``; a larger item stands alone."""
    first = last = total = 0
    for last, size in enumerate(sizes):
        if total and total + size > limit:
            yield first, last
            first, total = last, 0
        total += size
    if total or last >= first:
        yield first, last + 1


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet below ``spark.checkpoint.dir`` and read back.

    A session without that setting, as in a local run, uses its warehouse folder.

    The folder is shared by the whole cluster, so the rows outlive any
    executor, and later plans read only the columns that they use.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/stored-{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
