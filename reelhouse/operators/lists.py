"""Comma-list explosion.

Catalogue rows carry people and genres as comma lists, with names and ids in
two parallel lists.  These operators turn them into rows with built-in
generators (``explode``, ``inline``), so the work stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import split_tokens


def explode_list(df: DataFrame, col: str, out: str, keep: Sequence[str],
                 keep_empty: bool = False, trim: str = "space") -> DataFrame:
    """One row per trimmed comma token of ``col``; a NULL list gives none.

    ``keep_empty=False`` drops empty tokens (the warehouse rule); True keeps
    them (the dashboard rule).
    """
    tokens = split_tokens(F.col(col), trim)
    exploded = df.select(*keep, F.explode(tokens).alias(out))
    if not keep_empty:
        exploded = exploded.where(F.col(out) != "")
    return exploded


def explode_zipped(df: DataFrame, cols: Sequence[str], outs: Sequence[str],
                   keep: Sequence[str], trim: str = "space") -> DataFrame:
    """Pair parallel comma lists by position, padding the shorter with NULL.

    A NULL list contributes no pieces; ``arrays_zip`` would turn the whole
    pairing NULL, so each list is first coalesced to an empty array.
    """
    arrays = [F.coalesce(split_tokens(F.col(c), trim), F.array().cast("array<string>"))
              for c in cols]
    zipped = F.arrays_zip(*[a.alias(o) for a, o in zip(arrays, outs)])
    return df.select(*keep, F.inline(zipped))
