"""How often a plan reads and shuffles its input."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def counted(df: DataFrame):
    """``df``, and an accumulator of the rows that are read from it."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(passed, df.schema), seen


def shuffles(df: DataFrame) -> int:
    """The shuffles in the plan of ``df``, as far as it is not yet stored."""
    return len(re.findall(r"\bExchange \w+partitioning", df._jdf.queryExecution().executedPlan().toString()))
