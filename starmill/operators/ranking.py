"""Top-k and top-with-ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """First ``k`` rows by ``order``. Spark plans this as a bounded top-k
    per partition followed by a merge of at most k rows per partition."""
    return df.orderBy(*order).limit(k)


def top_with_ties(df: DataFrame, measure: str) -> DataFrame:
    """Every row whose ``measure`` equals its maximum; none on empty input."""
    best = df.agg(F.max(measure).alias("_best"))
    # A global aggregate is exactly one row, so broadcasting it is safe.
    return (df.join(F.broadcast(best), F.col(measure) == F.col("_best"))
              .drop("_best"))
