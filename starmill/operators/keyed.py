"""Keyed loads on immutable files: insert-or-ignore, upsert and
last-write-wins, each expressed as one aggregation per key.

Aggregations are partial on the map side, so a key that holds a large share
of the rows is combined before the shuffle instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    # Order by the given columns, then by every other column, so the pick is
    # deterministic even when the order columns tie.
    ranking = F.struct(*order, *[c for c in rest if c not in order])
    picked = df.groupBy(*keys).agg(agg(F.struct(*rest), ranking).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def first_wins(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (NULL first)."""
    return _pick(df, keys, order, F.min_by)


def last_write_wins(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts last by ``order``, as when a later
    insert replaces an earlier one under the same key."""
    return _pick(df, keys, order, F.max_by)


def insert_ignore(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """``INSERT .. ON CONFLICT DO NOTHING``: keys already in ``target`` keep
    their row; new keys take the first batch row by ``order``."""
    fresh = first_wins(batch.select(*target.columns), keys, order)
    fresh = fresh.join(target.select(*keys), on=list(keys), how="left_anti")
    return target.unionByName(fresh)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
           update: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``ON CONFLICT DO UPDATE SET <update>``: the ``update`` columns take
    the value of the latest row by ``order``; all other columns keep the
    first row's values. Target rows sort before batch rows."""
    marked = (target.withColumn("_src", F.lit(0))
              .unionByName(batch.select(*target.columns).withColumn("_src", F.lit(1))))
    keep = [c for c in target.columns if c not in keys and c not in update]
    ranking = F.struct(F.col("_src"), *order)
    aggs = []
    if keep:
        aggs.append(F.min_by(F.struct(*keep), ranking).alias("_first"))
    if update:
        aggs.append(F.max_by(F.struct(*update), ranking).alias("_last"))
    merged = marked.groupBy(*keys).agg(*aggs)
    cols = ([F.col(k) for k in keys] + [F.col(f"_first.{c}").alias(c) for c in keep]
            + [F.col(f"_last.{c}").alias(c) for c in update])
    return merged.select(*cols).select(*target.columns)
