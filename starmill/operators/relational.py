"""Lookups, list aggregation and stacking of aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_first(df: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]],
                 take: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Left-join at most one ``dim`` row per ``df`` row.

    ``on`` pairs (df column, dim column). ``dim`` is first reduced to one
    row per key (the first by ``order``), so the join cannot fan out; rows
    without a match get NULL ``take`` columns. NULL keys never match.
    """
    dim_keys = [d for _, d in on]
    picked = (dim.groupBy(*dim_keys)
                 .agg(F.min_by(F.struct(*take), F.struct(*order, *take)).alias("_hit"))
                 .select(*[F.col(d).alias(f"_key{i}") for i, d in enumerate(dim_keys)],
                         *[F.col(f"_hit.{t}").alias(t) for t in take]))
    cond = [df[l] == picked[f"_key{i}"] for i, (l, _) in enumerate(on)]
    return df.join(picked, cond, "left").drop(*[f"_key{i}" for i in range(len(on))])


def group_concat(values: Column | str, sep: str = ", ", distinct: bool = False) -> Column:
    """Aggregate: the non-NULL values sorted ascending and joined by ``sep``;
    NULL when there are none. Holds one group's values in memory, so use it
    on groups of bounded size (a film's cast, an actor's films)."""
    v = F.col(values) if isinstance(values, str) else values
    collected = F.collect_set(v) if distinct else F.collect_list(v)
    return F.when(F.size(collected) > 0, F.array_join(F.array_sort(collected), sep))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack DataFrames by column name, padding missing columns with NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
