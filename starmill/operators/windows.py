"""Running counts that stay fast when one key holds much of the data.

A plain window ``PARTITION BY user ORDER BY ts`` sends all rows of a user to
one task. Here the window is partitioned by (keys, time bucket) instead, and
what lies in later buckets comes from a small per-bucket aggregate, so a hot
key is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_marked_at_or_after(df: DataFrame, keys: Sequence[str], order_col: str,
                             marked: Column, out: str, bucket: Column) -> DataFrame:
    """Add ``out``: for each row, the number of rows with the same ``keys``
    (NULL keys form their own group) that satisfy ``marked`` and whose
    ``order_col`` is greater than or equal to this row's.

    ``bucket`` must be a non-decreasing function of ``order_col`` (for
    example the hour of a timestamp); it only controls parallelism.

    Keys are carried as (text value with NULL replaced, NULL flag) pairs, so
    plain equality joins match NULL groups and the join reuses the window's
    hash partitioning instead of shuffling the large side again.
    """
    key_cols = []
    tagged = df
    for i, k in enumerate(keys):
        tagged = (tagged.withColumn(f"_k{i}", F.coalesce(F.col(k).cast("string"), F.lit("")))
                        .withColumn(f"_n{i}", F.col(k).isNull()))
        key_cols += [f"_k{i}", f"_n{i}"]
    # A NULL order value sorts last (as in a SQL window); its rows share the
    # lowest bucket so they still meet their totals in the join below.
    tagged = (tagged.withColumn("_bucket", F.coalesce(bucket.cast("long"), F.lit(-(2 ** 62))))
                    .withColumn("_flag", F.when(marked, 1).otherwise(0)))
    part = [*key_cols, "_bucket"]
    inside = Window.partitionBy(*part).orderBy(F.col(order_col).desc_nulls_last()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    tagged = tagged.withColumn("_inside", F.sum("_flag").over(inside))

    per_bucket = tagged.groupBy(*part).agg(F.sum("_flag").alias("_n"))
    later = Window.partitionBy(*key_cols).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*part, F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_later"))

    joined = tagged.join(per_bucket, part, "inner")
    return joined.select(*df.columns, (F.col("_inside") + F.col("_later")).cast("long").alias(out))


def running_sum_range(df: DataFrame, keys: Sequence[str], order_col: str, value: str,
                      out: str, descending: bool = True) -> DataFrame:
    """Cumulative sum where rows with equal ``order_col`` share one value
    (a RANGE frame)."""
    o = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w = Window.partitionBy(*keys).orderBy(o).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w))


def running_sum_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], sums: Mapping[str, Column],
                     bucket: Column) -> DataFrame:
    """Cumulative sums row by row (a ROWS frame): for each name in ``sums``,
    the sum of its column over the rows of the same ``keys`` up to and
    including this one. ``order`` needs a tiebreak.

    ``bucket`` must never decrease along ``order``. Rows are summed within
    their bucket; what earlier buckets hold comes from one total per bucket,
    so a key with a large share of the rows is spread over many tasks. Keys
    and buckets must not be NULL.
    """
    tagged = df.withColumn("_bucket", bucket)
    part = [*keys, "_bucket"]
    so_far = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = tagged.groupBy(*part).agg(*[F.sum(c).alias(f"_all_{n}") for n, c in sums.items()])
    before = totals.select(*part, *[F.sum(f"_all_{n}").over(earlier).alias(f"_before_{n}") for n in sums])
    inside = tagged.select("*", *[F.sum(c).over(so_far).alias(f"_inside_{n}") for n, c in sums.items()])
    add = lambda n: F.when(F.col(f"_before_{n}").isNull(), F.col(f"_inside_{n}")).otherwise(
        F.col(f"_before_{n}") + F.coalesce(f"_inside_{n}", F.lit(0)))
    return inside.join(before, part).select(*df.columns, *[add(n).alias(n) for n in sums])


def nearest_value(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str, bucket: Column,
                  later: bool = False) -> DataFrame:
    """Add ``out``: the non-NULL ``value`` of the closest earlier row (or
    ``later`` row) with the same ``keys``, NULL if there is none.

    ``order`` must be unique within a key and ``bucket`` must never decrease
    along it. Rows look within their bucket first and then at the outermost
    value of each other bucket, so a key with a large share of the rows is
    spread over many tasks. Keys and buckets must not be NULL.
    """
    tagged = df.withColumn("_bucket", bucket)
    part = [*keys, "_bucket"]
    along = lambda c: F.col(c).desc() if later else F.col(c).asc()
    passed = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    pick = F.min_by if later else F.max_by
    edges = tagged.groupBy(*part).agg(pick(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_edge"))
    carried = edges.select(*part, F.last("_edge", ignorenulls=True).over(
        passed(Window.partitionBy(*keys).orderBy(along("_bucket")))).alias("_carried"))
    inside = tagged.withColumn("_inside", F.last(value, ignorenulls=True).over(
        passed(Window.partitionBy(*part).orderBy(along(order)))))
    return inside.join(carried, part).select(*df.columns, F.coalesce("_inside", "_carried").alias(out))
