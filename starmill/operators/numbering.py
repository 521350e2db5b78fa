"""Surrogate keys.

``sequence_key`` gives gap-free numbers without funnelling rows through one
task: rows are numbered inside each partition, partition sizes are counted
(one small row per partition), and each partition's numbers are shifted by
the running total of the partitions before it. The tagged rows are
checkpointed first, so counting and numbering see the same partitions even
if tasks are retried or executors are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.session import checkpoint_root, run_folder

#: About how many rows a task makes distinct and numbers, so that its memory stays the same as tables grow.
ROWS_PER_TASK = 50_000
#: Rows are dealt in small groups, which spread evenly.
GROUPS_PER_TASK = 16


def unique_id(df: DataFrame, name: str) -> DataFrame:
    """A unique 64-bit id per row, with gaps; not repeatable across runs."""
    return df.withColumn(name, F.monotonically_increasing_id())


def sequence_key(df: DataFrame, name: str, order: Sequence[Column | str] | None = None,
                 start: int = 0) -> DataFrame:
    """Number rows ``start, start+1, ...`` with no gaps.

    With ``order`` the numbers follow that ordering (range partitioning,
    then a sort inside each partition); without it any assignment is used
    and no extra shuffle is needed.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = df.columns
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = (df.withColumn("_part", F.spark_partition_id())
                .withColumn("_row", F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small by construction, so it is broadcast.
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return numbered.select(
        (F.lit(start).cast("long") + F.col("_offset") + local).alias(name), *cols)


def distinct_blocks(df: DataFrame, name: str, size: str) -> tuple[DataFrame, int]:
    """The distinct rows of ``df``, each with the first (``name``, from 0) of
    ``size`` consecutive numbers of its own, and how many numbers there are.

    Numbers have no gaps. Rows that are still to be joined to many others are
    numbered this way before the join, which then need not be stored. The rows
    are counted, shuffled once, by hash, and stored, so that their numbers stay.
    """
    spark = df.sparkSession
    tasks = df.count() // ROWS_PER_TASK + 1
    group = F.pmod(F.xxhash64(*df.columns), F.lit(tasks * GROUPS_PER_TASK)).alias("_group")
    before = Window.partitionBy("_group").orderBy(size).rowsBetween(Window.unboundedPreceding, -1)
    path = run_folder(spark, "numbered-blocks")
    df.select("*", group).repartition(tasks, "_group").distinct().withColumn(
        "_before", F.coalesce(F.sum(size).over(before), F.lit(0))).write.parquet(path)
    rows = spark.read.parquet(path)
    totals = rows.groupBy("_group").agg(F.sum(size).alias("_n"))
    earlier = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    # One row per group: small by construction, so it is broadcast.
    offsets = totals.select("_group", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = rows.join(F.broadcast(offsets), "_group").select(
        (F.col("_offset") + F.col("_before")).alias(name), *df.columns)
    return numbered, totals.agg(F.sum("_n")).first()[0] or 0
