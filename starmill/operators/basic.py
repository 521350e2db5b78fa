"""Column statistics, SQL over named DataFrames, previews and set difference."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str


def run_sql(spark: SparkSession, text: str, tables: Mapping[str, DataFrame],
            args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run Spark SQL over named DataFrames with bound parameters
    (``:name`` markers), so values are never pasted into the text."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(args or {}))


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count of non-NULL values, mean, sample standard deviation (NULL below
    two values), min and max of each column as DOUBLE, computed in one pass
    over the data; one output row per column (``column_name``)."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"sd{i}"),
                 F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
    wide = df.agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"mean{i}").alias("mean"),
                 F.col(f"sd{i}").alias("stddev"), F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
        for i, c in enumerate(cols)])).alias("s"))
    return stacked.select("s.*")


def preview(df: DataFrame, n: int = 5, order: Sequence[ColumnOrName] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` by ``order``."""
    return (df.orderBy(*order) if order else df).limit(n)


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not in ``b``; unlike an anti-join, NULL
    equals NULL here."""
    return a.subtract(b)
