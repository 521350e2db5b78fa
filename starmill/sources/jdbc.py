"""Relational tables over JDBC: partitioned parallel reads and batched
appends, replacing row-at-a-time cursor I/O.

A read is split into ``num_partitions`` range queries on a numeric column,
so executors fetch in parallel; a write is appended in batches per task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None, num_partitions: int = 8,
                    properties: Mapping[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table``; with ``partition_column`` and its bounds the read is
    split into ``num_partitions`` parallel range queries."""
    props = {"fetchsize": str(fetch_size), **dict(properties or {})}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=props)


def append_jdbc_table(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
                      max_connections: int | None = None, properties: Mapping[str, str] | None = None) -> None:
    """Append ``df`` to ``table`` in batched inserts, at most
    ``max_connections`` tasks writing at once when given."""
    props = {"batchsize": str(batch_size), **dict(properties or {})}
    out = df.coalesce(max_connections) if max_connections else df
    out.write.mode("append").jdbc(url, table, properties=props)
