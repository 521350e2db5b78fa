"""Loading named tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.sources.schemas import TABLE_DDL, table_schema


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str,
               declared: bool = True) -> DataFrame:
    """Read table ``name`` stored as ``<source_dir>/<name>.parquet``.

    Known raw tables are read with their declared schema (no inference,
    types checked by the Parquet reader); others with the stored schema.
    Column pruning and filter pushdown happen when the plan runs.
    """
    reader = spark.read
    if declared and name in TABLE_DDL:
        reader = reader.schema(table_schema(name))
    return reader.parquet(table_path(source_dir, name))


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source_dir, n) for n in names]
