"""Data-quality checks. Parquet enforces no keys or constraints, so each
check is a query that returns the violations (or the counts) as rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.operators.relational import union_all


class EmptyTableError(ValueError):
    """Raised by a quality gate when a required table has no rows."""


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``row_count`` (0 when empty)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return union_all(*parts)


def require_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Quality gate: report every table's row count with ``passed``, then
    raise :class:`EmptyTableError` naming the first empty table in the
    given order. Returns the (small, materialised) report when all pass."""
    counts = table_counts(tables).withColumn("passed", F.col("row_count") > 0)
    rows = {r["table_name"]: r for r in counts.collect()}
    for name in tables:
        print(f"{name}: {rows[name]['row_count']} rows, {'passed' if rows[name]['passed'] else 'empty'}")
    for name in tables:
        if not rows[name]["passed"]:
            raise EmptyTableError(f"data quality check failed: table {name} has no rows")
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(
        [(n, rows[n]["row_count"], rows[n]["passed"]) for n in tables],
        "table_name STRING, row_count BIGINT, passed BOOLEAN")


def duplicate_keys(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values that occur more than once, with their counts."""
    return (df.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1)
              .select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
                      F.col(key).cast("string").alias("key_value"), "occurrences"))


def null_counts(table_name: str, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL count of each listed column, in one pass over the table."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])).alias("s"))
    return stacked.select(F.lit(table_name).alias("table_name"), "s.column_name",
                          F.col("s.null_rows").cast("long").alias("null_rows"))


def orphan_keys(relation: str, child: DataFrame, child_col: str,
                parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-NULL child key values with no parent row, with the number of
    child rows carrying each. Children are counted per key first, so the
    anti-join moves one row per distinct key, not one per child row."""
    per_key = (child.where(F.col(child_col).isNotNull())
                    .groupBy(child_col).agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(parent_col).alias("_parent")).where(F.col("_parent").isNotNull())
    missing = per_key.join(parents, per_key[child_col] == parents["_parent"], "left_anti")
    return missing.select(F.lit(relation).alias("relation"),
                          F.col(child_col).cast("long").alias("child_key"), "child_rows")


def rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows where each rule is false; a rule that is NULL (NULL input)
    passes. All rules of one table are counted in one pass."""
    wide = df.agg(*[F.count_if(F.coalesce(~rule, F.lit(False))).alias(f"_r{i}")
                    for i, rule in enumerate(rules.values())])
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").cast("long").alias("violations"))
        for i, name in enumerate(rules)])).alias("s"))
    return stacked.select("s.rule", "s.violations")


def schema_rows(spark: SparkSession, table_name: str, actual: StructType,
                expected: StructType) -> list[tuple]:
    """Rows comparing a table's schema with the expected one.

    Names compare case-insensitively. One row per column present on
    either side: (table_name, column_name, ordinal, actual_type,
    expected_type, ok).
    """
    exp = {f.name.lower(): f for f in expected.fields}
    act = {f.name.lower(): (i + 1, f) for i, f in enumerate(actual.fields)}
    rows = []
    for i, f in enumerate(actual.fields):
        e = exp.get(f.name.lower())
        et = e.dataType.simpleString() if e else None
        at = f.dataType.simpleString()
        rows.append((table_name, f.name, i + 1, at, et, et is not None and at == et))
    for f in expected.fields:
        if f.name.lower() not in act:
            rows.append((table_name, f.name, None, None, f.dataType.simpleString(), False))
    return rows


SCHEMA_REPORT_DDL = ("table_name STRING, column_name STRING, ordinal INT, actual_type STRING, "
                     "expected_type STRING, ok BOOLEAN")
