"""Table maintenance: resetting namespaces and tables, defaults for omitted columns, update stamps and key
cascades -- the effects of DDL, triggers and ``ON UPDATE CASCADE`` written
as DataFrame operations."""

from __future__ import annotations

import uuid

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def reset_tables(spark: SparkSession, namespace: str, specs: Mapping[str, str], location: str,
                 drop: bool = True) -> list[str]:
    """Create ``namespace`` and one empty Parquet table per spec (name ->
    Spark DDL column list) under ``location``. With ``drop`` existing
    tables are dropped and created again, empty, in a new folder (earlier
    files are left as they are, never deleted); otherwise only missing
    tables are created. Returns the qualified table names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    names = []
    for table, ddl in specs.items():
        name = f"`{namespace}`.`{table}`"
        qualified = f"{namespace}.{table}"
        if drop and spark.catalog.tableExists(qualified):
            if spark.catalog.getTable(qualified).tableType != "EXTERNAL":
                raise ValueError(f"{qualified} is a managed table; refusing to drop it")
            spark.sql(f"DROP TABLE {name}")
        folder = f"{location.rstrip('/')}/{namespace}/{table}/{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION '{folder}'")
        names.append(f"{namespace}.{table}")
    return names


def apply_defaults(df: DataFrame, defaults: Mapping[str, Any], types: Mapping[str, str]) -> DataFrame:
    """Add each column that the input omits with its default value; a
    column that is present keeps its values, explicit NULLs included."""
    out = df
    for name, value in defaults.items():
        if name not in df.columns:
            out = out.withColumn(name, F.lit(value).cast(types[name]))
    return out


def stamp_updates(target: DataFrame, updates: DataFrame, keys: Sequence[str], as_of: Column,
                  stamp: str = "last_update") -> DataFrame:
    """Apply whole-row ``updates`` to ``target`` by key and set ``stamp`` to
    ``as_of`` on every updated row; other rows keep their stamp."""
    cols = [c for c in target.columns if c not in keys and c != stamp]
    u = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols]).withColumn("_hit", F.lit(True))
    joined = target.join(u, list(keys), "left")
    return joined.select(
        *keys, *[F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in cols],
        F.when(F.col("_hit"), as_of).otherwise(F.col(stamp)).alias(stamp)).select(*target.columns)


def cascade_keys(child: DataFrame, key_map: DataFrame, col: str, old: str = "old_key",
                 new: str = "new_key") -> DataFrame:
    """Carry changed parent keys to child rows: ``key_map`` holds
    (old, new) pairs; children of an unchanged parent keep their key."""
    m = key_map.select(F.col(old).alias("_old"), F.col(new).alias("_new"))
    joined = child.join(m, child[col] == m["_old"], "left")
    return joined.select(*[F.coalesce("_new", col).alias(col) if c == col else F.col(c) for c in child.columns])
