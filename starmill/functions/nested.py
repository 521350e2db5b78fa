"""Nested data: struct fields, arrays of structs, JSON text and maps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def struct_fields(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Add columns from nested paths (``data.title``); a path through an
    array of structs yields the array of that field."""
    return df.withColumns({name: F.col(path) for name, path in paths.items()})


def parse_json_column(df: DataFrame, col: str, schema: StructType | str, out: str | None = None) -> DataFrame:
    """Parse JSON text into a struct with a declared schema; malformed text
    gives NULL."""
    return df.withColumn(out or col, F.from_json(col, schema, {"mode": "PERMISSIVE"}))


def map_to_columns(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """One column per map key; a missing key gives NULL."""
    return df.withColumns({k: F.try_element_at(F.col(col), F.lit(k)) for k in keys})


def explode_array(df: DataFrame, col: str, out: str | None = None, position: str | None = None) -> DataFrame:
    """One row per array element; empty and NULL arrays give no rows. With
    ``position`` a 1-based element position is added."""
    rest = [c for c in df.columns if c != col]
    if position:
        return df.select(*rest, F.posexplode(col).alias("_pos", out or col)).withColumn(
            position, F.col("_pos") + 1).drop("_pos")
    return df.select(*rest, F.explode(col).alias(out or col))
