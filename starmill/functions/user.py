"""Extension points for a user's own Python functions. They run in Arrow
batches (vectorized pandas), never row by row; the library's own jobs use
built-in expressions only."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType


def map_column(fn: Callable[[pd.Series], pd.Series], return_type: DataType | str = StringType()):
    """Wrap a vectorized function (pandas Series in, Series out) as a column
    function; the default result type is text."""
    return F.pandas_udf(fn, return_type)


def sql_function(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series],
                 return_type: DataType | str = StringType()) -> Callable[..., Column]:
    """Register a vectorized function under ``name`` for use in SQL."""
    return spark.udf.register(name, F.pandas_udf(fn, return_type))


def map_records(df: DataFrame, fn: Callable[[str], dict | None], col: str, out: str,
                value_type: DataType = StringType()) -> DataFrame:
    """Apply a per-record parser that returns a dict (or None) and keep its
    result as a map column; runs over Arrow batches with ``mapInPandas``."""
    schema = StructType([*df.schema.fields, StructField(out, MapType(StringType(), value_type))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = pdf.copy()
            pdf[out] = [None if v is None else fn(v) for v in pdf[col]]
            yield pdf

    return df.mapInPandas(run, schema)
