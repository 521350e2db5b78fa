"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.session import run_folder

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet under the shared checkpoint folder and read
    back: computed once, and safe when an executor is lost. Shuffle files that
    only served the writing go with it instead of filling the disks."""
    spark = frame.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.unset(_DROP_SHUFFLES) if before is None else spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)


def buckets_for(docs: DataFrame, bytes_each: int = 16 << 20) -> int:
    """How many buckets spread what the texts of ``docs`` give rise to, so that
    a bucket stays small whatever the size of the corpus."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(8, -(-size // bytes_each))


def limit_batches(docs: DataFrame, rows: int = 1000) -> None:
    """Hand Python tasks at most ``rows`` texts at once from now on. The default
    of 10,000 suits narrow rows; with long texts it fills an executor's memory."""
    setting, conf = "spark.sql.execution.arrow.maxRecordsPerBatch", docs.sparkSession.conf
    if not 0 < int(conf.get(setting)) <= rows:
        conf.set(setting, str(rows))


def bounded_sample(frame: DataFrame, rows: int, total: int, *key: str) -> DataFrame:
    """At most ``rows`` rows of ``frame``, the same in every run, picked by a hash
    of ``key``. ``total`` is about how many rows there are: only the share that is
    needed leaves the tasks, however many tasks there are."""
    place = F.xxhash64(*key)
    return frame.where(F.pmod(place, F.lit(max(total // rows, 1))) == 0).orderBy(place, *key).limit(rows)
