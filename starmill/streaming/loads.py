"""Streaming jobs over the activity log.

* :func:`incremental_play_load` -- new activity rows become hashed play
  facts in an append-only Parquet table. The file sink and the checkpoint
  together make each row land exactly once across restarts.
* :func:`hourly_plays` -- running play counts per UTC clock hour. There is
  no watermark, so rows however late still count in their own hour.
* :func:`user_levels` -- a users table kept from the changes of every micro-batch; the
  newest level wins by event time, so late rows never override newer ones.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql import functions as F

from starmill.functions.keys import to_bigint
from starmill.functions.time import utc_from_epoch_ms
from starmill.plans.music import plays, songplays_hashed
from starmill.session import run_folder
from starmill.sources.schemas import table_schema
from starmill.sources.tables import read_table, table_path

HOURLY_PLAYS_DDL = "window_start TIMESTAMP_NTZ, plays BIGINT"
USER_LEVELS_DDL = "user_id BIGINT, first_name STRING, last_name STRING, gender STRING, level STRING"


def stream_path(path: str) -> str:
    """``path`` as a one-alternative glob (``.../{name}``), which the file
    stream source accepts both for a folder of files and for one file."""
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}" if "{" not in name else path


def activity_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The activity log at ``path`` (one file, or a folder of files that
    grows over time) as a stream with its declared schema."""
    reader = spark.readStream.schema(table_schema("activity_log"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def _run(writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start the stream: load what is there and end, or go on once a minute."""
    if not available_now:
        return writer.trigger(processingTime="1 minute").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()  # raises if the stream failed
    return query


def _append_updates(updates: DataFrame, batch_id: int, path: str) -> None:
    """Store the rows that a micro-batch changed, marked with its number. A batch
    that is run again adds the same rows once more, which changes nothing."""
    updates.withColumn("batch", F.lit(batch_id)).write.mode("append").parquet(path)


def newest_rows(spark: SparkSession, path: str, key: str, schema: str) -> DataFrame:
    """The row of each key from the last micro-batch that changed it; no rows
    before the first one has ended."""
    try:
        updates = spark.read.schema(f"{schema}, batch BIGINT").parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    columns = [c for c in updates.columns if c not in (key, "batch")]
    newest = updates.groupBy(key).agg(F.max_by(F.struct(*columns), "batch").alias("row"))
    return newest.select(key, "row.*")


def incremental_play_load(spark: SparkSession, log_path: str, catalog: DataFrame, out: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> DataFrame | StreamingQuery:
    """Stream activity rows into hashed play facts (stream-static left join
    with the catalog) appended to Parquet at ``out``. Repeated input rows still
    give repeated facts. Returns the facts table, or the running stream if it is
    to go on (``available_now`` off)."""
    stream = activity_stream(spark, log_path, max_files_per_trigger)
    facts = songplays_hashed(stream, catalog)
    writer = (facts.writeStream.format("parquet").option("path", out)
                   .option("checkpointLocation", checkpoint).outputMode("append"))
    query = _run(writer, available_now)
    return spark.read.parquet(out) if available_now else query


def hourly_plays(spark: SparkSession, log_path: str, out: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame | StreamingQuery:
    """Running count of plays per UTC hour, each change kept at
    ``out``; returns the current counts, or the running stream."""
    stream = activity_stream(spark, log_path, max_files_per_trigger)
    hour = F.floor(F.col("ts") / 3_600_000)
    counts = plays(stream).groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("plays"))
    updates = counts.select(utc_from_epoch_ms(F.col("hour") * 3_600_000).alias("window_start"), "plays")
    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                     .foreachBatch(lambda df, batch_id: _append_updates(df, batch_id, out)))
    query = _run(writer, available_now)
    return newest_rows(spark, out, "window_start", HOURLY_PLAYS_DDL) if available_now else query


def user_levels(spark: SparkSession, log_path: str, out: str, checkpoint: str,
                max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame | StreamingQuery:
    """Users table kept current from the stream: level of the latest play
    (``paid`` wins a tie), other attributes from the earliest play. Returns the table, or the running stream."""
    stream = activity_stream(spark, log_path, max_files_per_trigger)
    p = plays(stream).withColumn("user_id", to_bigint("userId")).where(F.col("user_id").isNotNull())
    users = p.groupBy("user_id").agg(
        F.max(F.struct("ts", (F.col("level") == "paid").alias("paid"), "level")).alias("latest"),
        F.min(F.struct("ts", "lastName", "firstName", "gender")).alias("first"))
    updates = users.select("user_id", F.col("first.firstName").alias("first_name"),
                           F.col("first.lastName").alias("last_name"), F.col("first.gender").alias("gender"),
                           F.col("latest.level").alias("level"))
    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                     .foreachBatch(lambda df, batch_id: _append_updates(df, batch_id, out)))
    query = _run(writer, available_now)
    return newest_rows(spark, out, "user_id", USER_LEVELS_DDL) if available_now else query


# ---------------------------------------------------------------------- jobs

def run_incremental_play_load(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_folder(spark, "incremental_plays")
    catalog = read_table(spark, source_dir, "song_catalog")
    return incremental_play_load(spark, table_path(source_dir, "activity_log"), catalog,
                                 f"{root}/songplays", f"{root}/_checkpoint")


def run_streaming_hourly_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the activity log into running play counts per UTC hour."""
    root = run_folder(spark, "hourly_plays")
    return hourly_plays(spark, table_path(source_dir, "activity_log"), f"{root}/table", f"{root}/_checkpoint")


def run_streaming_user_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the activity log into a users table holding each user's latest level."""
    root = run_folder(spark, "user_levels")
    return user_levels(spark, table_path(source_dir, "activity_log"), f"{root}/table", f"{root}/_checkpoint")


# ------------------------------------------------------------ reference SQL

STREAMING_HOURLY_PLAYS_SQL = """
SELECT date_trunc('hour', epoch_ms(ts)) AS window_start, count(*) AS plays
FROM activity_log WHERE page = 'NextSong' GROUP BY 1
"""
