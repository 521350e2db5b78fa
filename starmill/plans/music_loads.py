"""End-to-end loads of the music star schema (songs, artists, users, time,
songplays) in four styles that differ on purpose:

* ``upsert``: keyed inserts -- songs and artists keep the first record,
  users keep their latest level, one fact per play event.
* ``warehouse``: stage both inputs, then set-based inserts; facts are
  matched plays made distinct and numbered.
* ``lake``: partitioned Parquet -- songs by year and artist, time and
  facts by year and month.
* ``hourly``: restage, append facts, delete-then-load dimensions, then a
  quality gate that fails on any empty table.

Each load writes its tables into a database and returns the stored row
count of each table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmill.functions.time import utc_from_epoch_ms
from starmill.operators.quality import require_rows
from starmill.plans.events import load_event_staging
from starmill.plans.music import (artists_dim, artists_first_wins, plays, songplays_distinct,
                                  songplays_hashed, songplays_lookup, songplays_matched, songs_dim,
                                  songs_first_wins, time_dim, time_table, users_dim_distinct,
                                  users_latest_level)
from starmill.session import run_database
from starmill.sources.tables import read_table
from starmill.sources.writers import append_rows, replace_partitioned, replace_table, written_counts

STAR_TABLES = ("songs", "artists", "users", "time", "songplays")


def _counts(spark: SparkSession, tables: dict[str, DataFrame | Observation]) -> DataFrame:
    return written_counts(spark, {t: tables[t] for t in STAR_TABLES})


def upsert_star_load(spark: SparkSession, catalog: DataFrame, log: DataFrame, database: str) -> DataFrame:
    """Keyed load. Each run starts from empty tables, the catalog loads before
    the log, and keys decide what survives: first record for songs, artists and
    time; latest level for users."""
    t = {}
    t["songs"] = replace_table(songs_first_wins(catalog), f"{database}.songs")
    t["artists"] = replace_table(artists_first_wins(catalog), f"{database}.artists")
    t["users"] = replace_table(users_latest_level(log), f"{database}.users")
    t["time"] = replace_table(time_dim(log, weekday="monday0"), f"{database}.time")
    t["songplays"] = replace_table(songplays_lookup(log, catalog), f"{database}.songplays")
    return _counts(spark, t)


def _staged_as_log(staged: DataFrame) -> DataFrame:
    """Staged events under the raw column names the fact builders use."""
    return staged.select(
        "artist", "auth", F.col("first_name").alias("firstName"), "gender",
        F.col("item_in_session").alias("itemInSession"), F.col("last_name").alias("lastName"),
        "length", "level", "location", "method", "page", "registration",
        F.col("session_id").alias("sessionId"), "song", "status", "ts",
        F.col("user_agent").alias("userAgent"), F.col("user_id").cast("string").alias("userId"))


def warehouse_star_load(spark: SparkSession, catalog: DataFrame, log: DataFrame, database: str) -> DataFrame:
    """Stage both inputs in full, then build the star with set-based
    inserts. Facts load before time, whose rows are the distinct start
    times of the stored facts (weekday Sunday=0)."""
    staging_events, _ = load_event_staging(log, database)
    staging_songs = replace_table(catalog, f"{database}.staging_songs")
    t = {}
    t["songplays"] = replace_table(songplays_distinct(_staged_as_log(staging_events), staging_songs), f"{database}.songplays")
    users = (staging_events.where((F.col("page") == "NextSong") & F.col("user_id").isNotNull())
             .select("user_id", "first_name", "last_name", "gender", "level").distinct())
    t["users"] = replace_table(users, f"{database}.users")
    t["songs"] = replace_table(songs_dim(staging_songs), f"{database}.songs")
    t["artists"] = replace_table(artists_dim(staging_songs), f"{database}.artists")
    t["time"] = replace_table(time_table(t["songplays"].select("start_time").distinct(), weekday="sunday0"), f"{database}.time")
    return _counts(spark, t)


def lake_star_load(spark: SparkSession, catalog: DataFrame, log: DataFrame, database: str) -> DataFrame:
    """Five Parquet tables; each write replaces the table's earlier rows. Songs
    are partitioned by year and artist, time and facts by year and month. Songs
    have a file for each partition and are counted while these are written."""
    t = {"songs": Observation()}
    replace_partitioned(songs_dim(catalog), f"{database}.songs", ["year", "artist_id"], many_small=True, rows=t["songs"])
    t["artists"] = replace_table(artists_dim(catalog), f"{database}.artists")
    t["users"] = replace_table(users_dim_distinct(log), f"{database}.users")
    t["time"] = replace_partitioned(time_dim(log), f"{database}.time", ["year", "month"])
    t["songplays"] = replace_partitioned(songplays_matched(log, catalog), f"{database}.songplays", ["year", "month"], in_order=True)
    return _counts(spark, t)


def hourly_star_load(spark: SparkSession, catalog: DataFrame, log: DataFrame, database: str) -> DataFrame:
    """Scheduled load: empty and reload staging, append fact rows, delete
    then load each dimension, and fail if any of the five tables is empty. Time
    rows are the start times of the fact rows, not deduplicated."""
    staging_events, _ = load_event_staging(log, database)
    staging_songs = replace_table(catalog, f"{database}.staging_songs")
    t = {}
    facts = songplays_hashed(_staged_as_log(staging_events), staging_songs)
    t["songplays"] = append_rows(facts, f"{database}.songplays")
    users = (staging_events.where(F.col("page") == "NextSong")
             .select("user_id", "first_name", "last_name", "gender", "level").distinct())
    t["users"] = replace_table(users, f"{database}.users")
    t["songs"] = replace_table(songs_dim(staging_songs), f"{database}.songs")
    t["artists"] = replace_table(artists_dim(staging_songs), f"{database}.artists")
    t["time"] = replace_table(time_table(t["songplays"].select("start_time"), weekday="sunday0"), f"{database}.time")
    require_rows({name: t[name] for name in STAR_TABLES})
    return _counts(spark, t)


PROFILES = {
    "upsert": upsert_star_load,
    "warehouse": warehouse_star_load,
    "lake": lake_star_load,
    "hourly": hourly_star_load,
}


def build_music_star(spark: SparkSession, catalog: DataFrame, log: DataFrame, database: str,
                     profile: str = "lake") -> DataFrame:
    """Stage, build the five tables, write and check them in the chosen
    style; returns the row count of each table."""
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; choose one of {sorted(PROFILES)}")
    return PROFILES[profile](spark, catalog, log, database)


# ---------------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, "song_catalog"), read_table(spark, source_dir, "activity_log")


def run_upsert_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return upsert_star_load(spark, *_inputs(spark, source_dir), run_database(spark, "upsert_star"))


def run_warehouse_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_star_load(spark, *_inputs(spark, source_dir), run_database(spark, "warehouse_star"))


def run_lake_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake_star_load(spark, *_inputs(spark, source_dir), run_database(spark, "lake_star"))


def run_hourly_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly_star_load(spark, *_inputs(spark, source_dir), run_database(spark, "hourly_star"))


# ------------------------------------------------------------ reference SQL

_PLAYS = "(SELECT * FROM activity_log WHERE page = 'NextSong')"

UPSERT_STAR_LOAD_SQL = f"""
SELECT 'songs' AS table_name, count(DISTINCT song_id) AS row_count FROM song_catalog
UNION ALL SELECT 'artists', count(DISTINCT artist_id) FROM song_catalog
UNION ALL SELECT 'users', count(DISTINCT TRY_CAST(userId AS BIGINT)) FROM {_PLAYS}
UNION ALL SELECT 'time', count(DISTINCT ts) FROM {_PLAYS}
UNION ALL SELECT 'songplays', count(*) FROM {_PLAYS}
"""

_WAREHOUSE_FACTS = f"""
SELECT DISTINCT epoch_ms(p.ts) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id, p.level,
       c.song_id, c.artist_id, p.sessionId, p.location, p.userAgent
FROM {_PLAYS} p JOIN song_catalog c ON c.title = p.song AND c.artist_name = p.artist
"""

WAREHOUSE_STAR_LOAD_SQL = f"""
SELECT 'songs' AS table_name, count(*) AS row_count FROM
  (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
UNION ALL SELECT 'artists', count(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location,
  artist_latitude, artist_longitude FROM song_catalog)
UNION ALL SELECT 'users', count(*) FROM (SELECT DISTINCT TRY_CAST(userId AS BIGINT), firstName,
  lastName, gender, level FROM {_PLAYS} WHERE TRY_CAST(userId AS BIGINT) IS NOT NULL)
UNION ALL SELECT 'time', count(DISTINCT start_time) FROM ({_WAREHOUSE_FACTS})
UNION ALL SELECT 'songplays', count(*) FROM ({_WAREHOUSE_FACTS})
"""

LAKE_STAR_LOAD_SQL = f"""
SELECT 'songs' AS table_name, count(*) AS row_count FROM
  (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
UNION ALL SELECT 'artists', count(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location,
  artist_latitude, artist_longitude FROM song_catalog)
UNION ALL SELECT 'users', count(*) FROM (SELECT DISTINCT userId, firstName, lastName, gender, level
  FROM {_PLAYS} WHERE userId IS NOT NULL AND userId <> '')
UNION ALL SELECT 'time', count(DISTINCT ts) FROM {_PLAYS}
UNION ALL SELECT 'songplays', count(*) FROM {_PLAYS} p JOIN
  (SELECT DISTINCT title, artist_name, song_id, artist_id FROM song_catalog) c
  ON c.title = p.song AND c.artist_name = p.artist
"""

HOURLY_STAR_LOAD_SQL = f"""
WITH f AS (
  SELECT 1 FROM {_PLAYS} l LEFT JOIN song_catalog c
    ON c.title = l.song AND c.artist_name = l.artist AND round(c.duration) = round(l.length))
SELECT 'songs' AS table_name, count(*) AS row_count FROM
  (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
UNION ALL SELECT 'artists', count(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location,
  artist_latitude, artist_longitude FROM song_catalog)
UNION ALL SELECT 'users', count(*) FROM (SELECT DISTINCT TRY_CAST(userId AS BIGINT), firstName,
  lastName, gender, level FROM {_PLAYS})
UNION ALL SELECT 'time', count(*) FROM f
UNION ALL SELECT 'songplays', count(*) FROM f
"""
