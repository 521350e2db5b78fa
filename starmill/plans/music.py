"""Music streaming star schema: song, artist, user and time dimensions and
the play facts, built from the song catalog and the app activity log.

Four load styles give different answers on purpose (see ``starmill.plans.
music_loads``): a keyed row-by-row load, a set-based warehouse load, a
data-lake load and a scheduled hourly load. Their building blocks live here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.keys import session_time_hash, to_bigint
from starmill.functions.time import (epoch_seconds, time_parts, utc_from_epoch_ms,
                                     utc_from_epoch_ms_whole_seconds)
from starmill.operators.keyed import first_wins
from starmill.operators.numbering import distinct_blocks, sequence_key, unique_id
from starmill.operators.relational import lookup_first
from starmill.session import run_database
from starmill.sources.tables import read_table
from starmill.sources.writers import replace_partitioned

PLAY_PAGE = "NextSong"

FACT_COLUMNS = ("songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent")


def plays(log: DataFrame) -> DataFrame:
    """Activity rows that are song plays; repeated rows stay separate plays."""
    return log.where(F.col("page") == PLAY_PAGE)


# ---------------------------------------------------------------- dimensions

def songs_dim(catalog: DataFrame) -> DataFrame:
    """Distinct song records, values unchanged."""
    return catalog.select("song_id", "title", "artist_id", "year", "duration").distinct()


def songs_first_wins(catalog: DataFrame) -> DataFrame:
    """One row per song id; the record that sorts first by (title,
    artist_id, year, duration) wins, standing in for the first insert."""
    songs = catalog.select("song_id", "title", "artist_id", "year", "duration")
    return first_wins(songs, ["song_id"], ["title", "artist_id", "year", "duration"])


def artists_dim(catalog: DataFrame) -> DataFrame:
    """Distinct artist records with location and coordinates, unchanged."""
    return catalog.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
    ).distinct()


def artists_first_wins(catalog: DataFrame) -> DataFrame:
    """One row per artist id, the first record by (name, location,
    latitude, longitude) winning; missing coordinates are stored as 0.0."""
    artists = catalog.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))
    picked = first_wins(artists, ["artist_id"], ["name", "location", "latitude", "longitude"])
    return picked.fillna(0.0, subset=["latitude", "longitude"])


def users_dim_distinct(log: DataFrame) -> DataFrame:
    """Distinct user attribute combinations seen on plays by known users;
    a user who changed level or surname gets one row per combination."""
    p = plays(log).where(F.col("userId").isNotNull() & (F.col("userId") != ""))
    return p.select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level").distinct()


def users_latest_level(log: DataFrame) -> DataFrame:
    """One row per numeric user id: the level of the latest play (``paid``
    wins a tie), the other attributes from the earliest play.

    Both picks are ordinary aggregates, combined on the map side, so a user
    with a very large share of the plays does not overload one task.
    """
    p = plays(log).withColumn("user_id", to_bigint("userId")).where(F.col("user_id").isNotNull())
    users = p.groupBy("user_id").agg(
        F.max_by(F.col("level"), F.struct("ts", (F.col("level") == "paid"))).alias("level"),
        F.min(F.struct("ts", "lastName", "firstName", "gender")).alias("_first"))
    return users.select(
        "user_id", F.col("_first.firstName").alias("first_name"),
        F.col("_first.lastName").alias("last_name"), F.col("_first.gender").alias("gender"), "level")


def time_table(start_times: DataFrame, weekday: str = "sunday1") -> DataFrame:
    """Calendar parts of each ``start_time`` row."""
    parts = time_parts("start_time", weekday)
    return start_times.select("start_time", *[c.cast("int").alias(n) for n, c in parts.items()])


def time_dim(log: DataFrame, weekday: str = "sunday1") -> DataFrame:
    """One row per distinct play instant, with its calendar parts."""
    instants = plays(log).select("ts").distinct()
    return time_table(instants.select(utc_from_epoch_ms("ts").alias("start_time")), weekday)


# --------------------------------------------------------------------- facts

def _catalog_songs(catalog: DataFrame) -> DataFrame:
    return catalog.select("title", "artist_name", "song_id", "artist_id").distinct()


def songplays_lookup(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """One fact row per play. Each play looks up the catalog on title,
    artist and exact duration; the smallest matching song id is taken (so
    a play never fans out) and unmatched plays keep NULL ids. Ids 1..N."""
    p = plays(log)
    found = lookup_first(p, catalog, on=[("song", "title"), ("artist", "artist_name"),
                                         ("length", "duration")],
                         take=["song_id", "artist_id"], order=["song_id"])
    facts = found.select(
        epoch_seconds("ts").alias("start_time"), F.col("userId").alias("user_id"), "level",
        "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"))
    return sequence_key(facts, "songplay_id", start=1).select(*FACT_COLUMNS)


def songplays_distinct(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays matched to every catalog record with the same title and artist
    (duration ignored), made distinct, then numbered 0..N-1.

    A title can have very many records, so plays are made distinct and numbered
    before they meet them: each play gets a number for every record of its title.
    Only records listed under several names can give a row twice; their rows are
    made distinct after the join.
    """
    p = plays(log).select(
        utc_from_epoch_ms("ts").alias("start_time"), to_bigint("userId").alias("user_id"), "level",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"), "song", "artist")
    record, name = ["song_id", "artist_id"], ["song", "artist"]
    songs = _catalog_songs(catalog).select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), *record) \
        .withColumn("once", F.count(F.lit(1)).over(Window.partitionBy(*record)) == 1)
    sizes = songs.groupBy(*name).agg(F.count_if("once").alias("n_once"), F.count_if(~F.col("once")).alias("n_more"))
    matched, n_rows = distinct_blocks(p.join(sizes, name), "first_id", "n_once")
    place = F.row_number().over(Window.partitionBy(*name).orderBy(*record)) - 1
    rows = matched.join(songs.where("once").select(*name, *record, place.alias("place")), name).withColumn(
        "songplay_id", F.col("first_id") + F.col("place"))
    more = matched.where("n_more > 0").join(songs.where(~F.col("once")), name).select(*FACT_COLUMNS[1:]).distinct()
    return rows.select(*FACT_COLUMNS).union(sequence_key(more, "songplay_id", start=n_rows).select(*FACT_COLUMNS))


def songplays_matched(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays joined to every distinct catalog (song_id, artist_id) with the
    same title and artist; unmatched plays drop, several matches fan out.
    Adds year and month of the start time for partitioning.

    A title can have very many records, so the rows are never moved after they
    fan out. Plays meet the records of their title month by month: the merge join
    leaves the rows in the order of year and month, ready to be stored by them.
    """
    p = plays(log).select(
        utc_from_epoch_ms("ts").alias("start_time"), F.col("userId").alias("user_id"), "level", F.col("sessionId").alias("session_id"),
        "location", F.col("userAgent").alias("user_agent"), "song", "artist")
    p = p.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))
    name = ["song", "artist"]
    songs = _catalog_songs(catalog).withColumnsRenamed({"title": "song", "artist_name": "artist"})
    monthly = p.select("year", "month", *name).distinct().join(songs, name)
    rows = p.join(monthly.hint("merge"), ["year", "month", *name])
    return unique_id(rows, "songplay_id").select(*FACT_COLUMNS, "year", "month")


def songplays_hashed(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every play, left-joined to every catalog record (repeats included)
    with equal title, artist and duration rounded to whole seconds. The id
    is the MD5 of session id and start second, so fan-out repeats it."""
    p = plays(log)
    c = catalog.select("title", "artist_name", "duration", "song_id", "artist_id")
    cond = ((p["song"] == c["title"]) & (p["artist"] == c["artist_name"])
            & (F.round(p["length"], 0) == F.round(c["duration"], 0)))
    joined = p.join(c, cond, "left")
    start = utc_from_epoch_ms_whole_seconds("ts")
    return joined.select(
        session_time_hash("sessionId", start).alias("songplay_id"), start.alias("start_time"),
        to_bigint("userId").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))


def songs_missing_from_catalog(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Played songs, by artist and title as written, that the catalog lacks,
    with their number of plays and the id of the catalog song that differs
    only in case or outer spaces (the smallest if there are several). Plays are
    counted per song before any join."""
    played = (plays(log).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
              .groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays")))
    exact = catalog.select(F.col("artist_name").alias("artist"), F.col("title").alias("song"))
    plain = lambda c: F.lower(F.trim(c))
    near = catalog.groupBy(plain("artist_name").alias("_artist"), plain("title").alias("_song")).agg(
        F.min("song_id").alias("near_song_id"))
    missing = played.join(exact, ["artist", "song"], "left_anti")
    return (missing.join(near, (plain("artist") == near["_artist"]) & (plain("song") == near["_song"]), "left")
                   .select("artist", "song", "plays", "near_song_id"))


# ---------------------------------------------------------------------- jobs

def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "activity_log")


def _catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "song_catalog")


def run_songs_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return songs_dim(_catalog(spark, source_dir))


def run_songs_first_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    return songs_first_wins(_catalog(spark, source_dir))


def run_artists_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return artists_dim(_catalog(spark, source_dir))


def run_users_dim_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    return users_dim_distinct(_log(spark, source_dir))


def run_users_latest_level(spark: SparkSession, source_dir: str) -> DataFrame:
    return users_latest_level(_log(spark, source_dir))


def run_time_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return time_dim(_log(spark, source_dir))


def run_songplays_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return songplays_lookup(_log(spark, source_dir), _catalog(spark, source_dir))


def run_songplays_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    return songplays_distinct(_log(spark, source_dir), _catalog(spark, source_dir))


def run_songplays_matched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched plays, stored by year and month and read back."""
    rows = songplays_matched(_log(spark, source_dir), _catalog(spark, source_dir))
    stored = replace_partitioned(rows, f"{run_database(spark, 'songplays_matched')}.songplays", ["year", "month"], in_order=True)
    return stored.select(*rows.columns)


def run_songplays_hashed(spark: SparkSession, source_dir: str) -> DataFrame:
    return songplays_hashed(_log(spark, source_dir), _catalog(spark, source_dir))


def run_songs_missing_from_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Played songs that the catalog lacks, with the catalog song that differs only in case or outer spaces."""
    return songs_missing_from_catalog(_log(spark, source_dir), _catalog(spark, source_dir))


# ------------------------------------------------------------ reference SQL

SONGS_DIM_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog
"""

SONGS_FIRST_WINS_SQL = """
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title NULLS FIRST,
         artist_id NULLS FIRST, year NULLS FIRST, duration NULLS FIRST) AS rn
  FROM song_catalog) WHERE rn = 1
"""

ARTISTS_DIM_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog
"""

USERS_DIM_DISTINCT_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM activity_log
WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
"""

USERS_LATEST_LEVEL_SQL = """
WITH p AS (
  SELECT TRY_CAST(userId AS BIGINT) AS user_id, * FROM activity_log
  WHERE page = 'NextSong' AND TRY_CAST(userId AS BIGINT) IS NOT NULL),
lvl AS (
  SELECT user_id, level, row_number() OVER (PARTITION BY user_id
         ORDER BY ts DESC, (level = 'paid') DESC) AS rn FROM p),
fst AS (
  SELECT user_id, firstName, lastName, gender, row_number() OVER (PARTITION BY user_id
         ORDER BY ts, lastName NULLS FIRST, firstName NULLS FIRST, gender NULLS FIRST) AS rn FROM p)
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM fst f JOIN lvl l ON f.user_id = l.user_id
WHERE f.rn = 1 AND l.rn = 1
"""

TIME_DIM_SQL = """
SELECT start_time, CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
       CAST(weekofyear(start_time) AS INT) AS week, CAST(month(start_time) AS INT) AS month,
       CAST(year(start_time) AS INT) AS year, CAST(dayofweek(start_time) + 1 AS INT) AS weekday
FROM (SELECT DISTINCT epoch_ms(ts) AS start_time FROM activity_log WHERE page = 'NextSong')
"""

SONGPLAYS_HASHED_SQL = """
SELECT md5(CAST(l.sessionId AS VARCHAR) || strftime(l.st, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       l.st AS start_time, TRY_CAST(l.userId AS BIGINT) AS user_id, l.level, c.song_id, c.artist_id,
       l.sessionId AS session_id, l.location, l.userAgent AS user_agent
FROM (SELECT *, epoch_ms((ts // 1000) * 1000) AS st FROM activity_log WHERE page = 'NextSong') l
LEFT JOIN song_catalog c
  ON c.title = l.song AND c.artist_name = l.artist AND round(c.duration) = round(l.length)
"""

# The fact rows without their ids, which any assignment may fill.
SONGPLAYS_LOOKUP_ROWS_SQL = """
SELECT l.ts / 1000.0 AS start_time, l.userId AS user_id, l.level, m.song_id, m.artist_id,
       l.sessionId AS session_id, l.location, l.userAgent AS user_agent
FROM (SELECT * FROM activity_log WHERE page = 'NextSong') l
LEFT JOIN (SELECT title, artist_name, duration, min(song_id) AS song_id,
                  arg_min(artist_id, song_id) AS artist_id
           FROM song_catalog GROUP BY 1, 2, 3) m
  ON m.title = l.song AND m.artist_name = l.artist AND m.duration = l.length
"""

SONGPLAYS_DISTINCT_ROWS_SQL = """
SELECT DISTINCT epoch_ms(l.ts) AS start_time, TRY_CAST(l.userId AS BIGINT) AS user_id, l.level,
       c.song_id, c.artist_id, l.sessionId AS session_id, l.location, l.userAgent AS user_agent
FROM (SELECT * FROM activity_log WHERE page = 'NextSong') l
JOIN song_catalog c ON c.title = l.song AND c.artist_name = l.artist
"""

SONGPLAYS_MATCHED_ROWS_SQL = """
SELECT epoch_ms(l.ts) AS start_time, l.userId AS user_id, l.level, c.song_id, c.artist_id,
       l.sessionId AS session_id, l.location, l.userAgent AS user_agent,
       CAST(year(epoch_ms(l.ts)) AS INT) AS year, CAST(month(epoch_ms(l.ts)) AS INT) AS month
FROM (SELECT * FROM activity_log WHERE page = 'NextSong') l
JOIN (SELECT DISTINCT title, artist_name, song_id, artist_id FROM song_catalog) c
  ON c.title = l.song AND c.artist_name = l.artist
"""

SONGS_MISSING_FROM_CATALOG_SQL = """
WITH p AS (SELECT artist, song, count(*) AS plays FROM activity_log
           WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2)
SELECT artist, song, plays, (SELECT min(song_id) FROM song_catalog WHERE lower(trim(title, ' ')) = lower(trim(song, ' '))
                             AND lower(trim(artist_name, ' ')) = lower(trim(artist, ' '))) AS near_song_id
FROM p WHERE NOT EXISTS (SELECT 1 FROM song_catalog WHERE title = song AND artist_name = artist)
"""
