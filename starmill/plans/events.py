"""Query-first tables and typed staging of the activity log.

A query-first table holds one keyed copy of the data per access path
(session + item, user + session, song); a later write under the same key
replaces an earlier one. The staging load types raw events and quarantines
rows that cannot be typed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.keys import to_bigint
from starmill.functions.time import utc_from_epoch_ms
from starmill.operators.keyed import last_write_wins
from starmill.session import run_database
from starmill.sources.readers import read_json_tree, stage_json_paths
from starmill.sources.schemas import TABLE_DDL, table_schema
from starmill.sources.tables import read_table
from starmill.sources.writers import replace_table, write_csv, write_query_table, written_counts



def consolidate_events(log: DataFrame) -> DataFrame:
    """Rows that name an artist, reduced to eleven typed columns."""
    rows = log.where(F.col("artist").isNotNull() & (F.col("artist") != ""))
    return rows.select(
        "artist", F.col("firstName").alias("first_name"), "gender",
        F.col("itemInSession").cast("bigint").alias("item_in_session"),
        F.col("lastName").alias("last_name"), F.col("length").cast("float").alias("length"),
        "level", "location", F.col("sessionId").cast("bigint").alias("session_id"), "song",
        to_bigint("userId").alias("user_id"))


def session_songs(events: DataFrame) -> DataFrame:
    """Keyed by (session_id, item_in_session): artist, song and length.
    Write order is not recorded, so the greatest (artist, song, length)
    stands for the last write."""
    rows = events.select("session_id", "item_in_session", "artist", "song", "length")
    return last_write_wins(rows, ["session_id", "item_in_session"], ["artist", "song", "length"])


def user_songs(events: DataFrame) -> DataFrame:
    """Keyed by (user_id, session_id, item_in_session): the songs a user
    played in a session, with the user's name."""
    rows = events.where(F.col("user_id").isNotNull()).select(
        "user_id", "session_id", "item_in_session", "artist", "song", "first_name", "last_name")
    return last_write_wins(rows, ["user_id", "session_id", "item_in_session"],
                           ["artist", "song", "first_name", "last_name"])


def song_listeners(events: DataFrame) -> DataFrame:
    """Keyed by (song, user_id): one name per user id that played a song."""
    rows = events.where(F.col("user_id").isNotNull()).select("song", "user_id", "first_name", "last_name")
    return last_write_wins(rows, ["song", "user_id"], ["first_name", "last_name"])


# Partition key and clustering columns of each table. Files are bucketed on
# the last column of the partition key: equal keys stay together, and Spark
# skips the other buckets, which it does for a single bucket column only.
QUERY_TABLE_LAYOUT = {
    "session_songs": (["session_id"], ["item_in_session"]),
    "user_songs": (["user_id", "session_id"], ["item_in_session"]),
    "song_listeners": (["song"], ["user_id"]),
}

# A bucket holds about this many rows; small tables have the least number.
ROWS_PER_BUCKET = 2_000_000
LEAST_BUCKETS = 8

QUERY_TABLE_BUILDERS = {
    "session_songs": session_songs,
    "user_songs": user_songs,
    "song_listeners": song_listeners,
}


def key_lookup(table: DataFrame, **key) -> DataFrame:
    """Rows of a query table for a partition key (and optionally a
    clustering prefix), in clustering order."""
    cond = F.lit(True)
    for name, value in key.items():
        cond = cond & (F.col(name) == F.lit(value))
    layouts = [columns for columns in QUERY_TABLE_LAYOUT.values() if set(columns[0]) <= set(key) <= set(sum(columns, []))]
    rows = table.where(cond)
    return rows.orderBy(*layouts[0][1]) if layouts else rows


def session_lookups(session_songs_table: DataFrame, keys: Sequence[tuple[int, int | None]]) -> DataFrame:
    """What was heard in each session of ``keys``, or at one position of it.

    A key is (session id, item), or (session id, None) for the whole session.
    Rows come in order of session and item, each once; keys that fit nothing
    give no rows. The sessions are a plain filter on the table's bucket
    column, so only files that can hold them are opened.
    """
    session, item = F.col("session_id"), F.col("item_in_session")
    whole = [s for s, i in keys if i is None]
    places = [F.struct(F.lit(s).cast("bigint"), F.lit(i).cast("bigint")) for s, i in keys if i is not None]
    asked = session.isin([s for s, _ in keys]) & (session.isin(whole) | F.struct(session, item).isin(places))
    return session_songs_table.where(asked).orderBy("session_id", "item_in_session")


def session_item(session_songs_table: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    """Artist, song and length played at one position of a session."""
    return key_lookup(session_songs_table, session_id=session_id, item_in_session=item_in_session) \
        .select("artist", "song", "length")


def session_playlist(user_songs_table: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """Artist, song and user name of a user's session, in item order."""
    return (key_lookup(user_songs_table, user_id=user_id, session_id=session_id)
            .orderBy("item_in_session").select("artist", "song", "first_name", "last_name"))


def song_listener_names(song_listeners_table: DataFrame, song: str) -> DataFrame:
    """One name per user id that played ``song``, in user id order."""
    return (key_lookup(song_listeners_table, song=song).orderBy("user_id")
            .select("user_id", "first_name", "last_name"))


def store_query_table(name: str, events: DataFrame, database: str, rows: int) -> DataFrame:
    """Build query table ``name`` from consolidated events and store it in
    ``database``, replacing an earlier one; ``rows`` is about the number of events
    and decides the number of buckets."""
    key, clustering = QUERY_TABLE_LAYOUT[name]
    return write_query_table(QUERY_TABLE_BUILDERS[name](events), f"{database}.{name}",
                             max(LEAST_BUCKETS, -(-rows // ROWS_PER_BUCKET)), key[-1], [*key, *clustering])


def load_event_query_tables(spark: SparkSession, log: DataFrame, database: str) -> DataFrame:
    """Consolidate events, export them as CSV (header, every field quoted),
    read the CSV back with its declared schema and store the three keyed
    query tables from it. Returns the row count of each written table; a
    rerun replaces all four."""
    events = write_csv(consolidate_events(log), f"{database}.events_csv")
    tables = {"events_csv": events}
    for name in QUERY_TABLE_BUILDERS:
        tables[name] = store_query_table(name, events, database, log.count())
    return written_counts(spark, tables)


# ------------------------------------------------------------------ staging

STAGED_COLUMNS = ("artist", "auth", "first_name", "gender", "item_in_session", "last_name", "length",
                  "level", "location", "method", "page", "registration", "session_id", "song",
                  "status", "ts", "event_time", "user_agent", "user_id")


def stage_events(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw events into (staged, quarantined).

    Rows with NULL ``ts``, ``sessionId`` or ``page`` cannot be staged and go
    to quarantine unchanged. Staged rows get snake_case names, a numeric
    user id (NULL when the text is not an integer) and the event time as a
    UTC timestamp next to the epoch milliseconds.
    """
    ok = F.col("ts").isNotNull() & F.col("sessionId").isNotNull() & F.col("page").isNotNull()
    staged = log.where(ok).select(
        "artist", "auth", F.col("firstName").alias("first_name"), "gender",
        F.col("itemInSession").alias("item_in_session"), F.col("lastName").alias("last_name"),
        "length", "level", "location", "method", "page", "registration",
        F.col("sessionId").alias("session_id"), "song", "status", "ts",
        utc_from_epoch_ms("ts").alias("event_time"), F.col("userAgent").alias("user_agent"),
        to_bigint("userId").alias("user_id"))
    quarantined = log.where(~ok)
    return staged, quarantined


def load_event_staging(log: DataFrame, database: str) -> tuple[DataFrame, dict]:
    """Replace the staging and quarantine tables and return the staged table
    read back, with both counts."""
    staged, quarantined = stage_events(log)
    staging = replace_table(staged, f"{database}.staging_events")
    quarantine = replace_table(quarantined, f"{database}.quarantine_events")
    counts = {"staged": staging.count(), "quarantined": quarantine.count()}
    print(f"staged {counts['staged']} events, quarantined {counts['quarantined']}")
    return staging, counts


# Where each column of the activity log stands in a line's JSON object.
EVENT_PATHS = {name: (f"$.{name}", kind) for name, kind in map(str.split, TABLE_DDL["activity_log"].split(", "))}


def load_raw_json(spark: SparkSession, event_files: str, song_files: str, database: str) -> tuple[DataFrame, DataFrame]:
    """Stage JSON lines from two folder trees, events by path and songs by
    field name, into typed tables that replace those of an earlier run.
    Events that cannot be typed go to quarantine. Returns both stored tables."""
    staged, _ = load_event_staging(stage_json_paths(spark, event_files, EVENT_PATHS), database)
    songs = read_json_tree(spark, song_files, table_schema("song_catalog"))
    return staged, replace_table(songs, f"{database}.staging_songs")


# ---------------------------------------------------------------------- jobs

def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "activity_log")


def run_events_consolidated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity rows that name an artist, reduced to eleven typed columns."""
    return consolidate_events(_log(spark, source_dir))


def _stored_query_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    log = _log(spark, source_dir)
    return store_query_table(name, consolidate_events(log), run_database(spark, name), log.count())


def run_session_songs_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the query table keyed by session and item position."""
    return _stored_query_table(spark, source_dir, "session_songs")


def run_user_songs_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the query table keyed by user, session and item position."""
    return _stored_query_table(spark, source_dir, "user_songs")


def run_song_listeners_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the query table keyed by song title and user id."""
    return _stored_query_table(spark, source_dir, "song_listeners")


def run_event_query_tables_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export consolidated events as CSV, read them back and store the three keyed query tables."""
    return load_event_query_tables(spark, _log(spark, source_dir), run_database(spark, "event_query_tables"))


# Looked up by the registered job: one position of a session, and a whole session.
LOOKUP_KEYS = ((338, 4), (182, None))


def run_session_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer what was heard in a session, or at one position of it, from the stored session table."""
    return session_lookups(_stored_query_table(spark, source_dir, "session_songs"), LOOKUP_KEYS)


def run_event_staging_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage raw activity events into a typed table, quarantining rows that cannot be typed."""
    staged, _ = load_event_staging(_log(spark, source_dir), run_database(spark, "event_staging"))
    return staged.select(*STAGED_COLUMNS)


# ------------------------------------------------------------ reference SQL

_CONSOLIDATED = """
SELECT artist, firstName AS first_name, gender, itemInSession AS item_in_session,
       lastName AS last_name, CAST(length AS FLOAT) AS length, level, location,
       sessionId AS session_id, song, TRY_CAST(userId AS BIGINT) AS user_id
FROM activity_log WHERE artist IS NOT NULL AND artist <> ''
"""

EVENTS_CONSOLIDATED_SQL = _CONSOLIDATED

SESSION_SONGS_TABLE_SQL = f"""
SELECT session_id, item_in_session, artist, song, length FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id, item_in_session
         ORDER BY artist DESC NULLS LAST, song DESC NULLS LAST, length DESC NULLS LAST) AS rn
  FROM ({_CONSOLIDATED})) WHERE rn = 1
"""

USER_SONGS_TABLE_SQL = f"""
SELECT user_id, session_id, item_in_session, artist, song, first_name, last_name FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, session_id, item_in_session
         ORDER BY artist DESC NULLS LAST, song DESC NULLS LAST, first_name DESC NULLS LAST,
                  last_name DESC NULLS LAST) AS rn
  FROM ({_CONSOLIDATED}) WHERE user_id IS NOT NULL) WHERE rn = 1
"""

SONG_LISTENERS_TABLE_SQL = f"""
SELECT song, user_id, first_name, last_name FROM (
  SELECT *, row_number() OVER (PARTITION BY song, user_id
         ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST) AS rn
  FROM ({_CONSOLIDATED}) WHERE user_id IS NOT NULL) WHERE rn = 1
"""

SESSION_LOOKUPS_SQL = f"""
SELECT * FROM ({SESSION_SONGS_TABLE_SQL})
WHERE (session_id = 338 AND item_in_session = 4) OR session_id = 182 ORDER BY session_id, item_in_session
"""

EVENT_QUERY_TABLES_LOAD_SQL = f"""
SELECT 'events_csv' AS table_name, count(*) AS row_count FROM ({_CONSOLIDATED})
UNION ALL SELECT 'session_songs', count(*) FROM ({SESSION_SONGS_TABLE_SQL})
UNION ALL SELECT 'user_songs', count(*) FROM ({USER_SONGS_TABLE_SQL})
UNION ALL SELECT 'song_listeners', count(*) FROM ({SONG_LISTENERS_TABLE_SQL})
"""

EVENT_STAGING_LOAD_SQL = """
SELECT artist, auth, firstName AS first_name, gender, itemInSession AS item_in_session,
       lastName AS last_name, length, level, location, method, page, registration,
       sessionId AS session_id, song, status, ts, epoch_ms(ts) AS event_time,
       userAgent AS user_agent, TRY_CAST(userId AS BIGINT) AS user_id
FROM activity_log WHERE ts IS NOT NULL AND sessionId IS NOT NULL AND page IS NOT NULL
"""
