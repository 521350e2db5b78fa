"""Clickstream analysis of the app activity log: plays by hour, user
phases around downgrades, plays between home-page visits, page coverage,
top artists, and summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.time import utc_from_epoch_ms
from starmill.operators.basic import describe_columns
from starmill.operators.ranking import top_k, top_with_ties
from starmill.operators.windows import count_marked_at_or_after
from starmill.plans.music import plays
from starmill.sources.tables import read_table

DOWNGRADE_PAGE = "Submit Downgrade"
HOME_PAGE = "Home"
# Per-user running counts are computed in hour buckets of the event time, so
# a very active user is spread over many tasks.
HOUR_MS = 3_600_000
PLAY_OR_HOME = ["NextSong", HOME_PAGE]


def plays_by_hour(log: DataFrame) -> DataFrame:
    """Plays per UTC hour of the day, in hour order."""
    hour = F.hour(utc_from_epoch_ms("ts")).cast("int").alias("hour")
    return (plays(log).groupBy(hour).agg(F.count(F.lit(1)).alias("plays")).orderBy("hour"))


def user_downgrade_phases(log: DataFrame) -> DataFrame:
    """Each event of a known user labelled with the number of that user's
    downgrades at or after it; events sharing an instant share a phase."""
    known = log.where(F.col("userId").isNotNull() & (F.col("userId") != ""))
    known = known.select(F.col("userId").alias("user_id"), "ts", "page", "level")
    return count_marked_at_or_after(
        known, ["user_id"], "ts", F.col("page") == DOWNGRADE_PAGE, "phase",
        bucket=F.floor(F.col("ts") / HOUR_MS))


def plays_between_home_visits(log: DataFrame) -> DataFrame:
    """Mean number of plays per stretch between home-page visits.

    Each play's stretch is the number of the user's home visits at or after
    it; stretches without plays do not count. NULL and empty user ids are
    groups of their own.
    """
    rows = log.where(F.col("page").isin(PLAY_OR_HOME)).select("userId", "ts", "page")
    phased = count_marked_at_or_after(
        rows, ["userId"], "ts", F.col("page") == HOME_PAGE, "period",
        bucket=F.floor(F.col("ts") / HOUR_MS))
    per_stretch = (phased.where(F.col("page") == "NextSong")
                         .groupBy("userId", "period").agg(F.count(F.lit(1)).alias("n")))
    return per_stretch.agg(F.avg(F.col("n").cast("double")).alias("avg_plays"))


def pages_unseen_by_guest(log: DataFrame) -> DataFrame:
    """Distinct pages never visited under the empty user id."""
    pages = log.where(F.col("page").isNotNull()).select("page").distinct()
    guest = log.where(F.col("userId") == "").select("page").distinct()
    return pages.join(guest, "page", "left_anti")


def distinct_female_users(log: DataFrame) -> DataFrame:
    """Number of distinct known user ids seen with gender ``F``."""
    female = log.where((F.col("gender") == "F") & F.col("userId").isNotNull() & (F.col("userId") != ""))
    return female.agg(F.count_distinct("userId").alias("female_users"))


def artist_play_counts(log: DataFrame) -> DataFrame:
    return (plays(log).where(F.col("artist").isNotNull())
                      .groupBy("artist").agg(F.count(F.lit(1)).alias("plays")))


def most_played_artists(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` artists with the most plays, ties by name."""
    return top_k(artist_play_counts(log), [F.col("plays").desc(), F.col("artist").asc()], k)


def top_artist_with_ties(log: DataFrame) -> DataFrame:
    """Every artist whose play count equals the highest one."""
    return top_with_ties(artist_play_counts(log), "plays")


def title_play_counts(log: DataFrame) -> DataFrame:
    """Plays per song title, titles compared exactly as written."""
    return (plays(log).where(F.col("song").isNotNull())
                      .groupBy("song").agg(F.count(F.lit(1)).alias("plays")))


SUMMARY_COLUMNS = ("itemInSession", "length", "registration", "sessionId", "status", "ts")


def log_column_summary(log: DataFrame, cols=SUMMARY_COLUMNS) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the activity
    log's numeric columns, one output row per column."""
    return describe_columns(log, cols)


def approx_daily_listeners(log: DataFrame, log_entries: int = 14) -> DataFrame:
    """Approximate distinct listening users per UTC day, in one pass.

    A theta sketch per day, merged across partitions, is exact while a day has
    fewer listeners than the sketch has entries (``2 ** log_entries``) and
    within about one percent beyond that.
    """
    listened = plays(log).where(F.col("userId").isNotNull() & (F.col("userId") != ""))
    return listened.groupBy(F.to_date(utc_from_epoch_ms("ts")).alias("day")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("userId", log_entries)).cast("long").alias("listeners"))


def play_sessions(log: DataFrame) -> DataFrame:
    """One row per (user id text, session id) with plays: number of plays,
    distinct songs, first and last play time (UTC) and seconds listened.
    Sessions are short, so exact distinct counts per session stay cheap."""
    p = plays(log).select("userId", "sessionId", "song", "length", utc_from_epoch_ms("ts").alias("t"))
    return p.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("song").alias("distinct_songs"),
        F.min("t").alias("first_play"), F.max("t").alias("last_play"),
        F.sum("length").alias("listened_seconds"))


# ---------------------------------------------------------------------- jobs

def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "activity_log")


def run_plays_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return plays_by_hour(_log(spark, source_dir))


def run_user_downgrade_phases(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_downgrade_phases(_log(spark, source_dir))


def run_plays_between_home_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return plays_between_home_visits(_log(spark, source_dir))


def run_pages_unseen_by_guest(spark: SparkSession, source_dir: str) -> DataFrame:
    return pages_unseen_by_guest(_log(spark, source_dir))


def run_distinct_female_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_female_users(_log(spark, source_dir))


def run_most_played_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return most_played_artists(_log(spark, source_dir))


def run_top_artist_with_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_artist_with_ties(_log(spark, source_dir))


def run_title_play_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return title_play_counts(_log(spark, source_dir))


def run_log_column_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return log_column_summary(_log(spark, source_dir))


def run_play_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return play_sessions(_log(spark, source_dir))


def run_approx_daily_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_listeners(_log(spark, source_dir))


# ------------------------------------------------------------ reference SQL

PLAYS_BY_HOUR_SQL = """
SELECT CAST(hour(epoch_ms(ts)) AS INT) AS hour, count(*) AS plays
FROM activity_log WHERE page = 'NextSong' GROUP BY 1 ORDER BY 1
"""

USER_DOWNGRADE_PHASES_SQL = """
SELECT userId AS user_id, ts, page, level,
       sum(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END) OVER (
         PARTITION BY userId ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS phase
FROM activity_log WHERE userId IS NOT NULL AND userId <> ''
"""

PLAYS_BETWEEN_HOME_VISITS_SQL = """
WITH r AS (
  SELECT userId, page,
         sum(CASE WHEN page = 'Home' THEN 1 ELSE 0 END) OVER (
           PARTITION BY userId ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM activity_log WHERE page IN ('NextSong', 'Home')),
c AS (SELECT userId, period, count(*) AS n FROM r WHERE page = 'NextSong' GROUP BY 1, 2)
SELECT avg(CAST(n AS DOUBLE)) AS avg_plays FROM c
"""

PAGES_UNSEEN_BY_GUEST_SQL = """
SELECT DISTINCT page FROM activity_log WHERE page IS NOT NULL
EXCEPT SELECT DISTINCT page FROM activity_log WHERE userId = ''
"""

DISTINCT_FEMALE_USERS_SQL = """
SELECT count(DISTINCT userId) AS female_users FROM activity_log
WHERE gender = 'F' AND userId IS NOT NULL AND userId <> ''
"""

MOST_PLAYED_ARTISTS_SQL = """
SELECT artist, count(*) AS plays FROM activity_log
WHERE page = 'NextSong' AND artist IS NOT NULL
GROUP BY artist ORDER BY plays DESC, artist LIMIT 10
"""

TOP_ARTIST_WITH_TIES_SQL = """
WITH c AS (SELECT artist, count(*) AS plays FROM activity_log
           WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY artist)
SELECT artist, plays FROM c WHERE plays = (SELECT max(plays) FROM c)
"""

TITLE_PLAY_COUNTS_SQL = """
SELECT song, count(*) AS plays FROM activity_log
WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY song
"""

LOG_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM activity_log"
    for c in SUMMARY_COLUMNS)

PLAY_SESSIONS_SQL = """
SELECT userId AS user_id, sessionId AS session_id, count(*) AS plays, count(DISTINCT song) AS distinct_songs,
       min(epoch_ms(ts)) AS first_play, max(epoch_ms(ts)) AS last_play, sum(length) AS listened_seconds
FROM activity_log WHERE page = 'NextSong' GROUP BY 1, 2
"""
