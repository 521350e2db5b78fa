"""Users over time, from the app's activity log: the users dimension with
history, monthly retention, exact daily listeners and a training table for
predicting cancellations. Times are UTC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.keys import to_bigint
from starmill.functions.time import utc_from_epoch_ms
from starmill.operators.windows import nearest_value
from starmill.plans.music import plays
from starmill.sources.tables import read_table

DAY_MS = 86_400_000
CANCELLATION_PAGE = "Cancellation Confirmation"


def user_history(log: DataFrame) -> DataFrame:
    """One row for each period in which a user's name, gender and level stayed
    the same from play to play, with its start, its end (the start of the
    user's next period, NULL for the last) and whether it is current.

    A user's plays at one instant give one state, the greatest of them by
    level, last name, first name and gender, so late or repeated rows change
    nothing. Neighbouring states are compared day by day and the days are then
    tied together, so no user's plays have to fit one task.
    """
    state = F.struct("level", F.col("lastName").alias("last_name"), F.col("firstName").alias("first_name"), "gender")
    states = (plays(log).where(F.col("ts").isNotNull()).select(to_bigint("userId").alias("user_id"), "ts", state.alias("state"))
              .where(F.col("user_id").isNotNull()).groupBy("user_id", "ts").agg(F.max("state").alias("state")))
    day = F.floor(F.col("ts") / DAY_MS)
    changes = (nearest_value(states, ["user_id"], "ts", "state", "before", day)
               .where(~F.col("state").eqNullSafe(F.col("before"))).drop("before"))
    periods = nearest_value(changes, ["user_id"], "ts", "ts", "next_ts", day, later=True)
    return periods.select("user_id", "state.first_name", "state.last_name", "state.gender", "state.level",
                          utc_from_epoch_ms("ts").alias("start_date"), utc_from_epoch_ms("next_ts").alias("end_date"),
                          F.col("next_ts").isNull().alias("is_current"))


def _known(log: DataFrame) -> DataFrame:
    return log.where(F.col("userId").isNotNull() & (F.col("userId") != ""))


def _month() -> Column:
    """First day of the event's month."""
    return F.trunc(utc_from_epoch_ms("ts"), "month")


def listener_retention(log: DataFrame) -> DataFrame:
    """How many of the users who began listening in a month listen in each
    later month. The log is read once and reduced to the months of each user;
    all else works on those."""
    months = _known(plays(log)).select("userId", _month().alias("month")).distinct()
    users = months.groupBy("userId").agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("months"))
    active = users.select("cohort_month", F.explode("months").alias("month"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("listeners"))
    # Everyone listens in the month they begin in, so month 0 counts the cohort.
    began = F.max(F.when(F.col("months_later") == 0, F.col("listeners"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", began)


def daily_active_users(log: DataFrame) -> DataFrame:
    """Exact number of distinct listening users per day."""
    return _known(plays(log)).groupBy(F.to_date(utc_from_epoch_ms("ts")).alias("day")).agg(
        F.count_distinct("userId").alias("listeners"))


def cancellation_training_data(log: DataFrame) -> DataFrame:
    """One row per user and month with activity: what the user did in that
    month alone, and whether they cancel in the next one (NULL in the log's
    last month, whose future is unknown). Users who cancelled before stay in."""
    on_page = lambda page: F.col("page") == page
    played = on_page("NextSong")
    monthly = _known(log).groupBy(F.col("userId").alias("user_id"), _month().alias("month")).agg(
        F.max(F.struct("ts", "level"))["level"].alias("level"),
        F.count_distinct(F.floor(F.col("ts") / DAY_MS)).alias("active_days"),
        F.count_distinct("sessionId").alias("sessions"), F.count_if(played).alias("plays"),
        F.count_distinct(F.when(played, F.col("artist"))).alias("artists"),
        F.count_if(on_page("Thumbs Up")).alias("thumbs_up"), F.count_if(on_page("Thumbs Down")).alias("thumbs_down"),
        F.count_if(on_page("Roll Advert")).alias("adverts"),
        F.coalesce(F.bool_or(on_page(CANCELLATION_PAGE)), F.lit(False)).alias("_cancels"))
    # A user has one row per month, so this window stays small.
    following = Window.partitionBy("user_id").orderBy("month")
    next_month = F.lead("month").over(following) == F.add_months("month", 1)
    cancels = F.coalesce(next_month & F.lead("_cancels").over(following), F.lit(False))
    last = log.agg(_month_of_latest().alias("_last"))  # one row
    return (monthly.withColumn("_next", cancels).join(F.broadcast(last))
                   .withColumn("cancels_next_month", F.when(F.col("month") < F.col("_last"), F.col("_next")))
                   .drop("_cancels", "_next", "_last"))


def _month_of_latest() -> Column:
    return F.trunc(utc_from_epoch_ms(F.max("ts")), "month")


# ---------------------------------------------------------------------- jobs

def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "activity_log")


def run_user_history_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users dimension with history: one row for each period with the same name, gender and level."""
    return user_history(_log(spark, source_dir))


def run_listener_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of the users who began listening in a month still listen in each later month."""
    return listener_retention(_log(spark, source_dir))


def run_daily_active_users_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact number of distinct listening users per day."""
    return daily_active_users(_log(spark, source_dir))


def run_cancellation_training_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each user did in a month, and whether they cancel in the next."""
    return cancellation_training_data(_log(spark, source_dir))


# ------------------------------------------------------------ reference SQL

USER_HISTORY_DIM_SQL = """
WITH p AS (
  SELECT TRY_CAST(userId AS BIGINT) AS user_id, ts, firstName, lastName, gender, level,
         row_number() OVER (PARTITION BY TRY_CAST(userId AS BIGINT), ts ORDER BY level DESC NULLS LAST,
           lastName DESC NULLS LAST, firstName DESC NULLS LAST, gender DESC NULLS LAST) AS rn
  FROM activity_log WHERE page = 'NextSong' AND TRY_CAST(userId AS BIGINT) IS NOT NULL),
s AS (SELECT *, lag({'a': level, 'b': lastName, 'c': firstName, 'd': gender}) OVER (PARTITION BY user_id ORDER BY ts) AS before
      FROM p WHERE rn = 1),
c AS (SELECT * FROM s WHERE before IS NULL OR level IS DISTINCT FROM before.a OR lastName IS DISTINCT FROM before.b
      OR firstName IS DISTINCT FROM before.c OR gender IS DISTINCT FROM before.d),
n AS (SELECT *, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS next_ts FROM c)
SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level, epoch_ms(ts) AS start_date,
       epoch_ms(next_ts) AS end_date, next_ts IS NULL AS is_current FROM n
"""

LISTENER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT userId, CAST(date_trunc('month', epoch_ms(ts)) AS DATE) AS month
           FROM activity_log WHERE page = 'NextSong' AND userId <> ''),
c AS (SELECT *, min(month) OVER (PARTITION BY userId) AS cohort_month FROM m),
s AS (SELECT cohort_month, count(DISTINCT userId) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_later, count(*) AS listeners,
       any_value(cohort_size) AS cohort_size FROM c JOIN s USING (cohort_month) GROUP BY 1, 2
"""

DAILY_ACTIVE_USERS_EXACT_SQL = """
SELECT CAST(epoch_ms(ts) AS DATE) AS day, count(DISTINCT userId) AS listeners
FROM activity_log WHERE page = 'NextSong' AND userId <> '' GROUP BY 1
"""

CANCELLATION_TRAINING_DATA_SQL = """
WITH l AS (SELECT *, CAST(date_trunc('month', epoch_ms(ts)) AS DATE) AS month FROM activity_log),
k AS (SELECT * FROM l WHERE userId <> ''),
g AS (SELECT userId AS user_id, month, count(DISTINCT CAST(epoch_ms(ts) AS DATE)) AS active_days,
             count(DISTINCT sessionId) AS sessions, count(*) FILTER (page = 'NextSong') AS plays,
             count(DISTINCT artist) FILTER (page = 'NextSong') AS artists,
             count(*) FILTER (page = 'Thumbs Up') AS thumbs_up, count(*) FILTER (page = 'Thumbs Down') AS thumbs_down,
             count(*) FILTER (page = 'Roll Advert') AS adverts FROM k GROUP BY 1, 2),
v AS (SELECT userId AS user_id, month, level,
             row_number() OVER (PARTITION BY userId, month ORDER BY ts DESC, level DESC NULLS LAST) AS rn FROM k)
SELECT g.user_id, g.month, v.level, active_days, sessions, plays, artists, thumbs_up, thumbs_down, adverts,
       CASE WHEN g.month < (SELECT max(month) FROM l) THEN EXISTS (
         SELECT 1 FROM k WHERE k.userId = g.user_id AND k.page = 'Cancellation Confirmation'
                         AND k.month = g.month + INTERVAL 1 MONTH) END AS cancels_next_month
FROM g JOIN v ON g.user_id = v.user_id AND g.month = v.month AND v.rn = 1
"""
