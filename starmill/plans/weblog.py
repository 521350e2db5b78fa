"""Web-server access logs in Common Log Format: parse raw lines into typed
fields (bad lines are flagged and kept, never fatal), then rank hosts,
paths and response sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.time import epoch
from starmill.operators.ranking import top_k
from starmill.session import run_database
from starmill.sources.tables import read_table
from starmill.sources.writers import replace_table

# host identd user [dd/MMM/yyyy:HH:mm:ss +hhmm] "METHOD path[ PROTOCOL]" status size
ACCESS_LINE = (r'^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] '
               r'"(\S+) (\S+)(?: (\S+))?" (\d{3}) (\d+|-)\z')

ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

FIELDS = ("host", "client_identd", "user_id", "date_time", "method", "endpoint", "protocol",
          "status", "size")


def _utc_event_time(date_time: Column) -> Column:
    """``dd/MMM/yyyy:HH:mm:ss +hhmm`` as a UTC wall-clock timestamp: the
    offset-aware parse gives the instant, which is placed on the zone-less
    epoch, so the session time zone plays no part. NULL for text that is
    not a real date."""
    instant = F.try_to_timestamp(date_time, F.lit(ACCESS_TIME_FORMAT))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch())


def parse_access_log(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per input line (repeats kept) with the nine fields, typed
    status and size (``-`` is 0), the event time in UTC and ``is_valid``.
    A line that does not match -- or whose timestamp is not a real date --
    keeps only ``raw`` and ``is_valid = false``.

    The line pattern runs once per line: a match is rewritten into
    tab-separated fields (a matching line holds no tab, so the rewrite
    always differs from the line) and split; a line that does not match
    comes back unchanged.
    """
    # The rewrite comes out of a one-element explode: a later filter on
    # the parsed fields cannot be pushed below the generator that produces
    # them, so the pattern is evaluated exactly once per line instead of
    # being copied into every predicate that uses a field.
    rewritten = lines.select(F.col(col).alias("raw"), F.explode(F.array(F.regexp_replace(
        F.col(col), ACCESS_LINE, "\t".join(f"${i}" for i in range(1, 10))))).alias("_rewritten"))
    split = rewritten.select("raw", (F.col("_rewritten") != F.col("raw")).alias("_m"),
                             F.split("_rewritten", "\t").alias("_parts"))
    with_fields = split.select("raw", "_m", *[
        F.when(F.col("_m"), F.get(F.col("_parts"), i)).alias(f"_{n}") for i, n in enumerate(FIELDS)])
    typed = with_fields.withColumn("_t", _utc_event_time(F.col("_date_time")))
    valid = F.coalesce(F.col("_m") & F.col("_t").isNotNull(), F.lit(False))
    keep = lambda c: F.when(valid, c)
    size = F.col("_size")
    return typed.select(
        keep(F.col("_host")).alias("host"),
        keep(F.col("_client_identd")).alias("client_identd"),
        keep(F.col("_user_id")).alias("user_id"),
        keep(F.col("_date_time")).alias("date_time"),
        keep(F.col("_method")).alias("method"),
        keep(F.col("_endpoint")).alias("endpoint"),
        keep(F.when(F.col("_protocol") != "", F.col("_protocol"))).alias("protocol"),
        keep(F.col("_status").cast("int")).alias("response_code"),
        keep(F.when(size == "-", F.lit(0).cast("long")).otherwise(size.try_cast("long"))).alias("content_size"),
        keep(F.col("_t")).alias("event_time"),
        valid.alias("is_valid"),
        F.col("raw"))


def malformed_count(parsed: DataFrame) -> DataFrame:
    """Number of lines that did not parse."""
    return parsed.agg(F.count_if(~F.col("is_valid")).alias("malformed_lines"))


def _valid(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("is_valid"))


def top_hosts(parsed: DataFrame, k: int = 10) -> DataFrame:
    counts = _valid(parsed).groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, [F.col("requests").desc(), F.col("host").asc()], k)


def top_endpoints(parsed: DataFrame, k: int = 10) -> DataFrame:
    counts = _valid(parsed).groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, [F.col("requests").desc(), F.col("endpoint").asc()], k)


def largest_responses(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest responses by numeric size; equal lines may repeat."""
    best = top_k(_valid(parsed), [F.col("content_size").desc(), F.col("raw").asc()], k)
    return best.select("host", "endpoint", "response_code", "content_size")


VISIT_GAP_MINUTES = 30


def web_visits(parsed: DataFrame) -> DataFrame:
    """The valid requests of each host grouped into visits; one that comes
    more than 30 minutes after the one before it begins a new visit.

    Requests within one half hour of the clock are never further apart than
    that, so they are summed first, before the shuffle: even the busiest host
    then has at most 48 rows a day. Those stretches are merged by Spark's
    session windows, each open until just after its last request plus the gap.
    """
    gap = VISIT_GAP_MINUTES * 60
    seconds = F.timestamp_diff("SECOND", epoch(), F.col("event_time"))
    stretches = _valid(parsed).groupBy("host", F.floor(seconds / gap).alias("half_hour")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"),
        F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("bytes"))
    length = F.timestamp_diff("MICROSECOND", F.col("first"), F.col("last")) + gap * 1_000_000 + 1
    open_for = F.make_interval(secs=length.cast("decimal(18,0)") * F.lit("0.000001").cast("decimal(7,6)"))
    return (stretches.groupBy("host", F.session_window("first", open_for))
                     .agg(F.min("first").alias("visit_start"), F.max("last").alias("visit_end"),
                          F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
                     .drop("session_window"))


# ---------------------------------------------------------------------- jobs

def _parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_access_log(read_table(spark, source_dir, "access_log"))


def run_access_log_parse(spark, source_dir):
    """Parse every access-log line into a table of typed fields, flagging and counting lines that do not parse."""
    parsed = replace_table(_parsed(spark, source_dir), f"{run_database(spark, 'access_log')}.requests")
    print(f"{malformed_count(parsed).first()[0]} malformed lines")
    return parsed


def run_top_hosts(spark, source_dir):
    """The ten hosts that sent the most valid requests."""
    return top_hosts(_parsed(spark, source_dir))


def run_top_endpoints(spark, source_dir):
    """The ten most requested paths among valid lines."""
    return top_endpoints(_parsed(spark, source_dir))


def run_largest_responses(spark, source_dir):
    return largest_responses(_parsed(spark, source_dir))


def run_web_visits(spark, source_dir):
    """Group the web server's requests into visits per host."""
    return web_visits(_parsed(spark, source_dir))


# ------------------------------------------------------------ reference SQL

_RE = ACCESS_LINE.replace("'", "''")

ACCESS_LOG_PARSE_SQL = f"""
WITH x AS (
  SELECT value AS raw, regexp_matches(value, '{_RE}') AS m,
         try_strptime(regexp_extract(value, '{_RE}', 4), '%d/%b/%Y:%H:%M:%S %z') AS t
  FROM access_log),
y AS (SELECT *, m AND t IS NOT NULL AS ok FROM x)
SELECT CASE WHEN ok THEN regexp_extract(raw, '{_RE}', 1) END AS host,
       CASE WHEN ok THEN regexp_extract(raw, '{_RE}', 2) END AS client_identd,
       CASE WHEN ok THEN regexp_extract(raw, '{_RE}', 3) END AS user_id,
       CASE WHEN ok THEN regexp_extract(raw, '{_RE}', 4) END AS date_time,
       CASE WHEN ok THEN regexp_extract(raw, '{_RE}', 5) END AS method,
       CASE WHEN ok THEN regexp_extract(raw, '{_RE}', 6) END AS endpoint,
       CASE WHEN ok THEN nullif(regexp_extract(raw, '{_RE}', 7), '') END AS protocol,
       CASE WHEN ok THEN CAST(regexp_extract(raw, '{_RE}', 8) AS INT) END AS response_code,
       CASE WHEN ok THEN CASE WHEN regexp_extract(raw, '{_RE}', 9) = '-' THEN 0
            ELSE TRY_CAST(regexp_extract(raw, '{_RE}', 9) AS BIGINT) END END AS content_size,
       CASE WHEN ok THEN CAST(timezone('UTC', t) AS TIMESTAMP) END AS event_time,
       coalesce(ok, false) AS is_valid, raw
FROM y
"""

TOP_HOSTS_SQL = f"""
SELECT host, count(*) AS requests FROM ({ACCESS_LOG_PARSE_SQL}) WHERE is_valid
GROUP BY host ORDER BY requests DESC, host LIMIT 10
"""

TOP_ENDPOINTS_SQL = f"""
SELECT endpoint, count(*) AS requests FROM ({ACCESS_LOG_PARSE_SQL}) WHERE is_valid
GROUP BY endpoint ORDER BY requests DESC, endpoint LIMIT 10
"""

LARGEST_RESPONSES_SQL = f"""
SELECT host, endpoint, response_code, content_size FROM ({ACCESS_LOG_PARSE_SQL}) WHERE is_valid
ORDER BY content_size DESC, raw LIMIT 10
"""

WEB_VISITS_SQL = f"""
WITH l AS (SELECT host, event_time, content_size FROM ({ACCESS_LOG_PARSE_SQL}) WHERE is_valid),
b AS (SELECT *, lag(event_time) OVER (PARTITION BY host ORDER BY event_time) AS before FROM l),
v AS (SELECT *, sum(CASE WHEN event_time - before <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
             OVER (PARTITION BY host ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS visit FROM b)
SELECT host, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS requests,
       CAST(sum(content_size) AS BIGINT) AS bytes FROM v GROUP BY host, visit
"""
