"""Bike-share trips: station traffic, rider cohorts, per-bike facts,
stations per city, the trip marts load and a repeatable monthly backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.time import epoch
from starmill.operators.quality import require_rows
from starmill.operators.windows import running_sum_rows
from starmill.session import run_database
from starmill.sources.tables import read_table
from starmill.sources.writers import replace_partitions, replace_table, written_counts


def station_traffic(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station id, for ids that have both, one
    row per spelling of the departure station name. Both counts are
    aggregated before they are joined to the names."""
    deps = trips.groupBy(F.col("from_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("num_departures"))
    arrs = trips.groupBy(F.col("to_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("num_arrivals"))
    names = trips.select(F.col("from_station_id").alias("station_id"),
                         F.col("from_station_name").alias("station_name")).distinct()
    return (names.join(deps, "station_id").join(arrs, "station_id")
                 .select("station_id", "station_name", "num_departures", "num_arrivals"))


OLDER = "older"
YOUNGER = "younger"


def rider_cohorts(trips: DataFrame) -> DataFrame:
    """Trips of older riders (0 < birth year <= 1945) and younger riders
    (birth year > 2000); other trips are left out."""
    by = F.col("birthyear")
    cohort = F.when((by > 0) & (by <= 1945), F.lit(OLDER)).when(by > 2000, F.lit(YOUNGER))
    return (trips.select("trip_id", "birthyear", cohort.alias("cohort"))
                 .where(F.col("cohort").isNotNull()))


def cohort_extremes(trips: DataFrame) -> DataFrame:
    """Earliest birth year among older riders, latest among younger ones;
    an empty cohort has no row."""
    agg = rider_cohorts(trips).groupBy("cohort").agg(F.min("birthyear").alias("lo"),
                                                     F.max("birthyear").alias("hi"))
    return agg.select("cohort", F.when(F.col("cohort") == OLDER, F.col("lo")).otherwise(F.col("hi"))
                      .cast("int").alias("birthyear"))


def lifetime_rides(trips: DataFrame) -> DataFrame:
    """Trips per bike, repeated rows included."""
    return trips.groupBy("bikeid").agg(F.count(F.lit(1)).alias("rides"))


def city_station_counts(stations: DataFrame) -> DataFrame:
    """Stations per city (exact text)."""
    return stations.groupBy("city").agg(F.count(F.lit(1)).alias("station_count"))


def fact_summary(df: DataFrame, group: str, fact: str) -> DataFrame:
    """``max_<fact>``, ``min_<fact>`` and ``average_<fact>`` per group."""
    return df.groupBy(group).agg(
        F.max(fact).alias(f"max_{fact}"), F.min(fact).alias(f"min_{fact}"),
        F.avg(F.col(fact).cast("double")).alias(f"average_{fact}"))


def bike_duration_facts(trips: DataFrame) -> DataFrame:
    """Longest, shortest and mean trip duration of each bike."""
    return fact_summary(trips, "bikeid", "tripduration")


def station_daily_flows(trips: DataFrame) -> DataFrame:
    """Departures (by start day) and arrivals (by end day) per station and
    day, with the net inflow -- the view used to rebalance bikes. Both
    movements are stacked and counted in one aggregation, no join."""
    moves = (trips.select(F.col("from_station_id").alias("station_id"), F.to_date("start_time").alias("day"),
                          F.lit(1).alias("departure"), F.lit(0).alias("arrival"))
                  .unionByName(trips.select(F.col("to_station_id").alias("station_id"),
                                            F.to_date("end_time").alias("day"),
                                            F.lit(0).alias("departure"), F.lit(1).alias("arrival"))))
    return moves.groupBy("station_id", "day").agg(
        F.sum("departure").cast("long").alias("departures"), F.sum("arrival").cast("long").alias("arrivals"),
        (F.sum("arrival") - F.sum("departure")).cast("long").alias("net_inflow"))


def peak_trips_underway(trips: DataFrame) -> DataFrame:
    """The most trips underway at once on each day, and the first moment of
    the day with that many. A trip counts from its start up to, but not
    including, its end; equal rows are one trip.

    Starts and ends are first summed per moment. The running total is taken
    day by day, each day beginning with what the days before it left underway,
    so no task sees more than one day's moments.
    """
    ridden = trips.distinct().where(F.col("end_time") > F.col("start_time"))
    changes = ridden.select(F.inline(F.array(
        F.struct(F.col("start_time").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("end_time").alias("moment"), F.lit(-1).alias("change")))))
    # Every day has its midnight, also one on which no trip starts or ends.
    days = ridden.agg(F.sequence(F.to_date(F.min("start_time")), F.to_date(F.max("end_time"))).alias("days"))
    midnights = days.select(F.explode("days").alias("day")).select(F.col("day").cast("timestamp_ntz").alias("moment"), F.lit(0).alias("change"))
    moments = changes.unionByName(midnights).groupBy("moment").agg(F.sum("change").alias("change"))
    day = F.to_date("moment")
    underway = running_sum_rows(moments, [], ["moment"], {"underway": F.col("change")}, day)
    earliest_peak = F.struct("underway", -F.timestamp_diff("MICROSECOND", epoch(), F.col("moment")))
    return underway.groupBy(day.alias("day")).agg(
        F.max("underway").alias("peak_trips"), F.max_by("moment", earliest_peak).alias("peak_time")).where(F.col("peak_trips") > 0)


def trips_with_cities(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Each trip with the cities it started and ended in. Stations are joined
    in two roles: trips from an unknown station drop out, trips to one stay
    with a NULL city."""
    role = lambda name: stations.select(F.col("id").alias(f"{name}_station_id"), F.col("city").alias(f"{name}_city"))
    return (trips.select("trip_id", "start_time", "from_station_id", "to_station_id")
                 .join(role("from"), "from_station_id").join(role("to"), "to_station_id", "left")
                 .select("trip_id", "start_time", "from_station_id", "from_city", "to_station_id", "to_city"))


def write_rider_cohorts(trips: DataFrame, database: str) -> DataFrame:
    """Write older and younger riders as two tables; return both stacked."""
    cohorts = rider_cohorts(trips)
    older = replace_table(cohorts.where(F.col("cohort") == OLDER), f"{database}.older_riders")
    return older.unionByName(replace_table(cohorts.where(F.col("cohort") == YOUNGER), f"{database}.younger_riders"))


def trip_marts_load(spark: SparkSession, trips: DataFrame, stations: DataFrame, database: str) -> DataFrame:
    """Load trips and stations, fail if either is empty, then replace the
    per-bike duration facts and station traffic marts. Returns the row
    count of each written table."""
    store = lambda df, name: replace_table(df, f"{database}.{name}")
    loaded = {"trips": store(trips, "trips"), "stations": store(stations, "stations")}
    require_rows(loaded)
    loaded["bike_duration_facts"] = store(bike_duration_facts(loaded["trips"]), "bike_duration_facts")
    loaded["station_traffic"] = store(station_traffic(loaded["trips"]), "station_traffic")
    return written_counts(spark, loaded)


def months_between_labels(start_month: str, end_month: str) -> tuple[int, int]:
    sy, sm = (int(x) for x in start_month.split("-"))
    ey, em = (int(x) for x in end_month.split("-"))
    return sy * 12 + sm - 1, ey * 12 + em - 1


def backfill_months(trips: DataFrame, table: str, start_month: str, end_month: str) -> DataFrame:
    """Load the trips whose start time falls in ``start_month`` ..
    ``end_month`` (inclusive, ``YYYY-MM``) into a table partitioned by year
    and month. Only the months in range are replaced, so a rerun or an
    overlapping range never stores a month twice and leaves other months
    untouched. Returns the table's rows for the range."""
    lo, hi = months_between_labels(start_month, end_month)
    first_day = lambda index: F.lit(dt.datetime(index // 12, index % 12 + 1, 1)).cast("timestamp_ntz")
    rows = (trips.where((F.col("start_time") >= first_day(lo)) & (F.col("start_time") < first_day(hi + 1)))
                 .withColumn("year", F.year("start_time").cast("int"))
                 .withColumn("month", F.month("start_time").cast("int")))
    months = [(i // 12, i % 12 + 1) for i in range(lo, hi + 1)]
    stored = replace_partitions(rows, table, ["year", "month"], covered=months)
    return stored.where((F.col("year") * 12 + F.col("month") - 1).between(lo, hi))


# ---------------------------------------------------------------------- jobs

# Months loaded by the registered backfill job.
BACKFILL_START = "2018-06"
BACKFILL_END = "2018-08"


def _trips(spark, source_dir):
    return read_table(spark, source_dir, "bike_trips")


def run_station_traffic(spark, source_dir):
    return station_traffic(_trips(spark, source_dir))


def run_station_daily_flows(spark, source_dir):
    return station_daily_flows(_trips(spark, source_dir))


def run_rider_cohorts(spark, source_dir):
    return write_rider_cohorts(_trips(spark, source_dir), run_database(spark, "rider_cohorts"))


def run_cohort_extremes(spark, source_dir):
    return cohort_extremes(_trips(spark, source_dir))


def run_lifetime_rides(spark, source_dir):
    return lifetime_rides(_trips(spark, source_dir))


def run_city_station_counts(spark, source_dir):
    return city_station_counts(read_table(spark, source_dir, "bike_stations"))


def run_bike_duration_facts(spark, source_dir):
    return bike_duration_facts(_trips(spark, source_dir))


def run_trips_with_cities(spark, source_dir):
    """Each bike trip with the city it started in and the city it ended in."""
    return trips_with_cities(_trips(spark, source_dir), read_table(spark, source_dir, "bike_stations"))


def run_peak_trips_underway(spark, source_dir):
    """The most bike trips underway at once on each day, and when."""
    return peak_trips_underway(_trips(spark, source_dir))


def run_trip_marts_load(spark, source_dir):
    return trip_marts_load(spark, _trips(spark, source_dir), read_table(spark, source_dir, "bike_stations"),
                           run_database(spark, "trip_marts"))


def run_trips_monthly_backfill(spark, source_dir):
    """Load the trips of June to August 2018 into a month-partitioned table, repeatably."""
    return backfill_months(_trips(spark, source_dir), f"{run_database(spark, 'trips_by_month')}.trips", BACKFILL_START, BACKFILL_END)


# ------------------------------------------------------------ reference SQL

STATION_TRAFFIC_SQL = """
WITH d AS (SELECT from_station_id AS station_id, count(*) AS num_departures FROM bike_trips GROUP BY 1),
a AS (SELECT to_station_id AS station_id, count(*) AS num_arrivals FROM bike_trips GROUP BY 1),
n AS (SELECT DISTINCT from_station_id AS station_id, from_station_name AS station_name FROM bike_trips)
SELECT n.station_id, n.station_name, d.num_departures, a.num_arrivals
FROM n JOIN d ON n.station_id = d.station_id JOIN a ON n.station_id = a.station_id
"""

RIDER_COHORTS_SQL = """
SELECT trip_id, birthyear, CASE WHEN birthyear > 0 AND birthyear <= 1945 THEN 'older' ELSE 'younger' END AS cohort
FROM bike_trips WHERE (birthyear > 0 AND birthyear <= 1945) OR birthyear > 2000
"""

COHORT_EXTREMES_SQL = f"""
SELECT cohort, CAST(CASE WHEN cohort = 'older' THEN min(birthyear) ELSE max(birthyear) END AS INT) AS birthyear
FROM ({RIDER_COHORTS_SQL}) GROUP BY cohort
"""

LIFETIME_RIDES_SQL = "SELECT bikeid, count(*) AS rides FROM bike_trips GROUP BY bikeid"

CITY_STATION_COUNTS_SQL = "SELECT city, count(*) AS station_count FROM bike_stations GROUP BY city"

BIKE_DURATION_FACTS_SQL = """
SELECT bikeid, max(tripduration) AS max_tripduration, min(tripduration) AS min_tripduration,
       avg(CAST(tripduration AS DOUBLE)) AS average_tripduration
FROM bike_trips GROUP BY bikeid
"""

TRIP_MARTS_LOAD_SQL = f"""
SELECT 'trips' AS table_name, count(*) AS row_count FROM bike_trips
UNION ALL SELECT 'stations', count(*) FROM bike_stations
UNION ALL SELECT 'bike_duration_facts', count(DISTINCT bikeid) FROM bike_trips
UNION ALL SELECT 'station_traffic', count(*) FROM ({STATION_TRAFFIC_SQL})
"""

TRIPS_MONTHLY_BACKFILL_SQL = f"""
SELECT *, CAST(year(start_time) AS INT) AS year, CAST(month(start_time) AS INT) AS month
FROM bike_trips
WHERE start_time >= TIMESTAMP '{BACKFILL_START}-01' AND start_time < TIMESTAMP '2018-09-01'
"""

TRIPS_WITH_CITIES_SQL = """
SELECT t.trip_id, t.start_time, t.from_station_id, f.city AS from_city, t.to_station_id, e.city AS to_city
FROM bike_trips t JOIN bike_stations f ON t.from_station_id = f.id LEFT JOIN bike_stations e ON t.to_station_id = e.id
"""

STATION_DAILY_FLOWS_SQL = """
SELECT station_id, day, sum(dep) AS departures, sum(arr) AS arrivals, sum(arr) - sum(dep) AS net_inflow FROM (
  SELECT from_station_id AS station_id, CAST(start_time AS DATE) AS day, 1 AS dep, 0 AS arr FROM bike_trips
  UNION ALL
  SELECT to_station_id, CAST(end_time AS DATE), 0, 1 FROM bike_trips) GROUP BY 1, 2
"""

PEAK_TRIPS_UNDERWAY_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips WHERE end_time > start_time),
m AS (SELECT start_time AS moment, 1 AS change FROM t UNION ALL SELECT end_time, -1 FROM t
      UNION ALL SELECT unnest(generate_series(date_trunc('day', (SELECT min(start_time) FROM t)), (SELECT max(end_time) FROM t), INTERVAL 1 DAY)), 0),
s AS (SELECT moment, sum(change) AS change FROM m GROUP BY 1),
u AS (SELECT moment, sum(change) OVER (ORDER BY moment) AS underway FROM s)
SELECT CAST(moment AS DATE) AS day, CAST(max(underway) AS BIGINT) AS peak_trips, arg_max(moment, (underway, -epoch_us(moment))) AS peak_time
FROM u GROUP BY 1 HAVING max(underway) > 0
"""
