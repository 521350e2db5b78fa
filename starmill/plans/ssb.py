"""Star-schema benchmark (after O'Neil et al., 2009): the line-order fact
with part, supplier, customer and date dimensions, a clustered layout, and
four benchmark queries.

Layout: line orders and parts are bucketed on the part key with the same
bucket count, so their join needs no shuffle; line orders are sorted by
order date inside each bucket, so date filters skip row groups; the small
dimensions are plain tables that the planner may broadcast once their size
is known to be small.

Date filters are written on ``lo_orderdate`` itself (a ``yyyymmdd``
integer), which reaches the Parquet scan as a pushed filter instead of a
join with the date dimension.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.time import year_month_label
from starmill.sources.writers import replace_table, write_clustered

ROWS_PER_BUCKET = 1_000_000
LEAST_BUCKETS = 8
LINEORDER_COLUMNS = ("lo_orderkey", "lo_linenumber", "lo_custkey", "lo_partkey", "lo_suppkey",
                     "lo_orderdate", "lo_quantity", "lo_extendedprice", "lo_discount", "lo_revenue")


def dwdate(lineorder: DataFrame) -> DataFrame:
    """Date dimension: one row per distinct order date key."""
    keys = (lineorder.where(F.col("lo_orderdate").isNotNull())
                     .select(F.col("lo_orderdate").alias("d_datekey")).distinct())
    day = F.to_date(F.col("d_datekey").cast("string"), "yyyyMMdd")
    return keys.select("d_datekey", day.alias("d_date"), F.year(day).cast("int").alias("d_year"),
                       F.month(day).cast("int").alias("d_monthnuminyear"),
                       year_month_label(day).alias("d_yearmonth"),
                       (F.year(day) * 100 + F.month(day)).cast("int").alias("d_yearmonthnum"))


def _year_range(year: int) -> tuple[int, int]:
    return year * 10000 + 101, year * 10000 + 1231


def _month_range(label: str) -> tuple[int, int]:
    month = dt.datetime.strptime(label, "%b%Y")
    base = month.year * 10000 + month.month * 100
    return base + 1, base + 31


def discount_revenue(lineorder: DataFrame, year: int = 1997, discount: tuple[int, int] = (1, 3),
                     max_quantity_exclusive: int = 24) -> DataFrame:
    """Revenue gained from discounts in one year for small, lightly
    discounted line orders; NULL when nothing qualifies."""
    lo, hi = _year_range(year)
    rows = lineorder.where(F.col("lo_orderdate").between(lo, hi)
                           & F.col("lo_discount").between(*discount)
                           & (F.col("lo_quantity") < max_quantity_exclusive))
    return rows.agg(F.sum(F.col("lo_extendedprice") * F.col("lo_discount")).cast("long").alias("revenue"))


def brand_revenue(lineorder: DataFrame, part: DataFrame, supplier: DataFrame,
                  category: str = "PROMO", region: str = "AMERICA") -> DataFrame:
    """Revenue by year and brand for one part category and supplier region."""
    parts = part.where(F.col("p_category") == category).select("p_partkey", "p_brand1")
    sups = supplier.where(F.col("s_region") == region).select("s_suppkey")
    rows = (lineorder.join(parts, lineorder["lo_partkey"] == parts["p_partkey"])
                     .join(sups, lineorder["lo_suppkey"] == sups["s_suppkey"], "left_semi"))
    return (rows.groupBy((F.floor(F.col("lo_orderdate") / 10000)).cast("int").alias("d_year"), "p_brand1")
                .agg(F.sum("lo_revenue").cast("long").alias("revenue")))


def city_revenue(lineorder: DataFrame, customer: DataFrame, supplier: DataFrame,
                 cities: Sequence[str] = ("NATION_1", "NATION_5"), month: str = "Dec1997") -> DataFrame:
    """Revenue between the given customer and supplier cities in one month,
    by year, highest revenue first within a year."""
    lo, hi = _month_range(month)
    custs = customer.where(F.col("c_city").isin(list(cities))).select("c_custkey", "c_city")
    sups = supplier.where(F.col("s_city").isin(list(cities))).select("s_suppkey", "s_city")
    rows = (lineorder.where(F.col("lo_orderdate").between(lo, hi))
                     .join(custs, F.col("lo_custkey") == F.col("c_custkey"))
                     .join(sups, F.col("lo_suppkey") == F.col("s_suppkey")))
    return (rows.groupBy("c_city", "s_city", F.floor(F.col("lo_orderdate") / 10000).cast("int").alias("d_year"))
                .agg(F.sum("lo_revenue").cast("long").alias("revenue"))
                .orderBy(F.col("d_year").asc(), F.col("revenue").desc()))


def daily_revenue(lineorder: DataFrame, part: DataFrame) -> DataFrame:
    """Discount revenue per order date for line orders whose part exists.
    On tables bucketed alike on the part key this is a shuffle-free
    sort-merge semi-join."""
    rows = lineorder.join(part, lineorder["lo_partkey"] == part["p_partkey"], "left_semi")
    return (rows.groupBy("lo_orderdate")
                .agg(F.sum(F.col("lo_extendedprice") * F.col("lo_discount")).cast("long").alias("revenue"))
                .orderBy(F.col("lo_orderdate").asc_nulls_last()))


def write_ssb_star(star: dict[str, DataFrame], database: str, buckets: int | None = None) -> dict[str, DataFrame]:
    """Store the star in ``database``, clustered for fast joins, and return the
    stored tables: ``lineorder`` and ``part`` are bucketed on the part key (same
    number of buckets), line orders sorted by order date; ``supplier``,
    ``customer`` and ``dwdate`` are plain. The number of buckets follows the number
    of line orders unless it is given.
    """
    buckets = buckets or max(LEAST_BUCKETS, -(-star["lineorder"].count() // ROWS_PER_BUCKET))
    stored = {"lineorder": write_clustered(star["lineorder"], f"{database}.lineorder", buckets, ["lo_partkey"], ["lo_orderdate"]),
              "part": write_clustered(star["part"], f"{database}.part", buckets, ["p_partkey"], ["p_partkey"])}
    for name in ("supplier", "customer", "dwdate"):
        stored[name] = replace_table(star[name], f"{database}.{name}")
    return stored


def star_counts(spark: SparkSession, stored: dict[str, DataFrame]) -> DataFrame:
    rows = [(name, stored[name].count()) for name in ("lineorder", "part", "supplier", "customer", "dwdate")]
    return spark.createDataFrame(rows, "table_name STRING, row_count BIGINT")
