"""OLAP over the sales star: the base cuboid, slice, dice, roll-up,
drill-down, grouping sets and cube of revenue.

Every report reads one base table -- sales fact rows with day and month
from the date key, rating from the movie and city, district and country
from the store -- and aggregates it once. Grouping sets and the cube use a
single ``Expand`` pass rather than one scan per grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.ranking import top_k
from starmill.operators.relational import union_all
from starmill.plans.rental import MONEY, sales_fact
from starmill.sources.tables import read_table

CELL_LIMIT = 20


def revenue_base(fact: DataFrame, film: DataFrame, store: DataFrame) -> DataFrame:
    """Fact rows with their dimension attributes (inner joins on the keys)."""
    movies = film.select(F.col("film_id").alias("movie_key"), "rating")
    stores = store.select(F.col("store_id").alias("store_key"), "city", "district", "country")
    return (fact.join(movies, "movie_key").join(stores, "store_key")
                .select((F.col("date_key") % 100).cast("int").alias("day"),
                        (F.floor(F.col("date_key") / 100) % 100).cast("int").alias("month"),
                        "rating", "city", "district", "country", F.col("sales_amount").alias("amount")))


def revenue_cells(base: DataFrame, dims: Sequence[str], k: int = CELL_LIMIT) -> DataFrame:
    """Revenue per combination of ``dims``; the ``k`` largest cells, ties
    broken by the dimension values ascending."""
    cells = base.groupBy(*dims).agg(F.sum("amount").cast(MONEY).alias("revenue"))
    return top_k(cells, [F.col("revenue").desc(), *[F.col(d).asc() for d in dims]], k)


def base_cuboid(base: DataFrame) -> DataFrame:
    return revenue_cells(base, ["day", "rating", "city"])


def olap_slice(base: DataFrame, rating: str = "PG-13") -> DataFrame:
    """The base cuboid for one rating; the rating column stays."""
    return revenue_cells(base.where(F.col("rating") == rating), ["day", "rating", "city"])


def olap_dice(base: DataFrame, ratings: Sequence[str], cities: Sequence[str] | DataFrame,
              days: Sequence[int]) -> DataFrame:
    """The base cuboid restricted to value lists on rating, city and day.
    ``cities`` may be a one-column DataFrame of city names."""
    kept = base.where(F.col("rating").isin(list(ratings)) & F.col("day").isin(list(days)))
    if isinstance(cities, DataFrame):
        kept = kept.join(cities.select("city").distinct(), "city", "left_semi")
    else:
        kept = kept.where(F.col("city").isin(list(cities)))
    return revenue_cells(kept, ["day", "rating", "city"])


def olap_roll_up(base: DataFrame) -> DataFrame:
    """Regrouped at store country; no subtotal rows."""
    return revenue_cells(base, ["day", "rating", "country"])


def olap_drill_down(base: DataFrame) -> DataFrame:
    """Regrouped at store district."""
    return revenue_cells(base, ["day", "rating", "district"])


def _with_grouping_id(grouped) -> DataFrame:
    return grouped.agg(F.grouping_id().cast("int").alias("grouping_id"),
                       F.sum("amount").cast(MONEY).alias("revenue"))


def grouping_sets(base: DataFrame) -> DataFrame:
    """Total, per month, per country and per month and country, in one
    pass; ``grouping_id`` tells a subtotal from a NULL country."""
    sets = [[], [F.col("month")], [F.col("country")], [F.col("month"), F.col("country")]]
    grouped = base.groupingSets(sets, "month", "country")
    return _with_grouping_id(grouped).select("month", "country", "grouping_id", "revenue")


def cube(base: DataFrame) -> DataFrame:
    """Every subset of (month, country)."""
    return _with_grouping_id(base.cube("month", "country")).select("month", "country", "grouping_id",
                                                                   "revenue")


def cube_by_union(base: DataFrame) -> DataFrame:
    """The same cube as four separate aggregates stacked, month as text and
    no grouping flag. All four add up the totals per month and country, so the
    base is scanned once."""
    b = base.groupBy(F.col("month").cast("string").alias("month"), "country").agg(F.sum("amount").alias("amount"))
    total = F.sum("amount").cast(MONEY).alias("revenue")
    return union_all(
        b.agg(total),
        b.groupBy("month").agg(total),
        b.groupBy("country").agg(total),
        b.groupBy("month", "country").agg(total),
    ).select("month", "country", "revenue")


# ---------------------------------------------------------------------- jobs

def _base(spark: SparkSession, source_dir: str) -> DataFrame:
    t = lambda n: read_table(spark, source_dir, n)
    fact = sales_fact(t("payment"), t("rental"), t("inventory"))
    return revenue_base(fact, t("film"), t("rental_store"))


def run_revenue_base_cuboid(spark, source_dir):
    """Revenue by day of month, film rating and store city: the twenty largest cells."""
    return base_cuboid(_base(spark, source_dir))


def run_revenue_slice(spark, source_dir):
    """The base cuboid sliced to rating PG-13."""
    return olap_slice(_base(spark, source_dir))


def run_revenue_dice(spark, source_dir):
    """The base cuboid diced by ratings PG-13 and PG, the cities of stores 1 and 2, and days 1, 15, 30."""
    stores = read_table(spark, source_dir, "rental_store").where(F.col("store_id").isin(1, 2))
    return olap_dice(_base(spark, source_dir), ["PG-13", "PG"], stores, [1, 15, 30])


def run_revenue_roll_up(spark, source_dir):
    """Revenue rolled up from store city to store country."""
    return olap_roll_up(_base(spark, source_dir))


def run_revenue_drill_down(spark, source_dir):
    """Revenue drilled down from store city to store district."""
    return olap_drill_down(_base(spark, source_dir))


def run_revenue_grouping_sets(spark, source_dir):
    """Total, per month, per country and per month and country revenue in one pass."""
    return grouping_sets(_base(spark, source_dir))


def run_revenue_cube(spark, source_dir):
    """Cube of revenue over month and store country, with a grouping id."""
    return cube(_base(spark, source_dir))


def run_revenue_cube_by_union(spark, source_dir):
    """The month-by-country cube written as four stacked aggregates, month as text."""
    return cube_by_union(_base(spark, source_dir))


# ------------------------------------------------------------ reference SQL

_BASE = """
SELECT CAST(f.date_key % 100 AS INT) AS day, CAST((f.date_key // 100) % 100 AS INT) AS month,
       m.rating, s.city, s.district, s.country, f.sales_amount AS amount
FROM (SELECT DISTINCT CAST(strftime(p.payment_date, '%Y%m%d') AS INT) AS date_key,
             p.customer_id AS customer_key, i.film_id AS movie_key, i.store_id AS store_key,
             p.amount AS sales_amount
      FROM payment p JOIN rental r ON p.rental_id = r.rental_id
      JOIN inventory i ON r.inventory_id = i.inventory_id) f
JOIN film m ON f.movie_key = m.film_id JOIN rental_store s ON f.store_key = s.store_id
"""


def _cells_sql(dims: str, where: str = "") -> str:
    order = ", ".join(f"{d} NULLS FIRST" for d in dims.split(", "))
    return (f"SELECT {dims}, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue FROM ({_BASE}) b {where} "
            f"GROUP BY {dims} ORDER BY revenue DESC, {order} LIMIT 20")


REVENUE_BASE_CUBOID_SQL = _cells_sql("day, rating, city")
REVENUE_SLICE_SQL = _cells_sql("day, rating, city", "WHERE rating = 'PG-13'")
REVENUE_DICE_SQL = _cells_sql(
    "day, rating, city", "WHERE rating IN ('PG-13', 'PG') AND day IN (1, 15, 30) AND city IN "
    "(SELECT city FROM rental_store WHERE store_id IN (1, 2))")
REVENUE_ROLL_UP_SQL = _cells_sql("day, rating, country")
REVENUE_DRILL_DOWN_SQL = _cells_sql("day, rating, district")

REVENUE_GROUPING_SETS_SQL = f"""
SELECT month, country, CAST(GROUPING(month, country) AS INT) AS grouping_id,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM ({_BASE}) b GROUP BY GROUPING SETS ((), (month), (country), (month, country))
"""

REVENUE_CUBE_SQL = f"""
SELECT month, country, CAST(GROUPING(month, country) AS INT) AS grouping_id,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM ({_BASE}) b GROUP BY CUBE (month, country)
"""

REVENUE_CUBE_BY_UNION_SQL = f"""
SELECT NULL::VARCHAR AS month, NULL::VARCHAR AS country, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue FROM ({_BASE}) b
UNION ALL SELECT CAST(month AS VARCHAR), NULL, CAST(sum(amount) AS DECIMAL(18,2)) FROM ({_BASE}) b GROUP BY 1
UNION ALL SELECT NULL, country, CAST(sum(amount) AS DECIMAL(18,2)) FROM ({_BASE}) b GROUP BY 2
UNION ALL SELECT CAST(month AS VARCHAR), country, CAST(sum(amount) AS DECIMAL(18,2)) FROM ({_BASE}) b GROUP BY 1, 2
"""
