"""Film-rental warehouse: normalized rental tables to a sales star (date,
customer, movie and store dimensions and a sales fact), the catalogue
views, stock and balance routines answered for every id at once, and
revenue reports.

Routines that the source system evaluates per id (is this copy in stock,
what does this customer owe) are set operations here: one job answers for
all ids, aggregating each side before joining.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.text import capitalize, full_name
from starmill.functions.time import date_key, format_year_month, is_weekend, whole_days_between
from starmill.operators.quality import orphan_keys
from starmill.operators.ranking import top_k
from starmill.operators.relational import group_concat, union_all
from starmill.session import run_database
from starmill.sources.tables import read_table
from starmill.sources.writers import replace_partitions, replace_table, written_counts

# Load time and report date used when a job is not given one.
DEFAULT_AS_OF = "2022-12-31 00:00:00"

MONEY = "decimal(18,2)"


def ntz(value: str | dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, (dt.datetime, dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def _as_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


# ---------------------------------------------------------------- dimensions

def date_dim(payment: DataFrame) -> DataFrame:
    """One row per calendar date that has a payment."""
    days = payment.select(F.to_date("payment_date").alias("date")).distinct()
    return days.select(
        date_key("date").alias("date_key"), "date", F.year("date").cast("int").alias("year"),
        F.quarter("date").cast("int").alias("quarter"), F.month("date").cast("int").alias("month"),
        F.dayofmonth("date").cast("int").alias("day"), F.weekofyear("date").cast("int").alias("week"),
        is_weekend("date").alias("is_weekend"))


def customer_dim(renter: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customer with address, city and country; dates set to the load time."""
    t = ntz(as_of)
    return renter.select(
        F.col("customer_id").alias("customer_key"), "customer_id", "first_name", "last_name", "email",
        "address", "address2", "district", "city", "country", "postal_code", "phone", "active",
        t.alias("create_date"), t.alias("start_date"), t.alias("end_date"))


def movie_dim(film: DataFrame) -> DataFrame:
    """Film with its language and optional original language."""
    return film.select(
        F.col("film_id").alias("movie_key"), "film_id", "title", "description", "release_year",
        F.rtrim("language_name").alias("language"),
        F.rtrim("original_language_name").alias("original_language"),
        "rental_duration", "length", "rating", "special_features")


def store_dim(store: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Store with address and its manager (one row per store)."""
    t = ntz(as_of)
    return store.select(
        F.col("store_id").alias("store_key"), "store_id", "address", "district", "city", "country",
        "manager_first_name", "manager_last_name", t.alias("start_date"), t.alias("end_date"))


def _paid_rentals(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payments with the film and store of the rented copy (inner joins)."""
    p = payment.select("customer_id", "rental_id", "amount", "payment_date")
    r = rental.select("rental_id", "inventory_id")
    i = inventory.select("inventory_id", "film_id", "store_id")
    return p.join(r, "rental_id").join(i, "inventory_id")


def sales_fact(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct (date, customer, movie, store, amount) rows of payments, so
    equal payments on one day merge into one row."""
    rows = _paid_rentals(payment, rental, inventory)
    return rows.select(
        date_key("payment_date").alias("date_key"), F.col("customer_id").alias("customer_key"),
        F.col("film_id").alias("movie_key"), F.col("store_id").alias("store_key"),
        F.col("amount").alias("sales_amount")).distinct()


def rental_star_load(spark: SparkSession, tables: dict[str, DataFrame], database: str,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the four dimensions, then the fact; check every fact key
    against its dimension (raising on orphans) and return the row counts."""
    store = lambda df, name: replace_table(df, f"{database}.{name}")
    stored = {
        "dim_date": store(date_dim(tables["payment"]), "dim_date"),
        "dim_customer": store(customer_dim(tables["renter"], as_of), "dim_customer"),
        "dim_movie": store(movie_dim(tables["film"]), "dim_movie"),
        "dim_store": store(store_dim(tables["rental_store"], as_of), "dim_store"),
    }
    stored["fact_sales"] = store(sales_fact(tables["payment"], tables["rental"], tables["inventory"]), "fact_sales")
    fact = stored["fact_sales"]
    checks = [("date_key", "dim_date", "date_key"), ("customer_key", "dim_customer", "customer_key"),
              ("movie_key", "dim_movie", "movie_key"), ("store_key", "dim_store", "store_key")]
    orphans = union_all(*[orphan_keys(f"fact_sales.{c}", fact, c, stored[d], k) for c, d, k in checks])
    found = orphans.limit(5).collect()
    if found:
        raise ValueError(f"fact keys without a dimension row: {found}")
    return written_counts(spark, stored)


# --------------------------------------------------------------------- views

def actor_info(film_actor: DataFrame, film: DataFrame) -> DataFrame:
    """Per actor, ``Category: title, title`` entries sorted by category and
    joined by ``', '``; actors with no known film keep a NULL list."""
    cast = film_actor.where(F.col("film_id").isNotNull()).select("actor_id", "film_id").distinct()
    films = cast.join(film.select("film_id", "title", "category_name"), "film_id")
    per_category = films.groupBy("actor_id", "category_name").agg(group_concat("title").alias("titles"))
    entries = per_category.select(
        "actor_id", F.struct("category_name",
                             F.concat("category_name", F.lit(": "), "titles").alias("entry")).alias("e"))
    per_actor = entries.groupBy("actor_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("e")), lambda e: e["entry"]), ", ")
        .alias("film_info"))
    actors = film_actor.groupBy("actor_id").agg(  # both names from one row
        F.min(F.struct("first_name", "last_name")).alias("name")).select("actor_id", "name.*")
    return actors.join(per_actor, "actor_id", "left").select("actor_id", "first_name", "last_name",
                                                              "film_info")


def customer_list(renter: DataFrame) -> DataFrame:
    """Customer list: full name, address, contact and an active note."""
    return renter.select(
        F.col("customer_id").alias("id"), full_name("first_name", "last_name").alias("name"), "address",
        F.col("postal_code").alias("zip_code"), "phone", "city", "country",
        F.when(F.col("activebool"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
        F.col("store_id").alias("sid"))


def staff_list(staff: DataFrame) -> DataFrame:
    """Staff list: full name, address, contact and store of everyone who
    works at a rental store, active or not."""
    return staff.select(
        F.col("staff_id").alias("id"), full_name("first_name", "last_name").alias("name"), "address",
        F.col("postal_code").alias("zip_code"), "phone", "city", "country", F.col("store_id").alias("sid"))


def _film_list(film: DataFrame, film_actor: DataFrame, actor_name: Column) -> DataFrame:
    cast = film_actor.where(F.col("film_id").isNotNull()).select("film_id", actor_name.alias("actor"))
    actors = cast.groupBy("film_id").agg(group_concat("actor").alias("actors"))
    return film.join(actors, "film_id").select(
        F.col("film_id").alias("fid"), "title", "description", F.col("category_name").alias("category"),
        F.col("rental_rate").alias("price"), "length", "rating", "actors")


def film_list(film: DataFrame, film_actor: DataFrame) -> DataFrame:
    """Films with a cast: category, price, length, rating and the cast as
    ``First Last`` names sorted and joined by ``', '``."""
    return _film_list(film, film_actor, full_name("first_name", "last_name"))


def film_list_cased(film: DataFrame, film_actor: DataFrame) -> DataFrame:
    """As :func:`film_list`, with each name capitalized and first and last
    name written together (``AnnaSmith``)."""
    return _film_list(film, film_actor, F.concat(capitalize("first_name"), capitalize("last_name")))


def sales_by_category(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                      film: DataFrame) -> DataFrame:
    """Revenue per film category, highest first."""
    per_film = (_paid_rentals(payment, rental, inventory)
                .groupBy("film_id").agg(F.sum("amount").alias("amount")))
    return (per_film.join(film.select("film_id", "category_name"), "film_id")
                    .groupBy(F.col("category_name").alias("category"))
                    .agg(F.sum("amount").cast(MONEY).alias("total_sales"))
                    .orderBy(F.col("total_sales").desc()))


def sales_by_store(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                   store: DataFrame) -> DataFrame:
    """Revenue per store, labelled ``city,country``, with its manager.
    Payments are totalled per store first; labels are joined afterwards."""
    per_store = (_paid_rentals(payment, rental, inventory)
                 .groupBy("store_id").agg(F.sum("amount").cast(MONEY).alias("total_sales")))
    labels = store.select("store_id", F.concat("city", F.lit(","), "country").alias("store"),
                          full_name("manager_first_name", "manager_last_name").alias("manager"))
    return (per_store.join(labels, "store_id").select("store_id", "store", "manager", "total_sales")
                     .orderBy(F.col("total_sales").desc()))


# ------------------------------------------------------------------ routines

def _open_loans(rental: DataFrame) -> DataFrame:
    return rental.where(F.col("return_date").isNull())


def inventory_in_stock(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Whether each copy is on the shelf: false when it has an open loan."""
    on_loan = _open_loans(rental).select("inventory_id").distinct().withColumn("_out", F.lit(True))
    return (inventory.select("inventory_id").join(on_loan, "inventory_id", "left")
                     .select("inventory_id", F.col("_out").isNull().alias("in_stock")))


def inventory_holder(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """The customer holding each copy (lowest id if several), else NULL."""
    holders = _open_loans(rental).groupBy("inventory_id").agg(F.min("customer_id").alias("customer_id"))
    return inventory.select("inventory_id").join(holders, "inventory_id", "left")


def film_stock_counts(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Copies of each film at each store that are available and on loan."""
    on_loan = _open_loans(rental).select("inventory_id").distinct().withColumn("_out", F.lit(True))
    copies = inventory.select("inventory_id", "film_id", "store_id").join(on_loan, "inventory_id", "left")
    return copies.groupBy("film_id", "store_id").agg(
        F.count_if(F.col("_out").isNull()).cast("long").alias("in_stock"), F.count_if("_out").cast("long").alias("on_loan"))


def film_in_stock(inventory: DataFrame, rental: DataFrame, film_id: int, store_id: int) -> DataFrame:
    """Copies of one film at one store that are available."""
    copies = inventory.where((F.col("film_id") == film_id) & (F.col("store_id") == store_id))
    return copies.join(_open_loans(rental).select("inventory_id"), "inventory_id", "left_anti") \
                 .select("inventory_id")


def film_not_in_stock(inventory: DataFrame, rental: DataFrame, film_id: int, store_id: int) -> DataFrame:
    """Copies of one film at one store that are on loan."""
    copies = inventory.where((F.col("film_id") == film_id) & (F.col("store_id") == store_id))
    return copies.join(_open_loans(rental).select("inventory_id"), "inventory_id", "left_semi") \
                 .select("inventory_id")


def _rentals_until(rental: DataFrame, inventory: DataFrame, film: DataFrame, as_of) -> DataFrame:
    r = rental.where(F.col("rental_date") <= ntz(as_of)).select(
        "customer_id", "inventory_id", "rental_date", "return_date")
    i = inventory.select("inventory_id", "film_id")
    f = film.select("film_id", "rental_duration", "rental_rate")
    return r.join(i, "inventory_id").join(f, "film_id")


def _late_fee() -> Column:
    overdue = whole_days_between("rental_date", "return_date") - F.col("rental_duration")
    return F.coalesce(F.greatest(overdue, F.lit(0)), F.lit(0))


def late_fees(rental: DataFrame, inventory: DataFrame, film: DataFrame, renter: DataFrame,
              as_of=DEFAULT_AS_OF) -> DataFrame:
    """One unit per whole day each rental was kept beyond its allowed
    duration; open rentals add nothing. One row per renter."""
    fees = (_rentals_until(rental, inventory, film, as_of)
            .groupBy("customer_id").agg(F.sum(_late_fee()).alias("fees")))
    return (renter.select("customer_id").join(fees, "customer_id", "left")
                  .select("customer_id", F.coalesce("fees", F.lit(0)).cast(MONEY).alias("late_fees")))


def customer_balance(rental: DataFrame, inventory: DataFrame, film: DataFrame, payment: DataFrame,
                     renter: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rental fees plus late fees minus payments up to ``as_of``, per
    renter. Each side is totalled per customer before the join, so joins
    cannot multiply amounts."""
    fees = (_rentals_until(rental, inventory, film, as_of).groupBy("customer_id")
            .agg(F.sum("rental_rate").alias("rent"), F.sum(_late_fee()).alias("late")))
    paid = (payment.where(F.col("payment_date") <= ntz(as_of))
            .groupBy("customer_id").agg(F.sum("amount").alias("paid")))
    zero = F.lit(0).cast(MONEY)
    balance = (F.coalesce(F.col("rent").cast(MONEY), zero) + F.coalesce(F.col("late").cast(MONEY), zero)
               - F.coalesce(F.col("paid").cast(MONEY), zero))
    return (renter.select("customer_id").join(fees, "customer_id", "left").join(paid, "customer_id", "left")
                  .select("customer_id", balance.cast(MONEY).alias("balance")))


def rewards_report(payment: DataFrame, renter: DataFrame, min_purchases: int = 7,
                   min_amount: float = 20.0, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Renters who, in the calendar month three months before ``as_of``,
    made more than ``min_purchases`` payments totalling more than
    ``min_amount`` (both strictly). Zero or negative thresholds are
    rejected."""
    if not min_purchases or min_purchases <= 0:
        raise ValueError("min_purchases must be greater than zero")
    if not min_amount or min_amount <= 0:
        raise ValueError("min_amount must be greater than zero")
    when = _as_datetime(as_of)
    year, month = when.year, when.month - 3
    while month <= 0:
        month, year = month + 12, year - 1
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    in_month = payment.where((F.col("payment_date") >= ntz(start)) & (F.col("payment_date") < ntz(end)))
    best = (in_month.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
            .where((F.col("n") > min_purchases) & (F.col("total") > F.lit(min_amount)))
            .select("customer_id"))
    return renter.join(best, "customer_id", "left_semi")


def route_by_month(payment: DataFrame, start: str = "2021-01", end: str = "2023-01") -> DataFrame:
    """Label each payment with its month partition ``YYYY-MM`` when its date
    lies in the half-open range of months [start, end), else ``default``."""
    lo, hi = ntz(f"{start}-01 00:00:00"), ntz(f"{end}-01 00:00:00")
    inside = (F.col("payment_date") >= lo) & (F.col("payment_date") < hi)
    return payment.withColumn(
        "partition_month", F.when(inside, format_year_month("payment_date")).otherwise("default"))


def payments_by_month_partition(payment: DataFrame, table: str) -> DataFrame:
    """Store payments partitioned by month, replacing only the partitions
    present in the input, and return the table."""
    return replace_partitions(route_by_month(payment), table, ["partition_month"])


# ------------------------------------------------------------------ reports

def payment_span_totals(payment: DataFrame) -> DataFrame:
    """First and last payment date, number of payments and their total."""
    return payment.agg(F.min("payment_date").alias("first_payment"),
                       F.max("payment_date").alias("last_payment"),
                       F.count(F.lit(1)).alias("payments"),
                       F.sum("amount").cast(MONEY).alias("total_amount"))


def top_films_by_revenue(payment, rental, inventory, film, k: int = 10) -> DataFrame:
    """The ``k`` film titles that earned the most (titles merge)."""
    per_film = (_paid_rentals(payment, rental, inventory)
                .groupBy("film_id").agg(F.sum("amount").alias("amount")))
    per_title = (per_film.join(film.select("film_id", "title"), "film_id")
                 .groupBy("title").agg(F.sum("amount").cast(MONEY).alias("revenue")))
    return top_k(per_title, [F.col("revenue").desc(), F.col("title").asc()], k)


def top_cities_by_revenue(payment, renter, k: int = 10) -> DataFrame:
    """The ``k`` customer city names whose customers paid the most."""
    per_customer = payment.groupBy("customer_id").agg(F.sum("amount").alias("amount"))
    per_city = (per_customer.join(renter.select("customer_id", "city"), "customer_id")
                .groupBy("city").agg(F.sum("amount").cast(MONEY).alias("revenue")))
    return top_k(per_city, [F.col("revenue").desc(), F.col("city").asc()], k)


def revenue_by_month_number(payment: DataFrame) -> DataFrame:
    """Revenue per month number, all years together, highest first."""
    return (payment.groupBy(F.month("payment_date").cast("int").alias("month"))
                   .agg(F.sum("amount").cast(MONEY).alias("revenue"))
                   .orderBy(F.col("revenue").desc()))


def film_city_month_revenue(payment, rental, inventory, film, renter, k: int = 10) -> DataFrame:
    """Revenue by film title, customer city and month number: the first
    ``k`` rows by month, then revenue descending."""
    rows = (_paid_rentals(payment, rental, inventory)
            .join(film.select("film_id", "title"), "film_id")
            .join(renter.select("customer_id", "city"), "customer_id"))
    grouped = (rows.groupBy("title", "city", F.month("payment_date").cast("int").alias("month"))
                   .agg(F.sum("amount").cast(MONEY).alias("revenue")))
    return top_k(grouped, [F.col("month").asc(), F.col("revenue").desc(), F.col("title").asc(),
                           F.col("city").asc()], k).select("title", "city", "month", "revenue")


def top_districts(renter: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` districts with most distinct addresses, with the sum of
    their city ids."""
    per_district = renter.groupBy("district").agg(
        F.count_distinct("address_id").alias("n_addresses"),
        F.sum("city_id").cast("long").alias("city_id_sum"))
    return top_k(per_district, [F.col("n_addresses").desc(), F.col("district").asc()], k)


# ---------------------------------------------------------------------- jobs

def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def _tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [_t(spark, source_dir, n) for n in names]


def run_date_dim(spark, source_dir):
    return date_dim(_t(spark, source_dir, "payment"))


def run_customer_dim(spark, source_dir):
    return customer_dim(_t(spark, source_dir, "renter"))


def run_movie_dim(spark, source_dir):
    return movie_dim(_t(spark, source_dir, "film"))


def run_store_dim(spark, source_dir):
    return store_dim(_t(spark, source_dir, "rental_store"))


def run_sales_fact(spark, source_dir):
    return sales_fact(*_tables(spark, source_dir, "payment", "rental", "inventory"))


def run_rental_star_load(spark, source_dir):
    names = ("payment", "rental", "inventory", "film", "renter", "rental_store")
    tables = dict(zip(names, _tables(spark, source_dir, *names)))
    return rental_star_load(spark, tables, run_database(spark, "rental_star"))


def run_actor_info(spark, source_dir):
    return actor_info(*_tables(spark, source_dir, "film_actor", "film"))


def run_customer_list(spark, source_dir):
    return customer_list(_t(spark, source_dir, "renter"))


def run_staff_list(spark, source_dir):
    return staff_list(_t(spark, source_dir, "staff"))


def run_film_list(spark, source_dir):
    return film_list(*_tables(spark, source_dir, "film", "film_actor"))


def run_film_list_cased(spark, source_dir):
    return film_list_cased(*_tables(spark, source_dir, "film", "film_actor"))


def run_sales_by_category(spark, source_dir):
    return sales_by_category(*_tables(spark, source_dir, "payment", "rental", "inventory", "film"))


def run_sales_by_store(spark, source_dir):
    return sales_by_store(*_tables(spark, source_dir, "payment", "rental", "inventory", "rental_store"))


def run_inventory_in_stock(spark, source_dir):
    return inventory_in_stock(*_tables(spark, source_dir, "inventory", "rental"))


def run_inventory_holder(spark, source_dir):
    return inventory_holder(*_tables(spark, source_dir, "inventory", "rental"))


def run_film_stock_counts(spark, source_dir):
    return film_stock_counts(*_tables(spark, source_dir, "inventory", "rental"))


def run_late_fees(spark, source_dir):
    return late_fees(*_tables(spark, source_dir, "rental", "inventory", "film", "renter"))


def run_customer_balance(spark, source_dir):
    return customer_balance(*_tables(spark, source_dir, "rental", "inventory", "film", "payment", "renter"))


def run_rewards_report(spark, source_dir):
    return rewards_report(*_tables(spark, source_dir, "payment", "renter"))


def run_payments_by_month_partition(spark, source_dir):
    return payments_by_month_partition(_t(spark, source_dir, "payment"), f"{run_database(spark, 'payments_by_month')}.payments")


def run_payment_span_totals(spark, source_dir):
    return payment_span_totals(_t(spark, source_dir, "payment"))


def run_top_films_by_revenue(spark, source_dir):
    return top_films_by_revenue(*_tables(spark, source_dir, "payment", "rental", "inventory", "film"))


def run_top_cities_by_revenue(spark, source_dir):
    return top_cities_by_revenue(*_tables(spark, source_dir, "payment", "renter"))


def run_revenue_by_month_number(spark, source_dir):
    return revenue_by_month_number(_t(spark, source_dir, "payment"))


def run_film_city_month_revenue(spark, source_dir):
    return film_city_month_revenue(*_tables(spark, source_dir, "payment", "rental", "inventory", "film",
                                            "renter"))


def run_top_districts(spark, source_dir):
    return top_districts(_t(spark, source_dir, "renter"))


# ------------------------------------------------------------ reference SQL

_AS_OF_SQL = f"TIMESTAMP '{DEFAULT_AS_OF}'"

_PAID = """
SELECT p.customer_id, p.amount, p.payment_date, i.film_id, i.store_id
FROM payment p JOIN rental r ON p.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id
"""

DATE_DIM_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INT) AS date_key, d AS date, CAST(year(d) AS INT) AS year,
       CAST(quarter(d) AS INT) AS quarter, CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day,
       CAST(weekofyear(d) AS INT) AS week, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT CAST(payment_date AS DATE) AS d FROM payment)
"""

CUSTOMER_DIM_SQL = f"""
SELECT customer_id AS customer_key, customer_id, first_name, last_name, email, address, address2,
       district, city, country, postal_code, phone, active, {_AS_OF_SQL} AS create_date,
       {_AS_OF_SQL} AS start_date, {_AS_OF_SQL} AS end_date
FROM renter
"""

MOVIE_DIM_SQL = """
SELECT film_id AS movie_key, film_id, title, description, release_year, rtrim(language_name, ' ') AS language,
       rtrim(original_language_name, ' ') AS original_language, rental_duration, length, rating,
       special_features
FROM film
"""

STORE_DIM_SQL = f"""
SELECT store_id AS store_key, store_id, address, district, city, country, manager_first_name,
       manager_last_name, {_AS_OF_SQL} AS start_date, {_AS_OF_SQL} AS end_date
FROM rental_store
"""

SALES_FACT_SQL = f"""
SELECT DISTINCT CAST(strftime(payment_date, '%Y%m%d') AS INT) AS date_key, customer_id AS customer_key,
       film_id AS movie_key, store_id AS store_key, amount AS sales_amount
FROM ({_PAID})
"""

RENTAL_STAR_LOAD_SQL = f"""
SELECT 'dim_date' AS table_name, count(DISTINCT CAST(payment_date AS DATE)) AS row_count FROM payment
UNION ALL SELECT 'dim_customer', count(*) FROM renter
UNION ALL SELECT 'dim_movie', count(*) FROM film
UNION ALL SELECT 'dim_store', count(*) FROM rental_store
UNION ALL SELECT 'fact_sales', count(*) FROM ({SALES_FACT_SQL})
"""

ACTOR_INFO_SQL = """
WITH cast_ AS (SELECT DISTINCT actor_id, film_id FROM film_actor WHERE film_id IS NOT NULL),
per_cat AS (
  SELECT c.actor_id, f.category_name,
         f.category_name || ': ' || string_agg(f.title, ', ' ORDER BY f.title) AS entry
  FROM cast_ c JOIN film f ON c.film_id = f.film_id GROUP BY 1, 2),
per_actor AS (SELECT actor_id, string_agg(entry, ', ' ORDER BY category_name) AS film_info
              FROM per_cat GROUP BY 1),
actors AS (SELECT actor_id, first_name, last_name FROM (
             SELECT *, row_number() OVER (PARTITION BY actor_id ORDER BY first_name NULLS FIRST, last_name NULLS FIRST) AS rn
             FROM film_actor) WHERE rn = 1)
SELECT a.actor_id, a.first_name, a.last_name, p.film_info
FROM actors a LEFT JOIN per_actor p ON a.actor_id = p.actor_id
"""

CUSTOMER_LIST_SQL = """
SELECT customer_id AS id, first_name || ' ' || last_name AS name, address, postal_code AS zip_code,
       phone, city, country, CASE WHEN activebool THEN 'active' ELSE '' END AS notes, store_id AS sid
FROM renter
"""

STAFF_LIST_SQL = """
SELECT staff_id AS id, first_name || ' ' || last_name AS name, address, postal_code AS zip_code,
       phone, city, country, store_id AS sid
FROM staff
"""

FILM_LIST_SQL = """
SELECT f.film_id AS fid, f.title, f.description, f.category_name AS category, f.rental_rate AS price,
       f.length, f.rating, a.actors
FROM film f JOIN (
  SELECT film_id, string_agg(first_name || ' ' || last_name, ', ' ORDER BY first_name || ' ' || last_name) AS actors
  FROM film_actor WHERE film_id IS NOT NULL GROUP BY film_id) a ON f.film_id = a.film_id
"""

_CASED = ("upper(substr(first_name, 1, 1)) || lower(substr(first_name, 2)) || "
          "upper(substr(last_name, 1, 1)) || lower(substr(last_name, 2))")

FILM_LIST_CASED_SQL = f"""
SELECT f.film_id AS fid, f.title, f.description, f.category_name AS category, f.rental_rate AS price,
       f.length, f.rating, a.actors
FROM film f JOIN (
  SELECT film_id, string_agg({_CASED}, ', ' ORDER BY {_CASED}) AS actors
  FROM film_actor WHERE film_id IS NOT NULL GROUP BY film_id) a ON f.film_id = a.film_id
"""

SALES_BY_CATEGORY_SQL = f"""
SELECT f.category_name AS category, CAST(sum(p.amount) AS DECIMAL(18,2)) AS total_sales
FROM ({_PAID}) p JOIN film f ON p.film_id = f.film_id GROUP BY 1 ORDER BY 2 DESC
"""

SALES_BY_STORE_SQL = f"""
SELECT s.store_id, s.city || ',' || s.country AS store,
       s.manager_first_name || ' ' || s.manager_last_name AS manager,
       CAST(sum(p.amount) AS DECIMAL(18,2)) AS total_sales
FROM ({_PAID}) p JOIN rental_store s ON p.store_id = s.store_id
GROUP BY 1, 2, 3 ORDER BY 4 DESC
"""

INVENTORY_IN_STOCK_SQL = """
SELECT i.inventory_id, NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id
                                   AND r.return_date IS NULL) AS in_stock
FROM inventory i
"""

INVENTORY_HOLDER_SQL = """
SELECT i.inventory_id, (SELECT min(r.customer_id) FROM rental r WHERE r.inventory_id = i.inventory_id
                        AND r.return_date IS NULL) AS customer_id
FROM inventory i
"""

FILM_STOCK_COUNTS_SQL = f"""
SELECT film_id, store_id, count(*) FILTER (WHERE in_stock) AS in_stock,
       count(*) FILTER (WHERE NOT in_stock) AS on_loan
FROM inventory JOIN ({INVENTORY_IN_STOCK_SQL}) s USING (inventory_id)
GROUP BY film_id, store_id
"""

_RENTALS_UNTIL = f"""
SELECT r.customer_id, f.rental_rate,
       coalesce(greatest(floor(date_diff('second', r.rental_date, r.return_date) / 86400.0)
                         - f.rental_duration, 0), 0) AS fee
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
WHERE r.rental_date <= {_AS_OF_SQL}
"""

LATE_FEES_SQL = f"""
SELECT c.customer_id, CAST(coalesce(sum(x.fee), 0) AS DECIMAL(18,2)) AS late_fees
FROM renter c LEFT JOIN ({_RENTALS_UNTIL}) x ON c.customer_id = x.customer_id
GROUP BY c.customer_id
"""

CUSTOMER_BALANCE_SQL = f"""
WITH fees AS (SELECT customer_id, sum(rental_rate) AS rent, sum(fee) AS late FROM ({_RENTALS_UNTIL}) GROUP BY 1),
paid AS (SELECT customer_id, sum(amount) AS paid FROM payment WHERE payment_date <= {_AS_OF_SQL} GROUP BY 1)
SELECT c.customer_id,
       CAST(coalesce(f.rent, 0) + coalesce(f.late, 0) - coalesce(p.paid, 0) AS DECIMAL(18,2)) AS balance
FROM renter c LEFT JOIN fees f ON c.customer_id = f.customer_id LEFT JOIN paid p ON c.customer_id = p.customer_id
"""

REWARDS_REPORT_SQL = f"""
WITH m AS (SELECT date_trunc('month', {_AS_OF_SQL} - INTERVAL 3 MONTH) AS lo),
best AS (
  SELECT customer_id FROM payment, m
  WHERE payment_date >= m.lo AND payment_date < m.lo + INTERVAL 1 MONTH
  GROUP BY customer_id HAVING count(*) > 7 AND sum(amount) > 20)
SELECT * FROM renter WHERE customer_id IN (SELECT customer_id FROM best)
"""

PAYMENTS_BY_MONTH_PARTITION_SQL = """
SELECT *, CASE WHEN payment_date >= TIMESTAMP '2021-01-01' AND payment_date < TIMESTAMP '2023-01-01'
               THEN strftime(payment_date, '%Y-%m') ELSE 'default' END AS partition_month
FROM payment
"""

PAYMENT_SPAN_TOTALS_SQL = """
SELECT min(payment_date) AS first_payment, max(payment_date) AS last_payment, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount
FROM payment
"""

TOP_FILMS_BY_REVENUE_SQL = f"""
SELECT f.title, CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue
FROM ({_PAID}) p JOIN film f ON p.film_id = f.film_id
GROUP BY f.title ORDER BY revenue DESC, title LIMIT 10
"""

TOP_CITIES_BY_REVENUE_SQL = """
SELECT c.city, CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue
FROM payment p JOIN renter c ON p.customer_id = c.customer_id
GROUP BY c.city ORDER BY revenue DESC, city LIMIT 10
"""

REVENUE_BY_MONTH_NUMBER_SQL = """
SELECT CAST(month(payment_date) AS INT) AS month, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM payment GROUP BY 1 ORDER BY revenue DESC
"""

FILM_CITY_MONTH_REVENUE_SQL = f"""
SELECT f.title, c.city, CAST(month(p.payment_date) AS INT) AS month,
       CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue
FROM ({_PAID}) p JOIN film f ON p.film_id = f.film_id JOIN renter c ON p.customer_id = c.customer_id
GROUP BY 1, 2, 3 ORDER BY month, revenue DESC, title, city LIMIT 10
"""

TOP_DISTRICTS_SQL = """
SELECT district, count(DISTINCT address_id) AS n_addresses, sum(city_id) AS city_id_sum
FROM renter GROUP BY district ORDER BY n_addresses DESC, district NULLS FIRST LIMIT 10
"""
