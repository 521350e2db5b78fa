"""Data-quality reports over the raw tables: row counts, an empty-table
gate, duplicate keys, NULLs in required columns, orphan foreign keys,
domain rules and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.quality import (SCHEMA_REPORT_DDL, duplicate_keys, null_counts, orphan_keys,
                                        require_rows, rule_violations, schema_rows, table_counts)
from starmill.operators.relational import union_all
from starmill.sources.schemas import PROJECT_TABLES, table_schema
from starmill.sources.tables import read_table

# Keys that should be unique in their table.
KEYS = (("song_catalog", "song_id"), ("film", "film_id"), ("inventory", "inventory_id"),
        ("renter", "customer_id"), ("rental", "rental_id"), ("payment", "payment_id"),
        ("bike_stations", "id"), ("bike_trips", "trip_id"))

# Columns a clean table would never leave NULL.
REQUIRED = {
    "activity_log": ("userId", "sessionId", "ts"),
    "song_catalog": ("song_id", "title", "artist_id"),
    "renter": ("email",),
    "payment": ("rental_id",),
    "bike_trips": ("birthyear", "gender"),
}

# Foreign keys: (child table, child column, parent table, parent column).
RELATIONS = (
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("inventory", "store_id", "rental_store", "store_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("bike_trips", "from_station_id", "bike_stations", "id"),
    ("bike_trips", "to_station_id", "bike_stations", "id"),
)

# Domain rules per table; a rule evaluating to NULL passes.
FILM_RATINGS = ("G", "PG", "PG-13", "R", "NC-17")


def domain_rules() -> dict[str, dict[str, F.Column]]:
    return {
        "film": {"film.rating": F.col("rating").isin(*FILM_RATINGS),
                 "film.release_year": F.col("release_year").between(1901, 2155)},
        "renter": {"renter.active": F.col("active").isin(0, 1),
                   "renter.email": F.length("email") <= 50},
        "payment": {"payment.amount": F.col("amount") >= 0},
        "rental": {"rental.return_date": F.col("return_date") >= F.col("rental_date")},
        "bike_trips": {"bike_trips.birthyear": F.col("birthyear").between(1901, 2010)},
    }


RULE_ORDER = ("film.rating", "film.release_year", "renter.active", "payment.amount",
              "rental.return_date", "bike_trips.birthyear", "renter.email")


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def run_table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every raw input table."""
    return table_counts({n: _read(spark, source_dir, n) for n in PROJECT_TABLES})


def run_require_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return require_rows({n: _read(spark, source_dir, n) for n in PROJECT_TABLES})


def run_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return union_all(*[duplicate_keys(t, _read(spark, source_dir, t), k) for t, k in KEYS])


def run_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts in the columns a clean table would require."""
    return union_all(*[null_counts(t, _read(spark, source_dir, t), list(cols))
                       for t, cols in REQUIRED.items()])


def run_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return union_all(*[
        orphan_keys(f"{c}.{cc}", _read(spark, source_dir, c), cc, _read(spark, source_dir, p), pc)
        for c, cc, p, pc in RELATIONS])


def run_domain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking each enumerated, range or length rule (NULL passes)."""
    parts = [rule_violations(_read(spark, source_dir, t), rules) for t, rules in domain_rules().items()]
    return union_all(*parts)


def run_schema_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw table's stored columns and types against its declared
    schema. Only file footers are read, never the data."""
    rows = []
    for name in PROJECT_TABLES:
        stored = read_table(spark, source_dir, name, declared=False).schema
        rows += schema_rows(spark, name, stored, table_schema(name))
    return spark.createDataFrame(rows, SCHEMA_REPORT_DDL)


# ------------------------------------------------------------ reference SQL

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in PROJECT_TABLES)

REQUIRE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM {n}"
    for n in PROJECT_TABLES)

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, CAST({k} AS VARCHAR) AS key_value, "
    f"count(*) AS occurrences FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in KEYS)

NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, cols in REQUIRED.items() for c in cols)

ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{cc}' AS relation, {cc} AS child_key, count(*) AS child_rows FROM {c} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for c, cc, p, pc in RELATIONS)

DOMAIN_VIOLATIONS_SQL = """
SELECT 'film.rating' AS rule, count(*) FILTER (WHERE NOT (rating IN ('G', 'PG', 'PG-13', 'R', 'NC-17'))) AS violations FROM film
UNION ALL SELECT 'film.release_year', count(*) FILTER (WHERE NOT (release_year BETWEEN 1901 AND 2155)) FROM film
UNION ALL SELECT 'renter.active', count(*) FILTER (WHERE NOT (active IN (0, 1))) FROM renter
UNION ALL SELECT 'payment.amount', count(*) FILTER (WHERE NOT (amount >= 0)) FROM payment
UNION ALL SELECT 'rental.return_date', count(*) FILTER (WHERE NOT (return_date >= rental_date)) FROM rental
UNION ALL SELECT 'bike_trips.birthyear', count(*) FILTER (WHERE NOT (birthyear BETWEEN 1901 AND 2010)) FROM bike_trips
UNION ALL SELECT 'renter.email', count(*) FILTER (WHERE NOT (length(email) <= 50)) FROM renter
"""
