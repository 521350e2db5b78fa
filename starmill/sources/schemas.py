"""Declared schemas of the raw input tables.

Reading with a declared schema avoids a schema-inference pass over the
data and fails loudly when a source drifts. Timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Spark DDL of each raw table, in the order its columns are stored.
TABLE_DDL: dict[str, str] = {
    "activity_log": (
        "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession BIGINT, "
        "lastName STRING, length DOUBLE, level STRING, location STRING, method STRING, "
        "page STRING, registration DOUBLE, sessionId BIGINT, song STRING, status BIGINT, "
        "ts BIGINT, userAgent STRING, userId STRING"),
    "song_catalog": (
        "num_songs BIGINT, artist_id STRING, artist_latitude DOUBLE, artist_longitude DOUBLE, "
        "artist_location STRING, artist_name STRING, song_id STRING, title STRING, "
        "duration DOUBLE, year BIGINT"),
    "film": (
        "film_id BIGINT, title STRING, description STRING, release_year INT, language_id BIGINT, "
        "language_name STRING, original_language_id BIGINT, original_language_name STRING, "
        "rental_duration SMALLINT, rental_rate DECIMAL(4,2), length SMALLINT, "
        "replacement_cost DECIMAL(5,2), rating STRING, special_features ARRAY<STRING>, "
        "category_id BIGINT, category_name STRING, last_update TIMESTAMP_NTZ"),
    "film_actor": (
        "actor_id BIGINT, first_name STRING, last_name STRING, film_id BIGINT, "
        "last_update TIMESTAMP_NTZ"),
    "rental_store": (
        "store_id BIGINT, manager_staff_id BIGINT, manager_first_name STRING, "
        "manager_last_name STRING, address STRING, district STRING, city STRING, "
        "country STRING, last_update TIMESTAMP_NTZ"),
    "inventory": (
        "inventory_id BIGINT, film_id BIGINT, store_id BIGINT, last_update TIMESTAMP_NTZ"),
    "renter": (
        "customer_id BIGINT, store_id BIGINT, first_name STRING, last_name STRING, email STRING, "
        "activebool BOOLEAN, create_date DATE, active BIGINT, last_update TIMESTAMP_NTZ, "
        "address_id BIGINT, address STRING, address2 STRING, district STRING, "
        "postal_code STRING, phone STRING, city_id BIGINT, city STRING, country_id BIGINT, "
        "country STRING"),
    "rental": (
        "rental_id BIGINT, rental_date TIMESTAMP_NTZ, inventory_id BIGINT, customer_id BIGINT, "
        "return_date TIMESTAMP_NTZ, staff_id BIGINT, last_update TIMESTAMP_NTZ"),
    "payment": (
        "payment_id BIGINT, customer_id BIGINT, staff_id BIGINT, rental_id BIGINT, "
        "amount DECIMAL(5,2), payment_date TIMESTAMP_NTZ"),
    "bike_stations": (
        "id BIGINT, name STRING, city STRING, latitude DECIMAL(9,6), longitude DECIMAL(9,6), "
        "dpcapacity INT, online_date TIMESTAMP_NTZ"),
    "bike_trips": (
        "trip_id BIGINT, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, bikeid BIGINT, "
        "tripduration DECIMAL(16,2), from_station_id BIGINT, from_station_name STRING, "
        "to_station_id BIGINT, to_station_name STRING, usertype STRING, gender STRING, "
        "birthyear INT"),
    "access_log": "value STRING",
}

# The tables of the project, in the order reports list them.
PROJECT_TABLES: tuple[str, ...] = tuple(TABLE_DDL)


def table_schema(name: str) -> StructType:
    """The declared schema of a raw table."""
    return StructType.fromDDL(TABLE_DDL[name])
