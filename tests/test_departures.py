"""Small inputs, made up for the tests, with expected rows written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmill.functions.time import parse_timestamp
from starmill.operators.quality import EmptyTableError, require_rows
from starmill.plans import clickstream, events, rental, shop, trips
from starmill.sources.writers import append_rows, replace_table, write_csv


def test_actor_names_come_from_one_row(spark):
    cast = spark.createDataFrame([(1, "ANNA", "ZORN", None), (1, "BEA", "ABEL", None)],
                                 "actor_id bigint, first_name string, last_name string, film_id bigint")
    film = spark.createDataFrame([], "film_id bigint, title string, category_name string")
    assert [tuple(r) for r in rental.actor_info(cast, film).collect()] == [(1, "ANNA", "ZORN", None)]


def test_big_spenders_without_a_customer_row_stay(spark):
    transactions = spark.createDataFrame([(1, 10, 5.0), (2, 11, 5.0), (3, 10, 1.0)], "transaction_id int, customer_id int, spent double")
    customers = spark.createDataFrame([(10, "Ann", True)], "customer_id int, name string, rewards boolean")
    items = spark.createDataFrame([(1, "pen"), (2, None), (3, "ink")], "transaction_id int, item_name string")
    got = {tuple(r) for r in shop.big_spenders(transactions, customers, items, min_spent=2.0).collect()}
    assert got == {("Ann", "pen", True, 5.0), (None, None, None, 5.0)}


def test_backfill_replaces_a_month_that_became_empty(spark, database):
    day = lambda month: dt.datetime(2018, month, 3, 12)
    all_trips = spark.createDataFrame([(1, day(6)), (2, day(7)), (3, day(9))], "trip_id int, start_time timestamp_ntz")
    first = trips.backfill_months(all_trips, f"{database}.t", "2018-06", "2018-07")
    assert {r["trip_id"] for r in first.collect()} == {1, 2}
    again = trips.backfill_months(all_trips.where("trip_id <> 2"), f"{database}.t", "2018-06", "2018-07")
    assert {r["trip_id"] for r in again.collect()} == {1}


def test_csv_keeps_text_that_looks_like_null(spark, database):
    rows = [("\\N",), (None,), ("",), ("\\",), ("a\\N",), ("\\\\N",), ("\\s\\n\n\r\\",)]
    got = write_csv(spark.createDataFrame(rows, "x string"), f"{database}.c").collect()
    assert sorted(map(str, (r["x"] for r in got))) == sorted(str(x) for (x,) in rows)


def test_times_in_a_clock_change_gap_stay(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("2019-03-10 02:30:00",), ("no time",)], "t string")
        got = rows.select(parse_timestamp("t", "yyyy-MM-dd HH:mm:ss").alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r["t"] for r in got] == [dt.datetime(2019, 3, 10, 2, 30), None]


def test_gate_reports_before_it_fails(spark, capsys):
    with pytest.raises(EmptyTableError):
        require_rows({"full": spark.range(3), "none": spark.range(0)})
    assert capsys.readouterr().out.splitlines() == ["full: 3 rows, passed", "none: 0 rows, empty"]


def test_daily_listeners_are_exact_for_small_days(spark):
    log = spark.range(5000).select(F.lit("NextSong").alias("page"), (F.col("id") % 1700).cast("string").alias("userId"), F.lit(1541106106796).alias("ts"))
    assert [r["listeners"] for r in clickstream.approx_daily_listeners(log).collect()] == [1700]


def test_rows_appended_after_a_replace_stay(spark, database):
    for write in (append_rows, replace_table, append_rows):
        stored = write(spark.range(2), f"{database}.d")
    assert stored.count() == 4


def test_trips_to_an_unknown_station_keep_their_row(spark):
    stations = spark.createDataFrame([(1, "Oslo"), (2, "Rome")], "id int, city string")
    rides = spark.createDataFrame([(1, None, 1, 2), (2, None, 2, 9), (3, None, 9, 1)],
                                  "trip_id int, start_time timestamp_ntz, from_station_id int, to_station_id int")
    got = {(r["trip_id"], r["from_city"], r["to_city"]) for r in trips.trips_with_cities(rides, stations).collect()}
    assert got == {(1, "Oslo", "Rome"), (2, "Rome", None)}


def test_raw_json_lines_are_staged_without_changes(spark, scratch, database):
    # Made-up log lines: quotes, a line break, an empty text, a user id that is no number, and an event without a page.
    lines = ['{"ts": 1000, "sessionId": 7, "page": "Home", "song": "a \\"b\\"\\n\\\\N", "artist": "", "userId": "x", "length": 277.89016}',
             '{"ts": 2000, "sessionId": 7, "userId": "12"}']
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch}/log/2018/11")
    spark.createDataFrame([("S1", 0)], "song_id string, year bigint").write.json(f"{scratch}/songs/a")
    staged, songs = events.load_raw_json(spark, f"{scratch}/log/2018/11", f"{scratch}/songs", database)
    (event,) = staged.collect()
    assert (event["song"], event["artist"], event["user_id"], event["length"], event["level"]) == ('a "b"\n\\N', "", None, 277.89016, None)
    assert [(r["song_id"], r["year"], r["title"]) for r in songs.collect()] == [("S1", 0, None)]
    assert spark.table(f"{database}.quarantine_events").count() == 1
