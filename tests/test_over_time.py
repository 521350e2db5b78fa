"""Visits, periods, gaps, statements and retention on small inputs made up for
the tests, with expected rows written by hand."""

import datetime as dt
import glob
from decimal import Decimal

from pyspark.sql import functions as F

from starmill.plans import events, listeners, rental_history, trips, weblog


def at(day, hour=0, minute=0, second=0, month=3):
    return dt.datetime(2019, month, day, hour, minute, second)


def ms(*moment, **more):
    return int(at(*moment, **more).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def rows(df, *columns):
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}


def test_a_gap_of_exactly_half_an_hour_stays_in_the_visit(spark):
    requests = [("a", at(1, 10), 5), ("a", at(1, 10, 30), 5), ("a", at(1, 11, 0, 1), 1), ("a", at(1, 10), 2),
                ("A", at(1, 10, 5), 7), ("a", at(1, 23, 45), 1), ("a", at(2, 0, 14), None)]
    parsed = spark.createDataFrame([(*r, True) for r in requests] + [(None, None, None, False)],
                                   "host string, event_time timestamp_ntz, content_size bigint, is_valid boolean")
    assert rows(weblog.web_visits(parsed)) == {
        ("a", at(1, 10), at(1, 10, 30), 3, 12), ("a", at(1, 11, 0, 1), at(1, 11, 0, 1), 1, 1), ("A", at(1, 10, 5), at(1, 10, 5), 1, 7),
        ("a", at(1, 23, 45), at(2, 0, 14), 2, 1)}


def test_the_busiest_host_is_merged_before_the_shuffle(spark):
    seconds = spark.range(40_000).select(
        F.lit("busy").alias("host"), F.timestamp_add("SECOND", F.col("id") % 7200, F.lit(at(1))).alias("event_time"),
        F.lit(1).cast("bigint").alias("content_size"), F.lit(True).alias("is_valid"))
    (visit,) = weblog.web_visits(seconds).collect()
    assert (visit.visit_start, visit.visit_end, visit.requests, visit.bytes) == (at(1), at(1, 1, 59, 59), 40_000, 40_000)


PLAY = "userId string, ts bigint, firstName string, lastName string, gender string, level string, page string"


def test_user_history_ignores_late_and_repeated_rows(spark):
    play = lambda ts, level, last="Lee", user="7", page="NextSong": (user, ts, "Ann", last, None, level, page)
    log = [play(ms(9), "free"), play(ms(1), "free"), play(ms(1, 5), "free"), play(ms(3), "paid"), play(ms(3), "free"),
           play(ms(5), "paid"), play(ms(9), "free"), play(ms(20), "free", "Roe"), play(ms(4), "free", page="Home"), play(ms(2), "free", user="x")]
    got = rows(listeners.user_history(spark.createDataFrame(log, PLAY)), "last_name", "level", "start_date", "end_date", "is_current")
    # Of two states at one instant the greater counts: "paid" on the 3rd.
    assert got == {("Lee", "free", at(1), at(3), False), ("Lee", "paid", at(3), at(9), False),
                   ("Lee", "free", at(9), at(20), False), ("Roe", "free", at(20), None, True)}


def test_a_listener_who_pauses_counts_again(spark):
    log = spark.createDataFrame([("a", ms(1)), ("a", ms(1)), ("a", ms(1, month=6)), ("b", ms(2)), ("", ms(2)), (None, ms(2)),
                                 ("c", ms(1, month=4)), ("b", ms(3, month=4))], "userId string, ts bigint").withColumn("page", F.lit("NextSong"))
    march, april = dt.date(2019, 3, 1), dt.date(2019, 4, 1)
    assert rows(listeners.listener_retention(log)) == {(march, 0, 2, 2), (march, 1, 1, 2), (march, 3, 1, 2), (april, 0, 1, 1)}


def test_cancellation_label_looks_one_month_ahead_only(spark):
    row = lambda user, page, *moment, **more: (user, page, ms(*moment, **more), "free", 1, "Band")
    log = spark.createDataFrame([row("a", "NextSong", 1), row("a", "Cancellation Confirmation", 1, month=4), row("b", "NextSong", 1),
                                 row("b", "Cancellation Confirmation", 1, month=5), row("", "Home", 1, month=5)],
                                "userId string, page string, ts bigint, level string, sessionId bigint, artist string")
    got = rows(listeners.cancellation_training_data(log), "user_id", F.month("month"), "plays", "artists", "cancels_next_month")
    assert got == {("a", 3, 1, 1, True), ("a", 4, 0, 0, False), ("b", 3, 1, 1, False), ("b", 5, 0, 0, None)}


RENTAL = "rental_id int, inventory_id bigint, customer_id bigint, rental_date timestamp_ntz, return_date timestamp_ntz"


def test_rental_gaps_with_overlapping_loans(spark):
    inventory = spark.createDataFrame([(1, 10, 1), (2, 10, 1), (3, 11, 1)], "inventory_id bigint, film_id bigint, store_id bigint")
    loans = [(1, 1, 1, at(1), at(5)), (2, 1, 1, at(3), at(4)),      # overlapping: both wait for the 7th
             (3, 1, 1, at(7), at(8)), (4, 1, 1, at(8), None),       # rented again at the very moment of return
             (5, 2, 1, at(1), at(1)), (6, 2, 1, at(2, 12), at(2)),  # returned at once; a return before its rental
             (7, 3, 1, at(1), at(1)), (8, 9, 1, at(1), at(2)), (9, 9, 1, at(3), None)]
    got = rows(rental_history.film_rental_gaps(spark.createDataFrame(loans, RENTAL), inventory))
    assert got == {(10, 1, 4, (2 + 3 + 0 + 1.5) / 4, 0.0, 3.0)}


def test_films_rented_together_do_not_depend_on_how_films_are_dealt(spark):
    inventory = spark.createDataFrame([(i, i % 4, 1) for i in range(1, 8)], "inventory_id bigint, film_id bigint, store_id bigint")
    rented = [(1, 1), (1, 2), (1, 3), (1, 5), (2, 1), (2, 2), (3, 2), (3, 3), (4, 4), (5, 99)]
    loans = spark.createDataFrame([(n, copy, customer, at(1), None) for n, (customer, copy) in enumerate(rented)], RENTAL)
    want = {(1, 1, 2, 2), (1, 2, 3, 1), (2, 1, 1, 2), (2, 2, 3, 2), (3, 1, 2, 2), (3, 2, 1, 1)}
    for part in (1, 2, 500):
        assert rows(rental_history.films_rented_together(loans, inventory, films_per_part=part)) == want
    assert rows(rental_history.films_rented_together(loans, inventory, k=1)) == {r for r in want if r[1] == 1}


def test_statement_orders_entries_of_one_moment(spark):
    inventory = spark.createDataFrame([(1, 10)], "inventory_id bigint, film_id bigint")
    film = spark.createDataFrame([(10, Decimal("2.99"), 3)], "film_id bigint, rental_rate decimal(4,2), rental_duration smallint")
    loans = spark.createDataFrame([(1, 1, 5, at(1), at(6, 1)), (2, 1, 5, at(6, 1), None), (3, 8, 5, at(1), None)], RENTAL)
    payment = spark.createDataFrame([(9, 5, Decimal("4.00"), at(6, 1)), (8, 5, Decimal("0.00"), at(25))],
                                    "payment_id bigint, customer_id bigint, amount decimal(5,2), payment_date timestamp_ntz")
    got = rental_history.customer_statements(loans, inventory, film, payment).orderBy("entry_no").collect()
    assert [(r.entry_no, r.entry_type, r.source_id, str(r.amount), str(r.balance)) for r in got] == [
        (1, "rental", 1, "2.99", "2.99"), (2, "rental", 2, "2.99", "5.98"), (3, "late fee", 1, "2.00", "7.98"),
        (4, "payment", 9, "-4.00", "3.98"), (5, "payment", 8, "0.00", "3.98")]


def test_reconciliation_of_months_without_matches(spark):
    day = at(1)
    payment = spark.createDataFrame([(1, 5, 1, Decimal("2.00"), day), (2, 5, 1, Decimal("2.00"), day), (3, 5, None, Decimal("1.00"), day),
                                     (4, 5, 77, Decimal("3.00"), at(1, month=4))],
                                    "payment_id int, customer_id int, rental_id bigint, amount decimal(5,2), payment_date timestamp_ntz")
    rental = spark.createDataFrame([(1, 1)], "rental_id bigint, inventory_id bigint")
    inventory = spark.createDataFrame([(1, 10, 1)], "inventory_id bigint, film_id bigint, store_id bigint")
    got = {r.month.month: tuple(map(str, r[1:])) for r in rental_history.sales_reconciliation(payment, rental, inventory).collect()}
    assert got == {3: ("3", "1", "1", "5.00", "2.00", "1.00", "2.00"), 4: ("1", "1", "0", "3.00", "0.00", "3.00", "0.00")}


def test_trips_underway_over_midnight(spark):
    ride = [(1, at(1, 10), at(1, 11)), (1, at(1, 10), at(1, 11)), (2, at(1, 11), at(3, 12)), (3, at(3, 11), at(3, 11)), (4, at(3, 11), at(3, 13)),
            (5, at(5), at(5, 1))]
    got = rows(trips.peak_trips_underway(spark.createDataFrame(ride, "trip_id int, start_time timestamp_ntz, end_time timestamp_ntz")))
    day = lambda n: dt.date(2019, 3, n)
    assert got == {(day(1), 1, at(1, 10)), (day(2), 1, at(2)), (day(3), 2, at(3, 11)), (day(5), 1, at(5))}


def test_session_lookups_open_only_the_buckets_of_their_sessions(spark, scratch, database):
    played = [(s, i, f"artist {s}", f"song {i}", 1.5) for s in range(40) for i in (2, 1)]
    table = events.store_query_table("session_songs", spark.createDataFrame(
        played, "session_id bigint, item_in_session bigint, artist string, song string, length float"), database, 80)
    got = lambda keys: [(r.session_id, r.item_in_session) for r in events.session_lookups(table, keys).collect()]
    assert got([(9, None), (3, 2), (9, 1), (3, 7), (99, None)]) == [(3, 2), (9, 1), (9, 2)] and got([]) == []
    # Every file that cannot hold session 3 is damaged on purpose: the lookup still works, a full read does not.
    bucket = spark.range(1).select(F.pmod(F.hash(F.lit(3).cast("bigint")), F.lit(events.LEAST_BUCKETS))).first()[0]
    for file in glob.glob(f"{scratch}/{database}/session_songs/*/*.parquet"):
        if f"_{bucket:05d}." not in file:
            open(file, "r+b").write(b"damaged" * 9)
    assert got([(3, None)]) == [(3, 1), (3, 2)]
