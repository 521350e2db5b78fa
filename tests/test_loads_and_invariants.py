"""Writes, reruns, round trips, quality gates and invariants."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starmill.operators.quality import EmptyTableError, schema_rows
from starmill.plans import events, music_loads, olap, quality_reports, rental, text, trips, weblog
from starmill.sources.schemas import table_schema
from starmill.sources.tables import read_table
from starmill.sources.writers import write_csv
from tests.oracle import assert_same_rows, rows_of_spark


def test_csv_round_trip_keeps_every_value(spark, database):
    # Made-up values: commas, quotes, line breaks, blanks, NULL and non-ASCII text.
    rows = [("a, b", 'say "hi"', "x"), ("", None, "  padded  "), ("line\nbreak", "Zoë, ÅÄÖ", None)]
    df = spark.createDataFrame(rows, "p STRING, q STRING, r STRING")
    back = write_csv(df, f"{database}.csv")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def _log_rows(spark, rows):
    return spark.createDataFrame(rows, table_schema("activity_log"))


def _event(ts, session=1, page="NextSong", user="5", artist="A"):
    return (artist, "Logged In", "Ann", "F", 0, "Lee", 10.0, "free", "Town, ST", "PUT", page, 1.0, session,
            "Song", 200, ts, "agent", user)


def test_event_staging_quarantines_untyped_rows(spark, database):
    # Made-up events: one with no timestamp, one with no session, one with a non-numeric user.
    log = _log_rows(spark, [_event(1000), _event(None), _event(2000, session=None), _event(3000, user="x1")])
    staged, counts = events.load_event_staging(log, database)
    assert counts == {"staged": 2, "quarantined": 2}
    by_ts = {r["ts"]: r for r in staged.collect()}
    again, counts2 = events.load_event_staging(log, database)
    assert counts2 == counts and again.count() == 2
    assert by_ts[3000]["user_id"] is None and by_ts[1000]["user_id"] == 5
    assert by_ts[1000]["event_time"] == dt.datetime(1970, 1, 1, 0, 0, 1)


def test_event_query_tables_rerun_gives_same_counts(spark, sf0001, database):
    log = read_table(spark, sf0001, "activity_log")
    first = sorted(events.load_event_query_tables(spark, log, database).collect())
    second = sorted(events.load_event_query_tables(spark, log, database).collect())
    assert first == second


@pytest.mark.parametrize("load", [music_loads.lake_star_load, music_loads.upsert_star_load,
                                  music_loads.warehouse_star_load])
def test_star_load_rerun_gives_same_counts(spark, sf0001, database, load):
    catalog, log = read_table(spark, sf0001, "song_catalog"), read_table(spark, sf0001, "activity_log")
    first = sorted(load(spark, catalog, log, database).collect())
    second = sorted(load(spark, catalog, log, database).collect())
    assert first == second and all(n > 0 for _, n in first)


def test_lake_star_load_does_not_open_its_song_files_again(spark, sf0001, database, monkeypatch):
    catalog, log = read_table(spark, sf0001, "song_catalog"), read_table(spark, sf0001, "activity_log")
    read_again, count = [], type(catalog).count
    monkeypatch.setattr(type(catalog), "count", lambda df: read_again.append(df.columns) or count(df))
    counts = dict(music_loads.lake_star_load(spark, catalog.union(catalog), log, database).collect())
    assert not any("title" in columns for columns in read_again)
    assert counts["songs"] == len(spark.table(f"{database}.songs").collect()) > 0


def test_hourly_star_load_fails_on_empty_table(spark, sf0001, database):
    catalog = read_table(spark, sf0001, "song_catalog").limit(0)
    log = read_table(spark, sf0001, "activity_log")
    with pytest.raises(EmptyTableError):
        music_loads.hourly_star_load(spark, catalog, log, database)


def test_backfill_replaces_only_its_months(spark, sf001, database):
    all_trips = read_table(spark, sf001, "bike_trips")
    out = f"{database}.trips"
    trips.backfill_months(all_trips, out, "2018-06", "2018-08")
    trips.backfill_months(all_trips, out, "2018-08", "2018-09")
    again = trips.backfill_months(all_trips, out, "2018-06", "2018-09")
    stored = spark.table(out)
    expected = all_trips.where(F.col("start_time").between(dt.datetime(2018, 6, 1), dt.datetime(2018, 9, 30, 23, 59, 59, 999999)))
    assert stored.count() == expected.count() == again.count()
    assert stored.select("year", "month").distinct().count() == 4


def test_month_routing_boundaries(spark):
    df = spark.createDataFrame([(1, dt.datetime(2021, 2, 1)), (2, dt.datetime(2020, 12, 31, 23, 59, 59)),
                                (3, dt.datetime(2023, 1, 1)), (4, dt.datetime(2022, 12, 31, 23, 59))],
                               "payment_id BIGINT, payment_date TIMESTAMP_NTZ")
    got = {r["payment_id"]: r["partition_month"] for r in rental.route_by_month(df).collect()}
    assert got == {1: "2021-02", 2: "default", 3: "default", 4: "2022-12"}


def test_rewards_report_rejects_zero_thresholds(spark, sf0001):
    payment, renter = read_table(spark, sf0001, "payment"), read_table(spark, sf0001, "renter")
    with pytest.raises(ValueError):
        rental.rewards_report(payment, renter, min_purchases=0)
    with pytest.raises(ValueError):
        rental.rewards_report(payment, renter, min_amount=0)


def test_rental_star_keys_all_resolve(spark, sf001, database):
    names = ("payment", "rental", "inventory", "film", "renter", "rental_store")
    tables = {n: read_table(spark, sf001, n) for n in names}
    counts = dict(rental.rental_star_load(spark, tables, database).collect())
    assert counts["fact_sales"] > 0 and counts["dim_store"] == tables["rental_store"].count()


def test_access_log_parse_flags_malformed_lines(spark):
    # Made-up log lines: valid with and without protocol, cut short, junk, and an impossible date.
    lines = ['h1 - - [01/Mar/2019:00:00:17 -0400] "GET /a HTTP/1.0" 200 174',
             'h2 - bob [01/Mar/2019:23:30:00 +0130] "POST /b?x=1" 404 -',
             'h3 - - [01/Mar/2019:00:00:17 -0400] "GET /a HTTP/1.0" 200',
             '\x00\x01junk', '',
             'h4 - - [31/Feb/2019:00:00:17 -0400] "GET /a HTTP/1.0" 200 1']
    parsed = weblog.parse_access_log(spark.createDataFrame([(v,) for v in lines], "value STRING"))
    rows = {r["raw"]: r for r in parsed.collect()}
    a, b = rows[lines[0]], rows[lines[1]]
    assert a["is_valid"] and a["event_time"] == dt.datetime(2019, 3, 1, 4, 0, 17) and a["content_size"] == 174
    assert b["is_valid"] and b["protocol"] is None and b["content_size"] == 0 and b["user_id"] == "bob"
    assert b["event_time"] == dt.datetime(2019, 3, 1, 22, 0, 0)
    for bad in lines[2:]:
        assert not rows[bad]["is_valid"] and rows[bad]["host"] is None
    assert weblog.malformed_count(parsed).first()[0] == 4


def test_schema_report_passes_on_declared_tables_and_finds_drift(spark, sf001):
    report = quality_reports.run_schema_report(spark, sf001)
    assert report.where(~F.col("ok")).count() == 0
    drifted = spark.createDataFrame([], "ts STRING, extra INT").schema
    rows = {r[1]: r for r in schema_rows(spark, "t", drifted, table_schema("access_log").add("ts", LongType()))}
    assert rows["ts"][3:] == ("string", "bigint", False)
    assert rows["extra"][4] is None and rows["value"][2] is None


def test_proper_nouns_follow_capitalization_rules(spark):
    # Made-up sentences.
    docs = spark.createDataFrame([("Yesterday Alice met Bob in Paris. They saw Bob again! Then 42 Smiths came.",)],
                                 "text STRING")
    counts = dict(text.proper_noun_counts(text.annotate_tokens(docs)).collect())
    assert counts == {"Alice": 1, "Bob": 2, "Paris": 1, "Smiths": 1}
    assert dict(text.proper_noun_counts_in_text(docs).collect()) == counts


def test_names_at_the_start_of_a_sentence_are_found(spark):
    # Made-up sentences; the names in them, tagged by hand, are Oslo, Ann, Rome and the month of May.
    sentences = ["Oslo is cold. The boats leave Oslo at dawn.", "Ann met Ann's brother. Boats wait! Often the boats leave.",
                 "In Rome it rains in May. It rains in Rome. May we go? We may.", None, ""]
    docs = spark.createDataFrame([(s,) for s in sentences], "text string")
    assert dict(text.proper_noun_counts_in_text(docs).collect()) == {"Oslo": 2, "Ann's": 1, "Rome": 2, "May": 1}


def test_counting_finds_every_name_that_tagging_finds(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    fast = rows_of_spark(text.proper_noun_counts_in_text(docs))
    tagged = dict(text.proper_noun_counts(text.annotate_tokens(docs)).collect())
    found = dict(fast)
    assert set(found) == set(tagged) and all(found[word] >= n for word, n in tagged.items())
    assert len(fast) > 0


def test_annotate_with_user_tagger(spark):
    docs = spark.createDataFrame([("a B c",), (None,)], "text STRING")
    tagged = text.annotate_with(docs, "text", lambda s: [("X" if w.isupper() else "Y", w) for w in s.split()])
    counts = dict(text.proper_noun_counts(tagged, tags=["X"]).collect())
    assert counts == {"B": 1}


def test_film_search_empty_query_matches_all(spark, sf001):
    film = read_table(spark, sf001, "film")
    assert text.film_search_all_terms(film, terms=[]).count() == film.count()


def test_cube_equals_grouping_sets_and_union(spark, sf001):
    cube = olap.run_revenue_cube(spark, sf001)
    sets = olap.run_revenue_grouping_sets(spark, sf001)
    assert_same_rows(rows_of_spark(cube), rows_of_spark(sets))
    union = olap.run_revenue_cube_by_union(spark, sf001)
    as_text = cube.select(F.col("month").cast("string"), "country", "revenue")
    assert_same_rows(rows_of_spark(union), rows_of_spark(as_text))


@pytest.mark.parametrize("job", [rental.run_customer_balance, trips.run_station_traffic,
                                 quality_reports.run_orphan_keys, events.run_session_songs_table],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partition_count(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of_spark(job(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = rows_of_spark(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, many)


def test_query_table_lookups(spark, sf0001, database):
    log = read_table(spark, sf0001, "activity_log")
    first = events.load_event_query_tables(spark, log, database).collect()
    assert events.load_event_query_tables(spark, log, database).collect() == first
    sessions, users, listeners = (spark.table(f"{database}.{name}") for name in events.QUERY_TABLE_LAYOUT)
    some = users.orderBy("user_id", "session_id", "item_in_session").first()
    playlist = events.session_playlist(users, some.user_id, some.session_id).collect()
    assert playlist[0].song == some.song
    item = sessions.orderBy("session_id", "item_in_session").first()
    assert events.session_item(sessions, item.session_id, item.item_in_session).count() == 1
    names = events.song_listener_names(listeners, some.song).collect()
    assert some.user_id in [r.user_id for r in names]
    assert [r.user_id for r in names] == sorted(r.user_id for r in names)


def test_build_music_star_rejects_unknown_profile(spark, sf0001, scratch):
    catalog, log = read_table(spark, sf0001, "song_catalog"), read_table(spark, sf0001, "activity_log")
    with pytest.raises(ValueError):
        music_loads.build_music_star(spark, catalog, log, scratch, profile="nightly")


def test_film_stock_functions_agree_with_counts(spark, sf001):
    inventory, rentals = read_table(spark, sf001, "inventory"), read_table(spark, sf001, "rental")
    counts = rental.film_stock_counts(inventory, rentals).orderBy(F.col("on_loan").desc(), "film_id").first()
    available = rental.film_in_stock(inventory, rentals, counts.film_id, counts.store_id).count()
    on_loan = rental.film_not_in_stock(inventory, rentals, counts.film_id, counts.store_id).count()
    assert (available, on_loan) == (counts.in_stock, counts.on_loan) and on_loan > 0
