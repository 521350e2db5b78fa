"""Fact tables whose ids may take any assignment, and approximate counts."""

import os
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starmill.operators import numbering
from starmill.plans import clickstream, music
from starmill.session import checkpoint_root
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_songplays_lookup_rows_and_ids(spark, folder):
    source = os.path.join(data_root(), folder)
    facts = music.run_songplays_lookup(spark, source).cache()
    ids = facts.agg(F.min("songplay_id"), F.max("songplay_id"), F.count_distinct("songplay_id"),
                    F.count(F.lit(1))).first()
    assert (ids[0], ids[1], ids[2]) == (1, ids[3], ids[3])
    assert_same_rows(rows_of_spark(facts.drop("songplay_id")), rows_of_sql(source, music.SONGPLAYS_LOOKUP_ROWS_SQL))


@pytest.mark.parametrize("folder", FOLDERS)
def test_songplays_distinct_rows_and_ids(spark, folder):
    source = os.path.join(data_root(), folder)
    facts = music.run_songplays_distinct(spark, source).cache()
    ids = facts.agg(F.min("songplay_id"), F.max("songplay_id"), F.count_distinct("songplay_id"),
                    F.count(F.lit(1))).first()
    if ids[3]:
        assert (ids[0], ids[1], ids[2]) == (0, ids[3] - 1, ids[3])
    assert_same_rows(rows_of_spark(facts.drop("songplay_id")),
                     rows_of_sql(source, music.SONGPLAYS_DISTINCT_ROWS_SQL))


def _plays_and_catalog(spark, plays, records):
    log = spark.createDataFrame([(ts, "NextSong", str(ts % 3), "paid", 7, "here", "browser", song, "A") for ts, song in plays],
                                "ts long, page string, userId string, level string, sessionId long, location string, "
                                "userAgent string, song string, artist string")
    return log, spark.createDataFrame([(r, "AR", title, "A") for r, title in records],
                                      "song_id string, artist_id string, title string, artist_name string")


def test_records_under_two_names_give_one_play(spark):
    log, catalog = _plays_and_catalog(spark, [(1, "x"), (1, "y"), (1, "x"), (2, "y"), (3, "none")],
                                      [("both", "x"), ("both", "y"), ("both", "y"), ("one", "x"), ("two", "x"), ("three", "y")])
    facts = [(r["songplay_id"], r["start_time"].microsecond // 1000, r["song_id"]) for r in music.songplays_distinct(log, catalog).collect()]
    assert sorted(f[1:] for f in facts) == [(1, "both"), (1, "one"), (1, "three"), (1, "two"), (2, "both"), (2, "three")]
    assert sorted(f[0] for f in facts) == list(range(6))


def test_plays_are_stored_before_they_fan_out(spark):
    root = urlparse(checkpoint_root(spark)).path
    stored = lambda: sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(root) for f in files)
    log, catalog = _plays_and_catalog(spark, [(i, "x") for i in range(100)], [(f"S{i}", "x") for i in range(500)])
    before = stored()
    assert music.songplays_distinct(log, catalog).count() == 50_000 and stored() - before < 1_000_000


@pytest.mark.parametrize("folder", FOLDERS)
def test_songplays_matched_rows_and_ids(spark, folder):
    source = os.path.join(data_root(), folder)
    facts = music.run_songplays_matched(spark, source).cache()
    ids = facts.agg(F.count_distinct("songplay_id"), F.count(F.lit(1))).first()
    assert ids[0] == ids[1]
    assert_same_rows(rows_of_spark(facts.drop("songplay_id")),
                     rows_of_sql(source, music.SONGPLAYS_MATCHED_ROWS_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_daily_listeners_within_bounds(spark, folder):
    source = os.path.join(data_root(), folder)
    got = {r["day"]: r["listeners"] for r in clickstream.run_approx_daily_listeners(spark, source).collect()}
    exact = dict(duck(source).execute(
        "SELECT CAST(epoch_ms(ts) AS DATE), count(DISTINCT userId) FROM activity_log "
        "WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> '' GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n <= 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_matched_plays_come_in_the_order_of_their_months(spark):
    month = 31 * 86_400_000
    log, catalog = _plays_and_catalog(spark, [(i * 7 % 12 * month, f"t{i % 5}") for i in range(300)] + [(1, "none")],
                                      [(f"S{i}", f"t{i % 5}") for i in range(40)] + [("S0", "t0")])
    rows = music.songplays_matched(log, catalog).withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 300 * 8 == len({r["songplay_id"] for r in rows})
    places = [(r["task"], r["year"], r["month"]) for r in rows]
    assert places == sorted(places)


def test_more_rows_are_numbered_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_PER_TASK", 100)
    for n in (300, 3000):
        rows, total = numbering.distinct_blocks(spark.range(n).withColumn("size", F.lit(2)), "first", "size")
        assert total == 2 * n and sorted(r["first"] for r in rows.collect()) == list(range(0, 2 * n, 2))
        assert len(rows.inputFiles()) > n // 300  # a file for each task that numbered rows
