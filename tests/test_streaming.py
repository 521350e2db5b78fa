"""Streaming loads give the batch answer whatever the number of
micro-batches, and a restart from the checkpoint neither loses nor repeats
rows."""

import glob
import os
import shutil

import pytest

from starmill.plans import music
from starmill.sources.tables import read_table
from starmill.streaming import loads


@pytest.fixture(scope="module")
def split_log(spark, sf001, tmp_path_factory):
    """The activity log split into six files, in two halves."""
    root = tmp_path_factory.mktemp("split")
    staged = str(root / "parts")
    read_table(spark, sf001, "activity_log").repartition(6).write.parquet(staged)
    files = sorted(glob.glob(os.path.join(staged, "*.parquet")))
    assert len(files) == 6
    return files[:3], files[3:]


def _feed(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, folder)


def _run_twice(split_log, scratch, job):
    """Run over the first half, stop, add the second half, restart."""
    first, second = split_log
    source = os.path.join(scratch, "incoming")
    _feed(first, source)
    job(source)
    _feed(second, source)
    return job(source)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_play_load_restarts_exactly_once(spark, sf001, split_log, scratch):
    catalog = read_table(spark, sf001, "song_catalog")
    out, ckpt = os.path.join(scratch, "facts"), os.path.join(scratch, "ckpt")
    job = lambda src: loads.incremental_play_load(spark, src, catalog, out, ckpt, max_files_per_trigger=1)
    streamed = _run_twice(split_log, scratch, job)
    # A third run with no new files adds nothing.
    again = job(os.path.join(scratch, "incoming"))
    batch = music.run_songplays_hashed(spark, sf001)
    _same(streamed, batch)
    _same(again, batch)


def test_hourly_plays_match_batch_counts(spark, sf001, split_log, scratch):
    out, ckpt = os.path.join(scratch, "hourly"), os.path.join(scratch, "ckpt")
    job = lambda src: loads.hourly_plays(spark, src, out, ckpt, max_files_per_trigger=1)
    streamed = _run_twice(split_log, scratch, job)
    log = read_table(spark, sf001, "activity_log")
    from pyspark.sql import functions as F
    from starmill.functions.time import utc_from_epoch_ms
    batch = (log.where(F.col("page") == "NextSong")
                .groupBy(F.date_trunc("hour", utc_from_epoch_ms("ts")).cast("timestamp_ntz").alias("window_start"))
                .agg(F.count(F.lit(1)).alias("plays")))
    _same(streamed, batch)


def test_user_levels_match_batch_users(spark, sf001, split_log, scratch):
    out, ckpt = os.path.join(scratch, "users"), os.path.join(scratch, "ckpt")
    job = lambda src: loads.user_levels(spark, src, out, ckpt, max_files_per_trigger=1)
    streamed = _run_twice(split_log, scratch, job)
    _same(streamed, music.run_users_latest_level(spark, sf001))


def test_late_rows_never_override_newer_level(spark, scratch):
    # Made-up events: user 7 upgrades at t=200; an older 'free' play arrives later.
    cols = ("artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, "
            "page, registration, sessionId, song, status, ts, userAgent, userId")
    row = lambda ts, level: ("A", "Logged In", "Ann", "F", 0, "Lee", 1.0, level, "X", "PUT", "NextSong",
                             1.0, 1, "S", 200, ts, "ua", "7")
    from starmill.sources.schemas import table_schema
    source, out, ckpt = (os.path.join(scratch, n) for n in ("in", "out", "ckpt"))
    spark.createDataFrame([row(200, "paid")], table_schema("activity_log")).write.parquet(source + "/a")
    _feed(glob.glob(source + "/a/*.parquet"), source + "/s")
    loads.user_levels(spark, source + "/s", out, ckpt)
    spark.createDataFrame([row(100, "free")], table_schema("activity_log")).write.parquet(source + "/b")
    _feed(glob.glob(source + "/b/*.parquet"), source + "/s")
    result = loads.user_levels(spark, source + "/s", out, ckpt).collect()
    assert len(result) == 1 and result[0]["level"] == "paid"
