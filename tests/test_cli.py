"""The command-line runner."""

import os

from starmill.__main__ import jobs, main


def test_lists_and_runs_a_job(spark, sf0001, scratch, capsys):
    assert "most_played_artists" in jobs() and "incremental_play_load" in jobs()
    assert main(["list"]) == 0
    assert "plays_by_hour" in capsys.readouterr().out
    out = os.path.join(scratch, "hours")
    assert main(["run", "plays_by_hour", "--source", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "no_such_job", "--source", sf0001]) == 2
