"""Physical-plan checks: jobs stay inside the JVM (no Python evaluation),
filters reach the Parquet scan, and partition filters prune folders."""

import contextlib
import io

import pytest

from starmill.plans import clickstream, music, olap, quality_reports, rental, text, trips, weblog


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


# Jobs that only read and compute (no writes), by module.
READ_ONLY = [getattr(m, n) for m in (music, clickstream, rental, olap, trips, weblog, text, quality_reports)
             for n in dir(m)
             if n.startswith("run_") and callable(getattr(m, n)) and getattr(m, n).__module__ == m.__name__
             and not any(w in n for w in ("load", "cohorts", "backfill", "partition", "require", "schema_report"))]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("job", READ_ONLY, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(clickstream.run_most_played_artists(spark, sf0001))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong), IsNotNull(artist)]" in plan
    assert "ReadSchema: struct<artist:string,page:string>" in plan
    plan = _plan(rental.run_customer_balance(spark, sf0001))
    assert "LessThanOrEqual(payment_date," in plan


def test_backfill_read_prunes_partitions(spark, sf0001, database):
    from starmill.sources.tables import read_table
    result = trips.backfill_months(read_table(spark, sf0001, "bike_trips"), f"{database}.t", "2018-06", "2018-07")
    plan = _plan(result)
    assert "PartitionFilters: [" in plan and "year" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


@pytest.mark.parametrize("job", [music.run_users_latest_level, music.run_songs_first_wins],
                         ids=lambda j: j.__name__)
def test_keyed_loads_are_partial_aggregations_not_windows(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "Window" not in plan
    assert "partial_" in plan


def test_running_counts_are_windowed_by_user_and_hour(spark, sf0001):
    plan = _plan(clickstream.run_user_downgrade_phases(spark, sf0001))
    window = [line for line in plan.splitlines() if "windowspecdefinition(_k0" in line]
    assert window and all("_bucket" in line for line in window if "RangeFrame" in line)


def test_daily_listeners_use_a_mergeable_sketch(spark, sf0001):
    plan = _plan(clickstream.run_approx_daily_listeners(spark, sf0001))
    assert "partial_theta_sketch_agg" in plan
