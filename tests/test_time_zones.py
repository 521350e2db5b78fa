"""Results must not depend on the session time zone, including zones
with daylight-saving gaps."""

import pytest

from starmill.plans import music, rental, weblog
from tests.oracle import assert_same_rows, rows_of_spark

JOBS = [music.run_songplays_hashed, music.run_time_dim, rental.run_payments_by_month_partition,
        weblog.run_access_log_parse]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_answer_in_any_session_zone(spark, sf001, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows_of_spark(job(spark, sf001))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        eastern = rows_of_spark(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(eastern, utc)
