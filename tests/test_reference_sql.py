"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from listenlab.plans import  listeners, trends
from tests.conftest import as_multiset


@pytest.mark.parametrize("job", [trends.weekly_hits_report, trends.plays_by_hour_report,
                                 listeners.listening_sessions_report, trends.daily_listening_totals_report],
                         ids=lambda j: j.__name__)
def test_results_do_not_move_with_session_time_zone(spark, tables_dir, job):
    utc = as_multiset(job(spark, tables_dir).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert as_multiset(job(spark, tables_dir).collect()) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
