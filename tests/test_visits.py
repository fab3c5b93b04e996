"""Sessions, returning visitors, device profiles and package ranks."""

from __future__ import annotations

import pytest

from kelpie.plans import enrichment, records, visits
from kelpie.report import JobReport
from tests.conftest import assert_same_bag, duck, rows

JOBS = [
    (visits.visitor_sessions, visits.VISITOR_SESSIONS_SQL),
    (visits.visitor_retention, visits.VISITOR_RETENTION_SQL),
    (enrichment.device_profiles, enrichment.DEVICE_PROFILES_SQL),
    (records.top_packages_by_country, records.TOP_PACKAGES_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_bag(rows(job(spark, data_dir)), duck(data_dir, sql))


def test_session_edges(spark):
    # Made-up log lines.
    def line(time, page, ip="1.1.1.1"):
        return (f'{ip} /shop/{page} 200 5 2024-05-01T{time}Z "ua"',)

    lines = spark.createDataFrame([
        line("10:30:00.000", "b"), line("10:00:00.000", "z"), line("10:00:00.000", "a"),  # exactly 30 minutes: one session
        line("11:00:00.001", "d"), line("11:00:00.001", "c"),  # a millisecond more: the next one
        line("25:00:00.000", "x"), ("1.1.1.1 /shop/x 200",), ("",),
    ], "value string")
    report = JobReport()
    got = visits.sessions(visits.timed_visits(lines, report)).orderBy("started_at").collect()
    assert [(r.views, r.entry_page, r.exit_page) for r in got] == [(3, "a", "b"), (2, "c", "c")]
    assert report.metrics("visits") == {"lines": 8, "left_out": 3}
