"""The audit jobs agree with independent DuckDB statements of their results."""

import pytest

from tickvault.plans import audit_jobs, audit_sql

from .conftest import same_as_sql

CASES = [
    (audit_jobs.build_manifest, audit_sql.MANIFEST_SQL),
    (audit_jobs.build_report, audit_sql.REPORT_SQL),
    (audit_jobs.daily_stats, audit_sql.DAILY_STATS_SQL),
    (audit_jobs.dedup_ticks, audit_sql.DEDUP_TICKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    expected, actual = same_as_sql(job(spark, data_dir), data_dir, sql)
    assert actual == expected
