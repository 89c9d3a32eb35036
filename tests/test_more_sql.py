"""More jobs against independent DuckDB statements of their results."""

import pytest

from tickvault.plans import audit_jobs, audit_sql, bar_jobs, feed_jobs, history_jobs, history_sql, rebuild_jobs

from .conftest import same_as_sql

CASES = [
    (audit_jobs.infer_missing_hours, audit_sql.MISSING_HOURS_SQL),
    (audit_jobs.day_status, audit_sql.DAY_STATUS_SQL),
    (audit_jobs.ingest_summary, audit_sql.INGEST_SUMMARY_SQL),
    (audit_jobs.symbol_summary, audit_sql.SYMBOL_SUMMARY_SQL),
    (audit_jobs.issue_totals, audit_sql.ISSUE_TOTALS_SQL),
    (audit_jobs.days_needing_attention, audit_sql.DAYS_NEEDING_ATTENTION_SQL),
    (audit_jobs.manifest_overview, audit_sql.MANIFEST_OVERVIEW_SQL),
    (audit_jobs.tick_spread, audit_sql.TICK_SPREAD_SQL),
    (audit_jobs.check_unsorted_timestamps, audit_sql.UNSORTED_ARRIVAL_SQL),
    (rebuild_jobs.dedup_report, audit_sql.DEDUP_REPORT_SQL),
    (rebuild_jobs.expected_rows, history_sql.EXPECTED_ROWS_SQL),
    (rebuild_jobs.read_prior_report, history_sql.READ_PRIOR_REPORT_SQL),
    (history_jobs.read_combined, history_sql.READ_COMBINED_SQL),
    (history_jobs.head_ticks, history_sql.HEAD_TICKS_SQL),
    (history_jobs.tail_ticks, history_sql.TAIL_TICKS_SQL),
    (history_jobs.history_day_diff, history_sql.HISTORY_DAY_DIFF_SQL),
    (history_jobs.splice_overlap_days, history_sql.SPLICE_OVERLAP_SQL),
    (history_jobs.conform_schema, history_sql.CONFORM_SCHEMA_SQL),
    (feed_jobs.hour_plan, history_sql.HOUR_PLAN_SQL),
    (bar_jobs.resample_per_second, __import__("tickvault.plans.bars_sql", fromlist=["x"]).PER_SECOND_SQL),
    (bar_jobs.detect_price_events, __import__("tickvault.plans.bars_sql", fromlist=["x"]).PRICE_EVENTS_SQL),
] + [
    (getattr(audit_jobs, f"check_{name}"), sql) for name, sql in sorted(audit_sql.CHECK_SQL.items())
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    expected, actual = same_as_sql(job(spark, data_dir), data_dir, sql)
    assert actual == expected
