"""Physical-plan checks: no cross products, no row-at-a-time Python, no window
without a partition key, and scans that read only the columns they need."""

import re

import pytest

from tickvault.plans import audit_jobs, bar_jobs, history_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    audit_jobs.build_manifest,
    audit_jobs.build_report,
    audit_jobs.check_unsorted_timestamps,
    audit_jobs.daily_stats,
    history_jobs.head_ticks,
    history_jobs.sample_ticks,
    history_jobs.history_day_diff,
    bar_jobs.approx_spread_quantiles,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), "window without a partition key"


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(audit_jobs.infer_missing_hours(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    assert schemas and all("bid" not in s and "ask_volume" not in s for s in schemas)


def test_sampling_uses_partial_limit(spark, sf001):
    plan = _plan(history_jobs.head_ticks(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_arrival_check_windows_are_partitioned(spark, sf001):
    from tickvault.operators.arrival import arrival_breaks
    from tickvault.operators.cleaning import dedup_ticks
    from tickvault.plans import common

    plan = _plan(arrival_breaks(dedup_ticks(common.daily_rows(spark, sf001))))
    specs = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert len(specs) == 2
    assert all("_chunk" in s or "file_date" in s for s in specs)


def test_bars_hash_rather_than_sort(spark, sf001):
    plan = _plan(bar_jobs.per_second_bars(spark, sf001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_row_numbers_need_no_python(spark, sf001):
    plan = _plan(audit_jobs.sort_ticks(spark, sf001))
    assert "InArrow" not in plan and "Python" not in plan


def test_an_audit_from_a_date_gives_the_same_days(spark, sf001):
    from tickvault.operators import audit as A
    from tickvault.plans import common

    daily = common.daily_rows(spark, sf001)
    # Without the files of these days, every symbol has a gap that begins before the date.
    daily = daily.where("file_date not between '2024-12-19' and '2024-12-26'")
    recent = A.manifest(common.audit(spark, daily, from_date="2024-12-23"))
    whole = A.manifest(common.audit(spark, daily)).where("date >= '2024-12-23'")
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(recent) == rows(whole)
    assert recent.where("rows = 0 and date = '2024-12-23'").count() > 0
