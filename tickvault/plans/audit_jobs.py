"""Audit jobs over the stored daily tick files (the ``quote_ticks`` listing).

Every audited symbol-day runs from a symbol's first to its last filed day; days
without a file are audited as empty days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit as A
from ..operators.cleaning import dedup_with_copies
from . import common

GAP_RULES = ["empty_expected_day", "missing_hours"]


def build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per quality issue fired on an audited day, numbered in rule order."""
    return A.report(common.audit(spark, common.daily_rows(spark, data_dir)))


def day_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst severity and ordered issue codes of every audited day."""
    return A.day_status(common.audit(spark, common.daily_rows(spark, data_dir)))


def build_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-day manifest: counts, time range, missing hours, flags and verdict."""
    return A.manifest(common.audit(spark, common.daily_rows(spark, data_dir)))


def gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest judged only for empty days and unexplained missing hours."""
    return A.manifest(common.audit(spark, common.daily_rows(spark, data_dir), issues=GAP_RULES))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.summary(build_manifest(spark, data_dir))


def symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.symbol_summary(build_manifest(spark, data_dir))


def issue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.issue_totals(build_report(spark, data_dir))


def days_needing_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    m = build_manifest(spark, data_dir)
    return m.where(F.col("status") != "ok").select("symbol", "date", "rows", "missing_hours", "status", "warnings")


def manifest_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    m = build_manifest(spark, data_dir)
    return m.select(
        "symbol", "date", "rows", "missing_hours", "dup_ts_count", "is_weekend", "is_us_holiday", "status"
    )


def attach_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar flags of each filed symbol-day (null off the calendar)."""
    daily = common.daily_rows(spark, data_dir)
    filed = daily.select("symbol", F.col("file_date").alias("date")).distinct()
    cal = common.audit_calendar(spark, daily)
    return A.attach_calendar(filed, cal).select(
        "symbol", "date", "is_weekend", "is_us_holiday", "is_expected_data", "day_of_week"
    )


def fill_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The absent days between each symbol's first and last filed day, audited as empty."""
    days = common.audit(spark, common.daily_rows(spark, data_dir), issues=GAP_RULES)
    return A.manifest(days.where(~F.col("filed")))


def dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.cleaning import dedup_ticks as dedup

    return dedup(common.daily_rows(spark, data_dir))


def sort_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.cleaning import dedup_in_order
    from ..operators.cleaning import sort_ticks as order

    return order(dedup_in_order(common.daily_rows(spark, data_dir)), ranged=True)


def tick_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.cleaning import tick_spread as spread

    return spread(common.daily_rows(spark, data_dir))


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = A.day_metrics(dedup_with_copies(common.daily_rows(spark, data_dir)))
    return metrics.select("symbol", "date", "rows", "min_ts", "max_ts", "dup_ts_count", "dropped_dupes")


def infer_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with no tick inside the filed day; copies cannot change it, so no dedup."""
    daily = common.daily_rows(spark, data_dir)
    per_day = daily.groupBy("symbol", "file_date").agg(A.hour_mask().alias("mask"))
    return per_day.select(
        "symbol", F.col("file_date").alias("date"), A.missing_from_mask(F.col("mask")).alias("missing_hours")
    )


def _check(issue: str, arrival_order: bool = False):
    filed_only = issue not in GAP_RULES

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        days = common.audit(
            spark,
            common.daily_rows(spark, data_dir),
            issues=[issue] if issue != "spread_elevated" else ["spread_too_large", issue],
            arrival_order=arrival_order,
            fill_gaps=not filed_only,
        )
        return A.issue_rows(days, issue)

    job.__name__ = f"check_{issue}"
    job.__doc__ = f"Days on which the {issue} rule fires, as report rows."
    return job


check_empty_expected_day = _check("empty_expected_day")
check_missing_hours = _check("missing_hours")
check_ts_out_of_day = _check("ts_out_of_day")
check_timestamps_outside_day = _check("timestamps_outside_day")
check_unsorted_timestamps = _check("unsorted_timestamps", arrival_order=True)
check_high_dup_ts_count = _check("high_dup_ts_count")
check_bad_values = _check("bad_values")
check_bid_gt_ask = _check("bid_gt_ask")
check_bad_volume_values = _check("bad_volume_values")
check_negative_volume = _check("negative_volume")
check_spread_too_large = _check("spread_too_large")
check_spread_elevated = _check("spread_elevated")
check_price_out_of_bounds = _check("price_out_of_bounds")
