"""Inputs shared by the jobs: daily rows, the audit calendar, audited days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CALENDAR_END, CALENDAR_START, DEFAULT_CONFIG, AuditConfig
from ..operators import audit as A
from ..operators import calendar as C
from ..operators import rules as R
from ..operators.arrival import arrival_breaks
from ..operators.cleaning import dedup_with_copies
from ..session import load, new_work_dir
from ..sources.dailies import read_dailies


def daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dailies(load(spark, data_dir, "quote_ticks"))


def audit_calendar(spark: SparkSession, daily: DataFrame, start=CALENDAR_START, end=CALENDAR_END, with_pos=False):
    """The trading calendar over the default range, widened to every filed day."""
    first, last = C.filed_bounds(daily)
    lo, hi = C.widen_range(start, end, first, last)
    return C.trading_calendar(spark, lo, hi, with_pos=with_pos)


def audit(
    spark: SparkSession,
    daily: DataFrame,
    issues: list[str] | None = None,
    arrival_order: bool = False,
    fill_gaps: bool = True,
    cfg: AuditConfig = DEFAULT_CONFIG,
    missing_hours: DataFrame | None = None,
    from_date=None,
) -> DataFrame:
    """Audited days of the daily rows, judged by the named rules (all by default).

    With ``from_date`` only days from then on are audited and only their ticks read. The
    days themselves come from the file names, so that gaps after an earlier day stay found.

    With ``arrival_order`` the unsorted rule checks arrival order rather than the
    time-sorted day. ``missing_hours`` (symbol, date, missing_hours) replaces the
    hours inferred from the ticks, as the feed ingest does.
    """
    entries = R.select_entries(R.entries(cfg, arrival_order_check=arrival_order), issues)
    days = None
    if from_date is not None:
        recent = lambda column: F.col(column) >= F.to_date(F.lit(str(from_date)))
        filed = daily.select("symbol", F.col("file_date").alias("date")).distinct()
        days = (A.symbol_day_range(filed) if fill_gaps else filed).where(recent("date"))
        daily = daily.where(recent("file_date"))
    clean = dedup_with_copies(daily)
    metrics = A.day_metrics(clean, entries, cfg)
    if arrival_order and any(e.issue == "unsorted_timestamps" for e in entries):
        breaks = arrival_breaks(clean).withColumnRenamed("file_date", "date")
        metrics = metrics.join(breaks, ["symbol", "date"], "left")
    # The day-level table is small: write it once so the ticks are read once,
    # and take the calendar bounds from it rather than from another tick scan.
    staged = new_work_dir(spark, "day-metrics")
    metrics.write.parquet(staged)
    metrics = spark.read.parquet(staged)
    first, last = C.filed_bounds((metrics if days is None else days).withColumnRenamed("date", "file_date"))
    lo, hi = C.widen_range(CALENDAR_START, CALENDAR_END, first, last)
    calendar = C.trading_calendar(spark, lo, hi)
    hours = None if missing_hours is None else missing_hours.select("symbol", "date", "missing_hours")
    return A.audited_days(metrics, calendar, entries, cfg, fill_gaps=fill_gaps, days=days, missing_hours=hours)
