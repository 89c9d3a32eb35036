"""Day-level audit: metrics, calendar lookup, gap days, manifest and report.

Ticks are reduced once to one row per (symbol, filed day); everything after
that works on the small day-level table. The calendar is joined by broadcast,
its size being one row per day of its range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, AuditConfig
from ..functions import utc
from . import rules as R
from .cleaning import DAY_KEY

CALENDAR_FLAGS = ["is_weekend", "is_us_holiday", "is_expected_data", "day_of_week"]


def all_hours() -> Column:
    return F.sequence(F.lit(0), F.lit(23))


def _in_day() -> Column:
    ts = F.col("timestamp_utc")
    return (ts >= utc.day_start("file_date")) & (ts < utc.day_end("file_date"))


def missing_from_mask(mask: Column) -> Column:
    """Ascending hours 0..23 whose bit is not set in ``mask`` (null mask: all 24)."""
    m = F.coalesce(mask, F.lit(0).cast("long"))
    return F.filter(all_hours(), lambda h: F.call_function("shiftright", m, h).bitwiseAND(F.lit(1)) == 0)


def hour_bit() -> Column:
    """One bit for the UTC hour of a non-null tick inside its filed day, else null."""
    return F.when(_in_day(), F.call_function("shiftleft", F.lit(1).cast("long"), utc.utc_hour("timestamp_utc")))


def hour_mask() -> Column:
    """Aggregate: one bit per UTC hour that has a non-null tick inside the filed day."""
    return F.bit_or(hour_bit())


def day_metrics(
    clean: DataFrame, entries: list[R.Entry] | None = None, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per (symbol, date): counts, time range, missing hours and the rules' metrics.

    ``clean`` is ``dedup_with_copies`` output. Two aggregates in a row: first per
    (day, timestamp), which also counts distinct timestamps (a null timestamp is
    one value), then per day. Both combine map-side, so a day or a timestamp
    holding many rows never lands whole in one task. Rule metrics are counts,
    summed at the second level.
    """
    metrics: dict[str, Column] = {}
    for e in entries or []:
        for name, make in e.metrics.items():
            metrics.setdefault(name, make(cfg))
    per_ts = clean.groupBy(*DAY_KEY, "timestamp_utc").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_copies").alias("_raw"),
        F.max(hour_bit()).alias("_bit"),
        *[m.alias(k) for k, m in metrics.items()],
    )
    per_day = per_ts.groupBy(*DAY_KEY).agg(
        F.sum("_n").alias("rows"),
        F.sum("_raw").alias("raw_rows"),
        F.min("timestamp_utc").alias("min_ts"),
        F.max("timestamp_utc").alias("max_ts"),
        F.count(F.lit(1)).alias("n_ts"),
        F.bit_or("_bit").alias("hour_mask"),
        *[F.sum(k).alias(k) for k in metrics],
    )
    return per_day.select(
        "symbol",
        F.col("file_date").alias("date"),
        "rows",
        "min_ts",
        "max_ts",
        missing_from_mask(F.col("hour_mask")).alias("missing_hours"),
        (F.col("rows") - F.col("n_ts")).alias("dup_ts_count"),
        (F.col("raw_rows") - F.col("rows")).alias("dropped_dupes"),
        *metrics.keys(),
    )


def attach_calendar(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the calendar flags of each day; null for a date off the calendar."""
    cal = calendar.select("date", *CALENDAR_FLAGS)
    return days.join(cal, "date", "left")


def symbol_day_range(filed_days: DataFrame) -> DataFrame:
    """Every date from each symbol's first to its last filed day."""
    bounds = filed_days.groupBy("symbol").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    return bounds.select("symbol", F.explode(F.sequence("lo", "hi")).alias("date"))


def audited_days(
    metrics: DataFrame,
    calendar: DataFrame,
    entries: list[R.Entry],
    cfg: AuditConfig = DEFAULT_CONFIG,
    fill_gaps: bool = True,
    days: DataFrame | None = None,
    missing_hours: DataFrame | None = None,
) -> DataFrame:
    """Day rows with calendar flags and ``issues``, the ordered array of fired issues.

    With ``fill_gaps`` every absent day between a symbol's first and last filed
    day is added with 0 rows and all 24 hours missing. ``days`` (symbol, date)
    names the audited days instead. ``missing_hours`` (symbol, date,
    missing_hours) replaces the hours inferred from the ticks.
    """
    if missing_hours is not None:
        metrics = metrics.drop("missing_hours").join(missing_hours, ["symbol", "date"], "full_outer")
    if days is not None:
        days = days.join(metrics, ["symbol", "date"], "left")
    elif fill_gaps:
        days = symbol_day_range(metrics.select("symbol", "date")).join(metrics, ["symbol", "date"], "left")
    else:
        days = metrics
    filed = F.col("rows").isNotNull()
    days = days.select(
        "*",
        filed.alias("filed"),
    ).select(
        *[c for c in days.columns if c not in ("rows", "missing_hours", "dup_ts_count", "dropped_dupes")],
        "filed",
        F.coalesce(F.col("rows"), F.lit(0).cast("long")).alias("rows"),
        F.coalesce(F.col("missing_hours"), all_hours()).alias("missing_hours"),
        F.coalesce(F.col("dup_ts_count"), F.lit(0).cast("long")).alias("dup_ts_count"),
        F.coalesce(F.col("dropped_dupes"), F.lit(0).cast("long")).alias("dropped_dupes"),
    )
    days = attach_calendar(days, calendar)
    issue_cols = []
    for e in entries:
        col = e.build(cfg)
        issue_cols.append(F.when(F.col("filed"), col) if e.filed_only else col)
    issues = F.array_compact(F.array(*issue_cols)) if issue_cols else F.array().cast(
        "array<struct<issue:string,detail:string,severity:string>>"
    )
    return days.withColumn("issues", issues)


def status_of(issues: Column) -> Column:
    return (
        F.when(F.exists(issues, lambda x: x["severity"] == R.ERROR), F.lit("error"))
        .when(F.size(issues) > 0, F.lit("warn"))
        .otherwise(F.lit("ok"))
    )


def warnings_of(issues: Column) -> Column:
    return F.transform(issues, lambda x: x["issue"])


def manifest(days: DataFrame, issues_col: str = "issues") -> DataFrame:
    issues = F.col(issues_col)
    return days.select(
        "symbol",
        "date",
        "rows",
        "min_ts",
        "max_ts",
        "missing_hours",
        "dup_ts_count",
        "dropped_dupes",
        "is_weekend",
        "is_us_holiday",
        "is_expected_data",
        status_of(issues).alias("status"),
        warnings_of(issues).alias("warnings"),
    )


def report(days: DataFrame) -> DataFrame:
    """One row per fired issue, ``position`` numbering a day's issues from 0."""
    return days.select("symbol", "date", F.posexplode("issues").alias("position", "i")).select(
        "symbol",
        "date",
        F.col("position").cast("int").alias("position"),
        F.col("i.issue").alias("issue"),
        F.col("i.detail").alias("detail"),
        F.col("i.severity").alias("severity"),
    )


def day_status(days: DataFrame) -> DataFrame:
    return days.select("symbol", "date", status_of(F.col("issues")).alias("status"), warnings_of(F.col("issues")).alias("warnings"))


def only_issues(days: DataFrame, names: list[str]) -> DataFrame:
    """Keep only the named issues in ``issues`` (order kept)."""
    keep = F.array(*[F.lit(n) for n in names])
    return days.withColumn("issues", F.filter("issues", lambda x: F.array_contains(keep, x["issue"])))


def issue_rows(days: DataFrame, issue: str) -> DataFrame:
    """The rows of one issue code, as (symbol, date, issue, detail, severity)."""
    return report(only_issues(days, [issue])).select("symbol", "date", "issue", "detail", "severity")


def summary(manifest_df: DataFrame) -> DataFrame:
    return manifest_df.agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(F.col("status") == "warn").alias("n_warn"),
        F.count_if(F.col("status") == "error").alias("n_error"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_ticks"),
    )


def symbol_summary(manifest_df: DataFrame) -> DataFrame:
    return manifest_df.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(F.col("status") == "warn").alias("n_warn"),
        F.count_if(F.col("status") == "error").alias("n_error"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_ticks"),
    )


def issue_totals(report_df: DataFrame) -> DataFrame:
    return report_df.groupBy("issue", "severity").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("symbol", "date").alias("n_days"),
    )
