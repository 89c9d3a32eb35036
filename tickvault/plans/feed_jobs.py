"""Feed jobs: plan, decode and ingest hour blobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CALENDAR_END, CALENDAR_START
from ..functions import utc
from ..operators import audit as A
from ..operators import calendar as C
from ..operators import history as H
from ..operators import merge as M
from ..operators import rules as R
from ..operators.cleaning import dedup_with_copies
from ..session import load, new_work_dir
from ..sources import audit_text as AT
from ..sources import feed as FD
from ..sources.storage import reconcile
from . import common
from .history_jobs import read_days, store_days, write_combined


def hour_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol and hour of each symbol's first to last blob day, with its feed path."""
    blobs = load(spark, data_dir, "hour_blobs")
    return FD.hour_plan(FD.blob_ranges(blobs))


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks of every decodable hour blob."""
    return FD.ticks_of(FD.decode_with_outcomes(load(spark, data_dir, "hour_blobs")))


def fetch_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    blobs = load(spark, data_dir, "hour_blobs")
    plan = FD.hour_plan(FD.blob_ranges(blobs))
    return FD.missing_hours(plan, FD.outcomes_of(FD.decode_with_outcomes(blobs)))


def feed_daily_rows(ticks: DataFrame) -> DataFrame:
    """Decoded ticks as daily rows: filed under their hour's UTC day, arriving in
    hour then record order (``seq`` = hour * 2^32 + record index)."""
    return ticks.select(
        "symbol",
        utc.utc_date("hour_start").alias("file_date"),
        (utc.utc_hour("hour_start").cast("long") * F.lit(1 << 32) + F.col("record_index")).alias("seq"),
        "timestamp_utc",
        "bid",
        "ask",
        "bid_volume",
        "ask_volume",
    )


def ingest_hours(
    spark: SparkSession, hours: DataFrame, plan: DataFrame, store_dir: str, replace_empty: bool = False, compact: bool = False
) -> DataFrame:
    """Decode, clean, store and audit every day of ``plan``; return the audited days.

    ``hours`` (symbol, hour_start, content) has one answer per hour; hours of the plan
    without one, or with a broken one, are missing. ``store_dir/days`` is the day store:
    each non-empty day is written as one partition, replacing only that day. Days without
    ticks keep what an earlier run stored, unless ``replace_empty``. Staging (decoded hours,
    clean rows, audited days) and, with ``compact``, one combined history per symbol go to a
    new run folder. The same input stores the same days again.
    """
    run_dir = new_work_dir(spark, "ingest-run")

    def staged(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run_dir}/{name}")

    decoded = staged(FD.decode_with_outcomes(hours), "decoded")
    clean = staged(dedup_with_copies(feed_daily_rows(FD.ticks_of(decoded))), "clean")
    missing = FD.missing_hours(plan, FD.outcomes_of(decoded))
    plan_days = missing.select("symbol", "date")

    entries = R.entries(A.DEFAULT_CONFIG)
    metrics = A.day_metrics(clean, entries).drop("missing_hours")
    first, last = C.filed_bounds(plan_days.withColumnRenamed("date", "file_date"))
    lo, hi = C.widen_range(CALENDAR_START, CALENDAR_END, first, last)
    calendar = C.trading_calendar(spark, lo, hi)
    days = staged(A.audited_days(metrics, calendar, entries, days=plan_days, missing_hours=missing), "audit_days")

    filed = lambda condition: days.where(condition).select("symbol", F.col("date").alias("file_date"))
    stored = store_days(clean, f"{store_dir}/days", filed("rows = 0") if replace_empty else None)
    written = stored.join(filed("rows > 0"), ["symbol", "file_date"], "left_semi")
    expected = clean.count()
    reconcile("ingest", expected, written.count())
    if compact:
        _, combined = write_combined(H.compact(clean.drop("_copies")), f"{run_dir}/combined")
        reconcile("ingest compaction", expected, combined)
    return days


def _write_audit(manifest: DataFrame, report: DataFrame) -> None:
    """The audit as ``manifest.csv`` and ``validation_report.csv`` in a new folder, never over anything being read."""
    folder = new_work_dir(manifest.sparkSession, "ingest-audit")
    AT.write_csv(AT.manifest_text(manifest), f"{folder}/manifest.csv")
    AT.write_csv(AT.report_text(report), f"{folder}/validation_report.csv")


def _merged_audit(days: DataFrame, old_manifest: DataFrame, old_report: DataFrame) -> tuple[DataFrame, DataFrame]:
    manifest = M.upsert_manifest(old_manifest, A.manifest(days))
    report = M.upsert_report(old_report, A.report(days))
    _write_audit(manifest, report)
    return manifest, report


def ingest(
    spark: SparkSession,
    blobs: DataFrame,
    prior_manifest: DataFrame,
    prior_report: DataFrame,
    store_dir: str,
    compact: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Fetched blobs to stored clean days, then the manifest and report upserted; returns both.

    A rerun with the same inputs rewrites the same days and gives the same audit.
    """
    plan = FD.hour_plan(FD.blob_ranges(blobs))
    days = ingest_hours(spark, blobs.select("symbol", "hour_start", "content"), plan, store_dir, compact=compact)
    return _merged_audit(days, AT.read_prior_manifest(prior_manifest), AT.read_prior_report(prior_report))


def repair(
    spark: SparkSession, blobs: DataFrame, refetches: DataFrame, manifest: DataFrame, report: DataFrame, store_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Make every day anew of which an hour was fetched again; returns the merged manifest and report.

    Each hour counts in its newest readable version. Only the affected days of the store
    and of the audit change, and repeating the repair changes nothing.
    """
    day = utc.utc_date("hour_start")
    affected = refetches.select("symbol", day.alias("start"), day.alias("end")).distinct()
    plan = FD.hour_plan(affected)
    first_answers = blobs.join(plan.select("symbol", "hour_start"), ["symbol", "hour_start"], "left_semi")
    days = ingest_hours(spark, FD.newest_readable(first_answers, refetches), plan, store_dir, replace_empty=True)
    lines = lambda old: old.withColumn("line_no", F.lit(0).cast("long"))
    return _merged_audit(days, lines(manifest), lines(report))


def ingest_range(
    spark: SparkSession, ranges: DataFrame, base_url: str, store_dir: str, **fetch_options
) -> DataFrame:
    """From symbols and dates to stored clean ticks: (symbol, start, end) ranges, both days included.

    Answers of the feed are kept in ``store_dir/blobs`` before anything is decoded, so a
    later run over the same or more days asks only for hours that haven't arrived.
    ``stored_audit`` reads the manifest and report. Returns the stored ticks of the ranges.
    """
    plan = FD.hour_plan(ranges)
    hours = FD.fetch_new_hours(plan, f"{store_dir}/blobs", base_url, **fetch_options)
    days = ingest_hours(spark, hours.select("symbol", "hour_start", "content"), plan, store_dir)
    run = F.unix_micros(F.current_timestamp())
    A.manifest(days).withColumn("line_no", run).write.mode("append").parquet(f"{store_dir}/manifest")
    A.report(days).withColumn("line_no", run * 100 + F.col("position")).write.mode("append").parquet(f"{store_dir}/report")
    _write_audit(*stored_audit(spark, store_dir))
    wanted = days.select("symbol", F.col("date").alias("file_date"))
    return read_days(spark, f"{store_dir}/days").join(wanted, ["symbol", "file_date"], "left_semi")


def stored_audit(spark: SparkSession, store_dir: str) -> tuple[DataFrame, DataFrame]:
    """Manifest and report of a store that ``ingest_range`` keeps: of each day's rows the latest run's count."""
    manifest, report = (spark.read.parquet(f"{store_dir}/{name}") for name in ("manifest", "report"))
    return M.latest_manifest(manifest), M.latest_report(report)


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ingest of the fetched hour blobs into the stored audit; returns the manifest."""
    return _ingest_stored(spark, data_dir, new_work_dir(spark, "ingest-store"))[0]


def ingest_feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged validation report after the whole ingest."""
    return _ingest_stored(spark, data_dir, new_work_dir(spark, "ingest-store"))[1]


def _ingest_stored(spark: SparkSession, data_dir: str, store_dir: str) -> tuple[DataFrame, DataFrame]:
    names = ("hour_blobs", "prior_manifest", "prior_report")
    return ingest(spark, *(load(spark, data_dir, name) for name in names), store_dir)


def ingest_refetched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the fetched hour blobs, then mend the store with hours fetched again; returns the manifest."""
    store_dir = new_work_dir(spark, "ingest-store")
    manifest, report = _ingest_stored(spark, data_dir, store_dir)
    blobs, refetches = load(spark, data_dir, "hour_blobs"), load(spark, data_dir, "hour_refetches")
    return repair(spark, blobs, refetches, manifest, report, store_dir)[0]


def redownload_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours to fetch again: the unexcused missing hours of the stored daily files."""
    days = common.audit(spark, common.daily_rows(spark, data_dir), issues=["missing_hours"])
    firing = days.where(F.exists("issues", lambda x: x["issue"] == "missing_hours"))
    hours = firing.select("symbol", "date", F.explode("missing_hours").alias("hour"))
    start = utc.hour_start("date", "hour")
    return hours.select(
        "symbol", start.alias("hour_start"), FD.blob_path(F.col("symbol"), start).alias("path")
    )
