"""Whole-audit jobs over the stored daily files: rebuild the manifest, report and
combined history; verify an existing history; and audit text round trips."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as TX
from ..operators import audit as A
from ..operators import history as H
from ..operators import merge as M
from ..operators.cleaning import dedup_in_order, dedup_ticks
from ..session import load, new_work_dir
from ..sources import audit_text as AT
from ..sources.storage import reconcile
from . import common
from .history_jobs import write_combined

UPSERT_FROM = "2024-12-23"


def persist_days(days: DataFrame, out_dir: str) -> DataFrame:
    """Write the audited-days table and read it back, cutting the lineage.

    The manifest and the report are two projections of this small table.
    """
    days.write.parquet(f"{out_dir}/days")
    return days.sparkSession.read.parquet(f"{out_dir}/days")


def rebuild(spark: SparkSession, daily: DataFrame, out_dir: str, write_ticks: bool = True) -> DataFrame:
    """Audit every day afresh and write manifest.csv, validation_report.csv and,
    unless ``write_ticks`` is false, the combined history. Returns the manifest."""
    days = persist_days(common.audit(spark, daily), out_dir)
    manifest = A.manifest(days)
    report = M.dedup_report(A.report(days))
    if write_ticks:
        _, written = write_combined(H.compact(dedup_in_order(daily), ranged=True), f"{out_dir}/combined")
        expected = manifest.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
        reconcile("rebuild", int(expected), written)
    AT.write_csv(AT.manifest_text(manifest), f"{out_dir}/manifest.csv")
    AT.write_csv(AT.report_text(report), f"{out_dir}/validation_report.csv")
    return manifest


def rebuild_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh manifest of the stored daily files; also writes the report and the combined history."""
    return rebuild(spark, common.daily_rows(spark, data_dir), new_work_dir(spark, "rebuild"))


def verify_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, an existing combined history's rows against the clean daily rows.

    Writes a fresh manifest and report but no ticks; warns when a symbol does not match.
    """
    daily = common.daily_rows(spark, data_dir)
    rebuild(spark, daily, new_work_dir(spark, "verify"), write_ticks=False)
    out = H.per_symbol_counts(load(spark, data_dir, "tick_history"), dedup_ticks(daily))
    bad = out.where(~F.col("matched")).count()
    if bad:
        warnings.warn(f"verify: {bad} symbols differ from the combined history", stacklevel=2)
    return out


def expected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored-manifest symbol, its row counts summed over days that still have a daily file."""
    lines = load(spark, data_dir, "prior_manifest").select(
        "symbol", F.try_to_date("date", "yyyy-MM-dd").alias("date"), TX.parse_count_text("rows").alias("rows")
    )
    filed = common.daily_rows(spark, data_dir).select("symbol", F.col("file_date").alias("date")).distinct()
    flagged = lines.join(filed.withColumn("_filed", F.lit(True)), ["symbol", "date"], "left")
    return flagged.groupBy("symbol").agg(
        F.coalesce(F.sum(F.when(F.col("_filed"), F.coalesce(F.col("rows"), F.lit(0)))), F.lit(0))
        .cast("long")
        .alias("expected_rows")
    )


def read_prior_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return AT.read_prior_manifest(load(spark, data_dir, "prior_manifest"))


def read_prior_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return AT.read_prior_report(load(spark, data_dir, "prior_report"))


def write_audit_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write manifest.csv and validation_report.csv; return the manifest lines as written."""
    out_dir = new_work_dir(spark, "audit-csv")
    days = persist_days(common.audit(spark, common.daily_rows(spark, data_dir)), out_dir)
    AT.write_csv(AT.manifest_text(A.manifest(days)), f"{out_dir}/manifest.csv")
    AT.write_csv(AT.report_text(M.dedup_report(A.report(days))), f"{out_dir}/validation_report.csv")
    return AT.read_manifest_csv(spark, f"{out_dir}/manifest.csv")


def _new_run(spark: SparkSession, data_dir: str, from_date: str) -> DataFrame:
    return common.audit(spark, common.daily_rows(spark, data_dir), from_date=from_date)


def upsert_manifest(spark: SparkSession, data_dir: str, from_date: str = UPSERT_FROM) -> DataFrame:
    """The stored manifest with a new run's days (on or after ``from_date``) merged in."""
    old = AT.read_prior_manifest(load(spark, data_dir, "prior_manifest"))
    merged = M.upsert_manifest(old, A.manifest(_new_run(spark, data_dir, from_date)))
    out_dir = new_work_dir(spark, "manifest")
    AT.write_csv(AT.manifest_text(merged), f"{out_dir}/manifest.csv")
    return merged


def upsert_report(spark: SparkSession, data_dir: str, from_date: str = UPSERT_FROM) -> DataFrame:
    """The stored report with a new run's issues merged in; fixed issues stay."""
    old = AT.read_prior_report(load(spark, data_dir, "prior_report"))
    merged = M.upsert_report(old, A.report(_new_run(spark, data_dir, from_date)))
    out_dir = new_work_dir(spark, "report")
    AT.write_csv(AT.report_text(merged), f"{out_dir}/validation_report.csv")
    return merged


def dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dedup_report(A.report(common.audit(spark, common.daily_rows(spark, data_dir))))
