"""Keep-last merges of audit tables: upsert a new run into the stored manifest
and report, and drop repeated issues within one rebuild.

Every group is one symbol-day (or one issue of it), so windows stay tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas


def latest_manifest(lines: DataFrame) -> DataFrame:
    """Per (symbol, date) the manifest line with the highest ``line_no``."""
    return _last(lines, ["symbol", "date"], ["line_no"]).select(*schemas.MANIFEST_COLUMNS)


def latest_report(lines: DataFrame) -> DataFrame:
    """Per (symbol, date, issue) the report line with the highest ``line_no``."""
    return _last(lines, ["symbol", "date", "issue"], ["line_no"]).select(*schemas.REPORT_COLUMNS)


def _last(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    newest_first = Window.partitionBy(*key).orderBy(*(F.desc(c) for c in order))
    return rows.withColumn("_rn", F.row_number().over(newest_first)).where("_rn = 1").drop("_rn")


def upsert_manifest(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per (symbol, date) the new row if any, else the old line with the highest line_no.

    ``old`` is parsed manifest lines (with ``line_no``); ``new`` is manifest rows.
    """
    cols = schemas.MANIFEST_COLUMNS
    both = old.select(*cols, F.lit(0).alias("_src"), F.col("line_no").alias("_ord")).unionByName(
        new.select(*cols, F.lit(1).alias("_src"), F.lit(0).cast("long").alias("_ord"))
    )
    return _last(both, ["symbol", "date"], ["_src", "_ord"]).select(*cols)


def upsert_report(old: DataFrame, new: DataFrame, replace_days: DataFrame | None = None) -> DataFrame:
    """Per (symbol, date, issue) the last row of old lines (by line_no) followed by new rows.

    New rows come in (symbol, date, position) order after all old ones. Old
    issues that no longer fire stay, unless ``replace_days`` (symbol, date) names
    the days the new run reprocessed: their old issues are all dropped first.
    """
    cols = schemas.REPORT_COLUMNS
    if replace_days is not None:
        old = old.join(replace_days.select("symbol", "date"), ["symbol", "date"], "left_anti")
    both = old.select(*cols, F.lit(0).alias("_src"), F.col("line_no").alias("_ord")).unionByName(
        new.select(*cols, F.lit(1).alias("_src"), F.col("position").cast("long").alias("_ord"))
    )
    return _last(both, ["symbol", "date", "issue"], ["_src", "_ord"]).select(*cols)


def dedup_report(report: DataFrame) -> DataFrame:
    """The row with the highest position per (symbol, date, issue)."""
    kept = report.groupBy("symbol", "date", "issue").agg(
        F.max_by(F.struct("detail", "severity"), "position").alias("_r")
    )
    return kept.select("symbol", "date", "issue", "_r.detail", "_r.severity")
