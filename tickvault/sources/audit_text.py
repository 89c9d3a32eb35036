"""The stored manifest and report as CSV text.

Counts are decimal text, instants ``YYYY-MM-DD HH:MM:SS[.ffffff]+00:00``,
lists like ``[3, 4, 5]`` and ``["missing_hours"]``, flags ``True``/``False``.
Reading is lenient: a cell that does not parse becomes null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import text as TX
from ..functions.utc import iso_text

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parse_instant(c: str) -> F.Column:
    col = F.col(c)
    ok = col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\+00:00$")
    return F.when(ok, col.try_cast("timestamp"))


def read_prior_manifest(lines: DataFrame) -> DataFrame:
    """Manifest lines parsed back into typed columns; ``line_no`` kept."""
    return lines.select(
        "line_no",
        "symbol",
        F.try_to_date("date", "yyyy-MM-dd").alias("date"),
        TX.parse_count_text("rows").alias("rows"),
        parse_instant("min_ts").alias("min_ts"),
        parse_instant("max_ts").alias("max_ts"),
        TX.parse_int_list_text("missing_hours").alias("missing_hours"),
        TX.parse_count_text("dup_ts_count").alias("dup_ts_count"),
        TX.parse_count_text("dropped_dupes").alias("dropped_dupes"),
        TX.parse_bool_text("is_weekend").alias("is_weekend"),
        TX.parse_bool_text("is_us_holiday").alias("is_us_holiday"),
        TX.parse_bool_text("is_expected_data").alias("is_expected_data"),
        "status",
        TX.parse_string_list_text("warnings").alias("warnings"),
    )


def read_prior_report(lines: DataFrame) -> DataFrame:
    return lines.select(
        "line_no", "symbol", F.try_to_date("date", "yyyy-MM-dd").alias("date"), "issue", "detail", "severity"
    )


def manifest_text(manifest: DataFrame) -> DataFrame:
    """Every manifest cell as the stored text."""
    return manifest.select(
        "symbol",
        F.col("date").cast("string").alias("date"),
        F.col("rows").cast("string").alias("rows"),
        iso_text("min_ts").alias("min_ts"),
        iso_text("max_ts").alias("max_ts"),
        TX.int_list_text("missing_hours").alias("missing_hours"),
        F.col("dup_ts_count").cast("string").alias("dup_ts_count"),
        F.col("dropped_dupes").cast("string").alias("dropped_dupes"),
        TX.bool_text("is_weekend").alias("is_weekend"),
        TX.bool_text("is_us_holiday").alias("is_us_holiday"),
        TX.bool_text("is_expected_data").alias("is_expected_data"),
        "status",
        TX.string_list_text("warnings").alias("warnings"),
    )


def report_text(report: DataFrame) -> DataFrame:
    return report.select("symbol", F.col("date").cast("string").alias("date"), "issue", "detail", "severity")


def write_csv(text: DataFrame, path: str) -> None:
    """Write text rows sorted by date (then symbol) as CSV with a header row."""
    text.orderBy("date", "symbol").write.options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def read_manifest_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_text(spark, path, schemas.MANIFEST_COLUMNS)
