"""Calendar jobs. The default range is 2020-01-01 to 2026-12-31, widened so that
every filed day of the stored daily files lies inside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..config import CALENDAR_END, CALENDAR_START
from ..operators import calendar as C
from ..session import new_work_dir
from . import common


def _range(spark: SparkSession, data_dir: str, start=CALENDAR_START, end=CALENDAR_END):
    first, last = C.filed_bounds(common.daily_rows(spark, data_dir))
    return C.widen_range(start, end, first, last)


def date_spine(spark: SparkSession, data_dir: str, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    lo, hi = _range(spark, data_dir, start, end)
    if C.as_date(end) < C.as_date(start):
        lo, hi = C.as_date(start), C.as_date(end)
    return C.date_spine(spark, lo, hi).select("date")


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    lo, hi = _range(spark, data_dir)
    return C.date_parts(C.date_spine(spark, lo, hi)).drop("pos")


def us_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    lo, hi = _range(spark, data_dir)
    return C.us_holidays(spark, lo, hi)


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    lo, hi = _range(spark, data_dir)
    return C.trading_calendar(spark, lo, hi)


def holiday_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.holiday_list(trading_calendar(spark, data_dir))


def calendar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.calendar_summary(trading_calendar(spark, data_dir))


def calendar_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    lo, hi = _range(spark, data_dir)
    return C.calendar_checks(C.trading_calendar(spark, lo, hi, with_pos=True))


def save_calendar(spark: SparkSession, calendar_with_pos: DataFrame, out_dir: str) -> DataFrame:
    """Check the calendar, then write it as Parquet and as CSV with a header.

    Nothing is written when a check fails. Returns the Parquet read back.
    """
    failed = [r["check"] for r in C.calendar_checks(calendar_with_pos).where(~F.col("passed")).collect()]
    if failed:
        raise ValueError(f"calendar checks failed: {failed}")
    cal = calendar_with_pos.orderBy("pos").drop("pos")
    # The calendar is one row per day, so one ordered file of each kind.
    cal.coalesce(1).write.parquet(f"{out_dir}/us_calendar.parquet")
    cal.coalesce(1).write.option("header", True).csv(f"{out_dir}/us_calendar.csv")
    return spark.read.schema(schemas.CALENDAR).parquet(f"{out_dir}/us_calendar.parquet")


def build_calendar(spark: SparkSession, data_dir: str, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Build, check and save the trading calendar; returns the saved Parquet read back."""
    lo, hi = _range(spark, data_dir, start, end)
    out_dir = new_work_dir(spark, "calendar")
    return save_calendar(spark, C.trading_calendar(spark, lo, hi, with_pos=True), out_dir)
