"""Declared schemas of every table the jobs read or write (no inference)."""

from __future__ import annotations

from pyspark.sql import types as T

QUOTE_TICKS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("timestamp_utc", T.TimestampType()),
        T.StructField("bid", T.DoubleType()),
        T.StructField("ask", T.DoubleType()),
        T.StructField("bid_volume", T.DoubleType()),
        T.StructField("ask_volume", T.DoubleType()),
    ]
)

# The five columns of a quote; rows equal in all five are copies.
QUOTE_VALUES = ["timestamp_utc", "bid", "ask", "bid_volume", "ask_volume"]
PRICE_COLUMNS = ["bid", "ask"]
VOLUME_COLUMNS = ["bid_volume", "ask_volume"]

DAILY_TICKS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("file_date", T.DateType()),
        T.StructField("seq", T.LongType()),
        T.StructField("timestamp_utc", T.TimestampType()),
        T.StructField("bid", T.DoubleType()),
        T.StructField("ask", T.DoubleType()),
        T.StructField("bid_volume", T.DoubleType()),
        T.StructField("ask_volume", T.DoubleType()),
    ]
)

TICK_HISTORY = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("row_pos", T.LongType()),
        T.StructField("timestamp_ns", T.LongType()),
        T.StructField("bid", T.DoubleType()),
        T.StructField("ask", T.DoubleType()),
        T.StructField("bid_volume", T.FloatType()),
        T.StructField("ask_volume", T.FloatType()),
    ]
)

HOUR_BLOBS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

HOUR_REFETCHES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

PRIOR_MANIFEST = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [
        T.StructField(name, T.StringType())
        for name in [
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
            "status",
            "warnings",
        ]
    ]
)

PRIOR_REPORT = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in ["symbol", "date", "issue", "detail", "severity"]]
)

CALENDAR = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("is_us_holiday", T.BooleanType()),
        T.StructField("us_holiday_name", T.StringType()),
        T.StructField("is_expected_data", T.BooleanType()),
    ]
)

MANIFEST_COLUMNS = [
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
    "status",
    "warnings",
]

MANIFEST = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("min_ts", T.TimestampType()),
        T.StructField("max_ts", T.TimestampType()),
        T.StructField("missing_hours", T.ArrayType(T.IntegerType())),
        T.StructField("dup_ts_count", T.LongType()),
        T.StructField("dropped_dupes", T.LongType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("is_us_holiday", T.BooleanType()),
        T.StructField("is_expected_data", T.BooleanType()),
        T.StructField("status", T.StringType()),
        T.StructField("warnings", T.ArrayType(T.StringType())),
    ]
)

REPORT_COLUMNS = ["symbol", "date", "issue", "detail", "severity"]

#: Per-second bars and price events, stored by symbol and day.
BAR_SCHEMA = (
    "ts_second timestamp, open double, high double, low double, close double, last_bid double, last_ask double, "
    "mean_spread double, bid_volume double, ask_volume double, tick_count long, symbol string, day date"
)
EVENT_SCHEMA = (
    "ts_second timestamp, prev_close double, close double, move_pips double, direction string, symbol string, day date"
)
