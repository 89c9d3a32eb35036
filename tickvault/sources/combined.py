"""The legacy combined history and the schema it is written in.

The history stores time as nanoseconds since the epoch (``timestamp_ns``) and
volumes in single precision; ``row_pos`` is the stored order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.utc import floor_div, utc_date


def ns_to_timestamp(ns: str) -> F.Column:
    """Nanoseconds since 1970 UTC, truncated down to whole microseconds."""
    return F.timestamp_micros(floor_div(F.col(ns), 1000))


def read_combined(history: DataFrame) -> DataFrame:
    """History rows with UTC timestamps, their UTC day and volumes widened to double."""
    ts = ns_to_timestamp("timestamp_ns")
    return history.select(
        "symbol",
        "row_pos",
        ts.alias("timestamp_utc"),
        utc_date(ts).alias("utc_day"),
        "bid",
        "ask",
        F.col("bid_volume").cast("double").alias("bid_volume"),
        F.col("ask_volume").cast("double").alias("ask_volume"),
    )


def to_history_values(df: DataFrame) -> list:
    """Columns of a tick table in the history's types.

    ``timestamp_ns`` is the timestamp's microseconds times 1000; volumes become
    the nearest single-precision value (ties to even, overflow to infinity).
    """
    return [
        (F.unix_micros("timestamp_utc") * F.lit(1000)).alias("timestamp_ns"),
        F.col("bid").cast("double").alias("bid"),
        F.col("ask").cast("double").alias("ask"),
        F.col("bid_volume").cast("float").alias("bid_volume"),
        F.col("ask_volume").cast("float").alias("ask_volume"),
    ]


def conform_schema(daily: DataFrame) -> DataFrame:
    """Daily rows cast to the history's schema, keyed by symbol, file_date and seq."""
    return daily.select("symbol", "file_date", "seq", *to_history_values(daily))
