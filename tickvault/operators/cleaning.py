"""Cleaning of daily rows: drop exact copies, order by time, compute spreads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.floats import nan_as_null
from ..session import target_partitions
from .ordinal import number_rows

DAY_KEY = ["symbol", "file_date"]
_PRICE_VOL = ["bid", "ask", "bid_volume", "ask_volume"]


def dedup_with_copies(daily: DataFrame, ranges: list[Column] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Clean rows of each filed day plus ``_copies``, how many daily rows each stands for.

    Rows of one (symbol, file_date) equal in timestamp and the four values are
    copies; NaN and null count as equal. The copy with the lowest seq is kept
    with its own values.

    Copies share their timestamp, so the rows are dealt out by day and timestamp before
    they are grouped. Copies are rare: grouping where the rows are read would hold nearly
    every row of a file in memory and then shuffle it with all its aggregates. Later
    groupings by day and timestamp find their rows together and don't shuffle again.

    ``ranges`` deals the rows out in ranges of these columns instead, for users that need
    them in that order. The columns must be equal for copies; those that aren't part of the
    daily rows are named in ``keep`` and stay in the result.
    """
    parts = target_partitions(daily.sparkSession)
    dealt = daily.repartitionByRange(parts, *ranges) if ranges else daily.repartition(parts, *DAY_KEY, "timestamp_utc")
    kept = keep or []
    keys = [F.col(c) for c in [*DAY_KEY, "timestamp_utc", *kept]] + [nan_as_null(c).alias(f"_k_{c}") for c in _PRICE_VOL]
    grouped = dealt.groupBy(*keys).agg(
        F.min("seq").alias("seq"),
        *[F.min_by(c, "seq").alias(c) for c in _PRICE_VOL],
        F.count(F.lit(1)).alias("_copies"),
    )
    return grouped.select("symbol", "file_date", "seq", "timestamp_utc", *_PRICE_VOL, "_copies", *kept)


def dedup_ticks(daily: DataFrame) -> DataFrame:
    """Daily rows without exact copies; the first arrival of each quote is kept."""
    return dedup_with_copies(daily).drop("_copies")


def dedup_in_order(daily: DataFrame) -> DataFrame:
    """``dedup_ticks`` whose partitions are ranges of symbol, filed day and time, as ``number_rows`` needs them."""
    order = [F.col(c).asc() for c in DAY_KEY] + time_order()[:1]
    return dedup_with_copies(daily, order).drop("_copies")


def time_order() -> list:
    """Order of a day's ticks: time ascending, null times last, arrival order among ties."""
    return [F.col("timestamp_utc").asc_nulls_last(), F.col("seq").asc()]


def sort_ticks(clean: DataFrame, ranged: bool = False) -> DataFrame:
    """Clean rows with ``position``: their 0-based rank in the day by time, then seq.

    ``ranged`` says that ``clean`` comes from ``dedup_in_order``.
    """
    out = number_rows(clean, DAY_KEY, time_order(), "position", ranged=ranged)
    return out.select("symbol", "file_date", "position", "seq", "timestamp_utc", *_PRICE_VOL)


def tick_spread(daily: DataFrame) -> DataFrame:
    """Ask minus bid of every row, unrounded (null, NaN and infinities propagate)."""
    return daily.select("symbol", "file_date", "seq", (F.col("ask") - F.col("bid")).alias("spread"))
