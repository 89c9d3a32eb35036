"""Long tick histories: compact days into one history, split it back into days,
splice a missing day and new days into it, and compare it with the daily files.

Positions along a whole symbol history come from ``number_rows``, so a symbol
holding a large share of all ticks is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.combined import read_combined, to_history_values
from .ordinal import number_rows

TICK_VALUES = ["timestamp_utc", "bid", "ask", "bid_volume", "ask_volume"]


def filed_span(clean: DataFrame) -> DataFrame:
    """``first_day`` and ``last_day``: each symbol's smallest and largest filed day."""
    return clean.groupBy("symbol").agg(F.min("file_date").alias("first_day"), F.max("file_date").alias("last_day"))


def compact(clean: DataFrame, ranged: bool = False) -> DataFrame:
    """Each symbol's clean days end to end: date order, then time order within a day.

    ``position`` numbers a symbol's rows from 0; ``first_day`` and ``last_day`` are
    its smallest and largest filed day: one row per symbol, joined without moving ticks.
    ``ranged`` says that ``clean`` comes from ``dedup_in_order``.
    """
    order = [F.col("file_date").asc(), F.col("timestamp_utc").asc_nulls_last(), F.col("seq").asc()]
    numbered = number_rows(clean, ["symbol"], order, "position", ranged=ranged)
    spanned = numbered.join(F.broadcast(filed_span(numbered)), "symbol")
    return spanned.select("symbol", "position", "file_date", *TICK_VALUES, "first_day", "last_day")


def combined_dataset_name(symbol: F.Column, first_day: F.Column, last_day: F.Column) -> F.Column:
    """``{symbol}_ticks_utc_combined_{YYYYMMDD}_{YYYYMMDD}``."""
    return F.concat(
        symbol,
        F.lit("_ticks_utc_combined_"),
        F.date_format(first_day, "yyyyMMdd"),
        F.lit("_"),
        F.date_format(last_day, "yyyyMMdd"),
    )


def split_rows(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """History rows re-filed by UTC day, numbered in stored order within a day.

    Returns (accepted rows with file_date and position, rejected rows with a
    null timestamp). Any history order works: a day met in several stretches
    collects all of its rows.
    """
    rows = read_combined(history)
    rejected = rows.where(F.col("timestamp_utc").isNull())
    accepted = rows.where(F.col("timestamp_utc").isNotNull()).withColumnRenamed("utc_day", "file_date")
    numbered = number_rows(accepted, ["symbol", "file_date"], [F.col("row_pos").asc()], "position")
    return numbered.select("symbol", "file_date", "position", *TICK_VALUES), rejected


PIECES = ["base", "gap", "base", "extension"]


def splice(history: DataFrame, gap: DataFrame, extension: DataFrame, cutoff_ns: int) -> DataFrame:
    """Base rows before the cutoff, the gap day, the remaining base rows, then the extension.

    No row is removed or re-sorted: within a piece, base rows keep row_pos order,
    the gap keeps seq order and the extension keeps (file_date, seq) order.
    Every symbol of the new pieces must have base rows; callers check that.
    """
    base = history.select(
        "symbol",
        F.when(F.col("timestamp_ns") < F.lit(cutoff_ns), 0).otherwise(2).alias("_rank"),
        F.lit(None).cast("date").alias("_day"),
        F.col("row_pos").alias("_k"),
        "timestamp_ns",
        "bid",
        "ask",
        "bid_volume",
        "ask_volume",
    )

    def new_piece(df: DataFrame, rank: int) -> DataFrame:
        return df.select(
            "symbol",
            F.lit(rank).alias("_rank"),
            F.col("file_date").alias("_day"),
            F.col("seq").alias("_k"),
            *to_history_values(df),
        )

    pieces = base.unionByName(new_piece(gap, 1)).unionByName(new_piece(extension, 3))
    order = [F.col("_rank").asc(), F.col("_day").asc_nulls_first(), F.col("_k").asc()]
    numbered = number_rows(pieces, ["symbol"], order, "position")
    piece = F.element_at(F.array(*[F.lit(p) for p in PIECES]), F.col("_rank") + 1)
    return numbered.select(
        "symbol", "position", piece.alias("piece"), "timestamp_ns", "bid", "ask", "bid_volume", "ask_volume"
    )


def overlap_days(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Days held both by the history (UTC day of its rows) and by new daily rows (filed day)."""
    base = (
        read_combined(history)
        .where(F.col("utc_day").isNotNull())
        .groupBy("symbol", F.col("utc_day").alias("day"))
        .agg(F.count(F.lit(1)).alias("base_rows"))
    )
    new = new_rows.groupBy("symbol", F.col("file_date").alias("day")).agg(F.count(F.lit(1)).alias("new_rows"))
    return base.join(new, ["symbol", "day"])


def day_diff(history: DataFrame, clean: DataFrame) -> DataFrame:
    """Per symbol and day, history rows (by UTC day) against clean daily rows (by filed day)."""
    hist = (
        read_combined(history)
        .where(F.col("utc_day").isNotNull())
        .groupBy("symbol", F.col("utc_day").alias("day"))
        .agg(F.count(F.lit(1)).alias("history_rows"))
    )
    daily = clean.groupBy("symbol", F.col("file_date").alias("day")).agg(F.count(F.lit(1)).alias("daily_rows"))
    both = hist.join(daily, ["symbol", "day"], "full_outer")
    h = F.coalesce(F.col("history_rows"), F.lit(0)).cast("long")
    d = F.coalesce(F.col("daily_rows"), F.lit(0)).cast("long")
    return both.select("symbol", "day", h.alias("history_rows"), d.alias("daily_rows"), (h - d).alias("diff"))


def per_symbol_counts(history: DataFrame, clean: DataFrame) -> DataFrame:
    """Per symbol: all history rows against clean daily rows."""
    hist = history.groupBy("symbol").agg(F.count(F.lit(1)).alias("combined_rows"))
    daily = clean.groupBy("symbol").agg(F.count(F.lit(1)).alias("expected_rows"))
    both = hist.join(daily, "symbol", "full_outer")
    c = F.coalesce(F.col("combined_rows"), F.lit(0)).cast("long")
    e = F.coalesce(F.col("expected_rows"), F.lit(0)).cast("long")
    return both.select("symbol", c.alias("combined_rows"), e.alias("expected_rows"), (c == e).alias("matched"))
