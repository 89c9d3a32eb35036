"""Per-second bars, price-move events and spread quantiles.

Bars are one ``groupBy(symbol, second)`` aggregate: ``min_by``/``max_by`` over
the tick order pick the open and close. ``bars_of_daily`` deals the ticks out once, in
ranges of symbol and second, to drop copies, make the bars and write them. A second goes
to one task, which is at most an hour of one symbol where a clock was cut to the hour.
Events compare bars within one symbol-day, at most 86,400 bars per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import PIP
from ..functions import utc
from ..functions.floats import is_finite
from .cleaning import dedup_with_copies

EVENT_SLACK = 1e-9


def _arrival_key() -> Column:
    """Order of a second's ticks: time, filed day, then seq, packed into one number.

    Aggregates keep a number in place and so can hash; a struct would make them sort. The
    steps between the parts exceed the range of a day number and of a 64-bit seq.
    """
    number = lambda column, digits: column.cast(f"decimal({digits},0)")
    step = lambda size: F.lit(str(size)).cast(f"decimal({len(str(size))},0)")
    within_second = F.pmod(utc.micros("timestamp_utc"), F.lit(1_000_000))
    return (
        number(within_second, 7) * step(10**27)
        + number(F.unix_date("file_date"), 8) * step(2 * 10**19)
        + number(F.col("seq"), 19)
    )


def resample_per_second(clean: DataFrame) -> DataFrame:
    """One bar per (symbol, second) with ticks; ticks without time or finite prices left out."""
    usable = clean.where(F.col("timestamp_utc").isNotNull() & is_finite("bid") & is_finite("ask"))
    second = F.col("ts_second") if "ts_second" in clean.columns else utc.truncate_to_second("timestamp_utc")
    order = _arrival_key()
    mid = (F.col("bid") + F.col("ask")) / 2
    bars = usable.groupBy("symbol", second.alias("ts_second")).agg(
        F.min_by(mid, order).alias("open"),
        F.max(mid).alias("high"),
        F.min(mid).alias("low"),
        F.max_by(mid, order).alias("close"),
        F.max_by("bid", order).alias("last_bid"),
        F.max_by("ask", order).alias("last_ask"),
        F.avg(F.col("ask") - F.col("bid")).alias("mean_spread"),
        F.sum("bid_volume").alias("bid_volume"),
        F.sum("ask_volume").alias("ask_volume"),
        F.count(F.lit(1)).alias("tick_count"),
    )
    return bars


def bars_of_daily(daily: DataFrame) -> DataFrame:
    """The bars of daily rows without their copies, in ranges of symbol and second."""
    timed = daily.where(F.col("timestamp_utc").isNotNull())
    timed = timed.withColumn("ts_second", utc.truncate_to_second("timestamp_utc"))
    return resample_per_second(dedup_with_copies(timed, [F.col("symbol"), F.col("ts_second")], keep=["ts_second"]))


def price_events(bars: DataFrame, k_pips: float = 5.0) -> DataFrame:
    """Bars whose close moved at least ``k_pips`` from the day's previous bar."""
    day = utc.utc_date("ts_second")
    w = Window.partitionBy("symbol", day).orderBy("ts_second")
    moves = bars.select("symbol", "ts_second", "close", F.lag("close").over(w).alias("prev_close"))
    return _fired(moves, k_pips).select("symbol", "ts_second", "prev_close", "close", "move_pips", "direction")


def _fired(moves: DataFrame, k_pips: float) -> DataFrame:
    """Rows whose ``close`` is at least ``k_pips`` from ``prev_close``, with ``move_pips`` and ``direction``."""
    delta = F.col("close") - F.col("prev_close")
    direction = F.when(delta > 0, F.lit("up")).when(delta < 0, F.lit("down"))
    fired = moves.where(F.abs(delta) >= F.lit(k_pips * PIP - EVENT_SLACK))
    return fired.withColumns({"move_pips": delta / F.lit(PIP), "direction": direction})


def event_outcomes(bars: DataFrame, k_pips: float = 5.0, horizon: int = 300) -> DataFrame:
    """Each price event with the close ``horizon`` seconds later, as far as its day was seen.

    ``later_close`` is the day's last close up to then, null when the day has no bar at or
    after that moment. The frame looks ahead by time on the bars themselves, which are
    already sorted by day to find the events: no join, and never more than one day in memory.
    """
    second = F.unix_seconds("ts_second")
    day = Window.partitionBy("symbol", utc.utc_date("ts_second"))
    ahead = day.orderBy(second).rangeBetween(0, horizon)
    seen = bars.select(
        "symbol",
        "ts_second",
        "close",
        F.lag("close").over(day.orderBy(second)).alias("prev_close"),
        F.last("close").over(ahead).alias("_later"),
        F.max(second).over(day).alias("_last_second"),
    )
    later = F.when(F.col("_last_second") >= F.unix_seconds("ts_second") + horizon, F.col("_later"))
    return _fired(seen.withColumn("later_close", later), k_pips).select(
        "symbol",
        "ts_second",
        "direction",
        "move_pips",
        "close",
        "later_close",
        ((F.col("later_close") - F.col("close")) / F.lit(PIP)).alias("later_move_pips"),
    )


def day_activity(bars: DataFrame, k_pips: float = 5.0) -> DataFrame:
    """Per symbol and UTC day with bars: their number, the ticks in them, and the price events."""
    by_day = ["symbol", utc.utc_date("ts_second").alias("date")]
    day = Window.partitionBy("symbol", utc.utc_date("ts_second")).orderBy("ts_second")
    moves = bars.select("symbol", "ts_second", "tick_count", (F.col("close") - F.lag("close").over(day)).alias("_delta"))
    fired = F.abs("_delta") >= F.lit(k_pips * PIP - EVENT_SLACK)
    counts = moves.groupBy(*by_day).agg(
        F.count(F.lit(1)).alias("n_bars"), F.sum("tick_count").alias("n_ticks"), F.count_if(fired).alias("n_events")
    )
    ticks_per_bar = F.col("n_ticks") / F.col("n_bars")
    return counts.select("symbol", "date", "n_bars", "n_ticks", ticks_per_bar.alias("ticks_per_bar"), "n_events")


def spread_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per filed day: count of finite spreads and approximate p50 and p99.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so no day is gathered in one place; its rank error is at most
    n / accuracy.
    """
    spread = F.col("ask") - F.col("bid")
    finite = clean.select("symbol", "file_date", spread.alias("spread")).where(is_finite("spread"))
    q = finite.groupBy("symbol", F.col("file_date").alias("date")).agg(
        F.count(F.lit(1)).alias("n_spreads"),
        F.percentile_approx("spread", [0.5, 0.99], accuracy).alias("q"),
    )
    return q.select("symbol", "date", "n_spreads", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))
