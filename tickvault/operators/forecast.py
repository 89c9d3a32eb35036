"""Next-minute price prediction from resampled quotes.

Prices stand on a gap-free minute grid per symbol and day. Per symbol, a linear
autoregression predicts the next minute's log return from the last returns. How many
returns it uses and how far its weights are shrunk is chosen on the later training days;
a symbol for which no choice beats "the price stays" there gets that forecast.
The normal equations are sums, so fitting is one aggregate; only the lags^2 sums of a
symbol are solved in Python, in a task. Each symbol's last days are held out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import utc
from ..workers import ship_with_job

ship_with_job(__name__)

MICROS_PER_MINUTE = 60_000_000
#: Penalties to choose from, as a share of each term's own size, so they suit any price scale.
PENALTIES = (0.01, 1.0, 8.0)
#: Training days, the last ones, on which models are compared.
TRIAL_DAYS = 5
#: A model must bring the error in the trial below this share of the error of "the price stays".
WORTHWHILE = 0.99


def minute_of(ts: str):
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_MINUTE)))


def on_minute_grid(minutes: DataFrame) -> DataFrame:
    """Rows of (symbol, day, ts_minute, ...) plus one with nulls for every minute missing between a day's first and last."""
    ends = minutes.groupBy("symbol", "day").agg(F.min("ts_minute").alias("lo"), F.max("ts_minute").alias("hi"))
    grid = ends.select("symbol", "day", F.explode(F.sequence("lo", "hi", F.expr("interval 1 minute"))).alias("ts_minute"))
    return grid.join(minutes, ["symbol", "day", "ts_minute"], "left")


def _day_window():
    return Window.partitionBy("symbol", "day").orderBy("ts_minute")


def minute_candles(bars: DataFrame) -> DataFrame:
    """Gap-free minute candles of per-second bars; a minute without bars repeats the last close.

    Windows hold one symbol-day: at most 1,440 minutes.
    """
    candles = bars.groupBy("symbol", utc.utc_date("ts_second").alias("day"), minute_of("ts_second").alias("ts_minute")).agg(
        F.min_by("open", "ts_second").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts_second").alias("close"),
        F.sum("tick_count").alias("tick_count"),
    )
    filled = on_minute_grid(candles).withColumn("_last", F.last("close", ignorenulls=True).over(_day_window()))
    prices = [F.coalesce(c, "_last").alias(c) for c in ["open", "high", "low", "close"]]
    return filled.select("symbol", "ts_minute", *prices, F.coalesce("tick_count", F.lit(0)).cast("long").alias("tick_count"))


def minute_prices(bars: DataFrame) -> DataFrame:
    """The median close of each minute's bars on the minute grid, carried over minutes without bars.

    The median keeps a stray quote from moving a minute's price. Closes of zero or less
    have no return and count as missing.
    """
    medians = bars.where(F.col("close") > 0).groupBy(
        "symbol", utc.utc_date("ts_second").alias("day"), minute_of("ts_second").alias("ts_minute")
    )
    grid = on_minute_grid(medians.agg(F.median("close").alias("price")))
    return grid.withColumn("price", F.last("price", ignorenulls=True).over(_day_window()))


def features(prices: DataFrame, lags: int) -> DataFrame:
    """Log returns ``r0`` (latest) to ``r{lags-1}``, and the next minute's time, price and return.

    Before a day's second minute nothing is known to have moved: those returns are 0.
    A day's last minute has no next one and gives no row.
    """
    w = _day_window()
    moved = prices.withColumn("_r", F.coalesce(F.log("price") - F.log(F.lag("price").over(w)), F.lit(0.0)))
    rows = moved.withColumns({f"r{i}": F.coalesce(F.lag("_r", i).over(w), F.lit(0.0)) for i in range(lags)})
    rows = rows.withColumns({"next_minute": F.lead("ts_minute").over(w), "next_price": F.lead("price").over(w)})
    rows = rows.where(F.col("next_price").isNotNull()).drop("_r")
    return rows.withColumn("target", F.log("next_price") - F.log("price"))


def _sums(rows: DataFrame, lags: int) -> DataFrame:
    """Per symbol, the sums of the normal equations: ``xx`` (row by row) and ``xy``."""
    r = [F.col(f"r{i}") for i in range(lags)]
    xx = F.array(*(F.sum(a * b) for a in r for b in r))
    return rows.groupBy("symbol").agg(xx.alias("xx"), F.array(*(F.sum(a * F.col("target")) for a in r)).alias("xy"))


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Weights of the first ``used`` returns for every row of sums; the others weigh nothing."""
    for batch in batches:
        weights = []
        for row in batch.itertuples():
            lags, used = len(row.xy), row.used
            xx = np.reshape(row.xx, (lags, lags))[:used, :used]
            beta = np.linalg.lstsq(xx + row.penalty * np.diag(np.diag(xx)), row.xy[:used], rcond=None)[0]
            weights.append(np.pad(beta, (0, lags - used)))
        yield batch[["symbol", "used", "penalty"]].assign(weights=weights)


def _models(sums: DataFrame) -> DataFrame:
    return sums.mapInPandas(_solve, "symbol string, used int, penalty double, weights array<double>")


def _forecast(lags: int):
    """The next price by the row's ``weights``; without weights, the last price."""
    change = sum((F.coalesce(F.col("weights")[i], F.lit(0.0)) * F.col(f"r{i}") for i in range(lags)), F.lit(0.0))
    return F.col("price") * F.exp(change)


def fit(train: DataFrame, lags: int) -> DataFrame:
    """(symbol, weights) for the symbols whose best model is worth using, fitted on all of ``train``."""
    early, trial = split_days(train, TRIAL_DAYS)
    choices = F.array(
        *(
            F.struct(F.lit(used).alias("used"), F.lit(penalty).alias("penalty"))
            for used in sorted({1, min(2, lags), lags})
            for penalty in PENALTIES
        )
    )
    tried = _models(_sums(early, lags).select("*", F.inline(choices)))
    errors = trial.join(tried, "symbol").groupBy("symbol", "used", "penalty").agg(
        F.sum(F.abs(_forecast(lags) - F.col("next_price"))).alias("error"),
        F.sum(F.abs(F.col("price") - F.col("next_price"))).alias("error_if_same"),
    )
    worthwhile = errors.where(F.col("error") < F.col("error_if_same") * WORTHWHILE)
    best = worthwhile.groupBy("symbol").agg(F.min(F.struct("error", "used", "penalty")).alias("best"))
    return _models(_sums(train, lags).join(best.select("symbol", "best.used", "best.penalty"), "symbol")).select("symbol", "weights")


def predict(rows: DataFrame, models: DataFrame, lags: int) -> DataFrame:
    """One row per minute to predict; a symbol without a model gets the no-change forecast."""
    return rows.join(models, "symbol", "left").select(
        "symbol",
        F.col("next_minute").alias("ts_minute"),
        F.col("price").alias("last_price"),
        _forecast(lags).alias("predicted"),
        F.col("next_price").alias("actual"),
    )


def split_days(rows: DataFrame, test_days: int) -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out rows): each symbol's last ``test_days`` days, or the later half of fewer than twice as many."""
    days = rows.select("symbol", "day").distinct()
    one = Window.partitionBy("symbol")
    ranked = days.withColumns({"_r": F.row_number().over(one.orderBy(F.desc("day"))), "_n": F.count("day").over(one)})
    held = ranked.where(F.col("_r") <= F.least(F.lit(test_days), F.ceil(F.col("_n") / 2))).select("symbol", "day")
    return rows.join(held, ["symbol", "day"], "left_anti"), rows.join(held, ["symbol", "day"], "left_semi")
