"""Bar, event, spread-quantile and prediction jobs over the clean daily rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import utc
from ..operators import bars as B
from ..operators import forecast as FC
from ..operators.cleaning import dedup_ticks
from ..schemas import BAR_SCHEMA, EVENT_SCHEMA
from ..session import new_work_dir
from ..sources.storage import write_partitioned
from . import common

BAR_COLUMNS = [
    "symbol", "ts_second", "open", "high", "low", "close", "last_bid", "last_ask",
    "mean_spread", "bid_volume", "ask_volume", "tick_count",
]


def per_second_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.bars_of_daily(common.daily_rows(spark, data_dir))


def store_by_day(df: DataFrame, out_dir: str, schema: str, ranged: bool = False) -> DataFrame:
    """Write rows partitioned by symbol and UTC day of ``ts_second``; read them back.

    ``ranged`` says that the rows lie in ranges of symbol and second, as fresh bars do.
    """
    dated = df.withColumn("day", utc.utc_date("ts_second"))
    write_partitioned(dated, out_dir, ["symbol", "day"], ["ts_second"], ranged=ranged)
    return df.sparkSession.read.schema(schema).parquet(out_dir).drop("day")


def resample_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second bars of the clean ticks, stored by symbol and day."""
    stored = store_by_day(per_second_bars(spark, data_dir), new_work_dir(spark, "bars"), BAR_SCHEMA, ranged=True)
    return stored.select(*BAR_COLUMNS)


def detect_price_events(spark: SparkSession, data_dir: str, k_pips: float = 5.0) -> DataFrame:
    """Closes that moved at least k pips from the day's previous bar, stored by symbol and day."""
    events = B.price_events(per_second_bars(spark, data_dir), k_pips)
    stored = store_by_day(events, new_work_dir(spark, "events"), EVENT_SCHEMA)
    return stored.select("symbol", "ts_second", "prev_close", "close", "move_pips", "direction")


def event_outcomes(spark: SparkSession, data_dir: str, k_pips: float = 5.0, horizon: int = 300) -> DataFrame:
    """Every price event with how far the price moved in the ``horizon`` seconds after it."""
    return B.event_outcomes(per_second_bars(spark, data_dir), k_pips, horizon)


def day_activity(spark: SparkSession, data_dir: str, k_pips: float = 5.0) -> DataFrame:
    """Bars, ticks per bar and price events of every symbol and day."""
    return B.day_activity(per_second_bars(spark, data_dir), k_pips)


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.spread_quantiles(dedup_ticks(common.daily_rows(spark, data_dir)))


def minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free minute candles of every symbol and day."""
    return FC.minute_candles(per_second_bars(spark, data_dir))


def price_prediction(spark: SparkSession, data_dir: str, lags: int = 5, test_days: int = 5) -> DataFrame:
    """Predicted and actual price of every held-out minute, from the minutes before it.

    The minutes are stored once, as choosing and fitting a model reads them several times.
    """
    minutes = new_work_dir(spark, "minutes")
    FC.features(FC.minute_prices(per_second_bars(spark, data_dir)), lags).write.parquet(minutes)
    train, test = FC.split_days(spark.read.parquet(minutes), test_days)
    return FC.predict(test, FC.fit(train, lags), lags)
