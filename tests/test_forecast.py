"""The price model on series made up for these tests."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from tickvault.operators import forecast as FC
from tickvault.plans import bar_jobs

START = dt.datetime(2024, 12, 2, tzinfo=dt.timezone.utc)


def _bars(spark, rows):
    data = [(s, START + dt.timedelta(minutes=m), p, p, p, p, 1) for s, m, p in rows]
    return spark.createDataFrame(
        data, "symbol string, ts_second timestamp, open double, high double, low double, close double, tick_count long"
    )


def _predictions(bars, lags, test_days):
    train, test = FC.split_days(FC.features(FC.minute_prices(bars), lags), test_days)
    return FC.predict(test, FC.fit(train, lags), lags).orderBy("symbol", "ts_minute").collect()


def test_beats_no_change_on_an_autoregression(spark):
    rng = random.Random(7)
    rows, log_p, r = [], math.log(1.1), 0.0
    for minute in range(8 * 1440):
        r = 0.6 * r + rng.gauss(0.0, 1e-4)
        log_p += r
        rows.append(("TESTUS", minute, math.exp(log_p)))
    for lags in (1, 3):
        found = _predictions(_bars(spark, rows), lags, 2)
        assert len(found) == 2 * 1439
        model, no_change = (sum(abs(x[c] - x.actual) for x in found) for c in ("predicted", "last_price"))
        assert model < 0.9 * no_change


def test_gaps_first_minute_and_short_history(spark):
    found = _predictions(_bars(spark, [("ONEDAY", 0, 1.0), ("ONEDAY", 3, 2.0), ("ONEDAY", 4, 2.0)]), 2, 5)
    assert [(r.ts_minute.minute, r.last_price, r.predicted, r.actual) for r in found] == [
        (1, 1.0, 1.0, 1.0),
        (2, 1.0, 1.0, 1.0),
        (3, 1.0, 1.0, 2.0),
        (4, 2.0, 2.0, 2.0),
    ]


def test_minute_candles_fill_gaps_within_a_day_only(spark):
    bars = _bars(spark, [("EURUSD", 5, 1.1), ("EURUSD", 5.5, 1.3), ("EURUSD", 7, 1.2), ("EURUSD", 1445, 1.0)])
    found = [tuple(r)[2:] for r in FC.minute_candles(bars).orderBy("ts_minute").collect()]
    assert found == [(1.1, 1.3, 1.1, 1.3, 2), (1.3, 1.3, 1.3, 1.3, 0), (1.2, 1.2, 1.2, 1.2, 1), (1.0, 1.0, 1.0, 1.0, 1)]


def test_never_worse_than_no_change_on_stored_quotes(spark, sf001):
    error = lambda forecast: F.sum(F.abs(F.col(forecast) - F.col("actual")))
    found = bar_jobs.price_prediction(spark, sf001).groupBy("symbol").agg(error("predicted").alias("model"), error("last_price").alias("same"))
    rows = found.collect()
    assert rows and all(r.model <= r.same for r in rows), rows
