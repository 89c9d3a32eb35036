"""Price events with what came after them, and the activity of each day, on bars made up for these tests."""

import datetime as dt

import pytest

from tickvault.operators import bars as B

from .helpers import UTC

NIGHT = dt.datetime(2024, 1, 2, 23, 50, tzinfo=UTC)


@pytest.fixture
def bars(spark):
    seconds = [(0, 1.0), (10, 1.001), (310, 1.002), (311, 1.5), (590, 1.6), (600, 1.0), (601, 2.0)]  # midnight is at 600
    rows = [("EURUSD", NIGHT + dt.timedelta(seconds=s), close, 2) for s, close in seconds] + [("LONELY", NIGHT, 1.0, 5)]
    return spark.createDataFrame(rows, "symbol string, ts_second timestamp, close double, tick_count long")


def test_outcomes_stop_at_the_horizon_and_at_midnight(bars):
    found = {int((r.ts_second.astimezone(UTC) - NIGHT).total_seconds()): r for r in B.event_outcomes(bars).collect()}
    assert {s: r.later_close for s, r in found.items()} == {10: 1.002, 310: None, 311: None, 590: None, 601: None}
    assert found[10].later_move_pips == pytest.approx(10) and found[310].later_move_pips is None
    short = {r.later_close for r in B.event_outcomes(bars, horizon=1).collect()}
    assert short == {1.001, 1.5, None}


def test_outcomes_describe_the_same_events(bars):
    columns = ["symbol", "ts_second", "direction", "move_pips", "close"]
    assert sorted(B.event_outcomes(bars).select(columns).collect()) == sorted(B.price_events(bars).select(columns).collect())


def test_day_activity(bars):
    found = {(r.symbol, r.date.day): tuple(r)[2:] for r in B.day_activity(bars).collect()}
    assert found == {("EURUSD", 2): (5, 10, 2.0, 4), ("EURUSD", 3): (2, 4, 2.0, 1), ("LONELY", 2): (1, 5, 5.0, 0)}
