"""DuckDB SQL that states what the bar and event jobs return, used to test them."""

from .audit_sql import _CLEAN_CTE, _DAILY_CTE

# Per-second bars of clean ticks with a time and finite prices.
PER_SECOND_SQL = (
    "WITH "
    + _DAILY_CTE
    + ","
    + _CLEAN_CTE
    + """,
usable AS (
  SELECT *, make_timestamp(epoch_us(ts) - epoch_us(ts) % 1000000) AS ts_second, (bid + ask) / 2 AS mid
  FROM clean WHERE ts IS NOT NULL AND isfinite(bid) AND isfinite(ask))
SELECT symbol, ts_second,
       list(mid ORDER BY ts, file_date, seq)[1] AS open, max(mid) AS high, min(mid) AS low,
       list(mid ORDER BY ts DESC, file_date DESC, seq DESC)[1] AS close,
       list(bid ORDER BY ts DESC, file_date DESC, seq DESC)[1] AS last_bid,
       list(ask ORDER BY ts DESC, file_date DESC, seq DESC)[1] AS last_ask,
       avg(ask - bid) AS mean_spread, sum(bid_volume) AS bid_volume, sum(ask_volume) AS ask_volume,
       CAST(count(*) AS BIGINT) AS tick_count
FROM usable GROUP BY symbol, ts_second
"""
)

PRICE_EVENTS_SQL = (
    "WITH bars AS ("
    + PER_SECOND_SQL
    + """),
moves AS (
  SELECT symbol, ts_second, close,
         lag(close) OVER (PARTITION BY symbol, CAST(ts_second AS DATE) ORDER BY ts_second) AS prev_close
  FROM bars)
SELECT symbol, ts_second, prev_close, close, (close - prev_close) / CAST(0.0001 AS DOUBLE) AS move_pips,
       CASE WHEN close > prev_close THEN 'up' WHEN close < prev_close THEN 'down' END AS direction
FROM moves WHERE abs(close - prev_close) >= CAST(5 AS DOUBLE) * CAST(0.0001 AS DOUBLE) - CAST(1e-9 AS DOUBLE)
"""
)
