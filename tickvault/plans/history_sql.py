"""DuckDB SQL that states what the history and sampling jobs return, used to test them."""

from .audit_sql import _CLEAN_CTE, _DAILY_CTE

# The history with UTC times (microseconds, rounded down) and UTC days.
READ_COMBINED_SQL = """
SELECT symbol, row_pos,
       make_timestamp((timestamp_ns - ((timestamp_ns % 1000) + 1000) % 1000) // 1000) AS timestamp_utc,
       CAST(make_timestamp((timestamp_ns - ((timestamp_ns % 1000) + 1000) % 1000) // 1000) AS DATE) AS utc_day,
       bid, ask, CAST(bid_volume AS DOUBLE) AS bid_volume, CAST(ask_volume AS DOUBLE) AS ask_volume
FROM tick_history
"""

HEAD_TICKS_SQL = """
SELECT symbol, CAST(rn - 1 AS INTEGER) AS rank, row_pos, timestamp_ns, bid, ask, bid_volume, ask_volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY row_pos) AS rn FROM tick_history) WHERE rn <= 12
"""

TAIL_TICKS_SQL = """
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY row_pos) - 1 AS INTEGER) AS rank,
       row_pos, timestamp_ns, bid, ask, bid_volume, ask_volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY row_pos DESC) AS rn FROM tick_history) WHERE rn <= 12
"""

HISTORY_DAY_DIFF_SQL = (
    "WITH "
    + _DAILY_CTE
    + ","
    + _CLEAN_CTE
    + ""","""
    + """
hist AS (
  SELECT symbol, CAST(make_timestamp(timestamp_ns // 1000) AS DATE) AS day, count(*) AS n
  FROM tick_history WHERE timestamp_ns IS NOT NULL GROUP BY ALL),
days AS (SELECT symbol, file_date AS day, count(*) AS n FROM clean GROUP BY ALL)
SELECT symbol, day, CAST(coalesce(h.n, 0) AS BIGINT) AS history_rows, CAST(coalesce(d.n, 0) AS BIGINT) AS daily_rows,
       CAST(coalesce(h.n, 0) - coalesce(d.n, 0) AS BIGINT) AS diff
FROM hist h FULL OUTER JOIN days d USING (symbol, day)
"""
)

SPLICE_OVERLAP_SQL = (
    "WITH "
    + _DAILY_CTE
    + """,
hist AS (
  SELECT symbol, CAST(make_timestamp(timestamp_ns // 1000) AS DATE) AS day, count(*) AS base_rows
  FROM tick_history WHERE timestamp_ns IS NOT NULL GROUP BY ALL),
new AS (
  SELECT symbol, file_date AS day, count(*) AS new_rows FROM daily
  WHERE file_date = DATE '2024-11-20' OR file_date >= DATE '2024-12-02' GROUP BY ALL)
SELECT symbol, day, CAST(base_rows AS BIGINT) AS base_rows, CAST(new_rows AS BIGINT) AS new_rows
FROM hist JOIN new USING (symbol, day)
"""
)

EXPECTED_ROWS_SQL = (
    "WITH "
    + _DAILY_CTE
    + """,
filed AS (SELECT DISTINCT symbol, file_date FROM daily)
SELECT m.symbol,
       CAST(coalesce(sum(CASE WHEN f.file_date IS NOT NULL AND regexp_full_match(m.rows, '-?[0-9]+')
                              THEN CAST(m.rows AS BIGINT) ELSE 0 END), 0) AS BIGINT) AS expected_rows
FROM prior_manifest m LEFT JOIN filed f ON f.symbol = m.symbol AND f.file_date = TRY_CAST(m.date AS DATE)
GROUP BY m.symbol
"""
)

CONFORM_SCHEMA_SQL = (
    "WITH "
    + _DAILY_CTE
    + """
SELECT symbol, file_date, seq, epoch_us(ts) * 1000 AS timestamp_ns, bid, ask,
       CAST(bid_volume AS FLOAT) AS bid_volume, CAST(ask_volume AS FLOAT) AS ask_volume
FROM daily
"""
)

HOUR_PLAN_SQL = """
WITH r AS (
  SELECT symbol, CAST(min(hour_start) AS DATE) AS lo, CAST(max(hour_start) AS DATE) AS hi
  FROM hour_blobs GROUP BY symbol),
h AS (SELECT symbol, g.t AS hour_start FROM r,
      generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP) + INTERVAL 23 HOUR, INTERVAL 1 HOUR) g(t))
SELECT symbol, hour_start,
       printf('%s/%04d/%02d/%02d/%02dh_ticks.bi5', symbol, year(hour_start), month(hour_start) - 1,
              day(hour_start), hour(hour_start)) AS path
FROM h
"""

READ_PRIOR_REPORT_SQL = """
SELECT line_no, symbol, TRY_CAST(date AS DATE) AS date, issue, detail, severity FROM prior_report
"""
