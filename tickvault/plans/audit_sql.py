"""DuckDB SQL that states what the audit jobs return, used to test them.

The tables are registered as views under their names. The statements are
written independently of the Spark code: per-day aggregates and rule
conditions spelled out row by row.
"""

# The calendar's holiday dates for the years 2020..2027, from the federal rules.
_HOLIDAYS_CTE = """
years AS (SELECT y::INT AS y FROM range(2019, 2028) t(y)),
fixed_rules(m, d, name, since) AS (VALUES
  (1, 1, 'New Year''s Day', 0), (6, 19, 'Juneteenth', 2021), (7, 4, 'Independence Day', 0),
  (11, 11, 'Veterans Day', 0), (12, 25, 'Christmas Day', 0)),
fixed AS (SELECT make_date(y, m, d) AS dt, name FROM years, fixed_rules WHERE y >= since),
observed AS (
  SELECT CASE isodow(dt) WHEN 6 THEN dt - INTERVAL 1 DAY WHEN 7 THEN dt + INTERVAL 1 DAY END AS dt,
         name || ' (Observed)' AS name
  FROM fixed WHERE isodow(dt) IN (6, 7)),
float_rules(m, dow, n, name) AS (VALUES
  (1, 1, 3, 'MLK Day'), (2, 1, 3, 'Washington''s Birthday'), (9, 1, 1, 'Labor Day'),
  (10, 1, 2, 'Columbus Day'), (11, 4, 4, 'Thanksgiving')),
floating AS (
  SELECT make_date(y, m, 1) + INTERVAL (((dow - isodow(make_date(y, m, 1)) + 7) % 7) + 7 * (n - 1)) DAY AS dt, name
  FROM years, float_rules),
memorial AS (
  SELECT last_day(make_date(y, 5, 1)) - INTERVAL ((isodow(last_day(make_date(y, 5, 1))) - 1) % 7) DAY AS dt,
         'Memorial Day' AS name FROM years),
holidays AS (
  SELECT DISTINCT CAST(dt AS DATE) AS dt FROM (
    SELECT dt FROM fixed UNION ALL SELECT dt FROM observed
    UNION ALL SELECT dt FROM floating UNION ALL SELECT dt FROM memorial))
"""

# Daily rows: files named exactly {symbol}_{YYYY-MM-DD}_ticks_utc.parquet.
_DAILY_CTE = """
named AS (
  SELECT *, substr(source_file, length(symbol) + 2, 10) AS mid FROM quote_ticks),
daily AS (
  SELECT symbol, TRY_CAST(mid AS DATE) AS file_date, seq, timestamp_utc AS ts,
         bid, ask, bid_volume, ask_volume
  FROM named
  WHERE source_file = symbol || '_' || mid || '_ticks_utc.parquet'
    AND regexp_full_match(mid, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(mid AS DATE) IS NOT NULL
    AND strftime(TRY_CAST(mid AS DATE), '%Y-%m-%d') = mid)
"""

# Clean rows: one per group of copies, the lowest seq with its own values.
_CLEAN_CTE = """
clean AS (
  SELECT symbol, file_date, ts,
         min(seq) AS seq,
         list(bid ORDER BY seq)[1] AS bid, list(ask ORDER BY seq)[1] AS ask,
         list(bid_volume ORDER BY seq)[1] AS bid_volume, list(ask_volume ORDER BY seq)[1] AS ask_volume,
         count(*) AS copies
  FROM daily
  GROUP BY symbol, file_date, ts,
           CASE WHEN isnan(bid) THEN NULL ELSE bid END, CASE WHEN isnan(ask) THEN NULL ELSE ask END,
           CASE WHEN isnan(bid_volume) THEN NULL ELSE bid_volume END,
           CASE WHEN isnan(ask_volume) THEN NULL ELSE ask_volume END)
"""

_ISO = """(CASE WHEN {c} IS NULL THEN NULL ELSE
  strftime(make_timestamp(epoch_us({c})), '%Y-%m-%d %H:%M:%S')
  || CASE WHEN epoch_us({c}) % 1000000 = 0 THEN '' ELSE '.' || lpad(CAST(epoch_us({c}) % 1000000 AS VARCHAR), 6, '0') END
  || '+00:00' END)"""


def _iso(c: str) -> str:
    return _ISO.format(c=c)


_DAY_US = "epoch_us(CAST(date AS TIMESTAMP))"

AUDITED_DAYS_CTE = (
    "WITH "
    + _HOLIDAYS_CTE
    + ","
    + _DAILY_CTE
    + ","
    + _CLEAN_CTE
    + """,
raw_counts AS (SELECT symbol, file_date AS date, count(*) AS raw_rows FROM daily GROUP BY ALL),
covered AS (
  SELECT symbol, file_date AS date,
         list(DISTINCT (epoch_us(ts) - epoch_us(CAST(file_date AS TIMESTAMP))) // 3600000000) AS hrs
  FROM daily
  WHERE epoch_us(ts) >= epoch_us(CAST(file_date AS TIMESTAMP))
    AND epoch_us(ts) < epoch_us(CAST(file_date AS TIMESTAMP)) + 86400000000
  GROUP BY ALL),
metrics AS (
  SELECT c.symbol, c.file_date AS date, count(*) AS rows, min(ts) AS min_ts, max(ts) AS max_ts,
    count(*) - count(DISTINCT ts) - max(CASE WHEN ts IS NULL THEN 1 ELSE 0 END) AS dup_ts_count,
    sum(CASE WHEN epoch_us(ts) < epoch_us(CAST(c.file_date AS TIMESTAMP))
              OR epoch_us(ts) >= epoch_us(CAST(c.file_date AS TIMESTAMP)) + 86400000000 THEN 1 ELSE 0 END) AS n_outside,
    sum(CASE WHEN ts IS NULL THEN 1 ELSE 0 END) AS n_null_ts,
    sum(CASE WHEN bid IS NULL OR isnan(bid) OR isinf(bid) THEN 1 ELSE 0 END) AS n_bad_bid,
    sum(CASE WHEN ask IS NULL OR isnan(ask) OR isinf(ask) THEN 1 ELSE 0 END) AS n_bad_ask,
    sum(CASE WHEN NOT isnan(bid) AND NOT isnan(ask) AND bid > ask THEN 1 ELSE 0 END) AS n_bid_gt_ask,
    sum(CASE WHEN bid_volume IS NULL OR isnan(bid_volume) OR isinf(bid_volume) THEN 1 ELSE 0 END) AS n_bad_bv,
    sum(CASE WHEN NOT isnan(bid_volume) AND bid_volume < 0 THEN 1 ELSE 0 END) AS n_neg_bv,
    sum(CASE WHEN ask_volume IS NULL OR isnan(ask_volume) OR isinf(ask_volume) THEN 1 ELSE 0 END) AS n_bad_av,
    sum(CASE WHEN NOT isnan(ask_volume) AND ask_volume < 0 THEN 1 ELSE 0 END) AS n_neg_av,
    sum(CASE WHEN NOT isnan(ask - bid) AND ask - bid > 0.02 THEN 1 ELSE 0 END) AS n_spread_err,
    sum(CASE WHEN NOT isnan(ask - bid) AND ask - bid > 0.005 THEN 1 ELSE 0 END) AS n_spread_warn,
    sum(CASE WHEN (NOT isnan(bid) AND bid < 0.5) OR (NOT isnan(ask) AND ask > 2.5) THEN 1 ELSE 0 END) AS n_oob
  FROM clean c GROUP BY ALL),
bounds AS (SELECT symbol, min(file_date) AS lo, max(file_date) AS hi FROM daily GROUP BY symbol),
span AS (
  SELECT least(DATE '2020-01-01', min(file_date)) AS lo, greatest(DATE '2026-12-31', max(file_date)) AS hi FROM daily),
cal AS (
  SELECT CAST(d AS DATE) AS date, isodow(d) - 1 AS day_of_week, isodow(d) >= 6 AS is_weekend,
         CAST(d AS DATE) IN (SELECT dt FROM holidays) AS is_us_holiday, isodow(d) < 6 AS is_expected_data
  FROM span, generate_series(CAST(span.lo AS TIMESTAMP), CAST(span.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)),
days AS (
  SELECT b.symbol, CAST(g.d AS DATE) AS date
  FROM bounds b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)),
joined AS (
  SELECT d.symbol, d.date, m.rows IS NOT NULL AS filed,
    coalesce(m.rows, 0) AS rows, m.min_ts, m.max_ts,
    CASE WHEN m.rows IS NULL THEN range(24)
         ELSE list_filter(range(24), lambda h: NOT list_contains(coalesce(cv.hrs, []), h)) END AS missing_hours,
    coalesce(m.dup_ts_count, 0) AS dup_ts_count, coalesce(rc.raw_rows - m.rows, 0) AS dropped_dupes,
    cal.is_weekend, cal.is_us_holiday, cal.is_expected_data, cal.day_of_week,
    m.n_outside, m.n_null_ts, m.n_bad_bid, m.n_bad_ask, m.n_bid_gt_ask, m.n_bad_bv, m.n_neg_bv,
    m.n_bad_av, m.n_neg_av, m.n_spread_err, m.n_spread_warn, m.n_oob
  FROM days d
  LEFT JOIN metrics m USING (symbol, date)
  LEFT JOIN raw_counts rc USING (symbol, date)
  LEFT JOIN covered cv USING (symbol, date)
  LEFT JOIN cal USING (date)),
fired AS (
  SELECT *, list_filter([
    CASE WHEN rows = 0 AND is_expected_data AND NOT is_weekend AND NOT is_us_holiday THEN
      {'issue': 'empty_expected_day', 'detail': '0 rows on expected-data day (weekend=False, holiday=False)', 'severity': 'error'} END,
    CASE WHEN len(missing_hours) > 0 AND NOT (coalesce(is_weekend, false) OR coalesce(is_us_holiday, false)
              OR (coalesce(day_of_week = 4, false) AND list_bool_and(list_transform(missing_hours, lambda h: h >= 21))))
         THEN {'issue': 'missing_hours',
               'detail': len(missing_hours)::VARCHAR || ' hours missing: ' || CAST(missing_hours AS VARCHAR),
               'severity': CASE WHEN len(missing_hours) <= 6 THEN 'warn' ELSE 'error' END} END,
    CASE WHEN filed AND (epoch_us(min_ts) < """
    + _DAY_US
    + """ OR epoch_us(max_ts) >= """
    + _DAY_US
    + """ + 86400000000) THEN
      {'issue': 'ts_out_of_day', 'detail': 'min=' || """
    + _iso("min_ts")
    + """ || ', max=' || """
    + _iso("max_ts")
    + """ || ', expected [' || strftime(date, '%Y-%m-%d') || ' 00:00:00+00:00, '
          || strftime(date + INTERVAL 1 DAY, '%Y-%m-%d') || ' 00:00:00+00:00)', 'severity': 'error'} END,
    CASE WHEN filed AND n_outside > 0 THEN
      {'issue': 'timestamps_outside_day', 'detail': n_outside::VARCHAR || ' rows outside [' || strftime(date, '%Y-%m-%d')
          || ' 00:00:00+00:00, ' || strftime(date + INTERVAL 1 DAY, '%Y-%m-%d') || ' 00:00:00+00:00)', 'severity': 'error'} END,
    CASE WHEN filed AND n_null_ts > 0 THEN
      {'issue': 'unsorted_timestamps', 'detail': 'timestamp_utc is not non-decreasing', 'severity': 'error'} END,
    CASE WHEN filed AND dup_ts_count > 100 THEN
      {'issue': 'high_dup_ts_count', 'detail': 'dup_ts_count=' || dup_ts_count::VARCHAR, 'severity': 'warn'} END,
    CASE WHEN filed AND n_bad_bid > 0 THEN
      {'issue': 'bad_values', 'detail': n_bad_bid::VARCHAR || ' NaN/inf in column ''bid''', 'severity': 'error'} END,
    CASE WHEN filed AND n_bad_ask > 0 THEN
      {'issue': 'bad_values', 'detail': n_bad_ask::VARCHAR || ' NaN/inf in column ''ask''', 'severity': 'error'} END,
    CASE WHEN filed AND n_bid_gt_ask > 0 THEN
      {'issue': 'bid_gt_ask', 'detail': n_bid_gt_ask::VARCHAR || ' rows where bid > ask', 'severity': 'error'} END,
    CASE WHEN filed AND n_bad_bv > 0 THEN
      {'issue': 'bad_volume_values', 'detail': n_bad_bv::VARCHAR || ' NaN/inf in ''bid_volume''', 'severity': 'error'} END,
    CASE WHEN filed AND n_neg_bv > 0 THEN
      {'issue': 'negative_volume', 'detail': n_neg_bv::VARCHAR || ' rows with negative ''bid_volume''', 'severity': 'error'} END,
    CASE WHEN filed AND n_bad_av > 0 THEN
      {'issue': 'bad_volume_values', 'detail': n_bad_av::VARCHAR || ' NaN/inf in ''ask_volume''', 'severity': 'error'} END,
    CASE WHEN filed AND n_neg_av > 0 THEN
      {'issue': 'negative_volume', 'detail': n_neg_av::VARCHAR || ' rows with negative ''ask_volume''', 'severity': 'error'} END,
    CASE WHEN filed AND n_spread_err > 0 THEN
      {'issue': 'spread_too_large', 'detail': n_spread_err::VARCHAR || ' rows with spread > 0.02 (200 pips)', 'severity': 'error'}
         WHEN filed AND n_spread_warn > 0 THEN
      {'issue': 'spread_elevated', 'detail': n_spread_warn::VARCHAR || ' rows with spread > 0.005 (50 pips)', 'severity': 'warn'} END,
    CASE WHEN filed AND n_oob > 0 THEN
      {'issue': 'price_out_of_bounds', 'detail': n_oob::VARCHAR || ' rows outside [0.5, 2.5]', 'severity': 'error'} END
  ], lambda x: x IS NOT NULL) AS issues
  FROM joined)
"""
)

# The manifest: one row per audited symbol-day, lists written as text.
MANIFEST_SQL = (
    AUDITED_DAYS_CTE
    + """
SELECT symbol, date, CAST(rows AS BIGINT) AS rows, min_ts, max_ts, CAST(missing_hours AS INTEGER[]) AS missing_hours,
       CAST(dup_ts_count AS BIGINT) AS dup_ts_count, CAST(dropped_dupes AS BIGINT) AS dropped_dupes,
       is_weekend, is_us_holiday, is_expected_data,
       CASE WHEN list_bool_or(list_transform(issues, lambda x: x.severity = 'error')) THEN 'error'
            WHEN len(issues) > 0 THEN 'warn' ELSE 'ok' END AS status,
       list_transform(issues, lambda x: x.issue) AS warnings
FROM fired
"""
)

# The report: one row per fired issue, numbered within its day.
REPORT_SQL = (
    AUDITED_DAYS_CTE
    + """
SELECT symbol, date, CAST(generate_subscripts(issues, 1) - 1 AS INTEGER) AS position,
       unnest(issues).issue AS issue, unnest(issues).detail AS detail, unnest(issues).severity AS severity
FROM fired
"""
)

# Per filed day: clean rows, time range, repeated timestamps, dropped copies.
DAILY_STATS_SQL = (
    "WITH "
    + _DAILY_CTE
    + ","
    + _CLEAN_CTE
    + """
SELECT symbol, file_date AS date, count(*) AS rows, min(ts) AS min_ts, max(ts) AS max_ts,
       CAST(count(*) - count(DISTINCT ts) - max(CASE WHEN ts IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS dup_ts_count,
       CAST(sum(copies) - count(*) AS BIGINT) AS dropped_dupes
FROM clean GROUP BY ALL
"""
)

# Clean rows of every filed day.
DEDUP_TICKS_SQL = (
    "WITH "
    + _DAILY_CTE
    + ","
    + _CLEAN_CTE
    + """
SELECT symbol, file_date, seq, ts AS timestamp_utc, bid, ask, bid_volume, ask_volume FROM clean
"""
)

# Daily rows with their filed day.
READ_DAILIES_SQL = (
    "WITH "
    + _DAILY_CTE
    + """
SELECT symbol, file_date, seq, ts AS timestamp_utc, bid, ask, bid_volume, ask_volume FROM daily
"""
)


def _report_of(issue: str) -> str:
    return (
        "SELECT symbol, date, issue, detail, severity FROM ("
        + REPORT_SQL
        + f") r WHERE issue = '{issue}'"
    )


# One statement per rule: the report rows of that rule.
CHECK_SQL = {
    name: _report_of(name)
    for name in [
        "empty_expected_day",
        "missing_hours",
        "ts_out_of_day",
        "timestamps_outside_day",
        "high_dup_ts_count",
        "bad_values",
        "bid_gt_ask",
        "bad_volume_values",
        "negative_volume",
        "spread_too_large",
        "spread_elevated",
        "price_out_of_bounds",
    ]
}

# Arrival order: a day fires when a timestamp is null or earlier than the previous row's by seq.
UNSORTED_ARRIVAL_SQL = (
    "WITH "
    + _DAILY_CTE
    + ","
    + _CLEAN_CTE
    + """,
ordered AS (
  SELECT symbol, file_date, ts, lag(ts) OVER (PARTITION BY symbol, file_date ORDER BY seq) AS prev FROM clean)
SELECT symbol, file_date AS date, 'unsorted_timestamps' AS issue,
       'timestamp_utc is not non-decreasing' AS detail, 'error' AS severity
FROM ordered GROUP BY symbol, file_date
HAVING sum(CASE WHEN ts IS NULL OR prev > ts THEN 1 ELSE 0 END) > 0
"""
)

# Per filed day, the hours with no tick inside the day.
MISSING_HOURS_SQL = (
    "WITH "
    + _DAILY_CTE
    + """
SELECT symbol, file_date AS date,
  list_filter(range(24), lambda h: NOT list_contains(
    coalesce(list(DISTINCT CASE WHEN epoch_us(ts) >= epoch_us(CAST(file_date AS TIMESTAMP))
                       AND epoch_us(ts) < epoch_us(CAST(file_date AS TIMESTAMP)) + 86400000000
                  THEN (epoch_us(ts) - epoch_us(CAST(file_date AS TIMESTAMP))) // 3600000000 END), []), h)
  )::INTEGER[] AS missing_hours
FROM daily GROUP BY ALL
"""
)

_STATUS = """CASE WHEN list_bool_or(list_transform(issues, lambda x: x.severity = 'error')) THEN 'error'
            WHEN len(issues) > 0 THEN 'warn' ELSE 'ok' END"""

DAY_STATUS_SQL = (
    AUDITED_DAYS_CTE
    + f"""
SELECT symbol, date, {_STATUS} AS status, list_transform(issues, lambda x: x.issue) AS warnings FROM fired
"""
)

INGEST_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_days,
       CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS n_ok,
       CAST(count(*) FILTER (WHERE status = 'warn') AS BIGINT) AS n_warn,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS n_error,
       CAST(sum(rows) AS BIGINT) AS total_ticks
FROM ({MANIFEST_SQL}) m
"""

SYMBOL_SUMMARY_SQL = f"""
SELECT symbol, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS BIGINT) AS n_days,
       CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS n_ok,
       CAST(count(*) FILTER (WHERE status = 'warn') AS BIGINT) AS n_warn,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS n_error,
       CAST(sum(rows) AS BIGINT) AS total_ticks
FROM ({MANIFEST_SQL}) m GROUP BY symbol
"""

ISSUE_TOTALS_SQL = f"""
SELECT issue, severity, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT (symbol, date)) AS BIGINT) AS n_days
FROM ({REPORT_SQL}) r GROUP BY issue, severity
"""

DAYS_NEEDING_ATTENTION_SQL = f"""
SELECT symbol, date, rows, missing_hours, status, warnings FROM ({MANIFEST_SQL}) m WHERE status <> 'ok'
"""

MANIFEST_OVERVIEW_SQL = f"""
SELECT symbol, date, rows, missing_hours, dup_ts_count, is_weekend, is_us_holiday, status FROM ({MANIFEST_SQL}) m
"""

DEDUP_REPORT_SQL = f"""
SELECT symbol, date, issue, arg_max(detail, position) AS detail, arg_max(severity, position) AS severity
FROM ({REPORT_SQL}) r GROUP BY symbol, date, issue
"""

TICK_SPREAD_SQL = (
    "WITH "
    + _DAILY_CTE
    + """
SELECT symbol, file_date, seq, ask - bid AS spread FROM daily
"""
)
