"""Each quality rule on small hand-built days, including boundary and odd rows."""

import math


from tickvault.operators import audit as A
from tickvault.plans import common
from tickvault.sources.dailies import read_dailies

from .helpers import day_file, listing

NAN = math.nan
INF = math.inf
F1 = day_file("EURUSD", "2024-12-02")  # a Monday


def _report(spark, rows, arrival_order=False, issues=None):
    daily = read_dailies(listing(spark, rows))
    days = common.audit(spark, daily, arrival_order=arrival_order, issues=issues)
    return [(r.date.isoformat(), r.issue, r.detail, r.severity) for r in A.report(days).orderBy("date", "position").collect()]


def _full_day(extra=()):
    """One clean tick in every hour of 2024-12-02, plus ``extra`` rows."""
    rows = [("EURUSD", F1, h, f"2024-12-02 {h:02d}:30:00", 1.1, 1.1001, 1.0, 1.0) for h in range(24)]
    return rows + list(extra)


def test_clean_day_has_no_issues(spark):
    assert _report(spark, _full_day()) == []


def test_bid_gt_ask_ignores_nan_and_null(spark):
    extra = [
        ("EURUSD", F1, 100, "2024-12-02 01:00:00", 1.2, 1.1, 1.0, 1.0),
        ("EURUSD", F1, 101, "2024-12-02 01:00:01", NAN, 1.1, 1.0, 1.0),
        ("EURUSD", F1, 102, "2024-12-02 01:00:02", 1.1, NAN, 1.0, 1.0),
        ("EURUSD", F1, 103, "2024-12-02 01:00:03", None, 1.1, 1.0, 1.0),
        ("EURUSD", F1, 104, "2024-12-02 01:00:04", INF, 1.1, 1.0, 1.0),
    ]
    got = _report(spark, _full_day(extra))
    assert ("2024-12-02", "bid_gt_ask", "2 rows where bid > ask", "error") in got
    assert ("2024-12-02", "bad_values", "3 NaN/inf in column 'bid'", "error") in got
    assert ("2024-12-02", "bad_values", "1 NaN/inf in column 'ask'", "error") in got
    codes = [g[1] for g in got]
    assert codes.index("bad_values") < codes.index("bid_gt_ask")


def test_spread_thresholds_on_raw_doubles(spark):
    # 1.10000 -> 1.10500 is exactly 50 pips and does not exceed 0.005 as doubles.
    exact = [("EURUSD", F1, 100, "2024-12-02 02:00:00", 1.1, 1.105, 1.0, 1.0)]
    assert _report(spark, _full_day(exact)) == []
    wide = [("EURUSD", F1, 100, "2024-12-02 02:00:00", 1.1, 1.106, 1.0, 1.0)]
    assert _report(spark, _full_day(wide)) == [
        ("2024-12-02", "spread_elevated", "1 rows with spread > 0.005 (50 pips)", "warn")
    ]
    huge = wide + [("EURUSD", F1, 101, "2024-12-02 02:00:01", 1.1, 1.12, 1.0, 1.0)]
    assert _report(spark, _full_day(huge)) == [
        ("2024-12-02", "spread_too_large", "1 rows with spread > 0.02 (200 pips)", "error")
    ]


def test_volumes_and_price_bounds(spark):
    extra = [
        ("EURUSD", F1, 100, "2024-12-02 03:00:00", 1.1, 1.1001, -1.0, 0.0),
        ("EURUSD", F1, 101, "2024-12-02 03:00:01", 1.1, 1.1001, -INF, NAN),
        ("EURUSD", F1, 102, "2024-12-02 03:00:02", 0.5, 2.5, 1.0, None),
        ("EURUSD", F1, 103, "2024-12-02 03:00:03", 0.4, 1.1, 1.0, 1.0),
    ]
    got = _report(spark, _full_day(extra))
    assert got == [
        ("2024-12-02", "bad_volume_values", "1 NaN/inf in 'bid_volume'", "error"),
        ("2024-12-02", "negative_volume", "2 rows with negative 'bid_volume'", "error"),
        ("2024-12-02", "bad_volume_values", "2 NaN/inf in 'ask_volume'", "error"),
        ("2024-12-02", "spread_too_large", "2 rows with spread > 0.02 (200 pips)", "error"),
        ("2024-12-02", "price_out_of_bounds", "1 rows outside [0.5, 2.5]", "error"),
    ]


def test_out_of_day_texts_and_null_time(spark):
    extra = [
        ("EURUSD", F1, 100, "2024-12-03 00:00:00", 1.1, 1.1001, 1.0, 1.0),
        ("EURUSD", F1, 101, "2024-12-01 23:59:59.120000", 1.1, 1.1001, 1.0, 1.0),
        ("EURUSD", F1, 102, None, 1.1, 1.1001, 1.0, 1.0),
    ]
    got = _report(spark, _full_day(extra))
    window = "[2024-12-02 00:00:00+00:00, 2024-12-03 00:00:00+00:00)"
    assert got == [
        (
            "2024-12-02",
            "ts_out_of_day",
            f"min=2024-12-01 23:59:59.120000+00:00, max=2024-12-03 00:00:00+00:00, expected {window}",
            "error",
        ),
        ("2024-12-02", "timestamps_outside_day", f"2 rows outside {window}", "error"),
        ("2024-12-02", "unsorted_timestamps", "timestamp_utc is not non-decreasing", "error"),
    ]


def test_missing_hours_and_friday_close(spark):
    friday = day_file("EURUSD", "2024-12-06")
    rows = [("EURUSD", friday, h, f"2024-12-06 {h:02d}:10:00", 1.1, 1.1001, 1.0, 1.0) for h in range(21)]
    assert _report(spark, rows) == []
    rows_gap = [r for r in rows if r[2] != 5]
    assert _report(spark, rows_gap) == [
        ("2024-12-06", "missing_hours", "4 hours missing: [5, 21, 22, 23]", "warn")
    ]


def test_gap_days_between_filed_days(spark):
    rows = _full_day() + [
        ("EURUSD", day_file("EURUSD", "2024-12-05"), 0, f"2024-12-05 {h:02d}:00:00", 1.1, 1.1001, 1.0, 1.0)
        for h in range(24)
    ]
    rows = [(r[0], r[1], i, *r[3:]) for i, r in enumerate(rows)]
    got = _report(spark, rows)
    hours = ", ".join(str(h) for h in range(24))
    assert got == [
        ("2024-12-03", "empty_expected_day", "0 rows on expected-data day (weekend=False, holiday=False)", "error"),
        ("2024-12-03", "missing_hours", f"24 hours missing: [{hours}]", "error"),
        ("2024-12-04", "empty_expected_day", "0 rows on expected-data day (weekend=False, holiday=False)", "error"),
        ("2024-12-04", "missing_hours", f"24 hours missing: [{hours}]", "error"),
    ]


def test_copies_and_repeated_timestamps(spark):
    extra = [("EURUSD", F1, 100 + i, "2024-12-02 04:00:00", 1.1, 1.1001, 1.0, float(i)) for i in range(102)]
    extra += [("EURUSD", F1, 300, "2024-12-02 04:00:00", 1.1, 1.1001, 1.0, 0.0)]  # a copy of seq 100
    daily = read_dailies(listing(spark, _full_day(extra)))
    days = common.audit(spark, daily)
    m = A.manifest(days).first()
    assert (m.rows, m.dup_ts_count, m.dropped_dupes) == (126, 101, 1)
    assert m.warnings == ["high_dup_ts_count"] and m.status == "warn"


def test_arrival_order_check(spark):
    rows = _full_day()
    rows = [(r[0], r[1], 1000 - r[2] if r[2] in (3, 4) else r[2], *r[3:]) for r in rows]
    daily = read_dailies(listing(spark, rows))
    sorted_day = common.audit(spark, daily, issues=["unsorted_timestamps"])
    assert A.report(sorted_day).count() == 0
    arrival = common.audit(spark, daily, issues=["unsorted_timestamps"], arrival_order=True)
    assert [r.issue for r in A.report(arrival).collect()] == ["unsorted_timestamps"]


def test_arrival_order_across_chunks(spark):
    from tickvault.operators.arrival import arrival_breaks
    from tickvault.operators.cleaning import dedup_ticks

    rows = [("EURUSD", F1, i * 10, f"2024-12-02 {i:02d}:00:00", 1.1, 1.1001, 1.0, 1.0) for i in range(24)]
    clean = dedup_ticks(read_dailies(listing(spark, rows)))
    assert arrival_breaks(clean, chunk_seqs=7).first().n_unsorted == 0
    swapped = [(r[0], r[1], 235 - r[2] if r[2] in (30, 40) else r[2], *r[3:]) for r in rows]
    clean = dedup_ticks(read_dailies(listing(spark, swapped)))
    assert arrival_breaks(clean, chunk_seqs=7).first().n_unsorted > 0


def test_file_names_must_match_exactly(spark):
    rows = [
        ("EURUSD", day_file("EURUSD", "2024-12-02"), 0, "2024-12-02 00:00:00", 1.1, 1.1, 1.0, 1.0),
        ("EURUSD", day_file("EURUSD", "2024-12-02") + ".tmp", 0, "2024-12-02 00:00:00", 1.1, 1.1, 1.0, 1.0),
        ("EURUSD", day_file("GBPUSD", "2024-12-02"), 0, "2024-12-02 00:00:00", 1.1, 1.1, 1.0, 1.0),
        ("EURUSD", day_file("EURUSD", "2024-02-30"), 0, "2024-12-02 00:00:00", 1.1, 1.1, 1.0, 1.0),
        ("EURUSD", " " + day_file("EURUSD", "2024-12-03"), 0, "2024-12-02 00:00:00", 1.1, 1.1, 1.0, 1.0),
        ("EURUSD", day_file("eurusd", "2024-12-03"), 0, "2024-12-02 00:00:00", 1.1, 1.1, 1.0, 1.0),
    ]
    out = read_dailies(listing(spark, rows)).collect()
    assert [(r.file_date.isoformat(), r.seq) for r in out] == [("2024-12-02", 0)]
