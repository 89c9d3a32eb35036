import datetime as dt

from tickvault.operators import calendar as C
from tickvault.plans import calendar_jobs


def test_default_calendar_counts(spark, sf001):
    row = calendar_jobs.calendar_summary(spark, sf001).first()
    assert (row.n_days, row.n_weekend, row.n_holiday, row.n_expected) == (2557, 730, 86, 1827)
    assert (row.first_date, row.last_date) == (dt.date(2020, 1, 1), dt.date(2026, 12, 31))


def test_calendar_checks_all_pass(spark, sf001):
    rows = calendar_jobs.calendar_checks(spark, sf001).collect()
    assert [r.check for r in rows][-3:] == ["dates_unique", "dates_ascending", "weekend_consistent"]
    assert len(rows) == 8 and all(r.passed for r in rows)


def test_holiday_rules(spark):
    hol = {r.date: r.holiday_name for r in C.us_holidays(spark, "2021-01-01", "2022-12-31").collect()}
    assert dt.date(2021, 12, 31) in hol  # New Year 2022 falls on a Saturday
    assert dt.date(2021, 7, 5) in hol and dt.date(2021, 7, 4) in hol
    assert dt.date(2021, 6, 18) in hol  # Juneteenth observed
    assert dt.date(2022, 5, 30) in hol  # last Monday of May
    assert dt.date(2022, 11, 24) in hol  # fourth Thursday of November
    assert all(hol.values())


def test_reversed_range_is_empty(spark):
    assert C.date_spine(spark, "2024-01-02", "2024-01-01").count() == 0


def test_weekday_is_monday_zero(spark):
    parts = {r.date: r for r in C.date_parts(C.date_spine(spark, "2024-12-02", "2024-12-08")).collect()}
    assert parts[dt.date(2024, 12, 2)].day_of_week == 0
    assert parts[dt.date(2024, 12, 2)].day_name == "Monday"
    assert parts[dt.date(2024, 12, 8)].is_weekend


def test_failed_check_saves_nothing(spark, tmp_path):
    import pytest
    from pyspark.sql import functions as F

    cal = C.trading_calendar(spark, "2024-12-01", "2024-12-31", with_pos=True)
    broken = cal.withColumn("is_weekend", F.lit(False))
    with pytest.raises(ValueError):
        calendar_jobs.save_calendar(spark, broken, str(tmp_path / "cal"))
    assert not (tmp_path / "cal").exists()
