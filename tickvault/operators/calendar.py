"""US trading calendar: date spine, date parts, federal holidays and checks.

The calendar is tiny (one row per day). Holiday dates come from the federal
rules below rather than from a holiday library, and include the observed day of
a fixed-date holiday that falls on a weekend.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Fixed-date federal holidays: (month, day, name, first year observed).
FIXED_HOLIDAYS = [
    (1, 1, "New Year's Day", None),
    (6, 19, "Juneteenth National Independence Day", 2021),
    (7, 4, "Independence Day", None),
    (11, 11, "Veterans Day", None),
    (12, 25, "Christmas Day", None),
]

# Floating federal holidays: (month, weekday, nth or -1 for the last, name).
FLOATING_HOLIDAYS = [
    (1, "Mon", 3, "Martin Luther King Jr. Day"),
    (2, "Mon", 3, "Washington's Birthday"),
    (5, "Mon", -1, "Memorial Day"),
    (9, "Mon", 1, "Labor Day"),
    (10, "Mon", 2, "Columbus Day"),
    (11, "Thu", 4, "Thanksgiving"),
]

# Dates the calendar check expects to be flagged as holidays.
SPOT_HOLIDAYS = ["2020-01-01", "2021-07-05", "2023-01-02", "2024-12-25", "2025-11-27"]


def as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def widen_range(start, end, filed_first=None, filed_last=None) -> tuple[dt.date, dt.date]:
    """The requested range widened so that every filed day lies inside it."""
    lo, hi = as_date(start), as_date(end)
    if filed_first is not None:
        lo = min(lo, as_date(filed_first))
    if filed_last is not None:
        hi = max(hi, as_date(filed_last))
    return lo, hi


def filed_bounds(daily: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last file_date of the daily rows (one tiny aggregate)."""
    row = daily.agg(F.min("file_date").alias("lo"), F.max("file_date").alias("hi")).first()
    return row["lo"], row["hi"]


def date_spine(spark: SparkSession, start, end) -> DataFrame:
    """One row per date from start to end, both included, with its 0-based ``pos``.

    A range whose end is before its start gives no rows.
    """
    lo, hi = as_date(start), as_date(end)
    if hi < lo:
        return spark.range(0).select(F.lit(None).cast("date").alias("date"), F.lit(0).cast("long").alias("pos"))
    n_days = (hi - lo).days + 1
    return spark.range(n_days).select(
        F.date_add(F.lit(lo), F.col("id").cast("int")).alias("date"), F.col("id").alias("pos")
    )


def date_parts(spine: DataFrame) -> DataFrame:
    """Year, month, quarter, weekday (Monday = 0), English day name, weekend flag."""
    d = F.col("date")
    dow = F.weekday(d)
    return spine.select(
        "*",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(5, 6).alias("is_weekend"),
    )


def _nth_weekday(year: Column, month: int, weekday: str, nth: int) -> Column:
    if nth > 0:
        first = F.make_date(year, F.lit(month), F.lit(1))
        first_match = F.next_day(F.date_sub(first, 1), weekday)
        return F.date_add(first_match, 7 * (nth - 1))
    last_day = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    return F.date_sub(F.next_day(last_day, weekday), 7)


def us_holidays(spark: SparkSession, start, end) -> DataFrame:
    """US federal holidays, actual and observed, inside [start, end].

    Rules are generated for every year from the start year to one year past the
    end year (a 1 January on a Saturday is observed on 31 December before it).
    """
    lo, hi = as_date(start), as_date(end)
    if hi < lo:
        return spark.range(0).select(F.lit(None).cast("date").alias("date"), F.lit("").alias("holiday_name"))
    years = spark.range(lo.year, hi.year + 2).select(F.col("id").cast("int").alias("year"))
    y = F.col("year")
    entries = []
    for month, day, name, since in FIXED_HOLIDAYS:
        actual = F.make_date(y, F.lit(month), F.lit(day))
        valid = F.lit(True) if since is None else (y >= since)
        dow = F.weekday(actual)
        observed = F.when(dow == 5, F.date_sub(actual, 1)).when(dow == 6, F.date_add(actual, 1))
        entries.append(F.when(valid, F.struct(actual.alias("date"), F.lit(name).alias("holiday_name"), F.lit(0).alias("rank"))))
        entries.append(
            F.when(
                valid & observed.isNotNull(),
                F.struct(observed.alias("date"), F.lit(f"{name} (Observed)").alias("holiday_name"), F.lit(1).alias("rank")),
            )
        )
    for month, weekday, nth, name in FLOATING_HOLIDAYS:
        entries.append(
            F.struct(_nth_weekday(y, month, weekday, nth).alias("date"), F.lit(name).alias("holiday_name"), F.lit(0).alias("rank"))
        )
    exploded = years.select(F.explode(F.array_compact(F.array(*entries))).alias("h")).select("h.*")
    in_range = exploded.where((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(hi)))
    # Two holidays on one date keep the actual holiday's name.
    return in_range.groupBy("date").agg(
        F.min_by("holiday_name", F.struct("rank", "holiday_name")).alias("holiday_name")
    )


def trading_calendar(spark: SparkSession, start, end, with_pos: bool = False) -> DataFrame:
    """Date parts plus holiday flag, holiday name ('' when none) and is_expected_data.

    is_expected_data is NOT is_weekend, so it is true on weekday holidays too.
    """
    spine = date_spine(spark, start, end)
    parts = date_parts(spine)
    hol = us_holidays(spark, start, end)
    cal = parts.join(F.broadcast(hol), "date", "left").select(
        "date",
        "pos",
        "year",
        "month",
        "quarter",
        "day_of_week",
        "day_name",
        "is_weekend",
        F.col("holiday_name").isNotNull().alias("is_us_holiday"),
        F.coalesce(F.col("holiday_name"), F.lit("")).alias("us_holiday_name"),
        (~F.col("is_weekend")).alias("is_expected_data"),
    )
    cal = cal.orderBy("pos")
    return cal if with_pos else cal.drop("pos")


def holiday_list(calendar: DataFrame) -> DataFrame:
    return calendar.where("is_us_holiday").select("date", "day_name", "us_holiday_name")


def calendar_summary(calendar: DataFrame) -> DataFrame:
    return calendar.agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("is_weekend")).alias("n_weekend"),
        F.count_if(F.col("is_us_holiday")).alias("n_holiday"),
        F.count_if(F.col("is_expected_data")).alias("n_expected"),
    )


def calendar_checks(calendar: DataFrame, spot_dates: list[str] = SPOT_HOLIDAYS) -> DataFrame:
    """One row per check with ``passed``.

    ``calendar`` must carry ``pos``, its stored order. The ascending check joins
    each row to the next stored row, so no single task sees the whole calendar.
    """
    spot_names = [f"spot_{d}" for d in spot_dates]
    aggs = []
    for name, d in zip(spot_names, spot_dates):
        is_d = F.col("date") == F.to_date(F.lit(d))
        aggs.append(((F.count_if(is_d) == 1) & (F.count_if(is_d & F.col("is_us_holiday")) == 1)).alias(name))
    aggs.append(
        ((F.count(F.lit(1)) == F.count_distinct("date")) & (F.count_if(F.col("date").isNull()) == 0)).alias(
            "dates_unique"
        )
    )
    aggs.append(
        (F.count_if(~F.coalesce(F.col("is_weekend") == F.col("day_of_week").isin(5, 6), F.lit(False))) == 0).alias(
            "weekend_consistent"
        )
    )
    whole = calendar.agg(*aggs)
    cur = calendar.select("pos", "date")
    nxt = calendar.select((F.col("pos") - 1).alias("pos"), F.col("date").alias("next_date"))
    steps = cur.join(nxt, "pos").agg(
        (F.count_if(~F.coalesce(F.col("next_date") > F.col("date"), F.lit(False))) == 0).alias("passed")
    )
    order = spot_names + ["dates_unique", "dates_ascending", "weekend_consistent"]
    flat = whole.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("check"), F.col(n).alias("passed"))
                    for n in spot_names + ["dates_unique", "weekend_consistent"]
                ]
            )
        ).alias("c")
    ).select("c.*")
    rows = flat.unionByName(steps.select(F.lit("dates_ascending").alias("check"), "passed"))
    rank = F.array_position(F.array(*[F.lit(n) for n in order]), F.col("check"))
    return rows.orderBy(rank)
