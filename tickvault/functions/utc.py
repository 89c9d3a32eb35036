"""UTC calendar arithmetic on timestamps, independent of the session time zone.

Spark's ``to_date``/``hour``/``date_format`` read the session time zone. Audit
results must not change with it, so days and hours are derived from
``unix_micros`` with exact integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column, n: int) -> Column:
    """Exact floor division of a long column by a positive constant.

    ``/`` divides as double, which loses digits beyond 2^53 (nanosecond epochs are
    about 1.7e18). ``div`` is exact but rounds towards zero, so it gets exact multiples.
    """
    return F.call_function("div", c - F.pmod(c, F.lit(n)), F.lit(n))


def micros(ts: str | Column) -> Column:
    return F.unix_micros(_col(ts))


def micros_of_day(ts: str | Column) -> Column:
    return F.pmod(micros(ts), F.lit(MICROS_PER_DAY))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(floor_div(micros(ts), MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """UTC hour 0..23 of a timestamp."""
    return floor_div(micros_of_day(ts), MICROS_PER_HOUR).cast("int")


def day_start(d: str | Column) -> Column:
    """Timestamp of 00:00 UTC of a date."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY))


def day_end(d: str | Column) -> Column:
    """Timestamp of 00:00 UTC of the day after a date."""
    return F.timestamp_micros((F.unix_date(_col(d)).cast("long") + 1) * F.lit(MICROS_PER_DAY))


def hour_start(d: str | Column, hour: str | Column) -> Column:
    return F.timestamp_micros(
        F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY) + _col(hour).cast("long") * F.lit(MICROS_PER_HOUR)
    )


def truncate_to_second(ts: str | Column) -> Column:
    us = micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_SECOND)))


def iso_text(ts: str | Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.ffffff]+00:00``: the fraction appears only when nonzero.

    This is how the stored manifest and the rule messages write instants.
    """
    us = micros(ts)
    tod = F.pmod(us, F.lit(MICROS_PER_DAY))
    day = F.date_from_unix_date(floor_div(us, MICROS_PER_DAY).cast("int")).cast("string")
    secs = floor_div(tod, MICROS_PER_SECOND)
    frac = F.pmod(tod, F.lit(MICROS_PER_SECOND))
    hh = (secs / 3600).cast("long")
    mm = (F.pmod(secs, F.lit(3600)) / 60).cast("long")
    ss = F.pmod(secs, F.lit(60))
    frac_text = F.when(frac == 0, F.lit("")).otherwise(F.format_string(".%06d", frac))
    return F.when(
        us.isNotNull(),
        F.format_string("%s %02d:%02d:%02d%s+00:00", day, hh, mm, ss, frac_text),
    )
