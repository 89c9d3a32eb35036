"""The thirteen quality rules of a day of ticks.

Each rule reads per-day metrics (counts over the day's clean rows) and gives a
``struct(issue, detail, severity)`` or null. All metrics of a day come from one
``groupBy(symbol, file_date)`` aggregate, which Spark combines map-side, so a hot
day costs one partial row per task rather than one task.

Issue order within a day is fixed: empty_expected_day, missing_hours,
ts_out_of_day, timestamps_outside_day, unsorted_timestamps, high_dup_ts_count,
bad_values (bid, ask), bid_gt_ask, bad_volume_values and negative_volume for
bid_volume then ask_volume, spread_too_large or else spread_elevated,
price_out_of_bounds.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import AuditConfig
from ..functions import utc
from ..functions.floats import gt, is_bad, lt

ERROR = "error"
WARN = "warn"

RULE_ORDER = [
    "empty_expected_day",
    "missing_hours",
    "ts_out_of_day",
    "timestamps_outside_day",
    "unsorted_timestamps",
    "high_dup_ts_count",
    "bad_values",
    "bid_gt_ask",
    "bad_volume_values",
    "negative_volume",
    "spread_too_large",
    "spread_elevated",
    "price_out_of_bounds",
]


def _issue(fire: Column, issue: str, detail: Column, severity: Column | str) -> Column:
    sev = F.lit(severity) if isinstance(severity, str) else severity
    return F.when(
        fire,
        F.struct(F.lit(issue).alias("issue"), detail.alias("detail"), sev.alias("severity")),
    )


def _flag(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def _n(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


@dataclass(frozen=True)
class Entry:
    """One possible issue of a day: the metrics it needs and its issue expression."""

    issue: str
    metrics: dict[str, Callable[[AuditConfig], Column]] = field(default_factory=dict)
    build: Callable[[AuditConfig], Column] = None
    filed_only: bool = True


def _spread() -> Column:
    return F.col("ask") - F.col("bid")


def _day_start() -> Column:
    return utc.day_start(F.col("file_date"))


def _day_end() -> Column:
    return utc.day_end(F.col("file_date"))


def _out_of_day_row() -> Column:
    ts = F.col("timestamp_utc")
    return (ts < _day_start()) | (ts >= _day_end())


def _window_text() -> Column:
    return F.concat(
        F.lit("["), utc.iso_text(utc.day_start("date")), F.lit(", "), utc.iso_text(utc.day_end("date")), F.lit(")")
    )


def _missing_hours_excused(cfg: AuditConfig) -> Column:
    close = F.array(*[F.lit(h) for h in cfg.friday_close_hours])
    friday_close = F.coalesce(F.col("day_of_week") == cfg.friday, F.lit(False)) & F.forall(
        "missing_hours", lambda h: F.array_contains(close, h)
    )
    return _flag("is_weekend") | _flag("is_us_holiday") | friday_close


def entries(cfg: AuditConfig, arrival_order_check: bool = False) -> list[Entry]:
    """Every issue entry in report order.

    With ``arrival_order_check`` the unsorted rule reads ``n_unsorted`` (arrival
    order breaks, supplied by the caller); otherwise it judges the time-sorted
    day, where only a null timestamp breaks the order.
    """
    err_pips = f"{cfg.spread_max_err * 1e4:.0f}"
    ok_pips = f"{cfg.spread_max_ok * 1e4:.0f}"
    out: list[Entry] = [
        Entry(
            "empty_expected_day",
            build=lambda c: _issue(
                (F.col("rows") == 0)
                & _flag("is_expected_data")
                & ~F.coalesce(F.col("is_weekend"), F.lit(True))
                & ~F.coalesce(F.col("is_us_holiday"), F.lit(True)),
                "empty_expected_day",
                F.lit("0 rows on expected-data day (weekend=False, holiday=False)"),
                ERROR,
            ),
            filed_only=False,
        ),
        Entry(
            "missing_hours",
            build=lambda c: _issue(
                (F.size("missing_hours") > 0) & ~_missing_hours_excused(c),
                "missing_hours",
                F.format_string(
                    "%d hours missing: [%s]",
                    F.size("missing_hours"),
                    F.array_join(F.col("missing_hours").cast("array<string>"), ", "),
                ),
                F.when(F.size("missing_hours") <= c.missing_hours_warn_max, F.lit(WARN)).otherwise(F.lit(ERROR)),
            ),
            filed_only=False,
        ),
        Entry(
            "ts_out_of_day",
            build=lambda c: _issue(
                (F.col("min_ts") < utc.day_start("date")) | (F.col("max_ts") >= utc.day_end("date")),
                "ts_out_of_day",
                F.concat(
                    F.lit("min="),
                    utc.iso_text("min_ts"),
                    F.lit(", max="),
                    utc.iso_text("max_ts"),
                    F.lit(", expected "),
                    _window_text(),
                ),
                ERROR,
            ),
        ),
        Entry(
            "timestamps_outside_day",
            metrics={"n_outside": lambda c: F.count_if(_out_of_day_row())},
            build=lambda c: _issue(
                _n("n_outside") > 0,
                "timestamps_outside_day",
                F.concat(F.col("n_outside").cast("string"), F.lit(" rows outside "), _window_text()),
                ERROR,
            ),
        ),
    ]
    if arrival_order_check:
        out.append(
            Entry(
                "unsorted_timestamps",
                build=lambda c: _issue(
                    _n("n_unsorted") > 0,
                    "unsorted_timestamps",
                    F.lit("timestamp_utc is not non-decreasing"),
                    ERROR,
                ),
            )
        )
    else:
        out.append(
            Entry(
                "unsorted_timestamps",
                metrics={"n_null_ts": lambda c: F.count_if(F.col("timestamp_utc").isNull())},
                build=lambda c: _issue(
                    _n("n_null_ts") > 0,
                    "unsorted_timestamps",
                    F.lit("timestamp_utc is not non-decreasing"),
                    ERROR,
                ),
            )
        )
    out.append(
        Entry(
            "high_dup_ts_count",
            build=lambda c: _issue(
                F.col("dup_ts_count") > c.dup_ts_warn,
                "high_dup_ts_count",
                F.concat(F.lit("dup_ts_count="), F.col("dup_ts_count").cast("string")),
                WARN,
            ),
        )
    )
    for col in ["bid", "ask"]:
        m = f"n_bad_{col}"
        out.append(
            Entry(
                "bad_values",
                metrics={m: (lambda col: lambda c: F.count_if(is_bad(col)))(col)},
                build=(lambda m, col: lambda c: _issue(
                    _n(m) > 0, "bad_values", F.format_string("%d NaN/inf in column '%s'", F.col(m), F.lit(col)), ERROR
                ))(m, col),
            )
        )
    out.append(
        Entry(
            "bid_gt_ask",
            metrics={"n_bid_gt_ask": lambda c: F.count_if(gt("bid", F.col("ask")))},
            build=lambda c: _issue(
                _n("n_bid_gt_ask") > 0,
                "bid_gt_ask",
                F.format_string("%d rows where bid > ask", F.col("n_bid_gt_ask")),
                ERROR,
            ),
        )
    )
    for col in ["bid_volume", "ask_volume"]:
        mb, mn = f"n_bad_{col}", f"n_neg_{col}"
        out.append(
            Entry(
                "bad_volume_values",
                metrics={mb: (lambda col: lambda c: F.count_if(is_bad(col)))(col)},
                build=(lambda mb, col: lambda c: _issue(
                    _n(mb) > 0, "bad_volume_values", F.format_string("%d NaN/inf in '%s'", F.col(mb), F.lit(col)), ERROR
                ))(mb, col),
            )
        )
        out.append(
            Entry(
                "negative_volume",
                metrics={mn: (lambda col: lambda c: F.count_if(lt(col, 0.0)))(col)},
                build=(lambda mn, col: lambda c: _issue(
                    _n(mn) > 0,
                    "negative_volume",
                    F.format_string("%d rows with negative '%s'", F.col(mn), F.lit(col)),
                    ERROR,
                ))(mn, col),
            )
        )
    spread_metrics = {
        "n_spread_err": lambda c: F.count_if(gt(_spread(), c.spread_max_err)),
        "n_spread_warn": lambda c: F.count_if(gt(_spread(), c.spread_max_ok)),
    }
    out.append(
        Entry(
            "spread_too_large",
            metrics={"n_spread_err": spread_metrics["n_spread_err"]},
            build=lambda c: _issue(
                _n("n_spread_err") > 0,
                "spread_too_large",
                F.format_string(f"%d rows with spread > {c.spread_max_err} ({err_pips} pips)", F.col("n_spread_err")),
                ERROR,
            ),
        )
    )
    out.append(
        Entry(
            "spread_elevated",
            metrics=spread_metrics,
            build=lambda c: _issue(
                (_n("n_spread_err") == 0) & (_n("n_spread_warn") > 0),
                "spread_elevated",
                F.format_string(f"%d rows with spread > {c.spread_max_ok} ({ok_pips} pips)", F.col("n_spread_warn")),
                WARN,
            ),
        )
    )
    out.append(
        Entry(
            "price_out_of_bounds",
            metrics={
                "n_price_oob": lambda c: F.count_if(
                    F.coalesce(lt("bid", c.price_min), F.lit(False)) | F.coalesce(gt("ask", c.price_max), F.lit(False))
                )
            },
            build=lambda c: _issue(
                _n("n_price_oob") > 0,
                "price_out_of_bounds",
                F.format_string(f"%d rows outside [{c.price_min}, {c.price_max}]", F.col("n_price_oob")),
                ERROR,
            ),
        )
    )
    return out


def select_entries(all_entries: list[Entry], names: list[str] | None) -> list[Entry]:
    if names is None:
        return all_entries
    return [e for e in all_entries if e.issue in names]
