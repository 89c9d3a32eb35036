"""Thresholds and constants of the quality rules and the feed format.

The defaults are the values the audit has always used; every job takes an
``AuditConfig`` so a team can tune them without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AuditConfig:
    # Spread above this (in price units) is an error: 200 pips.
    spread_max_err: float = 0.02
    # Spread above this is a warning when the error rule did not fire: 50 pips.
    spread_max_ok: float = 0.005
    # A bid below price_min or an ask above price_max is out of bounds.
    price_min: float = 0.5
    price_max: float = 2.5
    # More repeated timestamps than this in one day gives a warning.
    dup_ts_warn: int = 100
    # Up to this many missing hours is a warning, more is an error.
    missing_hours_warn_max: int = 6
    # UTC hours that may be empty on a Friday (the weekly market close).
    friday_close_hours: tuple[int, ...] = (21, 22, 23)
    # Monday = 0 numbering of Friday.
    friday: int = 4


DEFAULT_CONFIG = AuditConfig()

# Feed prices arrive as integer points; price = points / POINT_SCALE.
POINT_SCALE = 100000.0
# One pip in price units.
PIP = 0.0001
# Size of one feed record: uint32 ms, uint32 ask, uint32 bid, float32, float32.
RECORD_BYTES = 20

# Default calendar range.
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2026-12-31"
