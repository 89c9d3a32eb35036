"""tickvault: Spark jobs for FX quote data.

Decode hourly quote feeds, clean and order ticks per filed day, audit every day
against a trading calendar and a fixed set of quality rules, keep a per-day
manifest and per-issue report, and compact, split, splice, sample and resample
long tick histories. Every operator is a DataFrame -> DataFrame function keyed by
symbol; the jobs in ``tickvault.plans`` wire them to stored tables.
"""

__all__ = ["config", "schemas"]
