import datetime as dt

from tickvault import schemas

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def listing(spark, rows):
    """A quote listing from (symbol, source_file, seq, ts text or None, bid, ask, bid_volume, ask_volume)."""
    data = [(r[0], r[1], r[2], ts(r[3]) if r[3] else None, *r[4:]) for r in rows]
    return spark.createDataFrame(data, schemas.QUOTE_TICKS)


def day_file(symbol: str, day: str) -> str:
    return f"{symbol}_{day}_ticks_utc.parquet"
