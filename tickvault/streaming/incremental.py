"""Incremental per-batch recomputation helpers and the five streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..config import CALENDAR_END, CALENDAR_START, DEFAULT_CONFIG
from ..functions import utc
from ..operators import audit as A
from ..operators import bars as B
from ..operators import calendar as C
from ..operators import rules as R
from ..operators.cleaning import dedup_with_copies
from ..sources import feed as FD
from ..sources.dailies import read_dailies
from ..sources.storage import write_partitioned
from .state import current, listed_days, replace_days, replaced_days, write_batch, write_version

RAW_DAY_SCHEMA = (
    "seq long, timestamp_utc timestamp, bid double, ask double, bid_volume double, ask_volume double, "
    "symbol string, file_date date, batch long"
)
RAW_TS_SCHEMA = (
    "file_date date, seq long, timestamp_utc timestamp, bid double, ask double, bid_volume double, "
    "ask_volume double, symbol string, ts_day date, batch long"
)


def tick_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Quote listing rows arriving as Parquet files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(schemas.QUOTE_TICKS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def blob_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.HOUR_BLOBS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_to_end(stream: DataFrame, handle, checkpoint: str, stop_after_batches: int | None = None) -> None:
    """Process everything available now through ``handle(batch_df, batch_id)``.

    ``stop_after_batches`` stops early (as a crash would), for resuming later
    from the same checkpoint.
    """
    seen = {"n": 0}

    def each(df: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and seen["n"] >= stop_after_batches:
            raise _Stop()
        handle(df, batch_id)
        seen["n"] += 1

    query = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except Exception as err:
        if stop_after_batches is None or "_Stop" not in str(err):
            raise


class _Stop(Exception):
    pass


def _append_daily(spark: SparkSession, batch: DataFrame, state: str, batch_id: int) -> DataFrame:
    """Append a batch's daily rows to the day-partitioned raw log; return the days it touches."""
    logged = read_dailies(batch).withColumn("batch", F.lit(batch_id).cast("long"))
    write_partitioned(logged, f"{state}/raw", ["symbol", "file_date", "batch"], ["seq"])
    return listed_days(logged.select("symbol", "file_date").distinct(), f"{state}/touched", batch_id)


def raw_days(spark: SparkSession, state: str, days: DataFrame) -> DataFrame:
    """All rows logged so far for ``days``; other days' partitions are not read."""
    raw = spark.read.schema(RAW_DAY_SCHEMA).parquet(f"{state}/raw")
    return raw.join(days, ["symbol", "file_date"], "left_semi").drop("batch")


# Daily statistics ----------------------------------------------------------


def daily_stats_batch(spark: SparkSession, state: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = _append_daily(spark, batch, state, batch_id)
        stats = A.day_metrics(dedup_with_copies(raw_days(spark, state, touched))).select(
            "symbol", "date", "rows", "min_ts", "max_ts", "dup_ts_count", "dropped_dupes"
        )
        write_version(stats, f"{state}/stats", batch_id, ["symbol", "date"])

    return handle


def daily_stats_result(spark: SparkSession, state: str) -> DataFrame:
    return current(spark, f"{state}/stats", ["symbol", "date"])


# Audit ----------------------------------------------------------------------


def audit_batch(spark: SparkSession, state: str, cfg=DEFAULT_CONFIG):
    entries = R.entries(cfg)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = _append_daily(spark, batch, state, batch_id)
        touched_days = touched.withColumnRenamed("file_date", "date")
        # The filed days of every batch so far, kept as a small table of their own.
        filed_all = write_version(touched_days, f"{state}/filed", batch_id, ["symbol", "date"])
        symbols = touched.select("symbol").distinct()
        spans = A.symbol_day_range(filed_all.join(symbols, "symbol", "left_semi"))
        gap_days = spans.join(filed_all, ["symbol", "date"], "left_anti")
        days = gap_days.unionByName(touched_days)
        metrics = A.day_metrics(dedup_with_copies(raw_days(spark, state, touched)), entries, cfg)
        first, last = C.filed_bounds(filed_all.withColumnRenamed("date", "file_date"))
        lo, hi = C.widen_range(CALENDAR_START, CALENDAR_END, first, last)
        calendar = C.trading_calendar(spark, lo, hi)
        audited = A.audited_days(metrics, calendar, entries, cfg, days=days)
        write_version(audited, f"{state}/days", batch_id, ["symbol", "date"])

    return handle


def audit_days_result(spark: SparkSession, state: str) -> DataFrame:
    return current(spark, f"{state}/days", ["symbol", "date"])


def audit_report_result(spark: SparkSession, state: str) -> DataFrame:
    """The current report: each day's issues from its newest recomputation, so a
    recomputed day's issues replace its earlier ones."""
    return A.report(audit_days_result(spark, state))


# Per-second bars and events --------------------------------------------------


def _bars_of_touched_days(spark: SparkSession, batch: DataFrame, state: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """(bars, days): append a batch's timed rows to a log by UTC day of time; make the bars of its days anew."""
    daily = read_dailies(batch).where(F.col("timestamp_utc").isNotNull())
    logged = daily.withColumn("ts_day", utc.utc_date("timestamp_utc")).withColumn("batch", F.lit(batch_id).cast("long"))
    write_partitioned(logged, f"{state}/raw", ["symbol", "ts_day", "batch"], ["timestamp_utc", "file_date", "seq"])
    days = listed_days(logged.select("symbol", "ts_day").distinct(), f"{state}/touched", batch_id)
    raw = spark.read.schema(RAW_TS_SCHEMA).parquet(f"{state}/raw")
    rows = raw.join(days, ["symbol", "ts_day"], "left_semi").drop("batch", "ts_day")
    return B.bars_of_daily(rows), days.withColumnRenamed("ts_day", "day")


def bars_batch(spark: SparkSession, state: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        bars, days = _bars_of_touched_days(spark, batch, state, batch_id)
        replace_days(bars.withColumn("day", utc.utc_date("ts_second")), days, f"{state}/bars", batch_id, ranged=True)

    return handle


def bars_result(spark: SparkSession, state: str) -> DataFrame:
    return replaced_days(spark, f"{state}/bars", schemas.BAR_SCHEMA)


def events_batch(spark: SparkSession, state: str, k_pips: float = 5.0):
    def handle(batch: DataFrame, batch_id: int) -> None:
        bars, days = _bars_of_touched_days(spark, batch, state, batch_id)
        events = B.price_events(bars, k_pips).withColumn("day", utc.utc_date("ts_second"))
        replace_days(events, days, f"{state}/events", batch_id)

    return handle


def events_result(spark: SparkSession, state: str) -> DataFrame:
    """Events of each symbol-day from the newest batch that recomputed that day."""
    return replaced_days(spark, f"{state}/events", schemas.EVENT_SCHEMA)


# Blob decoding ---------------------------------------------------------------


def decode_batch(spark: SparkSession, state: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = FD.decode_with_outcomes(batch)
        write_batch(decoded, f"{state}/decoded", batch_id)

    return handle


def decoded_result(spark: SparkSession, state: str) -> tuple[DataFrame, DataFrame]:
    """(ticks, outcomes) of every blob decoded so far; a replayed batch replaced its own output."""
    decoded = spark.read.parquet(f"{state}/decoded").drop("batch")
    return FD.ticks_of(decoded), FD.outcomes_of(decoded)
