"""Streaming jobs run over the stored tables as arriving files.

Each job reads its table as a file stream, processes everything available with
a checkpoint in a fresh work folder, and returns the result it keeps current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import audit as A
from ..session import new_work_dir, table_path
from ..streaming import incremental as S


def _as_stream_source(data_dir: str, name: str) -> str:
    """A glob naming exactly one table file (a file stream source must be a folder or glob)."""
    path = table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def _run(spark: SparkSession, stream: DataFrame, make_handle, label: str) -> str:
    state = new_work_dir(spark, label)
    S.run_to_end(stream, make_handle(spark, state), f"{state}/checkpoint")
    return state


def stream_decode_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = S.blob_stream(spark, _as_stream_source(data_dir, "hour_blobs"))
    state = _run(spark, stream, S.decode_batch, "stream-decode")
    ticks, _ = S.decoded_result(spark, state)
    return ticks


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = S.tick_stream(spark, _as_stream_source(data_dir, "quote_ticks"))
    return S.daily_stats_result(spark, _run(spark, stream, S.daily_stats_batch, "stream-stats"))


def stream_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = S.tick_stream(spark, _as_stream_source(data_dir, "quote_ticks"))
    return A.manifest(S.audit_days_result(spark, _run(spark, stream, S.audit_batch, "stream-audit")))


def stream_per_second_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = S.tick_stream(spark, _as_stream_source(data_dir, "quote_ticks"))
    return S.bars_result(spark, _run(spark, stream, S.bars_batch, "stream-bars"))


def stream_price_events(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = S.tick_stream(spark, _as_stream_source(data_dir, "quote_ticks"))
    return S.events_result(spark, _run(spark, stream, S.events_batch, "stream-events"))
