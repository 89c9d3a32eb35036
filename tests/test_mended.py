"""Fetch failures, repeated ingests, time units, stored text and splices, on small invented inputs."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.functions import utc
from tickvault.plans import history_jobs
from tickvault.sources import audit_text as AT
from tickvault.sources import feed as FD
from tickvault.sources.dailies import read_daily_folder


def test_floor_division_of_any_long(spark):
    values = [-1, -1000, -1001, 0, 999, 1_733_100_000_123_456_789, None]
    df = spark.createDataFrame([(v,) for v in values], "v long").select(utc.floor_div(F.col("v"), 1000).alias("q"))
    assert [r.q for r in df.collect()] == [None if v is None else v // 1000 for v in values]


def test_a_cut_off_answer_gives_null_after_all_attempts(spark):
    def get(url: str) -> bytes:
        from http.client import IncompleteRead

        if url.endswith("cut"):
            raise IncompleteRead(b"par")
        return b"" if url.endswith("empty") else url.encode()

    hour = dt.datetime(2025, 1, 2, 3, tzinfo=dt.timezone.utc)
    plan = spark.createDataFrame([("EURUSD", hour, p) for p in ("cut", "empty", "good")], "symbol string, hour_start timestamp, path string")
    got = {r.path: (r.content and bytes(r.content), r.attempts) for r in FD.fetch_hours(plan, "x://feed/", backoff=0.001, pause=0, get=get).collect()}
    assert got == {"cut": (None, 5), "empty": (None, 5), "good": (b"x://feed/good", 1)}


def test_day_files_in_nano_and_microseconds(spark, tmp_path):
    (tmp_path / "EURUSD").mkdir()
    for day, unit, scale in (("2024-12-02", "us", 10**6), ("2024-12-03", "ns", 10**9)):
        start = int(dt.datetime.fromisoformat(day + "T00:00:01+00:00").timestamp()) * scale
        values = {c: [1.0] for c in ("bid", "ask", "bid_volume", "ask_volume")}
        table = pa.table({"timestamp_utc": pa.array([start], pa.timestamp(unit, tz="UTC")), **values})
        pq.write_table(table, tmp_path / "EURUSD" / f"EURUSD_{day}_ticks_utc.parquet", version="2.6")
    rows = read_daily_folder(spark, str(tmp_path)).select("file_date", utc.iso_text("timestamp_utc").alias("t")).collect()
    assert sorted((str(r.file_date), r.t) for r in rows) == [
        ("2024-12-02", "2024-12-02 00:00:01+00:00"),
        ("2024-12-03", "2024-12-03 00:00:01+00:00"),
    ]


def test_stored_text_keeps_white_space(spark, tmp_path):
    text = spark.createDataFrame([("  two words \t",)], "detail string")
    text.write.options(**AT.CSV_OPTIONS).csv(str(tmp_path / "t"))
    assert spark.read.schema("detail string").options(**AT.CSV_OPTIONS).csv(str(tmp_path / "t")).first().detail == "  two words \t"


def test_splice_names_symbols_without_history(spark, tmp_path):
    when = dt.datetime(2024, 12, 2, 1, tzinfo=dt.timezone.utc)
    ticks = [(s, f"{s}_2024-12-02_ticks_utc.parquet", 1, when, 1.0, 1.1, 1.0, 1.0) for s in ("EURUSD", "NEWUSD")]
    spark.createDataFrame(ticks, schemas.QUOTE_TICKS).write.parquet(str(tmp_path / "quote_ticks.parquet"))
    history = [("EURUSD", 1, 1_730_000_000_000_000_000, 1.0, 1.1, 1.0, 1.0)]
    spark.createDataFrame(history, schemas.TICK_HISTORY).write.parquet(str(tmp_path / "tick_history.parquet"))
    with pytest.raises(ValueError, match="NEWUSD"):
        history_jobs.splice_history(spark, str(tmp_path))
