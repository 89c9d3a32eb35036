"""Streaming jobs over arriving files equal the batch jobs, across restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from tickvault.operators import audit as A
from tickvault.operators import bars as B
from tickvault.operators.cleaning import dedup_ticks
from tickvault.plans import audit_jobs, common
from tickvault.session import load
from tickvault.streaming import incremental as S
from tickvault.streaming import state as ST

from .conftest import rows_of
from .helpers import day_file, listing


def _landing(spark, data_dir, n_files=4):
    """Split quote_ticks into files in scrambled order, as a landing folder."""
    root = tempfile.mkdtemp(prefix="landing-")
    ticks = load(spark, data_dir, "quote_ticks").withColumn("_f", F.abs(F.xxhash64("seq", "source_file")) % n_files)
    for i in range(n_files):
        ticks.where(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(os.path.join(root, f"part{i}"))
    return root + "/part*"


def _run(spark, source, make, state, stop=None):
    stream = S.tick_stream(spark, source, max_files_per_trigger=1)
    S.run_to_end(stream, make(spark, state), f"{state}/checkpoint", stop_after_batches=stop)


def test_daily_stats_and_audit_survive_restart(spark, data_root, monkeypatch):
    monkeypatch.setattr(ST, "BATCHES_PER_GENERATION", 2)
    data_dir = f"{data_root}/sf0.001"
    source = _landing(spark, data_dir)
    state = tempfile.mkdtemp(prefix="state-")
    _run(spark, source, S.daily_stats_batch, state, stop=2)
    _run(spark, source, S.daily_stats_batch, state)
    assert rows_of(S.daily_stats_result(spark, state)) == rows_of(audit_jobs.daily_stats(spark, data_dir))
    audit_state = tempfile.mkdtemp(prefix="state-")
    _run(spark, source, S.audit_batch, audit_state, stop=1)
    _run(spark, source, S.audit_batch, audit_state)
    got = A.manifest(S.audit_days_result(spark, audit_state))
    assert rows_of(got) == rows_of(audit_jobs.build_manifest(spark, data_dir))


def test_bars_and_events_match_batch(spark, data_root, monkeypatch):
    monkeypatch.setattr(ST, "BATCHES_PER_GENERATION", 3)
    data_dir = f"{data_root}/sf0.001"
    source = _landing(spark, data_dir)
    bars_state = tempfile.mkdtemp(prefix="state-")
    _run(spark, source, S.bars_batch, bars_state)
    batch_bars = B.resample_per_second(dedup_ticks(common.daily_rows(spark, data_dir)))
    assert rows_of(S.bars_result(spark, bars_state)) == rows_of(batch_bars)
    ev_state = tempfile.mkdtemp(prefix="state-")
    _run(spark, source, S.events_batch, ev_state, stop=2)
    _run(spark, source, S.events_batch, ev_state)
    assert rows_of(S.events_result(spark, ev_state)) == rows_of(B.price_events(batch_bars))


def test_audit_report_and_blob_decoding(spark, data_root):
    from tickvault.sources import feed as FD

    data_dir = f"{data_root}/sf0.001"
    source = _landing(spark, data_dir, n_files=3)
    state = tempfile.mkdtemp(prefix="state-")
    _run(spark, source, S.audit_batch, state)
    assert rows_of(S.audit_report_result(spark, state)) == rows_of(audit_jobs.build_report(spark, data_dir))

    root = tempfile.mkdtemp(prefix="blob-landing-")
    blobs = load(spark, data_dir, "hour_blobs").withColumn("_f", F.abs(F.xxhash64("path")) % 3)
    for i in range(3):
        blobs.where(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(os.path.join(root, f"part{i}"))
    blob_state = tempfile.mkdtemp(prefix="state-")
    for stop in (1, None):
        stream = S.blob_stream(spark, root + "/part*", max_files_per_trigger=1)
        S.run_to_end(stream, S.decode_batch(spark, blob_state), f"{blob_state}/checkpoint", stop_after_batches=stop)
    ticks, outcomes = S.decoded_result(spark, blob_state)
    whole = FD.decode_with_outcomes(load(spark, data_dir, "hour_blobs"))
    assert rows_of(ticks) == rows_of(FD.ticks_of(whole))
    assert outcomes.count() == load(spark, data_dir, "hour_blobs").count()


def test_a_batch_reads_only_the_days_it_touches(spark):
    def ticks(day, price):
        return listing(spark, [("EURUSD", day_file("EURUSD", day), 1, f"{day} 10:00:00", price, price + 0.1, 1.0, 1.0)])

    for make, result, day_folder in (
        (S.daily_stats_batch, S.daily_stats_result, "file_date"),
        (S.bars_batch, S.bars_result, "ts_day"),
        (S.events_batch, S.events_result, "ts_day"),
    ):
        state = tempfile.mkdtemp(prefix="state-")
        handle = make(spark, state)
        handle(ticks("2024-12-02", 1.0), 0)
        # A file that can't be read as Parquet: whoever opens this day's partition fails.
        with open(f"{state}/raw/symbol=EURUSD/{day_folder}=2024-12-02/batch=0/broken.parquet", "w") as broken:
            broken.write("not a table")
        handle(ticks("2024-12-03", 2.0), 1)
        assert result(spark, state).count() == (0 if make is S.events_batch else 2)


def test_older_generations_are_not_read_again(spark, monkeypatch):
    monkeypatch.setattr(ST, "BATCHES_PER_GENERATION", 2)
    out = tempfile.mkdtemp(prefix="versions-")
    for batch, rows in enumerate([[("a", 1), ("b", 1)], [("b", 2)], [("c", 3)], [("a", 4)], []]):
        now = ST.write_version(spark.createDataFrame(rows, "k string, v int"), out, batch, ["k"])
    assert rows_of(now) == rows_of(ST.current(spark, out, ["k"])) == [("a", 4), ("b", 2), ("c", 3)]
    assert all("generation=2" in name for name in now.inputFiles())


def test_a_day_replaced_by_nothing_is_empty(spark):
    out = tempfile.mkdtemp(prefix="days-")
    schema = "ts_second timestamp, close double, symbol string, day date"
    rows = spark.sql("SELECT timestamp'2024-12-02 10:00:00' ts_second, 1.0D close, 'X' symbol, date'2024-12-02' day")
    ST.replace_days(rows, rows.select("symbol", "day"), out, 0)
    assert ST.replaced_days(spark, out, schema).count() == 1
    ST.replace_days(rows.limit(0), rows.select("symbol", "day"), out, 1)
    assert ST.replaced_days(spark, out, schema).count() == 0
