"""Range ingest, repair from later fetches, blob archives and old day files, on blobs made up for these tests."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tickvault import schemas
from tickvault.functions import utc
from tickvault.plans import feed_jobs, history_jobs
from tickvault.sources import feed as FD

from .conftest import rows_of
from .helpers import UTC
from .test_feed import _blob, _records

DAY = dt.date(2024, 1, 2)


def at(hour, day=DAY):
    return dt.datetime.combine(day, dt.time(hour), UTC)


def ticks(*offsets, bid=110000):
    return _blob(_records([(ms, bid + 2, bid, 1.0, 2.0) for ms in offsets]))


def put(folder, hour, content, day=DAY):
    path = folder / f"EURUSD/{day.year}/{day.month - 1:02d}/{day.day:02d}/{hour:02d}h_ticks.bi5"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def ranges(spark, first=DAY, last=DAY):
    return spark.createDataFrame([("EURUSD", first, last)], "symbol string, start date, end date")


def bids_by_hour(stored):
    return sorted((r.file_date, r.position, r.h, r.bid) for r in stored.withColumn("h", utc.utc_hour("timestamp_utc")).collect())


def test_range_ingest_asks_only_for_hours_that_have_not_arrived(spark, tmp_path):
    feed, store = tmp_path / "feed", str(tmp_path / "store")
    next_day = DAY + dt.timedelta(days=1)
    put(feed, 3, ticks(5, 5, 9))  # one tick comes twice
    put(feed, 4, b"")
    options = {"attempts": 1, "backoff": 0.0, "pause": 0.0, "days_per_commit": 1}
    run = lambda last: feed_jobs.ingest_range(spark, ranges(spark, DAY, last), f"file://{feed}", store, **options)
    assert bids_by_hour(run(DAY)) == [(DAY, 0, 3, 1.1), (DAY, 1, 3, 1.1)]

    # The hour that arrived isn't fetched again; the one that was empty is, and so is the new day.
    put(feed, 3, ticks(7, bid=120000))
    put(feed, 4, ticks(1))
    put(feed, 0, ticks(2), next_day)
    expected = [(DAY, 0, 3, 1.1), (DAY, 1, 3, 1.1), (DAY, 2, 4, 1.1), (next_day, 0, 0, 1.1)]
    assert bids_by_hour(run(next_day)) == expected
    assert bids_by_hour(run(next_day)) == expected
    manifest, report = feed_jobs.stored_audit(spark, store)
    found = {r.date: (r.rows, r.missing_hours, r.dropped_dupes) for r in manifest.collect()}
    assert found == {
        DAY: (3, [h for h in range(24) if h not in (3, 4)], 1),
        next_day: (1, list(range(1, 24)), 0),
    }
    details = [r.detail for r in report.where(f"issue = 'missing_hours' and date = '{DAY}'").collect()]
    assert len(details) == 1 and details[0].startswith("22 hours")


@pytest.fixture
def first_ingest(spark, tmp_path):
    blobs = [(3, ticks(1)), (4, ticks(2)), (5, None)]
    rows = [("", "EURUSD", at(h), c) for h, c in blobs] + [("", "EURUSD", at(3, DAY + dt.timedelta(days=1)), ticks(1))]
    blobs = spark.createDataFrame(rows, schemas.HOUR_BLOBS)
    empty = lambda schema: spark.createDataFrame([], schema)
    store = str(tmp_path / "store")
    audit = feed_jobs.ingest(spark, blobs, empty(schemas.PRIOR_MANIFEST), empty(schemas.PRIOR_REPORT), store)
    return blobs, *audit, store


def refetched(spark, *answers):
    return spark.createDataFrame([(i, "EURUSD", at(h), c) for i, (h, c) in enumerate(answers)], schemas.HOUR_REFETCHES)


def test_repair_takes_the_newest_readable_answer(spark, first_ingest):
    blobs, manifest, report, store = first_ingest
    later = refetched(spark, (3, ticks(8, bid=120000)), (3, b"broken"), (3, None), (4, b""), (5, ticks(1)), (5, ticks(1, 2, bid=130000)))
    before = {r.date: r for r in manifest.collect()}
    mended, mended_report = feed_jobs.repair(spark, blobs, later, manifest, report, store)
    stored = lambda: history_jobs.read_days(spark, f"{store}/days").where(f"file_date = '{DAY}'")
    expected = [(DAY, 0, 3, 1.2), (DAY, 1, 4, 1.1), (DAY, 2, 5, 1.3), (DAY, 3, 5, 1.3)]
    assert bids_by_hour(stored()) == expected
    rows = {r.date: r for r in mended.collect()}
    assert (rows[DAY].rows, before[DAY].rows) == (4, 2)
    assert rows[DAY + dt.timedelta(days=1)] == before[DAY + dt.timedelta(days=1)]
    again, again_report = feed_jobs.repair(spark, blobs, later, mended, mended_report, store)
    assert rows_of(again) == rows_of(mended) and rows_of(again_report) == rows_of(mended_report)
    assert bids_by_hour(stored()) == expected


def test_repair_can_empty_a_day(spark, first_ingest):
    blobs, manifest, report, store = first_ingest
    later = refetched(spark, (3, _blob(b"")), (4, _blob(b"")))
    mended, _ = feed_jobs.repair(spark, blobs, later, manifest, report, store)
    assert {r.date.day: r.rows for r in mended.collect()} == {2: 0, 3: 1}
    assert [r.file_date.day for r in history_jobs.read_days(spark, f"{store}/days").collect()] == [3]


def test_archive_audit_tells_files_apart(spark, tmp_path):
    good = ticks(1500, 3_700_000)
    for hour, content in [(3, good), (4, b""), (5, b"not a stream"), (6, good[:-9]), (7, _blob(b""))]:
        put(tmp_path, hour, content)
    (tmp_path / "EURUSD/notes.txt").write_text("not a blob")
    audit = FD.archive_audit(FD.hour_plan(ranges(spark)), FD.read_blob_archive(spark, str(tmp_path)))
    rows = {r.hour_start.astimezone(UTC).hour: r for r in audit.collect()}
    assert [rows[h].state for h in range(3, 9)] == ["ok", "empty", "broken", "broken", "ok", "absent"]
    assert len(rows) == 24
    assert [(rows[h].size_bytes, rows[h].n_ticks) for h in (3, 4, 7, 8)] == [(len(good), 2), (0, None), (len(_blob(b"")), 0), (None, None)]
    assert rows[3].last_ts - rows[3].first_ts == dt.timedelta(milliseconds=3_698_500)
    assert rows[7].first_ts is None


@pytest.mark.parametrize("unit", ["ns", "us", "ms"])
def test_day_files_say_their_own_time_unit(spark, tmp_path, unit):
    # Old dates too: in nanoseconds these numbers look like microseconds of our time.
    times = [dt.datetime(1971, 3, 4, 5, 6, 7, tzinfo=UTC), dt.datetime(1969, 12, 31, 23, 59, 59, 999_000, tzinfo=UTC), None]
    table = pa.table({"timestamp_utc": pa.array(times, pa.timestamp("us", tz="UTC")).cast(pa.timestamp(unit, tz="UTC"))})
    for name in ("bid", "ask", "bid_volume", "ask_volume"):
        table = table.append_column(name, pa.array([1.5, float("nan"), None], pa.float32()))
    (tmp_path / "in/EURUSD").mkdir(parents=True)
    for name in ("EURUSD_1971-03-04_ticks_utc.parquet", "GBPUSD_1971-03-04_ticks_utc.parquet", "EURUSD_1971-02-30_ticks_utc.parquet"):
        pq.write_table(table, tmp_path / "in/EURUSD" / name, version="2.6")
    stored = history_jobs.import_day_files(spark, str(tmp_path / "in"), str(tmp_path / "days"))
    rows = stored.orderBy("position").select("symbol", "position", utc.micros("timestamp_utc").alias("us"), "bid").collect()
    assert [(r.symbol, r.position) for r in rows] == [("EURUSD", i) for i in range(3)]
    assert [r.us for r in rows] == [36_911_167_000_000, -1_000, None]
    assert rows[0].bid == 1.5 and rows[1].bid != rows[1].bid and rows[2].bid is None
