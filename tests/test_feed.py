"""Hour blobs: good, trailing bytes, empty, corrupt, cut short and record-less blobs."""

import datetime as dt
import lzma
import struct

from tickvault import schemas
from tickvault.sources import feed as FD

from .helpers import UTC

HOUR = dt.datetime(2024, 1, 2, 3, tzinfo=UTC)


def _records(rows):
    return b"".join(struct.pack(">IIIff", *r) for r in rows)


def _blob(raw: bytes) -> bytes:
    return lzma.compress(raw, format=lzma.FORMAT_ALONE)


TWO = [(1500, 110012, 110010, 1.5, 2.25), (3599999, 110020, 110015, 0.75, 0.0)]


def _blobs(spark, items):
    rows = [(f"EURUSD/2024/00/02/{h:02d}h_ticks.bi5", "EURUSD", HOUR + dt.timedelta(hours=h - 3), c) for h, c in items]
    return spark.createDataFrame(rows, schemas.HOUR_BLOBS)


def test_path_month_is_zero_based(spark):
    plan = FD.hour_plan(spark.createDataFrame([("EURUSD", dt.date(2024, 1, 2), dt.date(2024, 1, 2))], "symbol string, start date, end date"))
    paths = [r.path for r in plan.orderBy("hour_start").collect()]
    assert len(paths) == 24 and paths[3] == "EURUSD/2024/00/02/03h_ticks.bi5"
    reversed_range = spark.createDataFrame([("EURUSD", dt.date(2024, 1, 2), dt.date(2024, 1, 1))], "symbol string, start date, end date")
    assert FD.hour_plan(reversed_range).count() == 0


def test_decode_variants(spark):
    good = _blob(_records(TWO))
    blobs = _blobs(
        spark,
        [
            (3, good),
            (4, _blob(_records(TWO) + b"\x01\x02\x03")),  # three trailing bytes
            (5, b""),
            (6, None),
            (7, b"not an lzma stream at all"),  # deliberately corrupt, made up for the test
            (8, good[: len(good) // 2]),  # cut short
            (9, _blob(b"")),  # a valid stream with no records
        ],
    )
    decoded = FD.decode_with_outcomes(blobs)
    ticks = FD.ticks_of(decoded).orderBy("hour_start", "record_index").collect()
    assert len(ticks) == 4
    first = ticks[0]
    assert first.timestamp_utc.replace(tzinfo=UTC) == HOUR + dt.timedelta(milliseconds=1500)
    assert (first.bid, first.ask, first.bid_volume, first.ask_volume) == (1.1001, 1.10012, 1.5, 2.25)
    assert ticks[1].timestamp_utc.replace(tzinfo=UTC) == HOUR + dt.timedelta(milliseconds=3599999)
    outcomes = {r.hour_start.hour: r.outcome for r in FD.outcomes_of(decoded).collect()}
    assert outcomes == {3: "ok", 4: "ok", 5: "empty", 6: "missing", 7: "corrupt", 8: "corrupt", 9: "ok"}
    plan = FD.hour_plan(FD.blob_ranges(blobs))
    missing = FD.missing_hours(plan, FD.outcomes_of(decoded)).first()
    expected = [h for h in range(24) if h not in (3, 4, 9)]
    assert missing.missing_hours == expected


def test_fetch_from_file_urls(spark, tmp_path):
    (tmp_path / "EURUSD/2024/00/02").mkdir(parents=True)
    (tmp_path / "EURUSD/2024/00/02/03h_ticks.bi5").write_bytes(_blob(_records(TWO)))
    (tmp_path / "EURUSD/2024/00/02/04h_ticks.bi5").write_bytes(b"")
    plan = FD.hour_plan(spark.createDataFrame([("EURUSD", dt.date(2024, 1, 2), dt.date(2024, 1, 2))], "symbol string, start date, end date"))
    got = FD.fetch_hours(plan, f"file://{tmp_path}", concurrency=2, attempts=2, backoff=0.0, pause=0.0)
    rows = {r.hour_start.hour: r for r in got.collect()}
    assert len(rows) == 24
    assert rows[3].content is not None and rows[3].attempts == 1
    assert rows[4].content is None and rows[4].attempts == 2
    assert rows[5].content is None


def test_ingest_rerun_gives_same_days_and_manifest(spark, data_root, tmp_path):
    from tickvault.plans import feed_jobs
    from tickvault.session import load

    from .conftest import rows_of

    data_dir = f"{data_root}/sf0.001"
    args = [load(spark, data_dir, t) for t in ("hour_blobs", "prior_manifest", "prior_report")]
    store = str(tmp_path / "store")
    first = [rows_of(part) for part in feed_jobs.ingest(spark, *args, store)]
    days_once = rows_of(spark.read.parquet(f"{store}/days"))
    second = [rows_of(part) for part in feed_jobs.ingest(spark, *args, store)]
    assert first == second
    assert rows_of(spark.read.parquet(f"{store}/days")) == days_once


def test_read_daily_folder(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from tickvault.sources.dailies import read_daily_folder

    folder = tmp_path / "EURUSD"
    folder.mkdir()
    t = pa.table(
        {
            "timestamp_utc": pa.array([0, 1_000_000], pa.timestamp("us", tz="UTC")),
            "bid": [1.1, 1.2],
            "ask": [1.2, 1.3],
            "bid_volume": [1.0, 2.0],
            "ask_volume": [1.0, 2.0],
        }
    )
    pq.write_table(t, folder / "EURUSD_2024-12-02_ticks_utc.parquet")
    pq.write_table(t, folder / "EURUSD_2024-12-02_ticks_utc.parquet.tmp")  # an interrupted write
    rows = read_daily_folder(spark, str(tmp_path)).orderBy("seq").collect()
    assert [(r.symbol, r.file_date.isoformat(), r.seq, r.bid) for r in rows] == [
        ("EURUSD", "2024-12-02", 0, 1.1),
        ("EURUSD", "2024-12-02", 1, 1.2),
    ]


def test_volumes_by_layout_swaps(spark):
    blobs = _blobs(spark, [(3, _blob(_records(TWO)))])
    first = FD.ticks_of(FD.decode_with_outcomes(blobs, volumes_by_layout=True)).orderBy("record_index").first()
    assert (first.bid_volume, first.ask_volume) == (2.25, 1.5)


def test_saved_calendar_loads_back(spark, tmp_path):
    from tickvault.operators import calendar as C
    from tickvault.plans import calendar_jobs
    from tickvault.sources.calendar_store import load_calendar

    cal = C.trading_calendar(spark, "2020-01-01", "2026-12-31", with_pos=True)
    saved = calendar_jobs.save_calendar(spark, cal, str(tmp_path))
    from_csv = load_calendar(spark, str(tmp_path / "us_calendar.csv"))
    from_parquet = load_calendar(spark, str(tmp_path / "us_calendar.parquet"))
    assert sorted(from_csv.collect()) == sorted(from_parquet.collect()) == sorted(saved.collect())


def test_upsert_report_can_replace_days(spark):
    import datetime as d

    from tickvault.operators import merge as M

    old = spark.createDataFrame(
        [(1, "EURUSD", d.date(2024, 12, 2), "bid_gt_ask", "3 rows where bid > ask", "error")],
        "line_no long, symbol string, date date, issue string, detail string, severity string",
    )
    new = spark.createDataFrame([], "symbol string, date date, position int, issue string, detail string, severity string")
    assert M.upsert_report(old, new).count() == 1
    days = spark.createDataFrame([("EURUSD", d.date(2024, 12, 2))], "symbol string, date date")
    assert M.upsert_report(old, new, replace_days=days).count() == 0
