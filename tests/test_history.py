"""History jobs on small tables made up for these tests."""

import warnings

import pytest

from tickvault import schemas
from tickvault.operators.cleaning import dedup_ticks, sort_ticks
from tickvault.plans import common, feed_jobs, history_jobs
from tickvault.session import load
from tickvault.sources.dailies import read_dailies_from

from .conftest import rows_of
from .helpers import day_file, listing, ts

TICKS = [
    # symbol, filed day, seq, time, bid
    ("EURUSD", "2024-11-20", 1, "2024-11-20 09:00:02", 1.2),
    ("EURUSD", "2024-11-20", 2, "2024-11-20 09:00:01", 1.1),
    ("EURUSD", "2024-11-20", 3, "2024-11-20 09:00:01", 1.1),
    ("EURUSD", "2024-12-02", 1, None, 1.4),
    ("EURUSD", "2024-12-02", 2, "2024-12-01 23:59:59", 1.3),
    ("GBPUSD", "2024-12-03", 1, "2024-12-03 10:00:00", 2.0),
]
HISTORY = [
    # symbol, row, time, bid
    ("EURUSD", 0, "2024-11-19 10:00:00", 1.0),
    ("EURUSD", 1, "2024-11-21 10:00:00", 1.5),
    ("EURUSD", 2, None, 1.6),
    ("EURUSD", 3, "2024-11-19 09:00:00", 1.7),
    ("GBPUSD", 0, "2024-11-19 10:00:00", 2.1),
]


def _ticks(spark, rows):
    return listing(spark, [(s, day_file(s, day), n, at, bid, bid + 0.5, 1.0, 1.0) for s, day, n, at, bid in rows])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    _ticks(spark, TICKS).write.parquet(f"{folder}/quote_ticks.parquet")
    values = {"bid": 3, "ask": 3}
    rows = []
    for symbol, n, at, bid in HISTORY:
        row = {"symbol": symbol, "row_pos": n, "timestamp_ns": int(ts(at).timestamp()) * 10**9 if at else None}
        rows.append(tuple((row | dict.fromkeys(values, bid)).get(f.name, 1.0) for f in schemas.TICK_HISTORY))
    spark.createDataFrame(rows, schemas.TICK_HISTORY).write.parquet(f"{folder}/tick_history.parquet")
    return folder


def test_compacted_days_are_in_date_then_time_order(spark, tables):
    found = history_jobs.compact_dailies(spark, tables).orderBy("symbol", "position").collect()
    assert [(r.symbol, r.position, r.bid) for r in found] == [
        ("EURUSD", 0, 1.1),
        ("EURUSD", 1, 1.2),
        ("EURUSD", 2, 1.3),
        ("EURUSD", 3, 1.4),
        ("GBPUSD", 0, 2.0),
    ]
    assert {(r.symbol, str(r.first_day), str(r.last_day)) for r in found} == {
        ("EURUSD", "2024-11-20", "2024-12-02"),
        ("GBPUSD", "2024-12-03", "2024-12-03"),
    }


def test_history_is_split_by_the_day_of_each_row(spark, tables):
    with pytest.warns(UserWarning, match="1 rows with a null timestamp"):
        found = history_jobs.split_history(spark, tables)
    assert sorted((r.symbol, str(r.file_date), r.position, r.bid) for r in found.collect()) == [
        ("EURUSD", "2024-11-19", 0, 1.0),
        ("EURUSD", "2024-11-19", 1, 1.7),
        ("EURUSD", "2024-11-21", 0, 1.5),
        ("GBPUSD", "2024-11-19", 0, 2.1),
    ]


def test_row_counts_are_those_of_the_jobs(spark, tables):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        found = history_jobs.reconcile_row_counts(spark, tables).collect()
    assert [tuple(r) for r in found] == [("compact", 5, 5, True), ("split", 4, 4, True), ("splice", 11, 11, True)]


def test_writing_some_days_leaves_the_others(spark, tables, tmp_path):
    clean = dedup_ticks(common.daily_rows(spark, tables))
    history_jobs.store_days(clean, str(tmp_path / "days"))
    again = clean.where("file_date = '2024-12-03'").withColumn("bid", clean.bid + 1)
    found = history_jobs.store_days(again, str(tmp_path / "days")).orderBy("symbol", "file_date", "position").collect()
    assert [r.bid for r in found] == [1.1, 1.2, 1.3, 1.4, 3.0]


def test_ticks_filed_from_a_day_on(spark, tables):
    daily = common.daily_rows(spark, tables)
    assert sorted(r.bid for r in read_dailies_from(daily, "2024-12-02").collect()) == [1.3, 1.4, 2.0]
    with pytest.raises(Exception, match="2025-01-01"):
        read_dailies_from(daily, "2025-01-01").collect()


def test_sorted_ticks_have_untimed_rows_last(spark, tables):
    found = sort_ticks(dedup_ticks(common.daily_rows(spark, tables)))
    assert rows_of(found, ["symbol", "position", "seq", "bid"]) == [
        ("EURUSD", 0, 2, 1.1),
        ("EURUSD", 0, 2, 1.3),
        ("EURUSD", 1, 1, 1.2),
        ("EURUSD", 1, 1, 1.4),
        ("GBPUSD", 0, 1, 2.0),
    ]


def test_ingest_also_compacts(spark, data_root, tmp_path):
    blobs, manifest, report = (load(spark, f"{data_root}/sf0.001", t) for t in ("hour_blobs", "prior_manifest", "prior_report"))
    feed_jobs.ingest(spark, blobs, manifest, report, str(tmp_path), compact=True)
    assert history_jobs.read_days(spark, str(tmp_path / "days")).count() > 0
