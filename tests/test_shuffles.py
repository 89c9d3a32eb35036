"""How often jobs move ticks between tasks, on two tables made up for these tests."""

import re
import warnings

import pytest
from pyspark.sql import DataFrameWriter

from tickvault import schemas
from tickvault.plans import audit_jobs, bar_jobs, history_jobs, rebuild_jobs, stream_jobs

from .helpers import day_file, listing

DAYS = ["2024-11-20", "2024-12-02", "2024-12-03"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    ticks = [("EURUSD", day_file("EURUSD", day), n, f"{day} 10:00:0{n}", 1.1, 1.2, 1.0, 1.0) for day in DAYS for n in range(3)]
    listing(spark, ticks).coalesce(1).write.parquet(f"{folder}/quote_ticks.parquet")
    history = {"symbol": "EURUSD", "row_pos": 0, "timestamp_ns": 1_732_000_000 * 10**9}
    row = tuple(history.get(f.name, 1.0) for f in schemas.TICK_HISTORY)
    spark.createDataFrame([row], schemas.TICK_HISTORY).write.parquet(f"{folder}/tick_history.parquet")
    return folder


def _plans(monkeypatch, job, spark, tables) -> list[str]:
    """The plans of everything that the job writes, and of its result."""
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    plans, write = [], DataFrameWriter.parquet

    def noted(self, *args, **options):
        plans.append(plan(self._df))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        result = job(spark, tables)
    return [*plans, plan(result)]


def _tick_shuffles(plans: list[str]) -> int:
    """Exchanges of single ticks or bars: those that deal out rows by a time or a position."""
    return sum(len(re.findall(r"Exchange \w+partitioning\([^\n]*(?:timestamp_utc|ts_second|position|row_pos|_k)#", p)) for p in plans)


SHUFFLES = {
    history_jobs.reconcile_row_counts: 3,
    rebuild_jobs.rebuild_audit: 2,
    stream_jobs.stream_per_second_bars: 2,
    bar_jobs.resample_per_second: 1,
}


@pytest.mark.parametrize("job", SHUFFLES, ids=lambda job: job.__name__)
def test_ticks_are_shuffled_once_per_order(spark, tables, monkeypatch, job):
    assert _tick_shuffles(_plans(monkeypatch, job, spark, tables)) == SHUFFLES[job]


GROUPED = [
    history_jobs.compact_dailies,
    audit_jobs.dedup_ticks,
    audit_jobs.sort_ticks,
    history_jobs.write_dailies,
    rebuild_jobs.verify_combined,
    bar_jobs.approx_spread_quantiles,
]


@pytest.mark.parametrize("job", GROUPED, ids=lambda job: job.__name__)
def test_copies_are_not_grouped_where_files_are_read(spark, tables, monkeypatch, job):
    plans = _plans(monkeypatch, job, spark, tables)
    grouped = [p.rsplit("HashAggregate", 1)[1] for p in plans if "_groupingexpression" in p]
    assert grouped and all("Exchange" in below for below in grouped)


NUMBERED = [history_jobs.compact_dailies, history_jobs.splice_history, history_jobs.write_dailies]


@pytest.mark.parametrize("job", NUMBERED, ids=lambda job: job.__name__)
def test_numbered_rows_are_written_range_by_range(spark, tables, monkeypatch, job):
    found, write = [], DataFrameWriter.parquet

    def noted(self, *args, **options):
        ranges = [name for name in self._df.inputFiles() if "/numbering-" in name and "/rows/" in name]
        if "position" in self._df.columns:
            found.append((len(ranges), self._df.rdd.getNumPartitions()))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        job(spark, tables)
    assert found and all(ranges == tasks > 4 for ranges, tasks in found)
