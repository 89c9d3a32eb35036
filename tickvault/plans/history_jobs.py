"""Storage and history jobs: read, conform, write, compact, split, splice,
compare and sample tick tables. Jobs that write go to a fresh folder below the
shared work root and return what they wrote, read back."""

from __future__ import annotations

import datetime as dt
import logging
import warnings

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import history as H
from ..operators import sampling as SMP
from ..operators.cleaning import dedup_in_order, dedup_ticks, time_order
from ..operators.ordinal import number_rows
from ..session import load, new_work_dir
from ..sources import combined as CMB
from ..sources.dailies import read_daily_folder
from ..sources.dailies import read_dailies_from as dailies_from
from ..sources.storage import counted, in_ranges, one_range_per_task, reconcile, write_partitioned
from . import common

log = logging.getLogger(__name__)

GAP_DAY = "2024-11-20"
EXTENSION_FROM = "2024-12-02"
READ_FROM = "2024-12-09"

DAY_FILE_SCHEMA = (
    "position long, timestamp_utc timestamp, bid double, ask double, bid_volume double, ask_volume double, "
    "symbol string, file_date date"
)


def read_dailies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the daily files only, each with the day its file is named for."""
    return common.daily_rows(spark, data_dir)


def read_dailies_from(spark: SparkSession, data_dir: str, from_date=READ_FROM) -> DataFrame:
    return dailies_from(common.daily_rows(spark, data_dir), from_date)


def read_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    return CMB.read_combined(load(spark, data_dir, "tick_history"))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows in the history's schema (nanosecond time, single-precision volumes)."""
    return CMB.conform_schema(common.daily_rows(spark, data_dir))


def read_days(spark: SparkSession, days_dir: str) -> DataFrame:
    """The rows of a day store: one partition per symbol and filed day."""
    stored = spark.read.schema(DAY_FILE_SCHEMA).parquet(days_dir)
    return stored.where(F.col("position").isNotNull()).select("symbol", "file_date", "position", *H.TICK_VALUES)


def store_positioned(
    rows: DataFrame, days_dir: str, emptied: DataFrame | None = None, numbered: bool = False
) -> DataFrame:
    """Write rows that have a ``position``, replacing only the days they belong to; return the store.

    ``emptied`` (symbol, file_date) names days that have no ticks any more. Each keeps one
    row without a position, which readers leave out, since a write replaces a day only by rows.
    ``numbered`` says that the rows come from ``number_rows``.
    """
    rows = rows.select("symbol", "file_date", F.col("position").cast("long").alias("position"), *H.TICK_VALUES)
    if emptied is not None:
        rows = rows.unionByName(emptied.select("symbol", "file_date"), allowMissingColumns=True)
    write_partitioned(rows, days_dir, ["symbol", "file_date"], ["position"], numbered=numbered)
    return read_days(rows.sparkSession, days_dir)


def store_days(
    clean: DataFrame, days_dir: str, emptied: DataFrame | None = None, ranged: bool = False
) -> DataFrame:
    """Write clean rows in time order as one partition per symbol and filed day; return the store.

    ``ranged`` says that ``clean`` comes from ``dedup_in_order``.
    """
    numbered = number_rows(clean, ["symbol", "file_date"], time_order(), "position", ranged=ranged)
    return store_positioned(numbered, days_dir, emptied, numbered=True)


def write_dailies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean days stored as day partitions, replacing only the days written."""
    clean = dedup_in_order(common.daily_rows(spark, data_dir))
    return store_days(clean, new_work_dir(spark, "dailies"), ranged=True)


def import_day_files(spark: SparkSession, folder: str, days_dir: str) -> DataFrame:
    """Take over a folder of day files into a day store, row by row as they are; returns the store.

    Files that aren't named as daily files are skipped. ``position`` is the row's place in
    its file, and only the days that the folder holds are replaced.
    """
    return store_positioned(read_daily_folder(spark, folder).withColumnRenamed("seq", "position"), days_dir)


def write_combined(combined: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    """Write ``compact`` rows as one dataset per symbol, named by its first and last day; return it and its number of rows."""
    spark = combined.sparkSession
    named = combined.withColumn("dataset", H.combined_dataset_name(F.col("symbol"), F.col("first_day"), F.col("last_day")))
    counter = Observation()
    write_partitioned(named, out_dir, ["dataset"], ["position"], counter, numbered=True)
    return spark.read.parquet(out_dir).drop("dataset"), counter.get["rows"]


def _compact_dailies(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int, int]:
    """(combined rows, number of clean rows, number of rows written), both counted while writing."""
    out_dir = new_work_dir(spark, "combined")
    counter = Observation()
    clean = counted(dedup_in_order(common.daily_rows(spark, data_dir)), counter)
    stored, written = write_combined(H.compact(clean, ranged=True), f"{out_dir}/datasets")
    expected = counter.get["rows"]
    reconcile("compact", expected, written)
    return stored.select("symbol", "position", "file_date", *H.TICK_VALUES, "first_day", "last_day"), expected, written


def compact_dailies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's clean days joined end to end, in date then time order."""
    return _compact_dailies(spark, data_dir)[0]


def _split_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int, int]:
    """(day partitions, number of history rows with a time, number of rows written)."""
    history = load(spark, data_dir, "tick_history")
    total, expected = history.agg(F.count(F.lit(1)), F.count("timestamp_ns")).first()
    if total > expected:
        warnings.warn(f"split: {total - expected} rows with a null timestamp rejected", stacklevel=3)
    accepted, _ = H.split_rows(history)
    out_dir = new_work_dir(spark, "split")
    counter = Observation()
    write_partitioned(accepted, out_dir, ["symbol", "file_date"], ["position"], counter, numbered=True)
    written = counter.get["rows"]
    reconcile("split", expected, written)
    stored = spark.read.schema(DAY_FILE_SCHEMA).parquet(out_dir)
    return stored.select("symbol", "file_date", "position", *H.TICK_VALUES), expected, written


def split_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history re-filed into day partitions by each row's UTC day.

    Rows with a null timestamp are rejected and counted, not written.
    """
    return _split_history(spark, data_dir)[0]


def _splice_inputs(spark: SparkSession, data_dir: str, gap_day: str, extension_from: str):
    history = load(spark, data_dir, "tick_history")
    daily = common.daily_rows(spark, data_dir)
    gap = daily.where(F.col("file_date") == F.to_date(F.lit(gap_day)))
    extension = dailies_from(daily, extension_from)
    return history, gap, extension


def _splice_piece_counts(history: DataFrame, gap: DataFrame, extension: DataFrame) -> dict[str, int]:
    """Input rows of each piece (base, gap, extension); fails for symbols without a base. One job."""
    tagged = [df.select("symbol", F.lit(piece).alias("piece")) for piece, df in zip(["base", "gap", "extension"], [history, gap, extension])]
    counts = tagged[0].unionByName(tagged[1]).unionByName(tagged[2]).groupBy("symbol", "piece").count().collect()
    without = sorted({r["symbol"] for r in counts} - {r["symbol"] for r in counts if r["piece"] == "base"})
    if without:
        raise ValueError(f"splice: no history rows for {', '.join(without)}")
    return {piece: sum(r["count"] for r in counts if r["piece"] == piece) for piece in ["base", "gap", "extension"]}


def _splice_history(spark: SparkSession, data_dir: str, gap_day: str, extension_from: str) -> tuple[DataFrame, int, int]:
    """(spliced rows, number of rows of all pieces, number of rows written)."""
    history, gap, extension = _splice_inputs(spark, data_dir, gap_day, extension_from)
    if history.limit(1).count() == 0:
        raise ValueError("splice: the history has no rows")
    pieces = _splice_piece_counts(history, gap, extension)
    log.info("splice: %s", ", ".join(f"{n} {piece} rows" for piece, n in pieces.items()))
    cutoff_ns = int(dt.datetime.fromisoformat(gap_day).replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000_000
    out_dir = new_work_dir(spark, "splice")
    counter = Observation()
    spliced = H.splice(history, gap, extension, cutoff_ns)
    with one_range_per_task(spark):
        in_ranges(spliced, ["symbol", "position"], counter, ranged=True).write.parquet(out_dir)
    expected, written = sum(pieces.values()), counter.get["rows"]
    reconcile("splice", expected, written, fail=False)
    twice = H.overlap_days(history, gap.unionByName(extension)).groupBy("day").count().orderBy("day").collect()
    if twice:
        days = ", ".join(f"{r['day']} ({r['count']} symbols)" for r in twice)
        warnings.warn(f"splice: both the history and the new days hold {days}", stacklevel=3)
    stored = spark.read.parquet(out_dir)
    columns = ["symbol", "position", "piece", "timestamp_ns", "bid", "ask", "bid_volume", "ask_volume"]
    return stored.select(*columns), expected, written


def splice_history(
    spark: SparkSession, data_dir: str, gap_day: str = GAP_DAY, extension_from: str = EXTENSION_FROM
) -> DataFrame:
    """The history with the gap day inserted at its cutoff and the extension appended.

    Fails when no daily file is filed on or after ``extension_from``, when the
    history is empty, or when a symbol of the new days has no history. Logs the rows
    of each piece; warns when the output differs from their sum and names the days
    that are written twice.
    """
    return _splice_history(spark, data_dir, gap_day, extension_from)[0]


def splice_overlap_days(
    spark: SparkSession, data_dir: str, gap_day: str = GAP_DAY, extension_from: str = EXTENSION_FROM
) -> DataFrame:
    history, gap, extension = _splice_inputs(spark, data_dir, gap_day, extension_from)
    return H.overlap_days(history, gap.unionByName(extension))


def history_day_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    history = load(spark, data_dir, "tick_history")
    clean = dedup_ticks(common.daily_rows(spark, data_dir))
    return H.day_diff(history, clean)


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row conservation of compaction, splitting and splicing, one row per check.

    Each job counts its rows while it writes them, and fails (splicing warns) on a mismatch.
    """
    jobs = {
        "compact": _compact_dailies(spark, data_dir),
        "split": _split_history(spark, data_dir),
        "splice": _splice_history(spark, data_dir, GAP_DAY, EXTENSION_FROM),
    }
    rows = [(name, expected, written) for name, (_, expected, written) in jobs.items()]
    return spark.createDataFrame(rows, "check string, expected long, actual long").withColumn(
        "matched", F.col("expected") == F.col("actual")
    )


def head_ticks(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    return SMP.head(load(spark, data_dir, "tick_history"), n)


def tail_ticks(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    return SMP.tail(load(spark, data_dir, "tick_history"), n)


def sample_ticks(spark: SparkSession, data_dir: str, n: int = 12, seed: int = 42) -> DataFrame:
    return SMP.sample(load(spark, data_dir, "tick_history"), n, seed)
