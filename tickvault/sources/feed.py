"""The hourly quote feed: plan the hour blobs, fetch them, decode them to ticks.

A blob is an LZMA ("alone" format) stream of 20-byte big-endian records:
uint32 milliseconds into the hour, uint32 ask points, uint32 bid points, then
two float32 volumes. Price = points / 100000. The blob of ``SYMBOL`` at hour H
of day D lives at ``SYMBOL/yyyy/MM/dd/HHh_ticks.bi5`` with a zero-based month.

Decoding runs in Arrow batches on the executors (``mapInArrow``); a blob that is
missing, empty, corrupt or cut short yields no ticks but an outcome row, so only
its hour is lost.
"""

from __future__ import annotations

import datetime as dt
import lzma
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import POINT_SCALE, RECORD_BYTES
from ..functions import utc
from ..workers import ship_with_job

ship_with_job(__name__)

# Big-endian record layout: ms, ask points, bid points, volume 1, volume 2.
RECORD_DTYPE = np.dtype([("ms", ">u4"), ("ask", ">u4"), ("bid", ">u4"), ("v1", ">f4"), ("v2", ">f4")])

DECODED = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("record_index", T.IntegerType()),
        T.StructField("timestamp_utc", T.TimestampType()),
        T.StructField("bid", T.DoubleType()),
        T.StructField("ask", T.DoubleType()),
        T.StructField("bid_volume", T.DoubleType()),
        T.StructField("ask_volume", T.DoubleType()),
        T.StructField("outcome", T.StringType()),
    ]
)

OUTCOME_ROW = -1
BLOB_SUFFIX = "h_ticks.bi5"


def blob_path(symbol: Column, hour_start: Column) -> Column:
    """``SYMBOL/yyyy/MM/dd/HHh_ticks.bi5``, month zero-based (00 = January)."""
    day = utc.utc_date(hour_start)
    return F.format_string(
        "%s/%04d/%02d/%02d/%02dh_ticks.bi5",
        symbol,
        F.year(day),
        F.month(day) - 1,
        F.dayofmonth(day),
        utc.utc_hour(hour_start),
    )


def hour_plan(ranges: DataFrame) -> DataFrame:
    """One row per symbol, day and hour of (symbol, start, end) ranges, both ends included."""
    days = ranges.where(F.col("end") >= F.col("start")).select(
        "symbol", F.explode(F.sequence(F.col("start"), F.col("end"))).alias("day")
    )
    hours = days.select("symbol", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    start = utc.hour_start("day", "hour")
    return hours.select("symbol", start.alias("hour_start")).select(
        "symbol", "hour_start", blob_path(F.col("symbol"), F.col("hour_start")).alias("path")
    )


def blob_ranges(blobs: DataFrame) -> DataFrame:
    """Default plan ranges: each symbol's first and last blob day."""
    day = utc.utc_date("hour_start")
    return blobs.groupBy("symbol").agg(F.min(day).alias("start"), F.max(day).alias("end"))


def decode_blob(content: bytes | None) -> tuple[str, np.ndarray | None]:
    """(outcome, records): 'missing', 'empty', 'corrupt' or 'ok' with the complete records."""
    if content is None:
        return "missing", None
    if len(content) == 0:
        return "empty", None
    decoder = lzma.LZMADecompressor(format=lzma.FORMAT_ALONE)
    try:
        raw = decoder.decompress(content)
    except lzma.LZMAError:
        return "corrupt", None
    if not decoder.eof:
        return "corrupt", None
    n = len(raw) // RECORD_BYTES
    return "ok", np.frombuffer(raw, dtype=RECORD_DTYPE, count=n)


def _decoder(by_layout: bool):
    def run(batches):
        yield from _decode_batches(batches, by_layout)

    return run


def _decode_batches(batches, by_layout: bool = False):
    us_per_ms = 1000
    for batch in batches:
        symbols = batch.column("symbol").to_pylist()
        starts = batch.column("hour_start").cast(pa.int64()).to_pylist()
        contents = batch.column("content").to_pylist()
        parts = []
        for symbol, start, content in zip(symbols, starts, contents):
            outcome, rec = decode_blob(content)
            n = 0 if rec is None else len(rec)
            idx = np.concatenate([[OUTCOME_ROW], np.arange(n)]).astype(np.int32)
            ts = np.empty(n + 1, dtype=np.int64)
            ts[0] = 0
            bid = np.full(n + 1, np.nan)
            ask = np.full(n + 1, np.nan)
            v1 = np.full(n + 1, np.nan)
            v2 = np.full(n + 1, np.nan)
            if n:
                ts[1:] = start + rec["ms"].astype(np.int64) * us_per_ms
                bid[1:] = rec["bid"].astype(np.float64) / POINT_SCALE
                ask[1:] = rec["ask"].astype(np.float64) / POINT_SCALE
                first, second = ("v2", "v1") if by_layout else ("v1", "v2")
                v1[1:] = rec[first].astype(np.float64)
                v2[1:] = rec[second].astype(np.float64)
            is_tick = np.arange(n + 1) > 0
            parts.append(
                pa.RecordBatch.from_arrays(
                    [
                        pa.array([symbol] * (n + 1), pa.string()),
                        pa.array(np.full(n + 1, start, dtype=np.int64), pa.int64()).cast(pa.timestamp("us", tz="UTC")),
                        pa.array(idx, pa.int32()),
                        pa.array(ts, pa.int64(), mask=~is_tick).cast(pa.timestamp("us", tz="UTC")),
                        pa.array(bid, pa.float64(), mask=~is_tick),
                        pa.array(ask, pa.float64(), mask=~is_tick),
                        pa.array(v1, pa.float64(), mask=~is_tick),
                        pa.array(v2, pa.float64(), mask=~is_tick),
                        pa.array([outcome] + [None] * n, pa.string()),
                    ],
                    names=[f.name for f in DECODED.fields],
                )
            )
        if parts:
            yield from parts


def decode_with_outcomes(blobs: DataFrame, volumes_by_layout: bool = False) -> DataFrame:
    """Ticks of every decodable blob plus one outcome row per blob (``record_index`` -1).

    By default the first float of a record is stored as ``bid_volume`` and the
    second as ``ask_volume``, as the stored tick files have always had them. The
    record layout names the first float the ask volume; ``volumes_by_layout``
    labels them that way instead. Only (symbol, hour_start, content) cross into
    Python.
    """
    return blobs.select("symbol", "hour_start", "content").mapInArrow(_decoder(volumes_by_layout), DECODED)


def ticks_of(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("record_index") != OUTCOME_ROW).drop("outcome")


def outcomes_of(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("record_index") == OUTCOME_ROW).select("symbol", "hour_start", "outcome")


def _blob_facts(content: bytes | None):
    outcome, records = decode_blob(content)
    if records is None:
        return outcome, None, None, None
    times = (int(records["ms"].min()), int(records["ms"].max())) if len(records) else (None, None)
    return outcome, len(records), *times


def blob_facts(content: Column | str) -> Column:
    """{outcome, n_ticks, first_ms, last_ms} of a blob: times within its hour; all but the outcome null unless 'ok'."""
    return F.udf(_blob_facts, "outcome string, n_ticks long, first_ms long, last_ms long", useArrow=True)(content)


def read_blob_archive(spark: SparkSession, folder: str) -> DataFrame:
    """(path, size_bytes, content) of every hour blob below ``folder``, ``path`` being relative as in ``hour_plan``.

    Each file is read where it is decoded; how many share a task follows from their sizes.
    Spark's scans pass over files without bytes, so these are told from the names in its
    file index, which it keeps anyway: one per hour of a symbol.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{BLOB_SUFFIX}")
        .load(folder)
    )
    relative = F.regexp_extract("path", "[^/]+(?:/[^/]+){4}$", 0).alias("path")
    filled = files.select(relative, F.col("length").alias("size_bytes"), "content")
    names = spark.createDataFrame([(name,) for name in files.inputFiles()], "path string").select(relative)
    empty = names.join(filled.select("path"), "path", "left_anti")
    return filled.unionByName(empty.select("path", F.lit(0).cast("long").alias("size_bytes"), F.lit(b"").alias("content")))


def archive_audit(plan: DataFrame, archive: DataFrame) -> DataFrame:
    """What an archive (``path``, ``size_bytes``, ``content``) holds of every planned hour.

    ``state`` is 'absent', 'empty', 'broken' (corrupt or cut short) or 'ok'. Files are
    inspected before they meet the plan, so their content is never shuffled.
    """
    found = archive.select("path", "size_bytes", blob_facts("content").alias("blob"))
    outcome = F.col("blob.outcome")
    state = F.when(outcome.isNull(), "absent").when(outcome == "corrupt", "broken").otherwise(outcome)
    at = lambda ms: F.timestamp_micros(F.unix_micros("hour_start") + F.col(ms) * 1000)
    return plan.join(found, "path", "left").select(
        "symbol",
        "hour_start",
        state.alias("state"),
        "size_bytes",
        F.col("blob.n_ticks"),
        at("blob.first_ms").alias("first_ts"),
        at("blob.last_ms").alias("last_ts"),
    )


def newest_readable(blobs: DataFrame, refetches: DataFrame) -> DataFrame:
    """(symbol, hour_start, content) of every hour of either table, in the version that counts.

    That is the re-fetch with the highest ``fetch_id`` among those that can be decoded, else
    the first answer. So a worse later answer never costs an hour that had arrived. Versions
    are chosen by id before any content meets another one.
    """
    hour = ["symbol", "hour_start"]
    readable = refetches.where(blob_facts("content")["outcome"] == "ok")
    newest = readable.groupBy(*hour).agg(F.max("fetch_id").alias("fetch_id"))
    mended = refetches.join(newest, [*hour, "fetch_id"]).select(*hour, "content")
    return blobs.join(newest, hour, "left_anti").select(*hour, "content").unionByName(mended)


def missing_hours(plan: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per symbol and plan day, the ascending hours with no blob or an undecodable one.

    A blob that decodes to zero records is present.
    """
    joined = plan.join(outcomes, ["symbol", "hour_start"], "left")
    missing = F.coalesce(F.col("outcome") != "ok", F.lit(True))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), utc.utc_hour("hour_start"))
    per_day = joined.groupBy("symbol", utc.utc_date("hour_start").alias("date")).agg(
        F.coalesce(F.bit_or(F.when(missing, bit)), F.lit(0).cast("long")).alias("mask")
    )
    hours = F.filter(
        F.sequence(F.lit(0), F.lit(23)),
        lambda h: F.call_function("shiftright", F.col("mask"), h).bitwiseAND(F.lit(1)) == 1,
    )
    return per_day.select("symbol", "date", hours.alias("missing_hours"))


FETCHED = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("attempts", T.IntegerType()),
    ]
)


def http_get(timeout: float, headers: dict[str, str] | None = None) -> Callable[[str], bytes]:
    """A function that returns the body behind a URL."""

    def get(url: str) -> bytes:
        from urllib.request import Request, urlopen

        with urlopen(Request(url, headers=headers or {}), timeout=timeout) as answer:
            return answer.read()

    return get


def _answer(get: Callable[[str], bytes], url: str) -> bytes | None:
    """The body, or None for an empty one and for any failure of the request."""
    try:
        return get(url) or None
    except Exception:  # refused, timed out, cut off, malformed: the hour just hasn't arrived
        return None


def _fetch_batches(base_url: str, get: Callable[[str], bytes], attempts: int, backoff: float, pause: float):
    def run(batches):
        import time

        for batch in batches:
            urls = [f"{base_url.rstrip('/')}/{p}" for p in batch.column("path").to_pylist()]
            bodies: dict[int, bytes] = {}
            tries = dict.fromkeys(range(len(urls)), 0)
            for sweep in range(attempts):
                open_hours = [i for i in tries if i not in bodies]
                if sweep and open_hours:
                    time.sleep(backoff * 2 ** (sweep - 1))  # one wait for all hours that are still open
                for i in open_hours:
                    tries[i] += 1
                    if body := _answer(get, urls[i]):
                        bodies[i] = body
                    time.sleep(pause)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("symbol"),
                    batch.column("hour_start").cast(pa.timestamp("us", tz="UTC")),
                    batch.column("path"),
                    pa.array([bodies.get(i) for i in tries], pa.binary()),
                    pa.array(tries.values(), pa.int32()),
                ],
                names=[f.name for f in FETCHED.fields],
            )

    return run


def fetch_hours(
    plan: DataFrame,
    base_url: str,
    concurrency: int = 8,
    attempts: int = 5,
    timeout: float = 60.0,
    backoff: float = 0.8,
    pause: float = 0.05,
    headers: dict[str, str] | None = None,
    get: Callable[[str], bytes] | None = None,
) -> DataFrame:
    """Fetch every planned blob from ``base_url``; null content after ``attempts`` failures.

    ``concurrency`` partitions fetch in parallel (one request at a time each), which
    bounds the load on the feed. Each partition sweeps over its hours and then again
    over those that failed or came back empty; the waits between sweeps double and
    are shared, so hours of a closed market cost no wait of their own. ``headers``
    go with every request; ``get`` replaces the HTTP request itself. Store the
    result before decoding, so that a recomputation never downloads again.
    """
    spread = plan.select("symbol", "hour_start", "path").repartition(concurrency, "symbol", "hour_start")
    get = get or http_get(timeout, headers)
    return spread.mapInArrow(_fetch_batches(base_url, get, attempts, backoff, pause), FETCHED)


def fetch_new_hours(plan: DataFrame, ledger_dir: str, base_url: str, days_per_commit: int = 7, **fetch_options) -> DataFrame:
    """Fetch the planned hours that ``ledger_dir`` doesn't hold yet; return all that it holds of the plan.

    The ledger is a table of answers that only grows. Each few days are added on their own,
    so a stopped run loses at most the days it was at, and the next one goes on from there.
    Hours that never arrived are asked for again. ``fetch_options`` go to ``fetch_hours``.
    """
    spark = plan.sparkSession
    spark.createDataFrame([], FETCHED).write.mode("append").parquet(ledger_dir)
    ledger = lambda: spark.read.schema(FETCHED).parquet(ledger_dir).where(F.col("content").isNotNull())
    wanted = plan.join(ledger().select("symbol", "hour_start"), ["symbol", "hour_start"], "left_anti")
    first, last = wanted.agg(F.min(utc.utc_date("hour_start")), F.max(utc.utc_date("hour_start"))).first()
    while first is not None and first <= last:
        end = first + dt.timedelta(days=days_per_commit)
        day = utc.utc_date("hour_start")
        some = wanted.where((day >= F.lit(first)) & (day < F.lit(end)))
        fetch_hours(some, base_url, **fetch_options).write.mode("append").parquet(ledger_dir)
        first = end
    # Two runs at once may both have brought an hour; its answers are one hour all the same.
    return ledger().join(plan.select("symbol", "hour_start"), ["symbol", "hour_start"], "left_semi").dropDuplicates(
        ["symbol", "hour_start"]
    )
