"""Daily tick files: one file per symbol and filed day.

A daily file is named ``{symbol}_{YYYY-MM-DD}_ticks_utc.parquet``; its rows are
filed under that day whatever their timestamps say. Other files in the folder
(such as ``.tmp`` leftovers of interrupted writes) are not daily files.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..workers import ship_with_job

ship_with_job(__name__)

DAILY_SUFFIX = "_ticks_utc.parquet"
_FILE_VALUES = list(schemas.QUOTE_VALUES)
_LISTING = [field.name for field in schemas.QUOTE_TICKS]
DAILY_COLUMNS = ["symbol", "file_date", "seq"] + schemas.QUOTE_VALUES


def filed_day(symbol: Column, file_name: Column) -> Column:
    """The day a file is filed under, or null when it is not a daily file of ``symbol``.

    The name must be exactly the symbol, ``_``, a valid ``YYYY-MM-DD`` date and
    the suffix: case-sensitive, with nothing before, after or in between.
    """
    middle = F.substring(file_name, F.length(symbol) + 2, 10)
    exact = file_name == F.concat(symbol, F.lit("_"), middle, F.lit(DAILY_SUFFIX))
    shaped = middle.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(exact & shaped, middle.try_cast("date"))


def read_dailies(quote_ticks: DataFrame) -> DataFrame:
    """Daily rows of a tick listing that names each row's file in ``source_file``.

    Rows of other files are dropped; values are unchanged.
    """
    day = filed_day(F.col("symbol"), F.col("source_file"))
    return quote_ticks.select(
        "symbol",
        day.alias("file_date"),
        "seq",
        *schemas.QUOTE_VALUES,
    ).where(F.col("file_date").isNotNull())


def _in_microseconds(times: pa.Array) -> pa.Array:
    """Stored times as microseconds, whatever unit the file's own schema declares."""
    declared = times.type
    if not pa.types.is_timestamp(declared):
        raise ValueError(f"a day file stores timestamp_utc as {declared}, not as a timestamp")
    if declared.unit == "ns":
        # Floored, so that instants before 1970 don't move to the next microsecond.
        times = times.cast(pa.int64())
        times = pc.divide(pc.if_else(pc.less(times, 0), pc.subtract(times, 999), times), 1000)
    return times.cast(pa.timestamp("us")).cast(pa.int64()).cast(pa.timestamp("us", tz="UTC"))


def _read_files(batches):
    for batch in batches:
        for symbol, name, content in zip(*(batch.column(c) for c in ("symbol", "source_file", "content"))):
            first = 0
            for part in pq.ParquetFile(pa.py_buffer(content.as_buffer())).iter_batches(columns=_FILE_VALUES):
                n = part.num_rows
                values = [part.column(c).cast(pa.float64()) for c in _FILE_VALUES if c != "timestamp_utc"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([symbol.as_py()] * n, pa.string()),
                        pa.array([name.as_py()] * n, pa.string()),
                        pa.array(range(first, first + n), pa.int64()),
                        _in_microseconds(part.column("timestamp_utc")),
                        *values,
                    ],
                    names=_LISTING,
                )
                first += n


def read_daily_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows straight from a folder of per-symbol daily Parquet files.

    ``folder`` holds one sub-folder per symbol. The file name gives the filed day;
    ``seq`` is the row's position in its file. Each file's own schema says whether its
    times are in nano-, micro- or milliseconds, so files of several tools can lie side by
    side. Spark reads one unit per scan only, hence the files are opened in the tasks;
    a day of one symbol is small, and how many files share a task follows from their sizes.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{DAILY_SUFFIX}")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    parts = F.split("path", "/")
    named = files.select(F.element_at(parts, -2).alias("symbol"), F.element_at(parts, -1).alias("source_file"), "content")
    named = named.where(filed_day(F.col("symbol"), F.col("source_file")).isNotNull())
    return read_dailies(named.mapInArrow(_read_files, schemas.QUOTE_TICKS))


def read_dailies_from(daily: DataFrame, from_date) -> DataFrame:
    """Daily rows filed on or after ``from_date``; fails when there are none.

    On a date-partitioned store the filter prunes whole day folders.
    """
    picked = daily.where(F.col("file_date") >= F.to_date(F.lit(str(from_date))))
    if picked.select("file_date").limit(1).count() == 0:
        raise ValueError(f"no daily file is filed on or after {from_date}")
    return picked
