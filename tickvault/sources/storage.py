"""Writing tick tables: day partitions, combined datasets and read-back checks.

Writes always go to a path the job does not read from. Day partitions are
replaced one by one (dynamic partition overwrite), so writing some days leaves
every other stored day untouched.
"""

from __future__ import annotations

from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import target_partitions


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def one_range_per_task(spark: SparkSession):
    """While this lasts, each task reads one file of numbered rows, which holds one range.

    Otherwise Spark packs files together, more of them the larger the table is, and a task
    sorts all their rows at once. A file whose opening counts as a full task stays alone.
    """
    full = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return session_setting(spark, "spark.sql.files.openCostInBytes", full)


def in_ranges(df: DataFrame, keys: list[str], counter: Observation | None = None, ranged: bool = False) -> DataFrame:
    """``df`` split into sorted ranges of ``keys`` for writing.

    ``counter`` counts the rows behind the exchange: the exchange reads its input twice to
    find the ranges, and only the writing tasks see each row once. ``ranged`` says that the
    rows already lie in ranges, as numbered rows do, and only need sorting.
    """
    ranges = df if ranged else df.repartitionByRange(target_partitions(df.sparkSession), *keys)
    return counted(ranges, counter).sortWithinPartitions(*keys)


def counted(df: DataFrame, counter: Observation | None) -> DataFrame:
    """``df`` whose rows ``counter`` counts, as ``rows``, while they are written."""
    return df.observe(counter, F.count(F.lit(1)).alias("rows")) if counter else df


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    order_cols: list[str] | None = None,
    counter: Observation | None = None,
    ranged: bool = False,
    numbered: bool = False,
) -> None:
    """Write ``df`` under ``path``, replacing only the partitions it holds rows for.

    With ``order_cols`` the rows are first range-partitioned on (partition
    columns, order columns): each task writes a contiguous run of partitions, so
    a partition gets a few files rather than one per task, and a hot partition is
    still split over several tasks because the order columns break its range.
    Rows that already lie in such ranges (``ranged``) are not moved again, nor are those of
    ``number_rows`` (``numbered``), which are written range by range. Timestamps are
    stored as TIMESTAMP_MICROS, the precision of the data. ``counter`` counts the rows written.
    """
    spark = df.sparkSession
    df = in_ranges(df, [*partition_cols, *order_cols], counter, ranged or numbered) if order_cols else counted(df, counter)
    reading = one_range_per_task(spark) if numbered else nullcontext()
    with reading, session_setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .parquet(path)
        )


def reconcile(name: str, expected: int, actual: int, fail: bool = True) -> bool:
    """Compare two row counts; raise (or only warn) on a mismatch."""
    if expected != actual:
        msg = f"{name}: row count mismatch, expected {expected}, found {actual}"
        if fail:
            raise RuntimeError(msg)
        import warnings

        warnings.warn(msg, stacklevel=2)
        return False
    return True
