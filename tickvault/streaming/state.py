"""What streaming jobs keep between batches.

Everything a batch writes lies in folders named for the batch, so a batch that runs
again after a failure replaces its own output. Batches read little of what came before:

- Tables of one row per key are kept as versions (``write_version``). Every
  ``BATCHES_PER_GENERATION`` batches the current rows start a new generation, and older
  generations are not read again.
- Tables of many rows per symbol and day are replaced a day at a time (``replace_days``).
  A small table of versions names the batch whose rows count for each day.
- ``listed_days`` stores the days that a batch touches, so that Spark reads only these
  partitions of a log.

Nothing is deleted here. Older generations and replaced days can be removed while no
stream runs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.storage import write_partitioned

BATCHES_PER_GENERATION = 20


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one batch's rows; a replay of the batch replaces them."""
    df.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")


def latest(versions: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the newest batch for every key."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return versions.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch")


def _generation_dir(out_dir: str, generation: int) -> str:
    return f"{out_dir}/generation={generation}"


def write_version(df: DataFrame, out_dir: str, batch_id: int, keys: list[str]) -> DataFrame:
    """Write a batch's rows, at most one per key, over earlier rows of these keys; return all current rows."""
    spark = df.sparkSession
    generation, within = divmod(batch_id, BATCHES_PER_GENERATION)
    folder = _generation_dir(out_dir, generation)
    if generation and not within:
        before = latest(spark.read.parquet(_generation_dir(out_dir, generation - 1)), keys)
        write_batch(before, folder, batch_id - 1)
    write_batch(df, folder, batch_id)
    return latest(spark.read.parquet(folder), keys)


def current(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The current rows of a table written by ``write_version``."""
    names = spark.read.parquet(out_dir).inputFiles()
    generation = max(int(re.search(r"/generation=(\d+)/", name)[1]) for name in names)
    return latest(spark.read.parquet(_generation_dir(out_dir, generation)), keys)


def listed_days(days: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """``days`` of one batch, stored and read back.

    Their known size lets Spark broadcast them, and the filter on the batch tells it that
    a join with them is worth pruning the other side's partitions for.
    """
    write_batch(days, out_dir, batch_id)
    stored = days.sparkSession.read.option("basePath", out_dir).parquet(f"{out_dir}/batch={batch_id}")
    return stored.where(F.col("batch") == batch_id).drop("batch")


def replace_days(rows: DataFrame, days: DataFrame, out_dir: str, batch_id: int, ranged: bool = False) -> None:
    """Make ``rows`` (with ``symbol``, ``day``, ``ts_second``) all there is for ``days`` (``symbol``, ``day``).

    ``ranged`` says that the rows lie in ranges of symbol and second, as fresh bars do.
    """
    version = F.lit(batch_id).cast("long")
    versioned = rows.withColumn("version", version)
    write_partitioned(versioned, f"{out_dir}/rows", ["symbol", "day", "version"], ["ts_second"], ranged=ranged)
    write_version(days.withColumn("version", version), f"{out_dir}/days", batch_id, ["symbol", "day"])


def replaced_days(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The rows that count for each day; ``schema`` includes ``symbol`` and ``day``."""
    days = current(spark, f"{out_dir}/days", ["symbol", "day"])
    rows = spark.read.schema(f"{schema}, version long").parquet(f"{out_dir}/rows")
    return rows.join(days, ["symbol", "day", "version"], "left_semi").drop("version", "day")
