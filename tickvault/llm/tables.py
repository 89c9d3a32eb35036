"""Reading the text tables and staging intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir, table_path, target_partitions

__all__ = ["read_table", "numbered_columns", "stage", "text_bytes", "target_partitions"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stage(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    The copy cuts the lineage, survives lost executors, and tells Spark its size,
    so later joins broadcast it only when it is small.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered_columns(df: DataFrame, column: str) -> tuple[DataFrame, str]:
    """``df`` with its columns named c0, c1, ..., so that added ones can't clash, and the new name of ``column``."""
    names = [f"c{i}" for i in range(len(df.columns))]
    return df.toDF(*names), names[df.columns.index(column)]


def text_bytes(column: str):
    """A text column as UTF-8 bytes; null counts as empty text."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))
