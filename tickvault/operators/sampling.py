"""Head, tail and a seeded sample of each symbol's stored history.

``row_number() <= n`` over a per-symbol window is planned with a partial
per-task limit before the shuffle, so each task sends at most n rows per symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUES = ["timestamp_ns", "bid", "ask", "bid_volume", "ask_volume"]


def _first_n(df: DataFrame, n: int, order) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)


def head(history: DataFrame, n: int = 12) -> DataFrame:
    picked = _first_n(history, n, [F.col("row_pos").asc()])
    return picked.select("symbol", (F.col("_rn") - 1).cast("int").alias("rank"), "row_pos", *VALUES)


def tail(history: DataFrame, n: int = 12) -> DataFrame:
    """The last n rows, ranked from 0 in forward stored order."""
    picked = _first_n(history, n, [F.col("row_pos").desc()]).drop("_rn")
    w = Window.partitionBy("symbol").orderBy("row_pos")
    return picked.select(
        "symbol", (F.row_number().over(w) - 1).cast("int").alias("rank"), "row_pos", *VALUES
    )


def sample(history: DataFrame, n: int = 12, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) distinct rows per symbol, chosen by a seeded hash.

    The choice depends only on seed, symbol and row_pos, never on partitioning.
    """
    key = F.xxhash64(F.lit(seed), F.col("symbol"), F.col("row_pos"))
    picked = _first_n(history, n, [key, F.col("row_pos")])
    return picked.select("symbol", "row_pos", *VALUES)
