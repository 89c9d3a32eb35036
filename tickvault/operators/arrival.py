"""Arrival-order check: do a day's timestamps, taken in seq order, never go back?

A ``lag`` over a whole day would put a hot day in one task. Rows are cut into
chunks of at most ``chunk_seqs`` consecutive seq values. Breaks inside a chunk
come from a ``lag`` over that chunk; breaks between chunks compare each chunk's
first timestamp with the previous non-empty chunk's last one, over the small
per-chunk table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.utc import floor_div
from .cleaning import DAY_KEY

DEFAULT_CHUNK_SEQS = 1 << 20


def arrival_breaks(clean: DataFrame, chunk_seqs: int = DEFAULT_CHUNK_SEQS) -> DataFrame:
    """Per (symbol, file_date): ``n_unsorted``, the order breaks plus null timestamps."""
    seq = F.col("seq")
    chunked = clean.select(
        *DAY_KEY, "seq", "timestamp_utc", floor_div(seq, chunk_seqs).alias("_chunk")
    )
    in_chunk = Window.partitionBy(*DAY_KEY, "_chunk").orderBy("seq")
    prev = F.lag("timestamp_utc").over(in_chunk)
    rows = chunked.select(
        *DAY_KEY, "_chunk", "seq", "timestamp_utc", F.coalesce(prev > F.col("timestamp_utc"), F.lit(False)).alias("_brk")
    )
    chunks = rows.groupBy(*DAY_KEY, "_chunk").agg(
        F.count_if("_brk").alias("_inner"),
        F.count_if(F.col("timestamp_utc").isNull()).alias("_nulls"),
        F.min_by("timestamp_utc", "seq").alias("_first"),
        F.max_by("timestamp_utc", "seq").alias("_last"),
    )
    across = Window.partitionBy(*DAY_KEY).orderBy("_chunk")
    edges = chunks.withColumn(
        "_edge", F.coalesce(F.lag("_last").over(across) > F.col("_first"), F.lit(False)).cast("long")
    )
    return edges.groupBy(*DAY_KEY).agg(
        (F.sum("_inner") + F.sum("_nulls") + F.sum("_edge")).alias("n_unsorted")
    )
