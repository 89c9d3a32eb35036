"""Connected components of a link table by alternating star contractions.

Each round hangs the larger neighbours of every node on the smallest one it sees,
then does the same with its smaller neighbours. Minima are aggregated map-side
and joined back, so no node's neighbours are gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stage


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("_low"))
    low = F.least("a", "_low")
    return (
        both.join(lowest, "a").where((F.col("b") > F.col("a")) & (low != F.col("b"))).select(F.col("b").alias("a"), low.alias("b"))
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Links point from the larger node ``a`` to the smaller node ``b``."""
    lowest = links.groupBy("a").agg(F.min("b").alias("_low"))
    moved = links.join(lowest, "a").where(F.col("b") != F.col("_low")).select(F.col("b").alias("a"), F.col("_low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("_low").alias("b"))).distinct()


def _state(links: DataFrame):
    return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link; ``root`` is the smallest node reachable.

    ``links`` holds columns ``a`` and ``b`` of one orderable type. Self links and
    nulls are ignored; an empty table gives an empty result.
    """
    links = stage(
        links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    state = _state(links)
    while state[0]:
        links = stage(_small_star(_large_star(links)), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
