"""Dense 0-based row numbers within groups, without putting a group in one task.

``Window.partitionBy(group).orderBy(...)`` with ``row_number`` sends every row of
a group to one task. A symbol can hold a third of all ticks, so positions across
a symbol's history (or a hot day) are computed the way a range shuffle allows:

1. Range-partition on (group, order) and sort within partitions. Spark samples
   the keys, so a hot group is split over many partitions, in order.
2. Write the rows with ``monotonically_increasing_id``, which numbers those of each
   partition in order. The copy cuts the lineage, so all later reads see the same ids.
3. Each run of one group in one partition starts at its smallest id, less the rows
   that the group has in earlier partitions. A row's number is its distance from there.

The table of runs has a row per group and partition border. It is written too, so that
Spark knows its size and broadcasts it only while it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir, target_partitions

#: monotonically_increasing_id keeps the partition above its low 33 bits.
_PARTITION_SHIFT = 33


def number_rows(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    out_col: str = "position",
    num_partitions: int | None = None,
    ranged: bool = False,
) -> DataFrame:
    """``df`` plus ``out_col``: the 0-based rank of each row in its group by ``order``.

    ``order`` must make rows unique within a group, up to equal rows, so the numbering
    is deterministic. Null group values form a group like others. ``ranged`` says that
    the partitions of ``df`` already are ranges of the group and the order, in that order.

    The result is read from files that each hold one such range, so it can be written by
    group without another shuffle.
    """
    spark = df.sparkSession
    sort_keys = [F.col(c) for c in group_cols] + list(order)
    in_ranges = df if ranged else df.repartitionByRange(num_partitions or target_partitions(spark), *sort_keys)
    numbered = in_ranges.sortWithinPartitions(*sort_keys).withColumn("_id", F.monotonically_increasing_id())
    staged = new_work_dir(spark, "numbering")
    numbered.write.parquet(f"{staged}/rows")
    rows = spark.read.schema(numbered.schema).parquet(f"{staged}/rows")
    rows = rows.withColumn("_part", F.shiftright("_id", _PARTITION_SHIFT))

    keys = [F.col(c).alias(f"_key{i}") for i, c in enumerate(group_cols)]
    key_names = [f"_key{i}" for i in range(len(group_cols))]
    runs = rows.groupBy(F.col("_part").alias("_run"), *keys).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*key_names).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_start", F.col("_first") - F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    runs.select("_run", *key_names, "_start").write.parquet(f"{staged}/runs")
    runs = spark.read.parquet(f"{staged}/runs")

    same_run = F.col("_part") == F.col("_run")
    for c, key in zip(group_cols, key_names):
        same_run &= F.col(c).eqNullSafe(F.col(key))
    return rows.join(runs, same_run).select(*df.columns, (F.col("_id") - F.col("_start")).alias(out_col))
