"""Distributed row numbering agrees with a plain window, whatever the partitioning."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tickvault.operators.ordinal import number_rows


def test_matches_window_with_hot_group(spark):
    # One group holds most rows and spans many range partitions.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 7).cast("string"))).alias("g"),
        (F.col("id") * 7919 % 20011).alias("k"),
        F.col("id"),
    )
    got = number_rows(df, ["g"], [F.col("k").asc(), F.col("id").asc()], "pos", num_partitions=13)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("k", "id")) - 1)
    diff = got.select("g", "id", "pos").exceptAll(want.select("g", "id", "pos"))
    assert diff.count() == 0
    assert got.count() == 20000


def test_positions_are_a_permutation(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), F.rand(7).alias("k"))
    got = number_rows(df, ["g"], [F.col("k")], "pos", num_partitions=5)
    per = got.groupBy("g").agg(F.count("*").alias("n"), F.min("pos").alias("lo"), F.max("pos").alias("hi"), F.count_distinct("pos").alias("d"))
    for r in per.collect():
        assert (r.lo, r.hi, r.d) == (0, r.n - 1, r.n)
