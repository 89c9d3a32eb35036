"""Approximate spread quantiles stay within their rank error of the exact ranks."""

from pyspark.sql import functions as F

from tickvault.functions.floats import is_finite
from tickvault.operators.bars import spread_quantiles
from tickvault.operators.cleaning import dedup_ticks
from tickvault.plans import common


def test_ranks_within_bound(spark, odd):
    clean = dedup_ticks(common.daily_rows(spark, odd))
    q = spread_quantiles(clean)
    spreads = clean.select("symbol", F.col("file_date").alias("date"), (F.col("ask") - F.col("bid")).alias("s")).where(
        is_finite("s")
    )
    joined = spreads.join(q, ["symbol", "date"])
    ranks = joined.groupBy("symbol", "date", "n_spreads", "p50", "p99").agg(
        F.count_if(F.col("s") < F.col("p50")).alias("lt50"),
        F.count_if(F.col("s") <= F.col("p50")).alias("le50"),
        F.count_if(F.col("s") < F.col("p99")).alias("lt99"),
        F.count_if(F.col("s") <= F.col("p99")).alias("le99"),
        F.count(F.lit(1)).alias("n"),
    ).collect()
    assert ranks
    for r in ranks:
        assert r.n == r.n_spreads
        for lt, le, qq in ((r.lt50, r.le50, 0.5), (r.lt99, r.le99, 0.99)):
            # Some rank in [lt + 1, le] is within 0.01 n + 1 of q n.
            lo, hi = lt + 1, le
            target = qq * r.n
            nearest = min(max(target, lo), hi)
            assert le >= lo and abs(nearest - target) <= 0.01 * r.n + 1
