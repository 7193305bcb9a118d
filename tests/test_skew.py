"""Buckets of a hot key hold about the row budget, however its rows lie in time."""

from __future__ import annotations

from pyspark.sql import functions as F

from pollfacts.operators.skew import split_by_time


def test_burst_and_stray_date(spark):
    # One row long before all others, and nine tenths of the rest within a short burst.
    t = F.when(F.col("id") == 0, -(10**15)).when(F.col("id") % 10 == 0, F.col("id") * 10**9).otherwise(5 * 10**12 + F.col("id"))
    rows = spark.range(20_000).select(F.lit(1).alias("key"), t.cast("long").alias("t"))
    cold = spark.range(50).select(F.lit(2).alias("key"), F.col("id").alias("t"))
    split, any_hot = split_by_time(rows.unionByName(cold), ["key"], "t", 1_000)
    assert any_hot
    buckets = split.groupBy("key", "_bucket").agg(F.count("*").alias("n"), F.min("t").alias("a"), F.max("t").alias("b"))
    hot = sorted(buckets.where("key = 1").collect(), key=lambda r: r._bucket)
    assert max(r.n for r in hot) <= 2_000 and len(hot) >= 15
    assert all(x.b < y.a for x, y in zip(hot, hot[1:], strict=False))
    assert buckets.where("key = 2").count() == 1


def test_buckets_follow_the_number_of_rows(spark):
    rows = spark.range(6_000).select(F.lit(1).alias("key"), F.col("id").alias("t"))
    split, _ = split_by_time(rows, ["key"], "t", 2)
    sizes = [r["count"] for r in split.groupBy("_bucket").count().collect()]
    assert len(sizes) > 2_500 and max(sizes) <= 4
