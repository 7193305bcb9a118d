"""Splitting hot keys so that no single task holds an unbounded group.

Polling data is skewed: a monitoring transaction polled all year at one
terminal can hold a large share of all sessions.  Window partitions cannot be
split by Spark's adaptive skew handling, and an outer join cannot split its
non-preserved side, so the jobs split hot keys themselves:

* :func:`hot_keys` finds the keys holding more than ``rows_per_split`` rows.  At
  most ``total_rows / rows_per_split`` keys can qualify.  Rows are first counted
  by a fixed number of hash bins, and by key only in bins that hold so many rows,
  so that the search hardly shuffles anything however many keys there are.
* :func:`split_by_time` cuts each hot key's time line at quantiles, into contiguous
  buckets of about ``rows_per_split`` rows, for running (as-of) computations.
* :func:`salt_hot_keys` spreads a hot key's rows over ``rows / rows_per_split``
  salts, and replicates the other join side once per salt, for joins whose
  output is aggregated afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollfacts.sources.storage import scratch_path

# Target number of rows per bucket or salt of a hot key.
ROWS_PER_SPLIT = 1_000_000
# Least number of time quantiles kept per hot key; buckets are made of whole steps between them.
STEPS = 1000
# Hash bins in which rows are counted before keys are.
BINS = 8192


def _frequent(df: DataFrame, value: str, rows_per_split: int) -> Column | None:
    """Whether ``value``, a whole number, occurs on more than ``rows_per_split`` rows; None when no value does."""
    counts = df.groupBy(F.expr(value).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    found = [str(row[0]) for row in counts.where(F.col("_rows") > F.lit(rows_per_split)).select("_value").collect()]
    return F.expr(f"{value} IN ({', '.join(found)})") if found else None


def _in_full_bin(df: DataFrame, keys: Sequence[str], rows_per_split: int) -> Column | None:
    """Whether a row's hash bin holds enough rows for a hot key; None when no bin does."""
    return _frequent(df, f"pmod(xxhash64({', '.join(keys)}), {BINS})", rows_per_split)


def is_hot(df: DataFrame, keys: Sequence[str], rows_per_split: int = ROWS_PER_SPLIT) -> Column | None:
    """Whether a row's key has more than ``rows_per_split`` rows, NULL being a key like any other; None when no key has.

    Keys are told apart by their hash, so a rare collision can make a small key count as hot.
    """
    full = _in_full_bin(df, keys, rows_per_split)
    return None if full is None else _frequent(df.where(full), f"xxhash64({', '.join(keys)})", rows_per_split)


def hot_keys(df: DataFrame, keys: Sequence[str], rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame | None:
    """Keys with more than ``rows_per_split`` rows, and their number of rows as ``_rows``; None if there can't be any."""
    full = _in_full_bin(df, keys, rows_per_split)
    if full is None:
        return None
    counts = df.where(full).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") > F.lit(rows_per_split))


def materialized_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    rows_per_split: int = ROWS_PER_SPLIT,
    time_col: str | None = None,
) -> DataFrame | None:
    """:func:`hot_keys`, computed once and written to the shared folder; None when no key is hot.

    With ``time_col`` the column ``_steps`` holds the quantiles of each hot key's times, at least as many as the
    largest key needs buckets.  A small
    Parquet table in ``spark.checkpoint.dir`` cuts the lineage, so every later use reads the table, and
    the caller can skip the splitting machinery when nothing is hot.
    """
    spark = df.sparkSession
    found = hot_keys(df, keys, rows_per_split)
    if found is None:
        return None
    path = scratch_path(spark, "hot-keys")
    found.write.parquet(path)
    hot = spark.read.parquet(path)
    if hot.isEmpty():
        return None
    if time_col is None:
        return hot
    return _with_steps(df, hot, keys, rows_per_split, time_col)


def _with_steps(df: DataFrame, hot: DataFrame, keys: Sequence[str], rows_per_split: int, time_col: str) -> DataFrame:
    """The hot keys with the quantiles of their times as ``_steps``, written to the shared folder."""
    n = max(STEPS, ceil(hot.agg(F.max("_rows")).first()[0] / rows_per_split))
    shares = [i / n for i in range(1, n + 1)]
    steps = F.percentile_approx(time_col, shares, 10 * n).alias("_steps")
    path = scratch_path(df.sparkSession, "hot-key-steps")
    df.join(hot, list(keys)).groupBy(*keys, "_rows").agg(steps).write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Marks "compute the hot keys from the input" for callers that may pass a precomputed table.
COMPUTE = "compute"


def split_by_time(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    rows_per_split: int = ROWS_PER_SPLIT,
    hot: DataFrame | None | str = COMPUTE,
) -> tuple[DataFrame, bool]:
    """Add ``_split`` (the key is hot) and ``_bucket`` (a contiguous time bucket of the key).

    ``time_col`` must be a long (such as epoch microseconds).  Cold keys get
    bucket 0.  Buckets of a hot key are ordered in time, so a running value
    over the key equals the running value inside the bucket combined with a
    carry from the earlier buckets.  Returns the frame and whether any key
    was split.

    ``hot`` may be a table from :func:`materialized_hot_keys` computed once
    for several jobs over the same rows (or None for none); splitting never
    changes results, so statistics of a similar input serve as well.

    The input is computed once to look for hot keys and once for the result.  Hot keys need further
    passes (their quantiles, the carries between buckets), so the input is then written first.
    """
    if isinstance(hot, str):
        hot = materialized_hot_keys(df, keys, rows_per_split)
        if hot is not None:
            path = scratch_path(df.sparkSession, "time-line")
            df.write.parquet(path)
            df = df.sparkSession.read.parquet(path)
            hot = _with_steps(df, hot, keys, rows_per_split, time_col)
    if hot is None:
        return df.withColumn("_split", F.lit(False)).withColumn("_bucket", F.lit(0).cast("long")), False
    every = F.greatest(F.lit(1), F.floor(F.size("_steps") * F.lit(float(rows_per_split)) / F.col("_rows"))).cast("int")
    cuts = F.filter("_steps", lambda t, i: (i + 1) % every == 0)
    out = df.join(hot.select(*keys, cuts.alias("_cuts")), list(keys), "left")
    passed = F.size(F.filter("_cuts", lambda t: t < F.col(time_col)))
    split = F.col("_cuts").isNotNull()
    bucket = F.when(split, passed).otherwise(F.lit(0)).cast("long")
    return out.withColumn("_split", split).withColumn("_bucket", bucket).drop("_cuts"), True


def gather(line: DataFrame, keys: Sequence[str], split: bool) -> DataFrame:
    """Bring the rows of each key, or of each bucket of a split key, into one task.

    Called on the narrow rows of :func:`split_by_time`, it lets the aggregations and windows that follow, which add
    columns, work without another shuffle.
    """
    return line.repartition(*keys, *(["_split", "_bucket"] if split else []))


def deal(rows: DataFrame, *keys: str) -> DataFrame:
    """Bring the rows of each key into one task, for exact counts of many small groups.

    Rows that compress well would otherwise be merged into few large tasks, whose groups need much memory.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def salt_hot_keys(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str | Column],
    rows_per_split: int = ROWS_PER_SPLIT,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both join sides, and ``_hot`` to ``small``.

    Rows of ``big`` with a hot key get a salt from a hash of ``salt_by``; rows of
    ``small`` with that key are repeated once per salt.  Equal ``salt_by``
    values always share a salt, so distinct counts over them stay exact when
    summed over salts.  Cold keys get salt 0 and no repetition; when no key
    is hot, both sides are returned with constant columns and no extra join.
    """
    hot = materialized_hot_keys(big, keys, rows_per_split)
    if hot is None:
        return (
            big.withColumn("_salt", F.lit(0)),
            small.withColumn("_hot", F.lit(False)).withColumn("_salt", F.lit(0)),
        )
    hot = hot.select(
        *keys,
        F.ceil(F.col("_rows") / F.lit(float(rows_per_split))).cast("int").alias("_salts"),
    )
    salted_big = big.join(hot, list(keys), "left").withColumn(
        "_salt",
        F.when(
            F.col("_salts").isNotNull(),
            F.pmod(F.xxhash64(*salt_by), F.col("_salts").cast("long")).cast("int"),
        ).otherwise(F.lit(0)),
    ).drop("_salts")
    salted_small = (
        small.join(hot, list(keys), "left")
        .withColumn("_hot", F.col("_salts").isNotNull())
        .withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - F.lit(1)))
        )
        .drop("_salts")
    )
    return salted_big, salted_small
