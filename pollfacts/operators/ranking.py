"""Numbering the rows of each key in order, however many rows one key has.

``row_number`` needs all rows of a key in one task.  Here the rows are sorted into ranges of key *and* order
instead, so that a large key spreads over many ranges.  A row's place is its place within its range plus
the rows that the same key has in earlier ranges; those come from one small row per key and range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollfacts.sources.storage import scratch_path


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Every row of ``df`` with ``position``, from 0 within its key, and ``key_rows``, the number of rows of the key.

    Rows are ordered by ``order``, ascending, NULLs first and text by code point; NULL is a key like any other.  Only
    rows that tie in all of ``order`` can change places between runs.  The sorted rows are written to the shared
    folder once, so that the numbers stay the same however often the result is read.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "numbered")
    sort = [F.col(c).asc_nulls_first() for c in (*keys, *order)]
    sorted_rows = df.repartitionByRange(*sort).sortWithinPartitions(*sort)
    sorted_rows.withColumns({"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}).write.parquet(path)
    rows = spark.read.parquet(path)

    of_key = Window.partitionBy(*keys)
    earlier = of_key.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        rows.groupBy(*keys, "_range")
        .agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
        .select(
            *[F.col(k).alias(f"_key{n}") for n, k in enumerate(keys)],
            F.col("_range").alias("_same_range"),
            (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
            F.sum("_rows").over(of_key).alias("key_rows"),
        )
    )
    same = F.col("_range") == F.col("_same_range")
    for n, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_key{n}"))
    position = (F.col("_row") + F.col("_shift")).alias("position")
    return rows.join(ranges, same).select(*df.columns, position, "key_rows")
