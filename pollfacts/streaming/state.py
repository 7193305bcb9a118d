"""Facts of a stream that are kept current by recounting the keys each batch touches.

Exact distinct counts need every session id seen so far.  A state store would hold
them in the executors for good, so memory would grow with the history.  Here they
are Parquet rows in the shared folder: a batch stores its rows, and the facts of its
keys are counted again from all stored rows of those keys, in ordinary
aggregations that can spill.

Rows and facts are written under the batch's number in overwrite mode, so a
replayed batch replaces what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollfacts.sources.storage import DeltaLog


def rows_of_keys(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose keys occur in ``wanted``; NULLs compare equal."""
    wanted = wanted.select(*[F.col(k).alias(f"_wanted_{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_wanted_{k}")) for k in keys])
    return rows.join(wanted, same, "left_semi")


def newest_per_key(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """A fold that keeps, per key, the row of the newest batch (``_v``)."""

    def fold(facts: DataFrame) -> DataFrame:
        values = F.struct("_v", *[c for c in facts.columns if c not in ("_v", *keys)])
        return facts.groupBy(*keys).agg(F.max(values).alias("_newest")).select(*keys, "_newest.*")

    return fold


class RecountedFacts:
    """A sink for micro-batches that stores their rows and updates the facts of the keys they touch.

    ``recount(rows, touched)`` returns the facts, one row per ``fact_keys``, of stored rows that are complete for the
    keys in ``touched``; for the first batch ``touched`` is None and the rows are all there are.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        recount: Callable[[DataFrame, DataFrame | None], DataFrame],
        fact_keys: Sequence[str] | None = None,
    ):
        self.spark, self.keys, self.recount = spark, keys, recount
        self.rows_path = f"{root}/rows"
        self.facts = DeltaLog(spark, f"{root}/facts", newest_per_key(fact_keys or keys))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.rows_path}/batch={batch_id}")
        schema = T.StructType([*batch.schema]).add("batch", "long")
        stored = self.spark.read.schema(schema).parquet(self.rows_path)
        rows, touched = stored.where(F.col("batch") <= batch_id), None
        if batch_id > 0:
            touched = rows.where(F.col("batch") == batch_id).select(*self.keys).distinct()
            rows = rows_of_keys(rows, touched, self.keys)
        self.facts.append(self.recount(rows.drop("batch"), touched).withColumn("_v", F.lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        """The facts over every batch so far."""
        return self.facts.read().drop("_v")
