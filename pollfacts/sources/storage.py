"""Shared storage for materialised tables: the cluster's checkpoint folder and versioned tables.

Jobs that keep state between runs (upserts, stream sinks) or cut lineage
write Parquet tables into the shared folder the cluster names in
``spark.checkpoint.dir``.  Only in local mode, where every executor shares
the driver's disk, is a scratch folder made when that setting is unset.

A :class:`VersionedTable` never rewrites a folder it may be reading: each
change writes a complete new version next to the old ones and publishes it
with a marker file, so a stop at any point leaves the last published version
intact and a rerun produces the same result.

A :class:`DeltaLog` keeps facts that change a little at a time: each change
appends only its own delta rows under its batch number (rewriting that batch
on a replay), reads fold the deltas, and a periodic compaction writes the
folded facts as a new base version.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), also set for ``DataFrame.checkpoint``.

    When unset in local mode, a scratch folder is made and becomes the
    session's checkpoint folder; on a cluster an unset folder is an error.
    """
    context = spark.sparkContext
    path = spark.conf.get(_CHECKPOINT_CONF, None)
    if path:
        if not context.getCheckpointDir():
            context.setCheckpointDir(path)
        return path.rstrip("/")
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise RuntimeError(f"{_CHECKPOINT_CONF} must name a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="pollfacts-"))
    return context.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused location under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str):
    """The path and its file system as Hadoop resolves them, so that a path without a scheme
    means the cluster's default file system here just as it does in Spark's readers and writers."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the file system that Spark would read it from."""
    target, fs = hadoop_path(spark, path)
    return fs.exists(target)


class VersionedTable:
    """A Parquet table whose versions are written side by side under ``root``.

    ``write`` stores a new complete version; ``read`` returns the newest
    published one.  Version folders are named ``v00000001`` and published by a
    ``_PUBLISHED`` marker written after Spark's commit.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def published_versions(self) -> list[int]:
        root, fs = hadoop_path(self.spark, self.root)
        if not fs.exists(root):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(root)]
        return sorted(
            int(name[1:])
            for name in names
            if name.startswith("v") and path_exists(self.spark, f"{self.root}/{name}/_PUBLISHED")
        )

    def latest_version(self) -> int | None:
        versions = self.published_versions()
        return versions[-1] if versions else None

    def exists(self) -> bool:
        return self.latest_version() is not None

    def read(self, version: int | None = None) -> DataFrame:
        v = self.latest_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        return self.spark.read.parquet(self._path(v))

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new version (or as ``version``, replacing an unpublished attempt)."""
        if version is None:
            latest = self.latest_version()
            version = 1 if latest is None else latest + 1
        path = self._path(version)
        df.write.mode("overwrite").parquet(path)
        self._publish(path)
        return version

    def _publish(self, path: str) -> None:
        marker, fs = hadoop_path(self.spark, f"{path}/_PUBLISHED")
        fs.create(marker, True).close()


_AGG = {"sum": F.sum, "min": F.min, "max": F.max}


def fold_by(keys: Sequence[str], how: Mapping[str, str]) -> Callable[[DataFrame], DataFrame]:
    """A fold that sums, or takes the least or greatest of, each column per key."""

    def fold(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*[_AGG[h](c).alias(c) for c, h in how.items()])

    return fold


class DeltaLog:
    """Facts as a compacted base plus an append-only log of per-batch deltas, folded on read.

    ``fold`` must be associative and idempotent on already folded rows, so
    folding the base together with newer deltas gives the facts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fold: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fold = fold
        self.compact_every = compact_every
        self.base = VersionedTable(spark, f"{self.root}/base")
        self.log = f"{self.root}/log"

    def append(self, deltas: DataFrame, batch_id: int) -> None:
        deltas.write.mode("overwrite").parquet(f"{self.log}/batch={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            self.base.write(self.read(upto=batch_id), batch_id + 1)

    def next_batch_id(self) -> int:
        """One more than the newest batch in the log or base; 0 for an empty log."""
        ids = [v - 1 for v in self.base.published_versions()]
        if path_exists(self.spark, self.log):
            newest = self.spark.read.parquet(self.log).select(F.max("batch")).first()[0]
            if newest is not None:
                ids.append(newest)
        return max(ids) + 1 if ids else 0

    def read(self, upto: int | None = None) -> DataFrame:
        """The folded facts over every batch so far (or over batches up to ``upto``)."""
        versions = [v for v in self.base.published_versions() if upto is None or v <= upto + 1]
        start = versions[-1] if versions else 0
        parts = [self.base.read(start)] if start else []
        if path_exists(self.spark, self.log):
            cond = F.col("batch") >= F.lit(start)
            if upto is not None:
                cond = cond & (F.col("batch") <= F.lit(upto))
            parts.append(self.spark.read.parquet(self.log).where(cond).drop("batch"))
        if not parts:
            raise FileNotFoundError(f"no facts under {self.root}")
        merged = parts[0]
        for part in parts[1:]:
            merged = merged.unionByName(part)
        return self.fold(merged)
