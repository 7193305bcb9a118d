"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes the documents that the one before kept, and is written to the shared folder, so that a
lost executor or a restarted stage never reaches back further than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollfacts.llm.byte_bpe import RANKS_FILE, encode_and_verify, read_ranks
from pollfacts.llm.decontaminate import benchmark_matches
from pollfacts.llm.quality import quality_rules
from pollfacts.llm.simhash import near_duplicates
from pollfacts.llm.suffix_dedup import remove_repeats
from pollfacts.llm.vocabulary import tokenizer_file
from pollfacts.sources.storage import scratch_path
from pollfacts.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    The verdicts are written before they are used: Spark would move the filter below the measurements and
    compute each one again wherever the verdict refers to it.
    """
    path = scratch_path(spark, "quality")
    quality_rules(docs).write.parquet(path)
    return spark.read.parquet(path).where("kept").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the least id, any one of several equal rows.

    A document without an id stays if its group has none with an id.  Ids may be null or repeated, so rows are told
    apart by numbers, which are written because Spark may number the rows differently each time it reads them.
    """
    path = scratch_path(spark, "numbered")
    docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).withColumnRenamed("doc_id", "row")
    ids = rows.select("row", "doc.doc_id")
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("least")
    first = ids.join(groups, "row").groupBy("component_id").agg(least).select("least.row")
    return rows.join(first, "row", "left_semi").select("doc.*")


def marked_by_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents with a flag ``has_item``: whether they hold an item of the benchmark.  Known by a hash of their text."""
    hashed = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("text").alias("text_hash"))
    texts = hashed.select(F.col("text_hash").alias("doc_id"), "doc.text")
    path = scratch_path(spark, "leaks")
    found = benchmark_matches(texts, read_table(spark, source_dir, "benchmark"))
    found.select(F.col("doc_id").alias("text_hash"), F.lit(True).alias("found")).distinct().write.parquet(path)
    marked = hashed.join(spark.read.parquet(path), "text_hash", "left")
    return marked.select("doc.*", F.col("found").isNotNull().alias("has_item"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with each long repeated passage only in its first place; those of which nothing is left go.

    A cut can fall inside a character of several bytes, whose other bytes then go too.  So do replacement characters
    in texts that are cut.

    A cut can also hide an item of the benchmark, so ``has_item`` tells the next stage which documents held one before.  Those
    are about to go as a whole, and come last in order: no passage is lost to the corpus for having its first place there.
    """
    docs = marked_by_benchmark(spark, docs, source_dir)

    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    rows = docs.select("doc_id", "text", F.struct("n_chars", *others).alias("others"))
    cut = remove_repeats(rows, keep_first=True, last=F.col("others.has_item"))
    # What a cut leaves of a character is read as a replacement character, and removed.
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    changed = F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text"))
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("others.n_chars"))
    texts = cut.withColumn("text", changed).withColumn("n_chars", n_chars).where("n_removed = 0 or text rlike '[^\\\\s]'")
    return texts.select("doc_id", "text", "n_chars", *[F.col("others")[c].alias(c) for c in others]).select(*docs.columns)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark, and held none before passages were cut from them."""
    clean = docs.where(~F.col("has_item")).drop("has_item")
    return marked_by_benchmark(spark, clean, source_dir).where(~F.col("has_item")).drop("has_item")


def encode_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the round trip."""
    return encode_and_verify(docs, read_ranks(tokenizer_file(RANKS_FILE)))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark items", remove_benchmark_documents),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a source folder; returns the last one's result."""
    docs = read_table(spark, source_dir, "documents")
    path = scratch_path(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{path}/{n}")
        docs = spark.read.parquet(f"{path}/{n}")
    return docs
