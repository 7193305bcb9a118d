"""Token counts of texts under a SentencePiece model, without making the tokens.

No piece of such a model reaches over the start of a word or a line, so a text's count is the sum of
the counts of its pre-tokens: runs of spaces with the word behind them, and line breaks with the
word behind them.  Each distinct pre-token of the corpus is encoded once.  Its count then joins to
the frequencies of pre-tokens per document.

A few pre-tokens make up most of any text.  The most frequent ones, a table of fixed size, go to
every task, which sums them on the spot.  Only rare pre-tokens are shuffled to meet their counts, so
no join key is hot.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollfacts.llm.vocabulary import tokenizer_file
from pollfacts.sources.storage import scratch_path
from pollfacts.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
#: Most rows of the table of frequent pre-tokens that every task holds, and most bytes of their text.
FREQUENT = 1 << 17
FREQUENT_BYTES = 16 << 20
#: Longest pre-token of that table, in bytes.  A line without spaces is one pre-token, of any length.
LONGEST_FREQUENT = 1 << 10
#: Distinct pre-tokens that a task gathers before it hands them on.
GATHERED = 1 << 19

pre_tokens = re.compile("▁+[^▁\n]*|\n[^▁\n]*").findall


def _marked(text: str | None) -> str:
    """The text as the model sees it: a space in front, and a visible mark for each space."""
    return "▁" + text.replace(" ", "▁") if text else ""


def load_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The model, if counts of its pre-tokens add up; a ValueError otherwise."""
    loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (loaded.id_to_piece(i) for i in range(loaded.get_piece_size()))
    if any("▁" in p.lstrip("▁") or "\n" in p for p in pieces) or loaded.normalize(" a  ﬁ\n") != "▁▁a▁▁ﬁ\n":
        raise ValueError("the model changes the text, or has pieces that reach over the start of a word or line")
    return loaded


def pre_token_vocabulary(docs: DataFrame, model: bytes) -> DataFrame:
    """``(pre_token, uses, pieces)`` for each distinct pre-token of all texts."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                uses.update(pre_tokens(_marked(text)))
                if len(uses) > GATHERED:
                    yield pd.DataFrame(uses.items(), columns=["pre_token", "uses"])
                    uses.clear()
        yield pd.DataFrame({"pre_token": list(uses), "uses": list(uses.values())})

    @F.pandas_udf("long")
    def pieces(words: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        for batch in words:
            # The line break keeps the model's own leading space apart; both count one.
            yield pd.Series([len(ids) - 2 for ids in encode(["\n" + word for word in batch])], dtype="int64")

    found = docs.select("text").mapInPandas(gather, "pre_token string, uses long")
    found = found.groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    return found.withColumn("pieces", pieces("pre_token"))


def frequent_pre_tokens(vocabulary: DataFrame, most: int) -> DataFrame:
    """The pre-tokens with many uses, ``most`` rows and ``FREQUENT_BYTES`` bytes at most; none of them is very long.

    The cut is found on a histogram of uses in steps of an eighth of a power of two, so nothing is sorted.
    """
    size = F.octet_length("pre_token")
    vocabulary = vocabulary.where(size <= LONGEST_FREQUENT)
    step = F.floor(8 * F.log2("uses"))
    steps = vocabulary.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.sum(size).alias("bytes"))
    n, n_bytes, lowest = 0, 0, float("inf")
    for row in steps.orderBy(F.desc("step")).collect():
        n, n_bytes = n + row["n"], n_bytes + row["bytes"]
        if n > most or n_bytes > FREQUENT_BYTES:
            break
        lowest = row["step"]
    return vocabulary.where(step >= lowest).select("pre_token", "pieces")


def token_counts(docs: DataFrame, model: bytes, limit: int = CONTEXT_TOKENS, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every document.

    Other columns of ``docs`` are ignored.  Null and empty texts have no tokens; repeated rows and null ids stay.
    """
    spark = docs.sparkSession
    load_model(model)
    path = scratch_path(spark, "pre-tokens")
    pre_token_vocabulary(docs, model).write.parquet(f"{path}/vocabulary")
    vocabulary = spark.read.parquet(f"{path}/vocabulary")
    top = frequent_pre_tokens(vocabulary, frequent).toPandas()
    shared = spark.sparkContext.broadcast(dict(zip(top["pre_token"], top["pieces"].tolist(), strict=True)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            rows = []
            for doc_id, text, n_bytes in zip(batch["doc_id"], batch["text"], batch["n_bytes"], strict=True):
                found = Counter(pre_tokens(_marked(text)))
                rare = {word: n for word, n in found.items() if word not in known}
                total = sum(n * known[word] for word, n in found.items() if word in known)
                rows.append((doc_id, n_bytes, total, list(rare), list(rare.values())))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_frequent", "words", "times"])

    # Ids travel as text: beside a null, pandas would turn numbers into floating-point ones.
    sized = docs.select(F.col("doc_id").cast("string"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    schema = "doc_id string, n_bytes long, n_frequent long, words array<string>, times array<long>"
    sized.mapInPandas(count, schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    rare = counts.select("row", F.explode(F.arrays_zip("words", "times")).alias("w"))
    rare = rare.select("row", F.col("w.words").alias("pre_token"), F.col("w.times").alias("times"))
    n_rare = rare.join(vocabulary, "pre_token").groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("n_rare"))
    total = F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))
    summed = counts.select("row", "doc_id", "n_bytes", "n_frequent").join(n_rare, "row", "left")
    return summed.select(F.col("doc_id").cast("long"), "n_bytes", total.alias("n_tokens"), (total > limit).alias("over_limit"))


def token_count_report(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    with open(model_path or tokenizer_file(MODEL_FILE), "rb") as file:
        return token_counts(read_table(spark, source_dir, "documents"), file.read())
