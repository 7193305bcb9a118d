"""A text quality classifier: a factorisation machine over words, structure and metadata.

A text is a sparse vector of hashed words, shares that describe its structure, and numbers from other columns.  The model
has a weight for each feature, and a short vector for each whose products with those of the other features weigh all
pairs: capital letters may be fine in a short text and a bad sign in a long one.  The sum over all pairs equals half the
difference between the square of the sum and the sum of the squares, so that scoring takes time linear in the text.

The model is fitted on a bounded sample of the labelled documents.  Only their features come to the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollfacts.sources.tables import read_table

#: Labelled documents that a model is fitted on at most.
SAMPLE = 10_000
WORD_BUCKETS = 1 << 14
RANK = 6
#: Gradient steps, however small the sample.
STEPS = 1000
BATCH = 128
LEARNING_RATE = 0.02
SHRINK = 1e-4

_BYTES = np.arange(256)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_LOWER = (_BYTES >= ord("a")) & (_BYTES <= ord("z"))
_DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
_SYMBOL = (_BYTES > ord(" ")) & (_BYTES < 127) & ~_UPPER & ~_LOWER & ~_DIGIT


class Model(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def structure(text: str, words: list[str], different: int) -> list[float]:
    """Shares between 0 and about 1 that describe how a text is built, whatever its language."""
    classes = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    visible = max(1, classes[33:].sum())
    lines = [line for line in text.split("\n") if line.strip()]
    n = max(1, len(words))
    return [
        1.0,
        np.log1p(len(words)) / 10,
        min(2.0, visible / n / 10),
        different / n,
        classes[_UPPER].sum() / visible,
        classes[_DIGIT].sum() / visible,
        classes[_SYMBOL].sum() / visible,
        1 - len(set(lines)) / max(1, len(lines)),
        sum(map(str.__eq__, words, words[1:])) / n,
        float(not words),
    ]


def features(text: str | None, metadata: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and values of a text's features; metadata counts by its logarithm, null as a feature of its own."""
    text = text or ""
    words = text.split()
    counts = Counter(words)
    dense = structure(text, words, len(counts))
    for value in metadata:
        known = value == value and value is not None
        dense += [np.log1p(abs(value)) / 10 if known else 0.0, float(not known)]
    ids = [len(dense) + crc32(word.encode()) % WORD_BUCKETS for word in counts]
    tally = 1 + np.log(np.fromiter(counts.values(), float, len(counts)))
    tally /= max(1, np.sqrt((tally * tally).sum()))
    return np.concatenate((np.arange(len(dense)), ids)).astype(np.int32), np.concatenate((dense, tally)).astype(np.float32)


def margins(model: Model, ids: np.ndarray, values: np.ndarray, starts: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """The log odds of several texts whose features lie one after the other, and their summed factors."""
    parts = model.factors[ids] * values[:, None]
    sums = np.add.reduceat(parts, starts)
    pairs = (sums * sums - np.add.reduceat(parts * parts, starts)).sum(1) / 2
    return model.bias + np.add.reduceat(model.weights[ids] * values, starts) + pairs, sums


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_dense: int) -> Model:
    """A model for the rows by stochastic gradient steps of adaptive size; without rows, one that says 0.5."""
    random = np.random.default_rng(0)
    size = n_dense + WORD_BUCKETS
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = np.array([np.log(share / (1 - share))])
    state = [bias, np.zeros(size), random.normal(0, 0.05, (size, RANK))]
    first, second = [np.zeros_like(s) for s in state], [np.zeros_like(s) for s in state]
    step = 0
    for _ in range(-(-STEPS * BATCH // max(1, len(rows))) if rows else 0):
        order = random.permutation(len(rows))
        for chosen in np.split(order, range(BATCH, len(order), BATCH)):
            ids, values = (np.concatenate([rows[i][part] for i in chosen]) for part in (0, 1))
            lengths = [len(rows[i][0]) for i in chosen]
            starts = np.cumsum([0, *lengths[:-1]])
            odds, sums = margins(Model(state[0][0], *state[1:]), ids, values, starts)
            error = (1 / (1 + np.exp(-odds)) - labels[chosen]) / len(chosen)
            pull = np.repeat(error, lengths) * values
            slopes = [np.array([error.sum()]), SHRINK * state[1], SHRINK * state[2]]
            np.add.at(slopes[1], ids, pull)
            np.add.at(slopes[2], ids, pull[:, None] * (np.repeat(sums, lengths, axis=0) - state[2][ids] * values[:, None]))
            step += 1
            for s, slope, mean, square in zip(state, slopes, first, second, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                s -= LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(float(state[0][0]), state[1].astype(np.float32), state[2].astype(np.float32))


def _metadata(columns: Sequence[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in columns]).alias("metadata")


def fit_on_labels(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), sample: int = SAMPLE) -> Model:
    """A model of ``label`` (0 or 1) from at most ``sample`` of the labelled documents, chosen by a hash of the id.

    ``docs`` has ``doc_id``, ``text`` and the numeric columns ``metadata``; ``labels`` has ``doc_id`` and ``label``.  Null
    labels are ignored, and so are all but one of several for the same document.
    """
    labelled = labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(*row) for row in zip(batch["text"], batch["metadata"], strict=True)]
            packed = {"ids": [i.tobytes() for i, _ in found], "values": [v.tobytes() for _, v in found]}
            yield pd.DataFrame({"label": batch["label"], **packed})

    texts = docs.select("doc_id", "text", _metadata(metadata)).join(F.broadcast(chosen), "doc_id")
    rows = texts.select("text", "metadata", F.col("label").cast("double")).mapInPandas(describe, "label double, ids binary, values binary").collect()
    found = [(np.frombuffer(row.ids, np.int32), np.frombuffer(row["values"], np.float32)) for row in rows]
    return fit(found, np.array([row.label for row in rows]), len(features("", [0.0] * len(metadata))[0]))


def score_texts(docs: DataFrame, model: Model, metadata: Sequence[str] = ()) -> DataFrame:
    """Every row of ``docs`` with ``score``, the probability of label 1; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series, columns: pd.Series) -> pd.Series:
        odds = [margins(shared.value, *features(*row), [0])[0][0] for row in zip(texts, columns, strict=True)]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(odds, float), -500, 500))))

    return docs.withColumn("score", score("text", _metadata(metadata)))


def quality_score_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of all documents; a fifth of them, by a checksum of the id, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "n_chars")
    labels = read_table(spark, source_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = fit_on_labels(docs, labels, metadata=["n_chars"])
    scored = score_texts(docs, model, metadata=["n_chars"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
