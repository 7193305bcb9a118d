"""Near-duplicate texts by SimHash: fingerprints a few bits apart belong to one group.

A text's fingerprint is the bitwise majority over the hashes of its word shingles, so texts that
share most shingles get fingerprints that differ in few bits.  Searching the neighbours of every
fingerprint uses BK-trees: a child hangs below its parent under their Hamming distance, and by the
triangle inequality a search of radius ``r`` at distance ``d`` needs only the edges ``d-r .. d+r``.

One tree over all fingerprints would be searched almost whole, and its size would grow with the
corpus.  So the trees are shards: cut into five blocks, two fingerprints at most three bits apart
agree on two blocks or more, and meet in the shard of those two blocks.  Spark deals the distinct
fingerprints to their ten shards each, and a task grows and searches the trees that it holds.
A shard that a dense group of near copies makes large is dealt again by thirteen of sixteen blocks:
what is left free is twelve bits, so such a shard never holds over 4,096 fingerprints.

Copies share a fingerprint and enter the search once.  Links leave a task as a forest, not as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollfacts.llm.components import connected_components
from pollfacts.sources.storage import scratch_path
from pollfacts.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BLOCKS, FINE_BLOCKS = 5, 16
MAX_SHARD = 20_000
#: Tree searches that a task runs side by side.
SEARCHES = 4096


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of one text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document, the fingerprint as a long."""

    @F.pandas_udf("long")
    def udf(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return docs.select("doc_id", udf("text").alias("fingerprint"))


def _shard_keys(fp: Column, blocks: int, radius: int) -> Column:
    """One key for each choice of blocks that two fingerprints within ``radius`` bits can agree on."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for n, same in enumerate(combinations(range(blocks), blocks - radius)):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in same)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(blocks * 1000 + n).alias("choice"), fp.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def grow_trees(fps: np.ndarray, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BK-trees over ``fps``, one for each distinct ``root`` (the index of the item at its top).

    Returns the children ordered by ``parent * 128 + edge``, and these codes.  All trees grow
    together, a level at a time: of the items that fall on one edge the first becomes the child,
    and the others descend to it.
    """
    items = np.flatnonzero(root != np.arange(len(fps)))
    at = root[items]
    children, codes = [], []
    while len(items):
        code = at * 128 + _distance(fps[items], fps[at])
        unique, first, edge = np.unique(code, return_index=True, return_inverse=True)
        children.append(items[first])
        codes.append(unique)
        at = items[first][edge]
        rest = at != items
        items, at = items[rest], at[rest]
    if not children:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    child, code = np.concatenate(children), np.concatenate(codes)
    order = np.argsort(code)
    return child[order], code[order]


def _join_sets(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of the sets that the pairs link; ``label`` holds each item's least member found."""
    while len(a):
        la, lb = label[a], label[b]
        open_ = la != lb
        a, b, la, lb = a[open_], b[open_], la[open_], lb[open_]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while (label != (up := label[label])).any():
            label = up
    return label


def link_within_trees(fps: np.ndarray, root: np.ndarray, radius: int) -> np.ndarray:
    """For each item the least index in its group, of items of one tree linked within ``radius`` bits."""
    child, code = grow_trees(fps, root)
    label = np.arange(len(fps))
    for start in range(0, len(fps), SEARCHES):
        who = np.arange(start, min(start + SEARCHES, len(fps)))
        node = root[who]
        while len(who):
            d = _distance(fps[who], fps[node])
            near = (d <= radius) & (who != node)
            label = _join_sets(label, who[near], node[near])
            low = np.searchsorted(code, node * 128 + np.maximum(d - radius, 0), "left")
            n = np.searchsorted(code, node * 128 + d + radius, "right") - low
            skip = np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])), n)
            who, node = np.repeat(who, n), child[skip + np.arange(n.sum())]
    return label


def fingerprint_links(distinct: DataFrame, radius: int = MAX_BITS, max_shard: int = MAX_SHARD) -> DataFrame:
    """Edges ``(a, b)`` that connect the distinct fingerprints just as all links within ``radius`` bits do."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = pd.concat([pd.DataFrame({"choice": [], "bits": [], "fingerprint": []}, dtype="int64"), *batches])
        shard = shard.sort_values(["choice", "bits"])
        fps = shard["fingerprint"].to_numpy()
        new = (shard[["choice", "bits"]].diff() != 0).any(axis=1).to_numpy()
        root = np.maximum.accumulate(np.where(new, np.arange(len(fps)), 0))
        label = link_within_trees(fps, root, radius)
        linked = label != np.arange(len(fps))
        yield pd.DataFrame({"a": fps[linked], "b": fps[label[linked]]})

    def dealt(rows: DataFrame, blocks: int) -> DataFrame:
        return rows.select("fingerprint", F.explode(_shard_keys(F.col("fingerprint"), blocks, radius)).alias("k")).select(
            "k.choice", "k.bits", "fingerprint"
        )

    coarse = dealt(distinct, BLOCKS)
    crowded = coarse.groupBy("choice", "bits").count().where(F.col("count") > max_shard).drop("count")
    dense = coarse.join(crowded, ["choice", "bits"], "left_semi").select("fingerprint").distinct()
    shards = coarse.join(crowded, ["choice", "bits"], "left_anti").unionByName(dealt(dense, FINE_BLOCKS))
    return shards.repartition("choice", "bits").mapInPandas(search, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS, max_shard: int = MAX_SHARD
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    ``component_id`` is the least ``doc_id`` that is reachable over fingerprints at most ``radius``
    bits apart.  ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null, empty and
    blank texts have fingerprint 0, and link like any other.  Repeated rows stay repeated.
    """
    path = scratch_path(docs.sparkSession, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(path)
    marked = docs.sparkSession.read.parquet(path)
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), radius, max_shard))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(least, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, source_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
