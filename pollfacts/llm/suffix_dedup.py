"""Removing long passages that occur more than once in a corpus, found by suffix sorting.

A byte goes if a string of 200 bytes that covers it also starts somewhere else, in any document.  Sorted by their
suffixes, equal strings are neighbours with a common prefix of 200 bytes or more (:mod:`pollfacts.llm.induced_sort`).

One order over all texts would need one machine, so the starts are dealt out by content.  Each 200-byte string has an
*anchor*, the 64 bytes in it with the least hash, and equal strings have equal anchors.  Starts in a row mostly share their
anchor; such a *run* is one row with two hashes instead of many strings.

* An anchor that occurs once proves that its run has no equal: most text ends here.
* Runs that are equal as a whole are repeated as a whole.
* Where different runs share an anchor, copies begin, end or differ.  One of each distinct run goes to a shard with the other
  runs of its anchor, and the shard's suffixes are sorted.
* A passage that very many documents embed has as many different runs at its ends.  Runs of such an anchor are split
  into their single starts, which are dealt out by their hashes and counted.

Runs are 128 bits of hash long where they are compared by hash.

Of all places of a string the *first* is the one with the least document id, then start.  Callers choose whether it stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollfacts.llm.induced_sort import sorted_neighbours
from pollfacts.sources.storage import scratch_path
from pollfacts.sources.tables import read_table

LENGTH = 200
ANCHOR = 64
#: Distinct runs of one anchor that a shard takes; more are split into single starts.
CROWDED = 10_000
#: Bytes of runs that are sorted together, unless a single anchor has more.
SHARD_BYTES = 1 << 20
BLOCK = 1 << 20

_BASE = 0xD6E8FEB86659FD93
_POWERS = np.multiply.accumulate(np.append(np.uint64(1), np.full(BLOCK, _BASE, np.uint64)))
_INVERSE = np.multiply.accumulate(np.append(np.uint64(1), np.full(BLOCK, pow(_BASE, -1, 1 << 64), np.uint64)))


#: What tells documents apart, in the order that decides which copy is the first; never null, see ``remove_repeats``.
KEY = ["doc_key", "text_hash"]
#: Stands for a null id; the hash tells such documents from one that has this id.
NO_ID = (1 << 63) - 1
NO_RUNS = [np.zeros(0, np.int64)] * 4


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _hashes(text: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any part of the text follows; see ``_part``."""
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _POWERS[: len(text)], out=sums[1:])
    return sums


def _part(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return _mixed((sums[end] - sums[start]) * _INVERSE[start])


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    n = len(values) - width + 1
    rows = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[: len(values)] = values
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def runs(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of starts with one anchor: first start, number of starts, hash of the anchor, hash of the run's bytes."""
    for offset in range(0, len(text) - LENGTH + 1, BLOCK - LENGTH + 1):
        block = np.frombuffer(text[offset : offset + BLOCK], np.uint8)
        sums = _hashes(block)
        at = np.arange(len(block) - ANCHOR + 1)
        anchors = _part(sums, at, at + ANCHOR)
        place = np.uint64(BLOCK - 1)
        n = len(block) - LENGTH + 1
        least = _least_in_window((anchors & ~place) | at.astype(np.uint64), LENGTH - ANCHOR + 1)
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        count = np.diff(first, append=n)
        anchor = anchors[(least[first] & place).astype(np.int64)]
        yield first + offset, count, anchor.view(np.int64), _part(sums, first, first + count + LENGTH - 1).view(np.int64)


def _spans(flags: np.ndarray) -> np.ndarray:
    """Start and end of each stretch of true flags, one after the other."""
    return np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))


def repeated_starts(strings: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Starts whose 200 bytes occur elsewhere in the strings, by suffix sorting.

    For each string the spans of those that repeat an earlier place, and of those that are the first of their kind.
    """
    text = np.frombuffer(b"".join(s + b"\0" for s in strings), np.uint8).astype(np.uint16) + 2
    ends = np.cumsum([len(s) + 1 for s in strings])
    text[ends - 1] = 1
    text = np.append(text, np.uint16(0))
    repeated, first = np.zeros((2, len(text)), bool)
    least = 0
    for suffixes, prefixes in sorted_neighbours(text, LENGTH):
        # Groups of equal strings; ahead goes the least of the group that the last batch left open.
        equal = prefixes >= LENGTH
        row = np.concatenate(([least], suffixes, [0]))
        repeated[suffixes[equal]] = True
        repeated[row[:-2][equal]] = True
        first[least] = not equal[0]
        edges = _spans(equal)
        edges[1::2] += 1
        groups = np.minimum.reduceat(row, edges)[0::2] if len(edges) else edges
        first[groups] = True
        least = suffixes[-1]
        if equal[-1]:
            least = groups[-1]
            first[least] = False
    first[least] = True
    first &= repeated
    later = repeated & ~first
    begins = ends - [len(s) + 1 for s in strings]
    parts = [slice(a, max(a, b - LENGTH)) for a, b in zip(begins, ends, strict=True)]
    return [(_spans(later[part]), _spans(first[part])) for part in parts]


def _sort_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come ordered by anchor and place; a shard ends between two anchors."""
    names = ["anchor", "digest", "later", "first"]
    keys: list[tuple] = []
    strings: list[bytes] = []
    size = 0
    for batch in batches:
        for anchor, digest, string in zip(batch["anchor"], batch["digest"], batch["string"], strict=True):
            if size >= SHARD_BYTES and anchor != keys[-1][0]:
                yield pd.DataFrame([(*k, *s) for k, s in zip(keys, repeated_starts(strings), strict=True)], columns=names)
                keys, strings, size = [], [], 0
            keys.append((anchor, digest))
            strings.append(string)
            size += len(string)
    if keys:
        yield pd.DataFrame([(*k, *s) for k, s in zip(keys, repeated_starts(strings), strict=True)], columns=names)


def _single_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        at = [np.arange(len(string) - LENGTH + 1) for string in batch["string"]]
        sums = (_hashes(np.frombuffer(string, np.uint8)) for string in batch["string"])
        own = [_part(s, i, i + LENGTH).view(np.int64) for s, i in zip(sums, at, strict=True)]
        rows = batch[["anchor", "digest", *KEY, "run_start"]].loc[batch.index.repeat([len(i) for i in at])]
        yield rows.assign(start=np.concatenate(at), own=np.concatenate(own)) if at else rows.assign(start=0, own=0)


def _find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [[np.concatenate(c) for c in zip(NO_RUNS, *runs((text or "").encode()), strict=True)] for text in batch["text"]]
        rows = batch[KEY].loc[batch.index.repeat([len(starts) for starts, *_ in found])]
        columns = [np.concatenate(c) for c in zip(NO_RUNS, *found, strict=True)]
        yield rows.assign(**dict(zip(("start", "n", "anchor", "digest"), columns, strict=True)))


def _single_spans(starts: Column) -> Column:
    return F.flatten(F.transform(F.sort_array(starts), lambda i: F.array(i, i + 1)))


def repeated_spans(docs: DataFrame, crowded: int = CROWDED, keep_first: bool = False) -> DataFrame:
    """``doc_key, text_hash, gone, stays`` of the documents with repeated strings, the last two as lists of spans of starts.

    ``gone`` are the starts of strings to remove, ``stays`` those of strings that are in their first place.
    ``docs`` has ``text`` and the columns of ``KEY``.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "repeated-passages")
    schema = "doc_key long, text_hash long, start long, n long, anchor long, digest long"
    docs.select(*KEY, "text").mapInPandas(_find_runs, schema).write.parquet(f"{path}/runs")
    found = spark.read.parquet(f"{path}/runs")
    found.groupBy("anchor").count().where("count > 1").select("anchor").write.parquet(f"{path}/anchors")
    # Read as a table, the anchors are shuffled for the join alone, and Spark can split a frequent one.
    found.join(spark.read.parquet(f"{path}/anchors"), "anchor").write.parquet(f"{path}/common")

    shared = spark.read.parquet(f"{path}/common")
    distinct = shared.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.min(F.struct(*KEY, "start", "n")).alias("one"))
    per_anchor = distinct.groupBy("anchor").agg(F.count("*").alias("different"))
    distinct.join(per_anchor, "anchor").write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")

    # Bytes of the first of each distinct run that shares its anchor with different runs.
    chosen = distinct.where("different > 1").select("anchor", "digest", "different", "one.*")
    chosen = chosen.groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "digest", "different", "start", "n")).alias("runs"))
    texts = docs.select(*KEY, F.encode("text", "UTF-8").alias("bytes")).join(chosen, KEY).dropDuplicates(KEY)
    cut = F.transform(
        "runs",
        lambda r: F.struct(
            r["anchor"].alias("anchor"),
            r["digest"].alias("digest"),
            r["different"].alias("different"),
            r["start"].alias("run_start"),
            F.substring("bytes", (r["start"] + 1).cast("int"), (r["n"] + LENGTH - 1).cast("int")).alias("string"),
        ),
    )
    texts.select(*KEY, F.explode(cut).alias("r")).select(*KEY, "r.*").write.parquet(f"{path}/strings")
    strings = spark.read.parquet(f"{path}/strings")

    few = strings.where(F.col("different") <= crowded).repartition("anchor").sortWithinPartitions("anchor", *KEY, "run_start")
    by_sorting = few.select("anchor", "digest", "string").mapInPandas(
        _sort_shards, "anchor long, digest long, later array<long>, first array<long>"
    )

    place = F.struct(*KEY, "run_start", "start")
    starts = strings.where(F.col("different") > crowded).drop("different")
    schema = "anchor long, digest long, doc_key long, text_hash long, run_start long, start long, own long"
    starts = starts.mapInPandas(_single_starts, schema)
    again = starts.groupBy("anchor", "own").agg(F.count("*").alias("places"), F.min(place).alias("least")).where("places > 1")
    is_first = place == F.col("least")
    by_counting = (
        starts.join(again, ["anchor", "own"])
        .groupBy("anchor", "digest")
        .agg(
            _single_spans(F.collect_list(F.when(~is_first, F.col("start")))).alias("later"),
            _single_spans(F.collect_list(F.when(is_first, F.col("start")))).alias("first"),
        )
    )

    edges = by_sorting.unionByName(by_counting).where("size(later) + size(first) > 0")
    state = distinct.drop("different").join(edges, ["anchor", "digest"], "left").where("copies > 1 or later is not null")
    located = shared.join(state, ["anchor", "digest"])
    none = F.array().cast("array<long>")
    later, first = F.coalesce("later", none), F.coalesce("first", none)
    whole = F.array(F.lit(0).cast("long"), F.col("n"))
    if keep_first:
        is_one = F.struct(*KEY, "start", "n") == F.col("one")
        between = F.concat(F.array(F.lit(0).cast("long")), later, F.array("n"))
        gone = F.when(is_one, later).otherwise(whole)
        stays = F.when(~is_one, none).when(F.col("copies") > 1, between).otherwise(first)
    else:
        gone, stays = F.when(F.col("copies") > 1, whole).otherwise(F.concat(later, first)), none
    absolute = [F.transform(edges, lambda e: e + F.col("start")).alias(name) for name, edges in (("gone", gone), ("stays", stays))]
    return (
        located.select(*KEY, *absolute)
        .groupBy(*KEY)
        .agg(*[F.flatten(F.collect_list(name)).alias(name) for name in ("gone", "stays")])
    )


def _covered(edges: np.ndarray | None, size: int) -> np.ndarray:
    """Which of a text's bytes lie in a string that starts in one of the spans."""
    depth = np.zeros(size + 1, np.int64)
    if edges is not None:
        begin, end = edges[0::2], edges[1::2]
        np.add.at(depth, begin[begin < end], 1)
        np.add.at(depth, end[begin < end] + LENGTH - 1, -1)
    return np.cumsum(depth)[:-1] > 0


def _recurring(text: bytes, gone: np.ndarray, stays: np.ndarray) -> np.ndarray:
    """Those starts in ``stays`` whose string begins again before it ends, as spans; only starts in ``gone`` can be its repeats."""
    later, first = np.zeros((2, len(text) + LENGTH), np.int64)
    for flags, edges in ((later, gone), (first, stays)):
        for begin, end in zip(edges[0::2], edges[1::2], strict=True):
            flags[begin:end] = 1
    upto = np.cumsum(later)
    at = np.flatnonzero(first)
    at = at[upto[at + LENGTH - 1] > upto[at]]
    found = [i for i in at.tolist() if text.find(text[i : i + LENGTH], i + 1, i + 2 * LENGTH - 1) > 0]
    return np.array([edge for i in found for edge in (i, i + 1)], np.int64)


def remove_repeats(docs: DataFrame, crowded: int = CROWDED, keep_first: bool = False, last: Column | None = None) -> DataFrame:
    """Every row of ``docs`` with ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` added.

    ``docs`` has ``doc_id`` and ``text``; columns of the added names are replaced.  Null texts count as empty.  Rows
    with a null id are documents like any other, and come last in order.  A row that repeats another one loses all that the
    two have in common, as copies in different documents do.

    With ``keep_first`` only bytes go that a string with an earlier place covers, so each passage stays where it is met first,
    and of rows that repeat each other one counts as the first.  Where a string overlaps its own repeat, as in a row of equal
    characters, its first place stays whole.  Rows for which ``last`` holds come after all others in order, so
    they are the first place only of strings that no other row has.
    """

    @F.pandas_udf("struct<kept:binary,n_removed:long,n_spans:long>")
    def cut(texts: pd.Series, gone: pd.Series, stays: pd.Series) -> pd.DataFrame:
        rows = []
        for text, removed, spared in zip(texts, gone, stays, strict=True):
            whole = (text or "").encode()
            data = np.frombuffer(whole, np.uint8)
            covered = _covered(removed, len(data))
            if removed is not None and spared is not None and len(removed) and len(spared):
                covered &= ~_covered(_recurring(whole, removed, spared), len(data))
            rows.append((data[~covered].tobytes(), int(covered.sum()), len(_spans(covered)) // 2))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    added = ["kept", "n_bytes", "n_removed", "n_spans", "gone", "stays", *KEY]
    doc_key = F.coalesce("doc_id", F.lit(NO_ID))
    text_hash = F.xxhash64(F.col("doc_id").isNull(), "text")
    if last is not None:
        # Rows without an id make room for these, which the hash tells apart.
        doc_key = F.when(last, NO_ID).otherwise(F.coalesce("doc_id", F.lit(NO_ID - 1)))
        text_hash = F.xxhash64(F.col("doc_id").isNull(), "text", F.when(last, F.col("doc_id")))
    keyed = docs.drop(*added).withColumns({"doc_key": doc_key, "text_hash": text_hash})
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    joined = keyed.join(repeated_spans(keyed, crowded, keep_first), KEY, "left")
    if keep_first:
        again = F.row_number().over(Window.partitionBy(*KEY).orderBy(*KEY)) > 1
        whole = F.array(F.lit(0).cast("long"), n_bytes - (LENGTH - 1))
        joined = joined.withColumn("_again", again).withColumns(
            {
                "gone": F.when(F.col("_again"), whole).otherwise(F.col("gone")),
                "stays": F.when(~F.col("_again"), F.col("stays")),
            }
        )
    kept = [c for c in docs.columns if c not in added]
    joined = joined.withColumn("_cut", cut("text", "gone", "stays"))
    return joined.select(*kept, "_cut.kept", n_bytes.alias("n_bytes"), "_cut.n_removed", "_cut.n_spans")


def repeat_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is removed from each document as repeated, with a digest of what stays."""
    cut = remove_repeats(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
