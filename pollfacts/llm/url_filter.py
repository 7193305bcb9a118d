"""Blocking and allowing addresses by lists of hosts and paths, with a cascade of Bloom filters.

A Bloom filter of the listed keys also passes some keys that are not listed.  But the keys that will ever
be asked for are known: they are those of the corpus.  So a second filter holds the corpus keys that
pass the first one wrongly, a third the listed keys that pass the second, and so on until no error is
left.  The cascade then answers exactly for every key of the corpus, and each task holds some bits per
listed key instead of the list, with no join.

A rule is a host and the start of a path, such as ``example.net/en/``.  It holds for the host and its
subdomains.  An address asks for each rule that could fit it, the longest first.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollfacts.sources.tables import read_table

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
OTHERWISE = "allow"


class BloomFilter:
    """Bits for a set of strings, sized for a share of wrong passes; each level hashes differently."""

    def __init__(self, keys: Iterable[str], share: float, level: int):
        keys = list(keys)
        self.level = level
        self.n_hashes = max(1, round(-math.log2(share)))
        self.bits = np.zeros(max(8, math.ceil(len(keys) * self.n_hashes / math.log(2))), bool)
        for key in keys:
            self.bits[self._places(key)] = True

    def _places(self, key: str) -> list[int]:
        digest = xxhash.xxh3_128_intdigest(key, self.level)
        first, step = digest >> 64, (digest & (1 << 64) - 1) | 1
        return [(first + i * step) % len(self.bits) for i in range(self.n_hashes)]

    def __contains__(self, key: str) -> bool:
        return all(self.bits[i] for i in self._places(key))


class BloomCascade:
    """Exact membership in ``listed`` for every key of a universe, given what passes the first filter."""

    def __init__(self, first: BloomFilter, listed: set[str], passed: set[str]):
        self.levels = [first]
        inside, outside = listed, passed - listed
        while outside:
            self.levels.append(BloomFilter(outside, 0.5, len(self.levels)))
            inside, outside = outside, {key for key in inside if key in self.levels[-1]}

    def __contains__(self, key: str) -> bool:
        for n, level in enumerate(self.levels):
            if key not in level:
                return n % 2 == 1
        return len(self.levels) % 2 == 1


def possible_rules(host: str, path: str, lengths: list[int]) -> list[str]:
    """Every rule that could fit, the longest first; ``lengths`` are those that paths of rules have."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    return sorted((h + path[:n] for h in hosts for n in lengths if n <= len(path)), key=len, reverse=True)


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for a null or an address without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper, lower = (bytes(range(start, start + 26)).decode() for start in (65, 97))
    return F.translate(host, upper, lower), path


def judge_addresses(pages: DataFrame, rules: dict[str, str] | None = None, otherwise: str = OTHERWISE) -> DataFrame:
    """``page_id``, ``host``, ``path``, the longest ``rule`` that fits (or null) and its ``verdict``, for every page.

    ``rules`` gives a verdict to each rule; an address that none fits gets ``otherwise``.  ``pages`` has
    ``page_id`` and ``url``; other columns are ignored, and repeated rows stay.  A null ``page_id`` stays null.
    """
    rules = RULES if rules is None else rules
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})
    host, path = address_parts(F.col("url"))
    # Ids travel as text: beside a null, pandas would turn numbers into floating-point ones.
    parts = pages.select(F.col("page_id").cast("string"), host.alias("host"), path.alias("path"))

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[list[str]]]]:
        for batch in batches:
            yield batch, [possible_rules(h, p, lengths) for h, p in zip(batch["host"], batch["path"], strict=True)]

    listed = {verdict: {r for r, v in rules.items() if v == verdict} for verdict in set(rules.values())}
    n_keys = max(1, parts.count() * len(lengths) * 4)
    first = {
        # Few corpus keys then pass wrongly, no more than are listed: the further filters stay small.
        verdict: BloomFilter(found, min(0.5, len(found) / n_keys), 0)
        for verdict, found in listed.items()
    }

    def passing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, asked in keys(batches):
            distinct = {key for row in asked for key in row}
            found = [(v, key) for key in distinct for v, level in first.items() if key in level and key not in listed[v]]
            yield pd.DataFrame(found, columns=["verdict", "key"], dtype=object)

    wrong = parts.select("host", "path").distinct().mapInPandas(passing, "verdict string, key string").distinct().collect()
    cascades = {
        verdict: BloomCascade(level, listed[verdict], {r.key for r in wrong if r.verdict == verdict})
        for verdict, level in first.items()
    }

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, asked in keys(batches):
            hits = [next(((key, v) for key in row for v, c in cascades.items() if key in c), (None, otherwise)) for row in asked]
            yield batch.assign(rule=[h[0] for h in hits], verdict=[h[1] for h in hits])

    judged = parts.mapInPandas(judge, "page_id string, host string, path string, rule string, verdict string")
    return judged.withColumn("page_id", F.col("page_id").cast("long"))


def address_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rule and verdict for the address of every page."""
    return judge_addresses(read_table(spark, source_dir, "pages"))
