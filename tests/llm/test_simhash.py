"""SimHash groups against brute force over all pairs, with and without the split of crowded shards."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from pollfacts.llm.components import connected_components
from pollfacts.llm.simhash import fingerprint_links, near_duplicates


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], radius: int = 3) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_documents(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choices(words, k=rng.randint(5, 300)) for _ in range(25)]
    texts = [" ".join(b) for b in base] + [None, "", " \n", "One", "one two", "Éa é\x1cb"]
    for b in base:
        edited = list(b)
        edited[rng.randrange(len(b))] = "changed"
        texts += [" ".join(edited), "\t".join(b).upper()]
    rows = [(i * 3 + 1, t, "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id string")
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = {i: simhash(t) for i, t, *_ in rows}
    assert {i: r.fingerprint & (1 << 64) - 1 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == groups(prints)
    assert near_duplicates(docs.limit(0)).count() == 0
    assert near_duplicates(docs.union(docs)).count() == 2 * len(rows)


@pytest.mark.parametrize("max_shard", [1_000_000, 5])
def test_dense_fingerprints(spark, max_shard):
    rng = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        x = rng.getrandbits(64)
        for _ in range(25):
            prints.add(x)
            for _ in range(rng.choice([1, 3, 4, 5])):
                x ^= 1 << rng.randrange(64)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    distinct = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    roots = connected_components(fingerprint_links(distinct, 3, max_shard))
    found = {r.node: r.root for r in roots.collect()}
    label = groups({p: p & (1 << 64) - 1 for p in sorted(signed)})
    assert {p: found.get(p, p) for p in signed} == label


def test_components_of_a_long_path(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).where("a <> 100")
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert found == {i: 0 if i <= 100 else 101 for i in range(301)}
