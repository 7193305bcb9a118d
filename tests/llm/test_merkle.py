"""Proofs and digests against a tree built level by level in plain Python.  All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pollfacts.llm import merkle

SCHEMA = "doc_id long, source string, text string, node string, tree string, position long"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Top of the tree and, for each leaf, the siblings before and after it on every level."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, proof in enumerate(proofs):
            start = places[i] // 3 * 3
            proof.append((nodes[start : places[i]], nodes[places[i] + 1 : start + 3]))
            places[i] //= 3
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def plain_leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.fixture(scope="module")
def rows():
    # One large source, some with few rows, a null one, and columns named like those that the operator adds.
    sizes = {"big": 300, "é": 82, "tiny": 1, None: 3, "": 4}
    out, n = [], 0
    for source, size in sizes.items():
        for i in range(size):
            n += 1
            out.append((n * 7919 % 100_003, source, None if i % 50 == 7 else "x\n" * (i % 5), "a", "b", 1))
    return out


def proved_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", merkle.leaf_digest("doc_id", "source", "text"))
    return merkle.prove_rows(df, "source", "doc_id")


def test_proofs_equal_a_plain_tree(spark, rows):
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: plain_tree([plain_leaf(*row[:3]) for row in groups[name]]) for name in names}
    root, above = plain_tree([trees[name][0] for name in names])
    expected = {}
    for name, upper in zip(names, above, strict=True):
        for row, proof in zip(groups[name], trees[name][1], strict=True):
            siblings = [s for before, after in proof + upper for s in before + after]
            expected[row[0]] = (trees[name][0], root, digest(*siblings), root)
    found = proved_rows(spark, rows).select(
        "doc_id", "subroot", "root", merkle.proof_digest("proof"), merkle.climb_proof("leaf", "proof")
    )
    assert {row[0]: tuple(row)[1:] for row in found.collect()} == expected


def test_a_changed_row_does_not_verify(spark, rows):
    changed = merkle.leaf_digest("doc_id", "source", F.concat("text", F.lit(" ")))
    found = proved_rows(spark, rows).where("text is not null").select(merkle.climb_proof(changed, "proof") == F.col("root"))
    assert not any(row[0] for row in found.collect())


def test_empty_single_and_repeated_rows(spark):
    assert proved_rows(spark, []).collect() == []
    row = (None, None, None, None, None, None)
    (one,) = proved_rows(spark, [row]).collect()
    assert one.proof == [] and one.root == one.subroot == one.leaf
    twice = proved_rows(spark, [row, row]).select("root", merkle.climb_proof("leaf", "proof").alias("climbed")).collect()
    assert len(twice) == 2 and all(r.climbed == r.root for r in twice)
