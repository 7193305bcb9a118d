"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each of them.

Each row is a leaf.  The leaves of a group form a tree in which every three consecutive nodes, or the one or two that
are left at the end, have one parent.  The groups' own digests are the leaves of a last tree, whose top is the digest
of the dataset.

Only every fourth level is stored.  A stored node and the up to 81 stored nodes below it span a subtree that needs
nothing else: to prove its leaves, one task computes the three levels between again, notes the siblings on the
way, and drops them.  Proofs grow from the top down, one stored level at a time.

A *proof* is a list with one text for each level: the digests of a run of siblings with ``*`` in place of the
node itself.  Putting the node's digest there and hashing gives the parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollfacts.operators.ranking import number_rows
from pollfacts.sources.storage import scratch_path
from pollfacts.sources.tables import read_table

ARITY = 3
#: Levels from one stored level to the next.
STEP = 4
SUBTREE = ARITY**STEP


def leaf_digest(*values: str | Column) -> Column:
    """SHA-256 over values in order, each with its length in bytes, so that no two rows read alike; ``-`` for null."""

    def framed(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def _run(nodes: Column, n: Column) -> Column:
    return F.slice(nodes, n * ARITY + 1, ARITY)


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / ARITY).cast("int"))
    return F.transform(runs, lambda n: F.sha2(F.array_join(_run(nodes, n), ""), 256))


def _siblings(nodes: Column, place: Column) -> Column:
    """The run that holds the node at ``place``, with a star for the node itself."""
    run = _run(nodes, F.floor(place / ARITY).cast("int"))
    return F.array_join(F.transform(run, lambda node, i: F.when(i == place % ARITY, F.lit("*")).otherwise(node)), "")


def _height() -> Column:
    """Levels from a stored node to its parent in the next stored level, or to the top if that is nearer."""
    return reduce(Column.__add__, [(F.col("n_nodes") > ARITY**k).cast("int") for k in range(STEP)])


def _subtrees(level: DataFrame) -> DataFrame:
    """One row for each stored parent, with its stored descendants in order."""
    block = F.floor(F.col("position") / SUBTREE).alias("block")
    inner = [c for c in level.columns if c not in ("tree", "n_nodes")]
    return (
        level.where("n_nodes > 1")
        .groupBy("tree", block)
        .agg(F.sort_array(F.collect_list(F.struct("position", *[c for c in inner if c != "position"]))).alias("nodes"), F.first("n_nodes").alias("n_nodes"))
        .withColumn("height", _height())
    )


def build_trees(leaves: DataFrame, path: str) -> list[DataFrame]:
    """The stored levels of the trees of all groups, lowest first, each written to a folder of its own under ``path``.

    ``leaves`` has ``tree`` (the group, not null), ``position``, ``n_nodes`` (leaves of the group) and ``node``, the
    leaf's digest; further columns stay with the lowest level.  A tree ends at the level where it has one node.
    """
    spark = leaves.sparkSession
    leaves.write.parquet(f"{path}/0")
    levels = [spark.read.parquet(f"{path}/0")]
    most = levels[0].agg(F.max("n_nodes")).first()[0] or 0
    while most > 1:
        folded = F.aggregate(F.sequence(F.lit(1), F.col("height")), F.col("nodes.node"), lambda nodes, _: _parents(nodes))
        _subtrees(levels[-1].select("tree", "position", "n_nodes", "node")).select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("n_nodes") / SUBTREE).alias("n_nodes"), folded[0].alias("node")
        ).write.parquet(f"{path}/{len(levels)}")
        levels.append(spark.read.parquet(f"{path}/{len(levels)}"))
        most = -(-most // SUBTREE)
    return levels


def tree_tops(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and its digest ``node``, for every tree."""
    return reduce(DataFrame.unionByName, [level.where("n_nodes = 1").select("tree", "node") for level in levels])


def prove_leaves(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their ``proof`` and what else ``above`` holds.

    ``above`` has one row for each tree, with the ``proof`` of its top within a greater tree, or an empty one.
    """
    passed = [c for c in above.columns if c != "tree"]
    proved = None
    for level in reversed(levels):
        tops = level.where("n_nodes = 1").join(above, "tree")
        if proved is None:
            proved = tops
            continue
        parents = proved.select("tree", F.col("position").alias("block"), *passed)
        # Siblings are noted level by level from below; the state is the current level and each leaf's notes so far.
        leaves = F.col("nodes.node")
        start = F.struct(leaves.alias("level"), F.transform(leaves, lambda _: F.array().cast("array<string>")).alias("notes"), F.lit(1).alias("width"))

        def climb(state: Column, _: Column) -> Column:
            nodes, width = state["level"], state["width"]
            notes = F.transform(state["notes"], lambda n, i: F.concat(n, F.array(_siblings(nodes, F.floor(i / width).cast("int")))))
            return F.struct(_parents(nodes).alias("level"), notes.alias("notes"), (width * ARITY).alias("width"))

        notes = F.aggregate(F.sequence(F.lit(1), F.col("height")), start, climb, lambda state: state["notes"])
        rows = _subtrees(level).join(parents, ["tree", "block"]).select("tree", "n_nodes", *passed, F.explode(F.arrays_zip("nodes", notes.alias("notes"))).alias("leaf"))
        inner = [c for c in level.columns if c not in ("tree", "n_nodes")]
        below = rows.select(
            "tree",
            "n_nodes",
            *[F.col("leaf.nodes")[c].alias(c) for c in inner],
            F.concat("leaf.notes", "proof").alias("proof"),
            *[c for c in passed if c != "proof"],
        )
        proved = tops.unionByName(below)
    return proved


def climb_proof(node: str | Column, proof: str | Column) -> Column:
    """The digest of the dataset that a leaf and its proof lead to."""
    return F.aggregate(proof, F.col(node) if isinstance(node, str) else node, lambda below, run: F.sha2(F.replace(run, F.lit("*"), below), 256))


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of all siblings of a proof, from below, left to right."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit("*")), 256)


def prove_rows(rows: DataFrame, group: str, order: str, path: str | None = None) -> DataFrame:
    """Every row with its ``proof``, the digest ``subroot`` of its group and ``root`` of all rows.

    ``rows`` has the digest of each row as ``leaf`` (see :func:`leaf_digest`); within ``group`` they are ordered by ``order``
    and then by digest, groups by name, the null group first.  Repeated rows are leaves of their own.  An empty table
    gives an empty result.  Keep ``rows`` narrow: all its columns are stored with the leaves.  The stored levels go to
    ``path``, or to a new place in the shared folder.
    """
    path = path or scratch_path(rows.sparkSession, "manifest")
    # Group names get a mark in front, so that the null group has a name too and comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = F.struct(*rows.columns).alias("row")
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("order"), F.col("leaf").alias("node"), kept)
    numbered = number_rows(leaves, ["tree"], ["order", "node"]).drop("order").withColumnRenamed("key_rows", "n_nodes")
    levels = build_trees(numbered, f"{path}/rows")

    tops = tree_tops(levels).select(F.lit("").alias("all"), F.col("tree").alias("name"), "node")
    tops = number_rows(tops, ["all"], ["name"]).withColumnsRenamed({"all": "tree", "key_rows": "n_nodes"})
    upper = build_trees(tops, f"{path}/groups")
    whole = tree_tops(upper).select("tree", F.col("node").alias("root"), F.array().cast("array<string>").alias("proof"))
    above = prove_leaves(upper, whole).select(F.col("name").alias("tree"), F.col("node").alias("subroot"), "root", "proof")
    return prove_leaves(levels, above).select("row.*", "subroot", "root", "proof")


def manifest_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests and proofs of all documents, each tried on a text that may have lost its line breaks.

    Of every document whose checksum of the id is even, the text is presented without line breaks.  ``verified`` tells
    whether the presented row leads to the root.
    """
    docs = read_table(spark, source_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    presented = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    rows = docs.select(
        "doc_id",
        "source",
        leaf_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        leaf_digest("doc_id", "source", "lang", "n_chars", presented).alias("presented"),
    )
    proved = prove_rows(rows, group="source", order="doc_id").withColumn("folded_root", climb_proof("presented", "proof"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", proof_digest("proof").alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
