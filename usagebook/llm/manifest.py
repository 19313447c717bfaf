"""A content-addressed manifest of a dataset: one root digest, and a proof for each row.

Leaves of one group form a binary tree in a fixed order, and the groups' roots form another one above.
The trees are stored as records that give, for a digest, the nodes below it over ``DIGIT`` levels; equal
parts of the data share a record. To prove leaves, requests descend from the root: at each record the
next digit of their rank selects a node, and the siblings passed on the way are collected. Requests for
the same part of the data descend as one row, so the records near the root are read once and not by
every leaf. Reversed, the collected segments lead from the leaf back to the root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagebook.functions.joins import broadcast_if_small
from usagebook.functions.numbering import numbered
from usagebook.llm.tables import written

DIGIT = 10  # levels of a tree in one record: a digit of a leaf's rank has so many bits
FAN_OUT = 1 << DIGIT
# In a step of a proof this stands for the node that comes from below.
NODE = "*"


def digest(*values: Column) -> Column:
    return F.sha2(F.concat(*values), 256)


def field(value: Column) -> Column:
    """A value as it enters a leaf: its length in bytes and itself, or ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def _parents(level: Column) -> Column:
    """The digests of every two consecutive nodes; a last single one is digested alone."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(level) - 1) / 2).cast("int")),
                       lambda i: digest(F.get(level, 2 * i), F.coalesce(F.get(level, 2 * i + 1), F.lit(""))))


def _levels(nodes: Column, height: Column) -> Column:
    """``nodes`` and the levels above them, up to the single node at ``height``."""
    return F.when(height == 0, F.array(nodes)).otherwise(F.aggregate(
        F.sequence(F.lit(1), height), F.array(nodes),
        lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1))))))


def _steps(levels: Column, place: Column) -> Column:
    """The siblings of a record's bottom node at ``place``, from the top down, around the node they are digested with."""
    def step(level: Column, height: Column) -> Column:
        at = F.call_function("shiftright", place, height)
        return F.when(at % 2 == 1, F.concat(F.get(level, at - 1), F.lit(NODE))).otherwise(
            F.concat(F.lit(NODE), F.coalesce(F.get(level, at + 1), F.lit(""))))
    return F.reverse(F.transform(levels, step))


def _digit(place: str) -> Column:
    return F.col(place).bitwiseAND(F.lit(FAN_OUT - 1)).cast("int")


@dataclass
class Forest:
    """The records of some trees, and each tree's root with the number of records above its leaves."""

    records: DataFrame  # digest, levels
    roots: DataFrame  # tree, digest, depth
    depth: int


def build_forest(nodes: DataFrame, largest: int) -> Forest:
    """The trees over ``nodes(tree, place, size, digest)``, ``size`` being the number of nodes of a tree."""
    depth, records, roots = 0, [], []
    while largest > 1 or not depth:
        depth += 1
        height = F.when(F.col("size") > 1, F.least(F.lit(DIGIT), F.length(F.bin(F.col("size") - 1)))).otherwise(0)
        below = F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda x: x["digest"])
        above = (nodes.groupBy("tree", F.shiftright("place", DIGIT).alias("segment"), "size").agg(below.alias("nodes"))
                 .select("tree", F.col("segment").alias("place"), F.shiftright(F.col("size") + (FAN_OUT - 1), DIGIT).alias("size"),
                         _levels(F.col("nodes"), height).alias("levels")))
        stored = written(above, "manifest_records").withColumn("digest", F.element_at("levels", -1)[0])
        # The top level is the digest itself; a lone node has no record.
        records.append(stored.where(F.size("levels") > 1).select(
            "digest", F.slice("levels", 1, F.size("levels") - 1).alias("levels")))
        roots.append(stored.where("size = 1").select("tree", "digest", F.lit(depth).alias("depth")))
        nodes = stored.where("size > 1").select("tree", "place", "size", "digest")
        largest = -(-largest // FAN_OUT)
    for i in range(1, depth):
        records[0], roots[0] = records[0].unionByName(records[i]), roots[0].unionByName(roots[i])
    return Forest(written(records[0].dropDuplicates(["digest"]), "manifest_store"), roots[0], depth)


def _descend(requests: DataFrame, records: DataFrame) -> DataFrame:
    """From nodes ``(tree, place, digest, depth, path)`` to all nodes one record further down."""
    found = requests.join(records, "digest", "left")
    bottom = F.coalesce(F.get("levels", F.lit(0)), F.array("digest"))
    levels = F.coalesce("levels", F.array().cast("array<array<string>>"))
    return found.select(F.inline(F.transform(bottom, lambda node, i: F.struct(
        F.col("tree"), (F.col("place") * FAN_OUT + i).alias("place"), node.alias("digest"), (F.col("depth") - 1).alias("depth"),
        F.concat("path", _steps(levels, i)).alias("path")))))


def _to_records_of_leaves(requests: DataFrame, forest: Forest) -> DataFrame:
    """Descend until every request stands at the last record above its leaves."""
    for depth in range(forest.depth, 1, -1):
        ready = F.col("depth") == depth
        requests = requests.where(~ready).unionByName(_descend(requests.where(ready), forest.records))
    return requests


def prove(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``: how to get from each leaf to the root.

    The leaves of a ``group`` ascend by ``order``, then by digest; null comes first in both, and a null
    group is one. A step of the path is the text to digest next, with ``NODE`` in the place of the
    digest found so far. Repeated rows are leaves of their own. An empty table gives no rows.
    """
    placed = numbered(written(leaves, "manifest_leaves"), group, order, leaf, column="number")
    sizes = placed.groupBy(F.col(group).alias("group")).agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = written(numbered(sizes, "group", column="tree"), "manifest_trees")
    count, largest = trees.agg(F.count(F.lit(1)), F.max("size")).first()
    placed = placed.join(broadcast_if_small(trees), F.col(group).eqNullSafe(F.col("group"))).withColumn(
        "place", F.col("number") - F.col("first"))
    below = build_forest(placed.select("tree", "place", "size", F.col(leaf).alias("digest")), largest or 1)
    above = build_forest(below.roots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(count).alias("size"), "digest"), count)

    top = above.roots.select("tree", F.lit(0).cast("long").alias("place"), "digest", "depth",
                             F.array().cast("array<string>").alias("path"))
    groups = _descend(_to_records_of_leaves(top, above), above.records)
    roots = groups.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "digest", "path").join(
        below.roots.select("tree", "depth"), "tree").select("tree", "place", "digest", "depth", "path")
    segments = _to_records_of_leaves(roots, below).join(below.records, "digest", "left").select(
        "tree", F.col("place").alias("segment"), "path", "levels")

    # The leaves of a record are asked for together, so its nodes are not copied for each of them.
    asked = placed.groupBy("tree", F.shiftright("place", DIGIT).alias("segment")).agg(
        F.collect_list(F.struct(_digit("place").alias("digit"), *leaves.columns)).alias("asked"))
    levels = F.coalesce("levels", F.array().cast("array<array<string>>"))
    proofs = asked.join(segments, ["tree", "segment"]).select("tree", F.inline(F.transform("asked", lambda x: F.struct(
        *[x[c].alias(c) for c in leaves.columns], F.reverse(F.concat("path", _steps(levels, x["digit"]))).alias("path")))))
    subroots = below.roots.select("tree", F.col("digest").alias("subroot"))
    root = above.roots.first()
    return proofs.join(broadcast_if_small(subroots, trees), "tree").select(
        *leaves.columns, "subroot", F.lit(root and root.digest).cast("string").alias("root"), "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(NODE), node), 256))


def siblings_digest(path: Column) -> Column:
    """One digest over all siblings on a path, from the leaf to the root."""
    return F.sha2(F.replace(F.array_join(path, ""), F.lit(NODE), F.lit("")), 256)


def verify_documents(docs: DataFrame, altered: Column) -> DataFrame:
    """Prove every row of ``docs(doc_id, source, lang, n_chars, text)`` and check the proofs that alterations must break.

    In rows that are ``altered`` the number of characters is one more when the proof is checked than
    when the manifest was made; a null stays null, and its row intact. Every row gives one row. Other
    columns are not read.
    """
    def leaf(n_chars: Column) -> Column:
        return digest(*(field(c) for c in (F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))))

    leaves = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
                         F.when(altered, leaf(F.col("n_chars") + 1)).alias("altered_leaf"))
    root = folded(F.coalesce("altered_leaf", "leaf"), F.col("path"))
    return prove(leaves, "lang", "doc_id").select(
        "doc_id", "leaf", "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"),
        root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
