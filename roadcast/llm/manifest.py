"""A Merkle manifest of a dataset: one digest for all rows, and short proofs for each.

Every row is a leaf. The leaves of a partition (such as a language) form a tree in which eight
neighbours share a parent; the partitions' roots form another tree above them. A row received
later is checked by its own digest and its siblings up to the root, without the other rows.

Trees are cut into aligned blocks of 4,096 leaves. The roots of blocks are the leaves of the next
level's blocks, so that a partition of any size is worked on by many tasks. A block's nodes are
stored in one array in van Emde Boas order: the tree is split at half its height, the upper half
comes first, then each lower subtree, all laid out in the same way. Nodes on a path thus lie close
together for any size of memory page, and a node's place is found by arithmetic alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from roadcast.storage import new_run_folder, write_table

#: Children of a node; levels of nodes above a block's leaves, thus 4,096 leaves.
FANOUT, HEIGHT = 8, 4
_STEPS = "array<struct<left:string,right:string>>"
_STEPS_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
_BLOCK = "tree string, block bigint, total bigint, whole boolean, n_leaves int, levels int, nodes binary, digest string"


def row_digest(columns: list[str]) -> Column:
    """SHA-256 over the columns of a row: each as its length in bytes, a colon and its text, or ``-`` if null.

    The lengths keep apart rows whose texts only differ in where a column ends."""
    text = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def node_digest(children: str) -> str:
    return sha256(children.encode()).hexdigest()


def subtree_size(levels: int) -> int:
    return (FANOUT**levels - 1) // (FANOUT - 1)


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """The place in the layout of nodes ``index`` of a ``depth`` in a tree of so many levels."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(depth, index, upper)
    width = FANOUT ** (depth - upper)  # of a lower subtree at this depth
    return subtree_size(upper) + index // width * subtree_size(levels - upper) + address(depth - upper, index % width, levels - upper)


@lru_cache
def addresses(levels: int) -> list[list[int]]:
    """The places of all nodes of each depth."""
    return [address(depth, np.arange(FANOUT**depth), levels).tolist() for depth in range(levels)]


class Subtree:
    """The digests of one block, in van Emde Boas order."""

    def __init__(self, n_leaves: int, levels: int, nodes: list[str]):
        self.place, self.nodes = addresses(levels), nodes
        self.widths = [-(-n_leaves // FANOUT ** (levels - 1 - depth)) for depth in range(levels)]

    @classmethod
    def grow(cls, leaves: list[str], levels: int) -> Subtree:
        tree = cls(len(leaves), levels, [""] * subtree_size(levels))
        for place, leaf in zip(tree.place[-1], leaves):
            tree.nodes[place] = leaf
        for depth in range(levels - 2, -1, -1):
            for i in range(tree.widths[depth]):
                tree.nodes[tree.place[depth][i]] = node_digest("".join(tree.run(depth + 1, i)))
        return tree

    def run(self, depth: int, parent: int) -> list[str]:
        """The children of a node, themselves at ``depth``."""
        last = min((parent + 1) * FANOUT, self.widths[depth])
        return [self.nodes[place] for place in self.place[depth][parent * FANOUT:last]]

    def steps(self, leaf: int) -> list[dict[str, str]]:
        """The siblings to the left and right of the path from ``leaf`` to the root."""
        out = []
        for depth in range(len(self.widths) - 1, 0, -1):
            run, at = self.run(depth, leaf // FANOUT), leaf % FANOUT
            out.append({"left": "".join(run[:at]), "right": "".join(run[at + 1:])})
            leaf //= FANOUT
        return out

    def pack(self) -> bytes:
        return bytes.fromhex("".join(node or "0" * 64 for node in self.nodes))

    @classmethod
    def unpack(cls, row: dict) -> Subtree:
        text = row["nodes"].hex()
        return cls(row["n_leaves"], row["levels"], [text[i:i + 64] for i in range(0, len(text), 64)])


def _grow_block(rows: pa.Table, height: int) -> pa.Table:
    rows = rows.sort_by("position")
    total, first = rows["total"][0].as_py(), rows["position"][0].as_py()
    levels = 1
    while levels <= height and FANOUT ** (levels - 1) < total:
        levels += 1
    tree = Subtree.grow(rows["digest"].to_pylist(), levels)
    return pa.table({"tree": rows["tree"][:1], "block": [first // FANOUT**height], "total": [total], "whole": [total <= FANOUT**height],
                     "n_leaves": pa.array([len(rows)], pa.int32()), "levels": pa.array([levels], pa.int32()),
                     "nodes": [tree.pack()], "digest": [tree.nodes[0]]})


def _numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` with their ``position`` in their ``tree`` by ``order`` and its ``total``; a large tree is numbered in many tasks."""
    rows = write_table(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                       .withColumn("row", F.monotonically_increasing_id()), path).withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    parts = parts.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(tree).alias("total"))
    return rows.join(parts, ["tree", "part"]).withColumn("position", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _grow(nodes: DataFrame, height: int, path: str) -> list[DataFrame]:
    """The blocks of each level over ``nodes`` (``tree, position, total, digest``), leaves first."""
    levels: list[DataFrame] = []
    while not levels or not nodes.isEmpty():
        block = F.floor(F.col("position") / FANOUT**height).alias("block")
        blocks = (nodes.select("tree", "position", "total", "digest").groupBy("tree", block)
                  .applyInArrow(lambda rows: _grow_block(rows, height), _BLOCK))
        levels.append(write_table(blocks, f"{path}/{len(levels)}"))
        nodes = levels[-1].where(~F.col("whole")).select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("total") / FANOUT**height).alias("total"), "digest")
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    roots = [blocks.where("whole").select("tree", "digest") for blocks in levels]
    out = roots[0]
    for more in roots[1:]:
        out = out.union(more)
    return out


def _leaf_steps(blocks: DataFrame, height: int) -> DataFrame:
    """The steps ``above`` each leaf of ``blocks``, by its ``position`` in the tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tree, first = Subtree.unpack(row), row["block"] * FANOUT**height
                steps = [tree.steps(i) + row["above"] for i in range(row["n_leaves"])]
                yield pa.RecordBatch.from_arrays([pa.array([row["tree"]] * len(steps)), pa.array(range(first, first + len(steps)), pa.int64()),
                                                  pa.array(steps, _STEPS_TYPE)], ["tree", "position", "above"])

    return blocks.mapInArrow(run, f"tree string, position bigint, above {_STEPS}")


def _with_steps(levels: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """The lowest blocks with the steps ``above`` their roots; ``tops`` has those above each tree."""
    lower = None
    for blocks in reversed(levels):
        placed = blocks.where("whole").join(tops, "tree")
        if lower is not None:
            steps = _leaf_steps(lower, height).withColumnRenamed("position", "block")
            placed = placed.unionByName(blocks.where(~F.col("whole")).join(steps, ["tree", "block"]))
        lower = placed
    return lower


@dataclass
class Manifest:
    """The recorded rows, the blocks of the partitions' trees with the steps above them, and the roots."""

    columns: list[str]
    partition_col: str
    height: int
    leaves: DataFrame
    blocks: DataFrame
    roots: DataFrame


def _tree(partition_col: str) -> Column:
    """A partition's name in the manifest; the one without a value sorts first."""
    return F.coalesce(F.concat(F.lit("="), F.col(partition_col).cast("string")), F.lit(""))


def _copy(columns: list[str]) -> Column:
    """Tells apart rows with the same key."""
    return F.row_number().over(Window.partitionBy("key").orderBy(*columns))


def _key(id_col: str, digest: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(id_col).cast("string")), F.col(digest))


def record(docs: DataFrame, columns: list[str], partition_col: str, id_col: str, height: int = HEIGHT) -> Manifest:
    """Record every row of ``docs`` in a new manifest, whose tables are written to the shared folder.

    Leaves follow each other by ``id_col`` within a partition, equal ids by digest and null ids first; partitions by
    name, the one of null first. A parent is the digest of its up to eight children, also of a single one at the end of
    a row; a lone leaf is its tree's root. A table without rows has no root. A block has 8 ** ``height`` leaves."""
    folder = new_run_folder(docs.sparkSession, "manifest")
    rows = write_table(docs.select(_tree(partition_col).alias("tree"), F.col(id_col).alias("id"), row_digest(columns).alias("digest")),
                       f"{folder}/digests")
    leaves = _numbered(rows, ["id", "digest"], f"{folder}/leaves")
    levels = _grow(leaves, height, f"{folder}/trees")
    subroots = _numbered(_roots(levels).select(F.lit("all").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"], f"{folder}/subroots")
    top = _grow(subroots, height, f"{folder}/top")
    no_steps = _roots(top).select("tree", F.col("digest").alias("root"), F.array().cast(_STEPS).alias("above"))
    above = _leaf_steps(_with_steps(top, no_steps.drop("root"), height), height)
    roots = (subroots.drop("total").join(above, ["tree", "position"]).join(no_steps.drop("above"), "tree")
             .select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "above"))
    roots = write_table(roots, f"{folder}/roots")
    blocks = _with_steps(levels, roots.select("tree", "above"), height)
    return Manifest(columns, partition_col, height, leaves, blocks, roots.drop("above"))


def verify(docs: DataFrame, manifest: Manifest, id_col: str) -> DataFrame:
    """Check every row of ``docs``, as received, against ``manifest``.

    Returns ``id_col`` and, from the manifest, ``leaf`` (the recorded digest), ``subroot`` and ``root``, and
    ``proof_sha256`` over all siblings up to the root; ``folded_root`` is worked out from the received row and
    these siblings, and ``verified`` tells whether it is the root. Rows are looked up by id, those without one
    by their digest. A row that the manifest lacks is not verified and has nulls. Rows that share an id are
    matched in the order of partition and digest."""
    block_leaves = FANOUT**manifest.height
    received = docs.select(F.col(id_col).alias("id"), _tree(manifest.partition_col).alias("tree"), row_digest(manifest.columns).alias("now"))
    received = received.withColumn("key", _key("id", "now")).withColumn("copy", _copy(["tree", "now"])).drop("tree")
    leaves = manifest.leaves.withColumn("key", _key("id", "digest")).withColumn("copy", _copy(["tree", "digest"]))
    rows = received.join(leaves.drop("id", "total"), ["key", "copy"], "left").select(
        "id", "now", "tree", F.floor(F.col("position") / block_leaves).alias("block"), "position", F.col("digest").alias("leaf"))
    id_type = rows.schema["id"].dataType.simpleString()

    def fold(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        proofs, folded = [], []
        if len(rows):
            block = blocks.to_pylist()[0]
            tree = Subtree.unpack(block)
            for at, node in zip(rows["position"].to_pylist(), rows["now"].to_pylist()):
                steps = tree.steps(at % block_leaves) + block["above"]
                proofs.append(sha256("".join(s["left"] + s["right"] for s in steps).encode()).hexdigest())
                for s in steps:
                    node = node_digest(s["left"] + node + s["right"])
                folded.append(node)
        return pa.table({"id": rows["id"], "tree": rows["tree"], "leaf": rows["leaf"], "proof_sha256": pa.array(proofs, pa.string()),
                         "folded_root": pa.array(folded, pa.string())})

    found = rows.where("leaf IS NOT NULL").groupBy("tree", "block").cogroup(manifest.blocks.groupBy("tree", "block")).applyInArrow(
        fold, f"id {id_type}, tree string, leaf string, proof_sha256 string, folded_root string")
    none = F.lit(None).cast("string")
    unknown = rows.where("leaf IS NULL").select("id", *[none.alias(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")])
    checked = found.join(manifest.roots, "tree").select("id", "leaf", "subroot", "root", "proof_sha256", "folded_root").unionByName(unknown)
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).withColumnRenamed("id", id_col)
