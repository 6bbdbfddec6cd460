"""A Merkle tree over a dataset, with a version of the tree for every altered row.

Rows are leaves. Those of one group (a language, a source) stand in the order of
their ids; every eight neighbours become one node, and so on up to the group's
node. The groups' nodes form one more tree with the dataset's root. A task builds
one aligned block of 512 leaves at a time; the blocks' tops are the leaves of the
next job, so no task sees a whole group.

A tree is never changed. An altered row makes a version that copies the nodes above
its leaf and shares all others. The version goes on above its block along the path
that the upper blocks have made.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilwise.llm.storage import stored
from coilwise.operators.ordering import global_row_number

FANOUT = 8
#: Levels that one task builds at once: blocks of 8 ** 3 leaves.
BLOCK_LEVELS = 3
BLOCK = FANOUT ** BLOCK_LEVELS

#: What stands left and right of a leaf's ancestors, from the leaf's own level upwards.
PATH = "array<struct<before: string, after: string>>"


class Node(NamedTuple):
    digest: str
    below: tuple[Node, ...] = ()


def _above(nodes: Sequence[Node]) -> Node:
    joined = "".join(n.digest for n in nodes)
    return Node(hashlib.sha256(joined.encode()).hexdigest(), tuple(nodes))


def grow(digests: Sequence[str], levels: int) -> Node:
    """The top of a tree of so many levels over one block's leaves."""
    nodes = [Node(d) for d in digests]
    for _ in range(levels):
        nodes = [_above(nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
    (top,) = nodes
    return top


def with_leaf(top: Node, at: int, levels: int, digest: str) -> Node:
    """A version of the tree with another leaf; it shares every node but the leaf's ancestors."""
    if not levels:
        return Node(digest)
    branch, at = divmod(at, FANOUT ** (levels - 1))
    copy = with_leaf(top.below[branch], at, levels - 1, digest)
    return _above((*top.below[:branch], copy, *top.below[branch + 1:]))


def path_to(top: Node, at: int, levels: int) -> list[dict[str, str]]:
    """The digests beside a leaf's ancestors, lowest level first."""
    steps = []
    for level in reversed(range(levels)):
        branch, at = divmod(at, FANOUT ** level)
        steps.append({"before": "".join(n.digest for n in top.below[:branch]),
                      "after": "".join(n.digest for n in top.below[branch + 1:])})
        top = top.below[branch]
    return steps[::-1]


def climb(digest: str, path: Sequence[dict[str, str]]) -> str:
    """The top that a node has, given what stands beside its ancestors."""
    for step in path:
        digest = hashlib.sha256((step["before"] + digest + step["after"]).encode()).hexdigest()
    return digest


def levels_within(size: int) -> int:
    """Levels that a block has in a tree of ``size`` nodes: a lone node needs none."""
    levels = 0
    while size > 1 and levels < BLOCK_LEVELS:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def row_digest(columns: Sequence[Column | str]) -> Column:
    """Digest of a row: each value as byte count, colon and text; a null value as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def root_from(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf leads to along its path: the proof that the leaf is in the tree."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(
        F.concat(step["before"], digest, step["after"]), 256))


def _block_tops(nodes: DataFrame) -> DataFrame:
    """One node for each aligned block: the next job's leaves."""
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        size = table["size"][0].as_py()
        top = grow(table["digest"].to_pylist(), levels_within(size))
        return pa.table({"tree": [key[0].as_py()], "at": [key[1].as_py()],
                         "size": [-(-size // BLOCK)], "digest": [top.digest]})

    blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).cast("long").alias("block"))
    return blocks.applyInArrow(run, "tree long, at long, size long, digest string")


def _paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Each node's path to the root, and the root of the version that its alteration makes."""
    names = nodes.columns

    def run(table: pa.Table, upper: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        levels = levels_within(table["size"][0].as_py())
        rest = upper["path"][0].as_py()
        top = grow(table["digest"].to_pylist(), levels)
        paths, roots = [], []
        for at, other in enumerate(table["altered"].to_pylist()):
            paths.append(path_to(top, at, levels) + rest)
            version = top if other is None else with_leaf(top, at, levels, other)
            roots.append(climb(version.digest, rest))
        steps = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        table = table.select(names)
        return table.append_column("path", pa.array(paths, steps)) \
            .append_column("version_root", pa.array(roots, pa.string()))

    block = F.floor(F.col("at") / BLOCK).cast("long").alias("block")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
    return nodes.groupBy("tree", block).cogroup(above.groupBy("tree", "at")) \
        .applyInArrow(run, f"{schema}, path {PATH}, version_root string")


def dataset_tree(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "lang",
                 altered: dict[str, Column] | None = None, where: Column | None = None) -> DataFrame:
    """Give every row its place in the dataset's Merkle tree.

    A leaf is the digest of ``columns``. ``altered`` has new values of some columns and
    ``where`` says which rows they hold for (all by default): each such row makes a
    version of the tree of its own. Returns ``id_col``, ``leaf``, ``altered_leaf`` (null
    for other rows), ``subroot`` (the group's node), ``root``, ``path`` (to the root) and
    ``version_root`` (the root of the row's version, or the root itself).

    Null groups come first and null ids come first in their group. Equal ids follow
    their digests, and repeated rows are leaves of their own. An empty table gives no rows.
    """
    other = F.lit(None).cast("string")
    if altered:
        changed = row_digest([altered.get(c, F.col(c)) for c in columns])
        other = changed if where is None else F.when(where, changed)
    leaves = stored(docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"),
                                row_digest(columns).alias("digest"), other.alias("altered")))
    ordered = global_row_number(
        leaves, [F.asc_nulls_first("group"), F.asc_nulls_first("id"), F.asc("digest"), F.asc("altered")])
    groups = stored(global_row_number(
        ordered.groupBy("group").agg(F.min("row_number").alias("first"), F.count("*").alias("size")),
        [F.asc_nulls_first("group")], "tree"))
    n_trees, largest = groups.agg(F.count("*"), F.max("size")).first()
    nodes = stored(ordered.alias("n").join(groups.alias("g"), F.expr("n.group <=> g.group")).select(
        "tree", (F.col("row_number") - F.col("first")).alias("at"), "size", "digest", "altered", "id"))

    # Up to one node for each group, then up to the root.
    floors = []
    tops = nodes.select("tree", "at", "size", "digest")
    while largest and largest > 1:
        tops, largest = stored(_block_tops(tops)), -(-largest // BLOCK)
        floors.append(tops)
    subroots = tops.withColumnRenamed("digest", "subroot").select("tree", "subroot")
    trees = tops.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("at"),
                        F.lit(n_trees).cast("long").alias("size"), "digest")
    crown = [trees]
    while n_trees > 1:
        crown.append(stored(_block_tops(crown[-1])))
        n_trees = -(-n_trees // BLOCK)

    # Down again, with each node's path to the root.
    nothing = F.array().cast(PATH)
    unaltered = F.lit(None).cast("string").alias("altered")
    above = crown[-1].select("tree", "at", nothing.alias("path"))
    for level in reversed(crown[:-1]):
        above = stored(_paths(level.select("*", unaltered), above).select("tree", "at", "path"))
    above = above.select((F.col("at") + 1).alias("tree"), F.lit(0).cast("long").alias("at"), "path")
    for level in reversed(floors[:-1]):
        above = stored(_paths(level.select("*", unaltered), above).select("tree", "at", "path"))
    found = _paths(nodes, above).join(subroots, "tree").crossJoin(
        F.broadcast(crown[-1].select(F.col("digest").alias("root"))))
    return found.select(F.col("id").alias(id_col), F.col("digest").alias("leaf"),
                        F.col("altered").alias("altered_leaf"), "subroot", "root", "path", "version_root")
