"""A Merkle manifest of a dataset: one digest for everything, and a short proof for each document.

Each source is a tree whose leaves are its documents; the roots of all sources form one more tree.
A tree is cut into aligned subtrees of HEIGHT levels.  Each is built in one task and stored as one array
in van Emde Boas order: the upper half of its levels first, then every subtree below, each laid out in
the same way, so that nodes met together stand close together at any block size.  The roots of the
subtrees are the leaves of the next tier, until one is left.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from kicksnap.llm.work import stored

FAN = 3
HEIGHT = 6
LEAVES = FAN**HEIGHT
DIGEST = 32


def sizes(height: int) -> int:
    """Nodes in a full tree of ``height`` levels of nodes."""
    return (FAN**height - 1) // (FAN - 1)


def address(height: int, depth: int, place: np.ndarray) -> np.ndarray:
    """Where the nodes at ``depth`` (0: the root) and ``place`` in it stand in a tree of ``height`` levels."""
    if height == 1:
        return np.zeros_like(place)
    top = height // 2
    if depth < top:
        return address(top, depth, place)
    tree, inside = np.divmod(place, FAN ** (depth - top))
    return sizes(top) + tree * sizes(height - top) + address(height - top, depth - top, inside)


def digest(*parts: bytes) -> bytes:
    """SHA-256 of digests written as lower-case hexadecimal text, one after the other."""
    return hashlib.sha256(b"".join(parts).hex().encode()).digest()


def levels(total: int) -> int:
    """Levels between the leaves of a block and its root, in a tier of ``total`` nodes."""
    height = 0
    while height < HEIGHT and FAN**height < total:
        height += 1
    return height


def build_subtree(leaves: np.ndarray, height: int) -> np.ndarray:
    """All nodes above and including ``leaves`` (rows of bytes), in van Emde Boas order; missing ones are 0."""
    nodes = np.zeros((sizes(height + 1), DIGEST), np.uint8)
    for depth in range(height, -1, -1):
        nodes[address(height + 1, depth, np.arange(len(leaves)))] = leaves
        text, run = leaves.tobytes(), FAN * DIGEST
        leaves = np.frombuffer(b"".join(digest(text[i : i + run]) for i in range(0, len(text), run)), np.uint8).reshape(-1, DIGEST)
    return nodes


def siblings(nodes: np.ndarray, count: int, height: int) -> list[list[bytes]]:
    """For each of ``count`` leaves, the siblings before and after it and each of its ancestors."""
    steps = [[] for _ in range(count)]
    for up in range(height):
        wide = -(-count // FAN**up)
        text = nodes[address(height + 1, height - up, np.arange(wide))].tobytes()
        for leaf, path in enumerate(steps):
            own = leaf // FAN**up
            run = own - own % FAN
            path += text[run * DIGEST : own * DIGEST], text[(own + 1) * DIGEST : min(run + FAN, wide) * DIGEST]
    return steps


def fold(leaf: bytes, path: list[bytes]) -> bytes:
    """The root that ``leaf`` and the siblings along its ``path`` lead to."""
    for before, after in zip(path[::2], path[1::2]):
        leaf = digest(before, leaf, after)
    return leaf


def leaf_digest(text: Column) -> Column:
    """SHA-256 of a document's fields, each led by its length in bytes; ``text`` may be an altered one."""
    fields = [*(F.col(c).cast("string") for c in ("doc_id", "source", "lang", "n_chars")), text]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields)), 256))


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's position in its ``tree`` by ``order``, and the tree's total.

    Rows are sorted in ranges over all tasks, so a tree of any size is spread; only one count for each
    tree and range is put in order.  Rows that are equal in ``order`` are spread as well.
    """
    keys = ["tree", *order, "_row"]
    ranged = nodes.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = stored(ranged.drop("_row").withColumn("_at", F.monotonically_increasing_id()), "ranges").withColumn("_range", F.shiftright("_at", 33))
    counts = placed.groupBy("tree", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("_n").over(tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    counts = stored(counts.select("tree", "_range", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("total")), "range-counts")
    return placed.join(counts, ["tree", "_range"]).select(*nodes.columns, (F.col("_at") + F.col("_shift")).alias("position"), "total")


def build_blocks(nodes: DataFrame) -> DataFrame:
    """The subtrees over ``nodes`` (tree, position, total, digest): their nodes, and their roots as the next tier."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        total, height = table["total"][0].as_py(), levels(table["total"][0].as_py())
        leaves = np.frombuffer(b"".join(table["digest"].to_pylist()), np.uint8).reshape(-1, DIGEST)
        built = build_subtree(leaves, height)
        return pa.table({
            "tree": table["tree"][:1], "position": [table["position"][0].as_py() // LEAVES], "total": [-(-total // LEAVES)],
            "digest": [built[0].tobytes()], "height": pa.array([height], pa.int32()), "nodes": [built.tobytes()]})

    blocks = nodes.select("tree", "position", "total", "digest").groupBy("tree", F.expr(f"position div {LEAVES}"))
    return stored(blocks.applyInArrow(build, "tree string, position long, total long, digest binary, height int, nodes binary"), "blocks")


def build_trees(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of every tier over ``leaves``; the last tier has one for each tree, whose digest is its root."""
    tiers = [build_blocks(leaves)]
    while (tiers[-1].agg(F.max("total")).first()[0] or 1) > 1:
        tiers.append(build_blocks(tiers[-1]))
    return tiers


def with_paths(nodes: DataFrame, blocks: DataFrame, heads: DataFrame, prove: bool) -> DataFrame:
    """Add to ``nodes`` the path to the root, from the stored blocks and the paths of the blocks' own roots.

    ``heads`` has tree, position, subroot, root and path for each block.  With ``prove``, the path is only
    used: for its digest (proof) and for the root that the column ``altered`` leads to (folded).
    """
    above = blocks.select("tree", "position", "height", "nodes").join(heads, ["tree", "position"])
    kept = [c for c in nodes.columns if c not in ("subroot", "root", "path")]
    schema = nodes.select(*kept).schema.add("subroot", "binary").add("root", "binary")
    for name, kind in (("proof", "binary"), ("folded", "binary")) if prove else (("path", ArrayType(BinaryType())),):
        schema = schema.add(name, kind)

    def retrieve(table: pa.Table, block: pa.Table) -> pa.Table:
        table, block = table.select(kept).sort_by("position"), block.to_pylist()[0]
        stored_nodes = np.frombuffer(block["nodes"], np.uint8).reshape(-1, DIGEST)
        paths = [own + block["path"] for own in siblings(stored_nodes, len(table), block["height"])]
        out = [*table.columns, *(pa.array([block[c]] * len(table), pa.binary()) for c in ("subroot", "root"))]
        if prove:
            out += [pa.array([digest(*p) for p in paths], pa.binary()), pa.array([fold(a, p) for a, p in zip(table["altered"].to_pylist(), paths)], pa.binary())]
        else:
            out.append(pa.array(paths, pa.list_(pa.binary())))
        return pa.table(out, names=schema.names)

    grouped = nodes.groupBy("tree", F.expr(f"position div {LEAVES}").alias("_block"))
    return grouped.cogroup(above.groupBy("tree", F.col("position").alias("_block"))).applyInArrow(retrieve, schema)


def descend(tiers: list[DataFrame], heads: DataFrame) -> DataFrame:
    """The heads of the lowest blocks, from those of whole trees."""
    for lower, upper in zip(tiers[-2::-1], tiers[:0:-1]):
        heads = stored(with_paths(lower.select("tree", "position"), upper, heads, False), "paths")
    return heads


def prove_documents(docs: DataFrame, altered: Column) -> DataFrame:
    """Build the manifest of ``docs`` and check every document against it, with ``altered`` as its text.

    Needs doc_id, source, lang, n_chars and text; others are ignored.  Any of them may be null.  Rows
    with one doc_id stand in the order of their digests, so the manifest doesn't depend on how the table
    is stored.  An empty table gives an empty result.

    Returns doc_id, leaf, subroot (its source's root), root, proof_sha256 (the digest of its siblings from
    the leaf up), folded_root and verified: whether the altered text still leads to the root.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = docs.select("doc_id", tree.alias("tree"), leaf_digest(F.col("text")).alias("digest"), leaf_digest(altered).alias("altered"))
    leaves = numbered(stored(leaves, "leaves"), ["doc_id", "digest", "altered"])
    tiers = build_trees(leaves)
    sources = numbered(tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), ["source"])
    over = build_trees(sources)
    none = F.array().cast("array<binary>")
    top = over[-1].select("tree", "position", F.col("digest").alias("subroot"), F.col("digest").alias("root"), none.alias("path"))
    heads = with_paths(sources, over[0], descend(over, top), False)
    heads = heads.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "root", "path")
    proved = with_paths(leaves, tiers[0], descend(tiers, stored(heads, "subroots")), True)
    text = lambda name: F.lower(F.hex(name))
    return proved.select(
        "doc_id", text("digest").alias("leaf"), text("subroot").alias("subroot"), text("root").alias("root"), text("proof").alias("proof_sha256"),
        text("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
