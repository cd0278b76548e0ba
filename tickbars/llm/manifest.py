"""A Merkle manifest of a document set: one digest for all, and proofs that single documents still fit it.

Documents are the leaves of one tree per group, and the groups' roots are those
of a tree above them. Trees are built in aligned blocks of consecutive nodes;
the blocks' own roots are the nodes of the next round. The tree is persistent:
a document that reads otherwise today makes a version of its own, which copies
the nodes above that document and shares all others with the recorded tree.
Each block copies the nodes of its own levels, and the version goes on with the
siblings of that block's root, so no task ever holds more than one block.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.llm.storage import stored, table

#: Levels of a block, which holds two to this power nodes.
BLOCK_LEVELS = 12
TEXTS = pa.list_(pa.string())


def leaf(values: list[Column]) -> Column:
    """The digest of a row's values, each written as its length in UTF-8 bytes, a colon and the value, or `-` for null."""
    texts = [v.cast("string") for v in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _height(size: int) -> int:
    """Levels above `size` nodes until one node remains."""
    return (size - 1).bit_length()


def _levels(nodes: list[str], height: int) -> list[list[str]]:
    """Consecutive nodes and the `height` levels above them; a node without a partner is hashed alone."""
    levels = [nodes]
    for _ in range(height):
        below = levels[-1]
        levels.append([_digest("".join(below[i: i + 2])) for i in range(0, len(below), 2)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """What stands before and after a node and each node above it, within their pairs; empty texts for nothing."""
    before, after = [], []
    for nodes in levels[:-1]:
        before.append(nodes[at - 1] if at % 2 else "")
        after.append("".join(nodes[at + 1: at + 2]) if at % 2 == 0 else "")
        at //= 2
    return before, after


def _copied(node: str, before: list[str], after: list[str]) -> list[str]:
    """The nodes above `node`, made anew from it and the siblings that it shares."""
    path = []
    for left, right in zip(before, after):
        node = _digest(left + node + right)
        path.append(node)
    return path


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """`rows` with `at`, their place in their `tree` by `order` counted from 0, and `size`, the rows of the tree.

    Rows are dealt to tasks by ranges of (tree, order), so a large tree is
    numbered by many tasks; only the number of rows before each range is shared.
    """
    ranged = stored(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "ordered-leaves")
    tree = Window.partitionBy("tree")
    counts = ranged.groupBy("tree", "part").agg(F.count("*").alias("n"))
    skipped = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("tree", "part", skipped.alias("skipped"), F.sum("n").over(tree).alias("size"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return ranged.withColumn("at", within - 1).join(counts, ["tree", "part"]).withColumn("at", F.col("at") + F.col("skipped")).drop("part", "skipped")


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("at", levels))


def _ordered(block: pa.Table) -> tuple[pa.Table, list[str], int]:
    """A block by place, its nodes and the nodes of its tree."""
    block = block.sort_by("at")
    return block, block["node"].to_pylist(), block["size"][0].as_py()


def _roots(nodes: DataFrame, levels: int) -> DataFrame:
    """(tree, at, size, node): the root of every block, numbered like the blocks."""

    def root(block: pa.Table) -> pa.Table:
        block, below, size = _ordered(block)
        top = _levels(below, min(levels, _height(size)))[-1]
        return pa.table({"tree": block["tree"][:1], "at": block["block"][:1], "size": [-(-size >> levels)], "node": top})

    return _blocks(nodes, levels).groupBy("tree", "block").applyInArrow(root, "tree string, at long, size long, node string")


def _rounds(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, the roots of their blocks, and so on, until each tree has one node."""
    rounds = [nodes]
    while len(rounds) == 1 or not rounds[-1].where("size > 1").isEmpty():
        rounds.append(stored(_roots(rounds[-1].select("tree", "at", "size", "node"), levels), "block-roots"))
    return rounds


def _steps(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """(tree, at, before, after): the siblings on the way up from each node; `above` has them for its block's root."""

    def steps(block: pa.Table, top: pa.Table) -> pa.Table:
        block, below, size = _ordered(block)
        inside = _levels(below, min(levels, _height(size)))
        found = [_siblings(inside, i) for i in range(len(below))]
        before, after = top["before"][0].as_py(), top["after"][0].as_py()
        return pa.table({"tree": block["tree"], "at": block["at"], "before": pa.array([b + before for b, _ in found], TEXTS), "after": pa.array([a + after for _, a in found], TEXTS)})

    return _with_above(nodes, above, levels).applyInArrow(steps, above.schema)


def _with_above(nodes: DataFrame, above: DataFrame, levels: int):
    return _blocks(nodes, levels).groupBy("tree", "block").cogroup(above.withColumnRenamed("at", "block").groupBy("tree", "block"))


def versioned_tree(leaves: DataFrame, id_col: str = "doc_id", group_col: str = "lang", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The recorded tree over `leaves` and the version that each row makes of it.

    `leaves` has `id_col`, `group_col`, `leaf` (the recorded digest) and
    `current` (the digest of what is found now). Leaves of a group go by id,
    groups by name, null first. Returns for every row id_col, leaf, subroot (of
    its group), root, `before` and `after` (its siblings level by level, empty
    texts for none) and `version`: `current` and the nodes above it made anew, the
    last one being the version's root. It equals `root` if the row is unchanged.
    Rows with one id each have a leaf, ordered by digest. No rows give no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))  # sorts like the group, null first
    rows = leaves.select(name.alias("tree"), F.col(id_col).alias("id"), F.col("leaf").alias("node"), "current")
    rounds = _rounds(stored(numbered(stored(rows, "leaves"), ["id", "node"]), "numbered-leaves"), block_levels)

    groups = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    groups = stored(numbered(groups, ["name"]), "numbered-groups")
    upper = _rounds(groups, block_levels)
    none = F.array().cast("array<string>")
    above = upper[-1].select("tree", "at", none.alias("before"), none.alias("after"))
    for nodes in reversed(upper[:-1]):
        above = stored(_steps(nodes.select("tree", "at", "size", "node"), above, block_levels), "siblings")
    above = groups.select("at", "name").join(above, "at").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "before", "after")
    for nodes in reversed(rounds[1:-1]):
        above = stored(_steps(nodes, above, block_levels), "siblings")

    def versions(block: pa.Table, top: pa.Table) -> pa.Table:
        block, below, size = _ordered(block)
        inside = _levels(below, min(block_levels, _height(size)))
        over = top["before"][0].as_py(), top["after"][0].as_py()
        recorded = [inside[-1][0], *_copied(inside[-1][0], *over)]
        subroot = recorded[_height(size) - len(inside) + 1]
        found = [tuple(a + b for a, b in zip(_siblings(inside, i), over)) for i in range(len(below))]
        return pa.table({
            "id": block["id"], "leaf": block["node"], "subroot": [subroot] * len(below), "root": [recorded[-1]] * len(below),
            "before": pa.array([b for b, _ in found], TEXTS), "after": pa.array([a for _, a in found], TEXTS),
            "version": pa.array([[node, *_copied(node, *steps)] for node, steps in zip(block["current"].to_pylist(), found)], TEXTS),
        })

    kind = leaves.schema[id_col].dataType.simpleString()
    out = f"id {kind}, leaf string, subroot string, root string, before array<string>, after array<string>, version array<string>"
    return _with_above(rounds[0], above, block_levels).applyInArrow(versions, out).withColumnRenamed("id", id_col)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all documents against one root, with a changed length in every seventh as a drill.

    A change is found if `folded_root`, made from what is there now and the
    recorded siblings, differs from `root`.
    """
    docs = table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    recorded = leaf([F.col(c) for c in fields])
    drill = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    now = leaf([F.col(c) + 1 if c == "n_chars" else F.col(c) for c in fields])
    leaves = docs.select("doc_id", "lang", recorded.alias("leaf"), F.when(drill, now).alias("changed"))
    found = versioned_tree(leaves.withColumn("current", F.coalesce("changed", "leaf")))
    siblings = F.array_join(F.zip_with("before", "after", lambda b, a: F.concat(b, a)), "")
    folded = F.element_at("version", -1)
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))
