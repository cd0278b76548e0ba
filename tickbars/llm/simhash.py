"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

A fingerprint summarises a text's word shingles in 64 bits; near copies differ
in few bits. Fingerprints within a bit distance agree on some blocks of their
bits, which gives the shards; each shard's fingerprints form a BK-tree, whose
edges are labelled with the Hamming distance from child to parent, and a search
follows only the edges that the triangle inequality leaves open.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.components import connected_components, spanning_links
from tickbars.llm.grouping import whole_groups
from tickbars.llm.storage import ROW, stored, table, with_row

BITS = 64
SEED = 42
#: Most fingerprints of a shard in one tree; larger shards become several trees.
TREE_NODES = 1024
#: Rows and pairs that a task handles at once.
BATCH_ROWS = 200_000
BATCH_PAIRS = 4_000_000


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text's word shingles, A-Z lower-cased; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist())), "<u8", n
    )
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        part = np.unpackbits(hashes[at: at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += part.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id_col, fingerprint) for every row; the 64 bits are held in a signed long."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        values = np.array([text_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return docs.select(F.col(id_col), fingerprint(F.col(text_col).cast("binary")).alias("fingerprint"))


class Forest:
    """BK-trees over the fingerprints of several shards, kept in arrays.

    Trees grow level by level: among the fingerprints still below a node, the
    first at each distance becomes that node's child under that distance, and
    the others go on below it.
    """

    def __init__(self, shard: np.ndarray, prints: np.ndarray):
        """`shard` is sorted; `prints` holds each row's fingerprint."""
        self.prints = prints
        self.shards, self.roots = np.unique(shard, return_index=True)
        below = self.roots[np.searchsorted(self.shards, shard)]
        rows = np.setdiff1d(np.arange(len(shard)), self.roots, assume_unique=True)
        edges, children = [], []
        while len(rows):
            parent = below[rows]
            edge = parent * (BITS + 1) + np.bitwise_count(prints[rows] ^ prints[parent])
            made, first, group = np.unique(edge, return_index=True, return_inverse=True)
            child = rows[first]
            edges.append(made)
            children.append(child)
            below[rows] = child[group]
            rows = np.delete(rows, first)
        edges, children = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (edges, children))
        order = np.argsort(edges)
        self.edges, self.children = edges[order], children[order]

    def near(self, shard: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query row, tree row) within `radius` bits; queries search their own shard's tree."""
        at = np.minimum(np.searchsorted(self.shards, shard), len(self.shards) - 1)
        query = np.flatnonzero(self.shards[at] == shard)
        node = self.roots[at[query]]
        hits = []
        while len(query):
            distance = np.bitwise_count(prints[query] ^ self.prints[node]).astype(np.int64)
            hit = distance <= radius
            hits.append((query[hit], node[hit]))
            low = np.searchsorted(self.edges, node * (BITS + 1) + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edges, node * (BITS + 1) + np.minimum(distance + radius, BITS), side="right")
            count = high - low
            query = np.repeat(query, count)
            node = self.children[np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(query))]
        return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (zip(*hits) if hits else ((), ())))


def _shard_links(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links between the fingerprints of whole shards, as few as join the same ones."""
    shard = rows.groupby(["choice", "agreed", "tree", "asks"], sort=False).ngroup().to_numpy()
    prints, home = rows["fingerprint"].to_numpy().view(np.uint64), rows["part"].to_numpy()
    order = np.argsort(shard, kind="stable")
    shard, prints, home = shard[order], prints[order], home[order]
    planted = home == rows["tree"].to_numpy()[order]
    asking = home == rows["asks"].to_numpy()[order]
    if not planted.any():
        return pd.DataFrame({"src": [], "dst": []}, dtype=np.int64)
    forest = Forest(shard[planted], prints[planted])
    sizes = np.diff(np.append(forest.roots, planted.sum()))
    ask_shard, ask_prints = shard[asking], prints[asking]
    at = np.minimum(np.searchsorted(forest.shards, ask_shard), len(sizes) - 1)
    batch = np.cumsum(sizes[at]) // BATCH_PAIRS
    found = []
    for cut in np.split(np.arange(len(ask_shard)), np.flatnonzero(np.diff(batch)) + 1):
        query, node = forest.near(ask_shard[cut], ask_prints[cut], radius)
        a, b = ask_prints[cut][query].view(np.int64), forest.prints[node].view(np.int64)
        found.append(spanning_links(a[a != b], b[a != b]))
    src, dst = (np.concatenate(x) for x in zip(*found))
    return pd.DataFrame({"src": src, "dst": dst})


def fingerprint_links(prints: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """Links (src, dst) that join the same distinct fingerprints as all pairs within `radius` bits.

    The 64 bits are cut into `blocks` runs. Two fingerprints within `radius`
    bits agree on at least `blocks - radius` runs, so each choice of that many
    runs gives a shard key, and every near pair shares a shard. More blocks
    mean smaller shards and more copies of each fingerprint; five suit up to
    some hundred million distinct fingerprints. A shard of more than
    TREE_NODES fingerprints is cut into parts, each with its own tree, and
    every part's fingerprints are sent to every tree of the shard.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError("radius must be at least 0 and less than blocks")
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    masks = []
    for kept in combinations(range(blocks), blocks - radius):
        mask = sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in kept)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    keyed = prints.select("fingerprint").distinct().select(
        "fingerprint", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("choice", "mask")
    ).select("fingerprint", "choice", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("agreed"))
    keyed = stored(keyed, "fingerprint-shards")
    shards = keyed.groupBy("choice", "agreed").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / TREE_NODES).cast("int")
    part = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    placed = (
        keyed.join(stored(shards, "shard-sizes"), ["choice", "agreed"])
        .withColumn("part", part)
        .withColumn("other", other)
        .select("choice", "agreed", F.least("part", "other").alias("tree"), F.greatest("part", "other").alias("asks"), "part", "fingerprint")
    )
    keys = ["choice", "agreed", "tree", "asks"]

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, keys, BATCH_ROWS):
            yield _shard_links(rows, radius)

    return placed.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(links, "src long, dst long")


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3,
    blocks: int = 5,
) -> DataFrame:
    """(id_col, fingerprint, component_id) for every row of `docs`.

    Documents whose fingerprints differ in at most `max_bits` bits are linked;
    `component_id` is the smallest id reachable. Null and empty texts have
    fingerprint zero and are linked like any other. Repeated rows stay; rows
    with a null id are grouped but never name a group that has other ids.
    Other columns are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "fingerprint-classes")
    groups = connected_components(fingerprint_links(classes, max_bits, blocks))
    named = classes.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = stored(named, "fingerprint-groups")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = named.join(stored(smallest, "group-names"), "component").select("fingerprint", "component_id")
    return prints.join(stored(of_print, "fingerprint-names"), "fingerprint").select(id_col, "fingerprint", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, three bits."""
    groups = simhash_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each near-duplicate group of `docs`: the one with the smallest id.

    A row without an id stays only where its whole group has none. Where ids
    repeat they do not tell rows apart, and hashes of id and text take their place.
    """
    groups = stored(simhash_groups(docs, id_col, text_col), "document-groups")
    if groups.groupBy(id_col).count().where("count > 1").isEmpty():
        others = groups.where(~F.col(id_col).eqNullSafe(F.col("component_id"))).select(id_col)
        return docs.join(others, docs[id_col].eqNullSafe(others[id_col]), "left_anti")
    rows = with_row(docs, id_col, text_col)
    groups = simhash_groups(rows, ROW, text_col).join(rows.select(ROW, F.col(id_col).alias("id")).distinct(), ROW)
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", ROW)).alias("first")).select(f"first.{ROW}")
    return rows.join(first, ROW, "left_semi").dropDuplicates([ROW]).select(*docs.columns)
