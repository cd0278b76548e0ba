"""Connected components of a link table, by alternating star contraction."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.storage import stored


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as a[i]-b[i] with fewer rows: each node to its group's smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while len(left):
        low, high = np.minimum(label[left], label[right]), np.maximum(label[left], label[right])
        open_ = low != high
        left, right = left[open_], right[open_]
        np.minimum.at(label, high[open_], low[open_])
        while not np.array_equal(label, label[label]):
            label = label[label]
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One contraction step over links (src > dst).

    The large step points each node's larger neighbours at its smallest
    neighbour; the small step does so for the node's smaller neighbours.
    """
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) if large else links
    lowest = stored(both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low")), "lowest")
    joined = both.join(lowest, "src")
    if large:
        moved = joined.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        moved = joined.select(F.col("dst").alias("src"), F.col("low").alias("dst")).unionByName(
            lowest.select("src", F.col("low").alias("dst"))
        )
    return moved.where("src > dst").distinct()


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Components of undirected links (src, dst): one row (node, component) per linked node.

    `component` is the smallest node reachable. Nodes without a link to
    another node have no row; repeated links and self-links change nothing.
    Each step is a grouped minimum and a join on the node, and is stored, so
    a hub's links spread over tasks and no set of links meets in one place.
    """
    links = stored(
        links.where("src <> dst")
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct(),
        "links",
    )
    before = _state(links)
    while before[0]:
        links = stored(_star(stored(_star(links, True), "links"), False), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
        links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    )
