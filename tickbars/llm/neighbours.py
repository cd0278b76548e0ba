"""Near-duplicate embeddings from a neighbour graph refined by NN-descent.

Each vector keeps a short list of its nearest vectors. The first lists come from
random partitions of the space; then the neighbours of each vector are compared
with each other, as neighbours of neighbours tend to be neighbours, until few
lists change. Edges at or above the threshold join vectors into groups. A list
that is full of such edges may hide more: the vectors with full lists are searched
again for neighbours outside their own groups until no two groups join, and every
list is enlarged to its whole group before links are counted. A sample compared
with all vectors measures the recall, and more partitions are added while it is
too low.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.llm.components import connected_components
from tickbars.llm.grouping import whole_groups
from tickbars.llm.storage import stored, table

LIST_SIZE = 8
#: Fewest and most random partitions per pass, and the vectors that a cell of one should hold.
PARTITIONS, MOST_PARTITIONS, CELL = 10, 100, 512
ROUNDS, CHANGED_SHARE = 3, 0.02
#: Vectors with links that measure the recall, the recall asked for, and the passes after which missing it is an error.
AUDITED, RECALL, PASSES = 500, 0.99, 10
#: Vectors compared with all others at once to find those with links, and how often that is done where links are rare.
ASKED, MOST_ASKS = 4000, 16
BATCH_ROWS = 20_000
EDGES = "node long, other long, cosine double"


def _matrix(units: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(units), np.float64).reshape(len(units), -1)


def unit_rows(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, dims, unit) for every row; `unit` holds the normalised doubles, null for an unusable vector."""

    @F.pandas_udf("binary")
    def unit(values: pd.Series) -> pd.Series:
        out = []
        for v in values:
            v = np.zeros(0) if v is None else np.asarray(v, dtype=np.float64)
            v = v / np.abs(v).max() if v.any() else v  # squares of very large and small values stay in range
            out.append((v / np.sqrt(v @ v) + 0.0).tobytes() if v.any() else None)
        return pd.Series(out, dtype=object)

    number = F.col(vector_col)
    usable = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_col).alias("id"), F.size(number).alias("dims"), unit(F.when(usable, number)).alias("unit"))


def _best_in_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For each row (keys, node, component, unit), the LIST_SIZE nearest of its group that are of other components.

    A link of two compared vectors is then missing from both their lists only
    if both are full of links.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, keys, BATCH_ROWS):
            nodes, components, out = frame["node"].to_numpy(), frame["component"].to_numpy(), []
            cuts = np.flatnonzero((frame[keys].to_numpy()[1:] != frame[keys].to_numpy()[:-1]).any(axis=1)) + 1
            for at in np.split(np.arange(len(frame)), cuts):
                if len(at) < 2:
                    continue
                unit = _matrix(frame["unit"].iloc[at[0]: at[-1] + 1])
                near = unit @ unit.T
                near[components[at][:, None] == components[at]] = -2
                take = min(LIST_SIZE, len(at) - 1)
                best = np.argpartition(near, -take, axis=1)[:, -take:]
                cosine = np.take_along_axis(near, best, 1).ravel()
                other = cosine > -2
                out.append((np.repeat(nodes[at], take)[other], nodes[at][best].ravel()[other], cosine[other]))
            if out:
                yield pd.DataFrame(dict(zip(("node", "other", "cosine"), map(np.concatenate, zip(*out)))))

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, EDGES)


def _split(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """`rows` with a column `part` that deals groups of more than `most` rows into equal parts at random."""
    parts = stored(rows.groupBy(*keys).agg(F.ceil(F.count("*") / most).alias("parts")).where("parts > 1"), "crowded-groups")
    return rows.join(parts, keys, "left").withColumn("part", F.pmod(F.xxhash64("node", *keys), F.coalesce("parts", F.lit(1)))).drop("parts")


def partitions_needed(bits: int, threshold: float) -> int:
    """Partitions by `bits` random planes after which a pair at the threshold has shared a cell with probability RECALL."""
    together = (1 - np.arccos(np.clip(threshold, -1, 1)) / np.pi) ** bits
    needed = np.log(1 - RECALL) / np.log1p(-np.clip(together, 1e-9, 1 - 1e-9))
    return int(np.clip(np.ceil(needed), PARTITIONS, MOST_PARTITIONS))


def random_cells(units: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Edges between near vectors of equal cells, a cell being the vectors on one side of each of some random planes."""
    bits = max(0, round(np.log2(max(1, units.count()) / CELL)))
    partitions = partitions_needed(bits, threshold)

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, some in batch.groupby("dims"):
                unit = _matrix(some["unit"])
                for tree in range(partitions):
                    planes = np.random.default_rng([seed, tree, dims]).normal(size=(dims, bits))
                    cell = (unit @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64)) if bits else np.zeros(len(some), np.int64)
                    yield pd.DataFrame({"dims": some["dims"], "tree": tree, "cell": cell, "node": some["node"], "component": some["component"]})

    placed = units.select("dims", "node", "component", "unit").mapInPandas(cells, "dims int, tree int, cell long, node long, component long")
    keys = ["dims", "tree", "cell"]
    members = _split(stored(placed, "cells"), keys, 2 * CELL).join(units.select("node", "unit"), "node")  # vectors come last, as they are large
    return _best_in_groups(members, [*keys, "part"])


def shortlists(edges: DataFrame) -> DataFrame:
    """The LIST_SIZE nearest distinct neighbours of each node."""
    order = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    distinct = edges.groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
    return distinct.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= LIST_SIZE).drop("rank")


def refined(edges: DataFrame, units: DataFrame) -> DataFrame:
    """Lists after comparing, around every node, the nodes listed by it and those that list it."""
    around = edges.select(F.col("node").alias("centre"), F.col("other").alias("node")).unionByName(
        edges.select(F.col("other").alias("centre"), "node")
    ).unionByName(edges.select(F.col("node").alias("centre"), "node")).distinct()
    members = _split(around, ["centre"], 8 * LIST_SIZE).join(units.select("node", "component", "unit"), "node")
    found = _best_in_groups(members.select("centre", "part", "node", "component", "unit"), ["centre", "part"])
    return shortlists(edges.unionByName(found))


def neighbour_graph(units: DataFrame, threshold: float, seed: int, known: DataFrame | None = None) -> DataFrame:
    """Neighbour lists (node, other, cosine) of `units` (dims, node, component, unit); no vector lists its own component."""
    edges = random_cells(units, threshold, seed)
    edges = stored(shortlists(edges.unionByName(known) if known is not None else edges), "neighbour-lists")
    for _ in range(ROUNDS):
        better = stored(refined(edges, units), "neighbour-lists")
        changed = better.join(edges, ["node", "other"], "left_anti").count()
        edges = better
        if changed <= CHANGED_SHARE * edges.count():
            break
    return edges


def joined_groups(units: DataFrame, edges: DataFrame, threshold: float, seed: int) -> DataFrame:
    """(node, component) of the vectors that links join; `edges` are the lists of all `units`.

    Two groups whose vectors all have lists full of their own group hide the
    links between them. Such vectors get new lists without their own group, and
    groups that these join are searched again as one.
    """
    link = [F.col("node").alias("src"), F.col("other").alias("dst")]
    groups = stored(connected_components(edges.where(F.col("cosine") >= threshold).select(link)), "groups")
    full = edges.groupBy("node").agg(F.min("cosine").alias("least")).where(F.col("least") >= threshold)
    full = stored(units.select("dims", "node", "unit").join(full, "node", "left_semi"), "full-lists")
    while True:
        apart = stored(full.join(groups, "node"), "full-lists")
        if apart.select("component").distinct().limit(2).count() < 2:
            return groups
        between = stored(neighbour_graph(apart, threshold, seed).where(F.col("cosine") >= threshold).select(link), "links-between-groups")
        if between.isEmpty():
            return groups
        groups = stored(connected_components(groups.select(F.col("node").alias("src"), F.col("component").alias("dst")).unionByName(between)), "groups")


def _cosine(a: str, b: str) -> Column:
    @F.pandas_udf("double")
    def cosine(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(p) @ np.frombuffer(q) for p, q in zip(x, y)], dtype=float)

    return cosine(a, b)


def group_links(members: DataFrame, threshold: float) -> DataFrame:
    """(node, n_links) over whole groups; `members` has (component, node, unit, weight).

    Vectors within half the threshold's angle of their group's first vector
    are linked with each other whatever their number, so only their weights
    are added up. The others are compared with the whole group, block by block.
    """
    lead = members.where("node = component").select("component", F.col("unit").alias("lead"))
    half = float(np.cos(np.arccos(threshold) / 2 - 1e-9)) if threshold > -1 else -1.0
    members = stored(members.join(lead, "component").withColumn("core", _cosine("unit", "lead") >= half).drop("lead"), "group-members")
    sizes = stored(
        members.groupBy("component").agg(
            F.sum(F.when(F.col("core"), F.col("weight")).otherwise(0)).alias("core_weight"),
            F.ceil(F.count("*") / CELL).alias("blocks"), F.ceil(F.count_if(~F.col("core")) / CELL).alias("askers"),
        ),
        "group-sizes",
    )
    placed = members.join(sizes, "component")
    spot = lambda n: F.pmod(F.xxhash64("node"), F.greatest(F.col(n), F.lit(1)))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    fields = ["component", "block", "asker", "asks", "core", "node", "weight", "unit"]
    targets = placed.where("askers > 0").withColumn("block", spot("blocks")).withColumn("asker", every("askers")).withColumn("asks", F.lit(False))
    askers = placed.where("NOT core").withColumn("asker", spot("askers")).withColumn("block", every("blocks")).withColumn("asks", F.lit(True))
    keys = ["component", "block", "asker"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, keys, BATCH_ROWS):
            for _, group in frame.groupby(keys, sort=False):
                ask, target = group[group["asks"]], group[~group["asks"]]
                if len(ask) and len(target):
                    near = _matrix(ask["unit"]) @ _matrix(target["unit"]).T >= threshold
                    near &= ask["node"].to_numpy()[:, None] != target["node"].to_numpy()
                    yield pd.DataFrame({"node": ask["node"], "n": near @ target["weight"].to_numpy()})
                    back = target["core"].to_numpy()
                    yield pd.DataFrame({"node": target["node"][back], "n": (ask["weight"].to_numpy() @ near)[back]})

    compared = targets.select(fields).unionByName(askers.select(fields)).repartition(*keys).sortWithinPartitions(*keys).mapInPandas(count, "node long, n long")
    own = placed.select("node", (F.when(F.col("core"), F.col("core_weight")).otherwise(F.col("weight")) - 1).alias("n"))
    return compared.unionByName(own).groupBy("node").agg(F.sum("n").alias("n_links"))


def _recall_of(asked: DataFrame, units: DataFrame, links: DataFrame, threshold: float) -> float:
    """Average share of their true links that `links` counts for vectors of `asked`, over AUDITED of those that have any."""
    asks = -(-asked.count() // ASKED)
    shares: list[float] = []
    for turn in range(min(asks, MOST_ASKS)):
        some = asked.where(F.pmod(F.xxhash64("node"), F.lit(asks)) == turn).join(links, "node").select("node", "unit", "dims", "weight", "n_links").toPandas()
        ask = {dims: (same["node"].to_numpy(), _matrix(same["unit"])) for dims, same in some.groupby("dims")}

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for dims, rows in batch.groupby("dims"):
                    nodes, unit = ask.get(dims, (np.zeros(0, np.int64), None))
                    for at in range(0, len(nodes), CELL):
                        near = unit[at: at + CELL] @ _matrix(rows["unit"]).T >= threshold
                        near &= nodes[at: at + CELL, None] != rows["node"].to_numpy()
                        n = near @ rows["weight"].to_numpy()
                        yield pd.DataFrame({"node": nodes[at: at + CELL][n > 0], "n": n[n > 0]})

        true = units.mapInPandas(count, "node long, n long").groupBy("node").agg(F.sum("n").alias("n")).toPandas()
        both = true.merge(some, on="node")
        shares += ((both["n_links"] - both["weight"] + 1) / both["n"]).tolist()  # equal vectors are no evidence
        if len(shares) >= AUDITED:
            break
    return float(np.mean(shares)) if shares else 1.0


def audited_recall(members: DataFrame, links: DataFrame, threshold: float) -> float:
    """The lower recall of two samples: vectors of groups that hold over a hundredth of all, and the others.

    `members` has (component, node, dims, unit, weight). Every vector with links
    to others counts the same, so crowds cannot hide the lone pairs that were missed.
    """
    sizes = members.groupBy("component").count()
    large = sizes.where(F.col("count") > max(members.count() / 100, LIST_SIZE)).toPandas()["component"].tolist()
    crowded = F.col("component").isin(large)
    return min(_recall_of(members.where(part), members, links, threshold) for part in (~crowded, crowded))


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """(id_col, n_links, component_id, kept) for every row of `vectors`.

    `n_links` counts the other rows with a cosine of `threshold` or more,
    `component_id` is the smallest id reachable over links, `kept` marks it.
    Vectors that are null, empty, zero or hold null, infinite or NaN numbers
    link with nothing, and so do vectors of different lengths. Equal vectors
    are compared once, with their number as a weight. Other columns are ignored.
    Fails if a sample still shows less than RECALL of the links after PASSES passes.
    """
    rows = stored(unit_rows(vectors, id_col, vector_col), "unit-rows")
    units = stored(
        rows.where("unit IS NOT NULL").groupBy("unit", "dims").agg(F.min("id").alias("node"), F.count("*").alias("weight")), "unit-vectors"
    )
    edges = None
    for attempt in range(PASSES):
        edges = neighbour_graph(units.withColumn("component", F.col("node")), threshold, attempt, edges)
        groups = joined_groups(units, edges, threshold, attempt)
        members = stored(units.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "grouped-vectors")
        links = stored(group_links(members.select("component", "node", "unit", "weight"), threshold), "vector-links")
        recall = audited_recall(members, links, threshold)
        if recall >= RECALL:
            break
    else:
        raise RuntimeError(f"only {recall:.1%} of the links found after {PASSES} passes")
    named = stored(members.join(links, "node").select("unit", "n_links", "component"), "vector-groups")
    return rows.join(named, "unit", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id")
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def document_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.9."""
    return linked_vectors(table(spark, folder, "embeddings"))
