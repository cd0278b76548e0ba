"""Mix document sources to target weights by Pareto order sampling.

Each source is given a number of words to contribute. Every document is first
taken as many whole times as that target allows. What remains is a sampling
problem: a document enters with an inclusion probability, and the documents
with the smallest ratio of random odds to inclusion odds are taken until the
target is reached.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.llm.storage import ROW, stored, table, with_row

WORD = r"[^\x20\x09-\x0D]+"
#: Ranks are searched in two levels of this many bins each.
BINS = 1024


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, total_share: float, most_copies: int, weights: list[float]) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in code point order, null last, carry `weights` in turn. They share
    `total_share` of all words by weight; a target stops at `most_copies` times
    its source's size, and what is over goes to the others by weight. With the
    sources in order of size per weight, the full ones come first: `level` is
    what each unit of weight gets if all before are full, and it peaks at the
    first source that is not.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("room", F.col("source_size") * float(most_copies))
        .withColumn("left", F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(after))
        .withColumn("target", F.least("room", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def pareto_mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    preference: str | None = None, total_share: float = 1.5, most_copies: int = 2, weights: tuple[float, ...] = (3, 1, 2), seed: int = 17,
) -> DataFrame:
    """(id_col, size, source_size, target, copies, taken): how often the mix takes each row of `docs`.

    Sizes count words; a null text has none. `preference` names an optional
    column of positive factors on a document's inclusion odds (null: 1).
    `copies` is the number of times the document is taken, `taken` those words.
    A source's words end within half a document of its target. Random numbers
    come from ids, texts and `seed`, so reruns agree; equal rows are taken together.
    """
    liking = F.coalesce(F.col(preference).cast("double"), F.lit(1.0)) if preference else F.lit(1.0)
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"), liking.alias("liking"),
            ((F.shiftrightunsigned(F.xxhash64(id_col, text_col, F.lit(seed)), 11) + 0.5) / 2.0**53).alias("u"),
        ),
        "document-sizes",
    )
    sources = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), total_share, most_copies, list(weights)
    )
    shares = stored(
        sources.withColumn("ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("whole", F.floor("ratio"))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumnRenamed("source", "name"),
        "source-targets",
    )
    inclusion = F.col("ratio") - F.col("whole")
    odds = F.col("u") / (1 - F.col("u")) / (inclusion / (1 - inclusion) * F.col("liking"))
    place = F.when(inclusion > 0, odds / (1 + odds)).otherwise(1.0) * BINS  # a rank in 0..BINS, in the order of the odds
    ranked = stored(
        sized.join(shares, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("place", place)
        .withColumn("bin", F.floor("place").cast("int"))
        .withColumn("fine", F.floor((F.col("place") - F.col("bin")) * BINS).cast("int")),
        "ranked-documents",
    )
    # The bin in which a source's running total passes its target, then the finer bin inside it.
    edge = _crossing(ranked.where("rest > 0").groupBy("name", "rest", "bin").agg(F.sum("size").alias("size")), ["name"], "bin", F.lit(0))
    inner = ranked.join(edge, ranked["name"].eqNullSafe(edge["edge_name"]) & (F.col("bin") == F.col("edge_bin")))
    fine = _crossing(
        inner.groupBy("name", "rest", "bin", "fine", "before").agg(F.sum("size").alias("size")), ["name", "bin"], "fine", F.col("before")
    )
    last = inner.drop("before", "edge_name", "edge_bin").join(
        fine, F.col("name").eqNullSafe(F.col("edge_name")) & (F.col("fine") == F.col("edge_fine"))
    )
    order = Window.partitionBy("name").orderBy("place", "id", "size")
    running = F.col("before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1))
    cut = (
        last.withColumn("running", F.coalesce(running, F.col("before")))
        .where(F.col("running") + F.col("size") / 2 <= F.col("rest"))
        .groupBy("name").agg(F.max(F.struct("place", "id", "size")).alias("last_taken"))
    )
    limits = stored(
        fine.join(cut, F.col("edge_name").eqNullSafe(F.col("name")), "left").select("edge_name", "edge_bin", "edge_fine", "last_taken"),
        "sampling-limits",
    )
    here, limit = F.struct("bin", "fine"), F.struct("edge_bin", "edge_fine")
    sampled = F.coalesce(
        F.when(F.col("edge_name").isNull() & F.col("edge_bin").isNull(), F.col("rest") > 0)
        .when(here == limit, F.struct("place", "id", "size") <= F.col("last_taken"))
        .otherwise(here < limit),
        F.lit(False),
    )
    return (
        ranked.join(limits, F.col("name").eqNullSafe(F.col("edge_name")), "left")
        .withColumn("copies", (F.col("whole") + sampled.cast("int")).cast("int"))
        .select(F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def _crossing(bins: DataFrame, keys: list[str], bin_col: str, start: Column) -> DataFrame:
    """Per source, the bin in which the running size first exceeds `rest`, and the size before it."""
    order = Window.partitionBy(*keys).orderBy(bin_col)
    total = start + F.sum("size").over(order)
    kept = [F.col(k).alias(f"edge_{k}") for k in dict.fromkeys([*keys, bin_col])]
    return (
        bins.withColumn("total", total)
        .where((F.col("total") > F.col("rest")) & (F.col("total") - F.col("size") <= F.col("rest")))
        .select(*kept, (F.col("total") - F.col("size")).alias("before"))
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document enter a mix of all sources."""
    return pareto_mix(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of `docs` it takes, each with its number of `copies` (an own column of that name goes)."""
    rows = with_row(docs.drop("copies"))
    taken = pareto_mix(rows, id_col=ROW).where("copies > 0").groupBy(ROW).agg(F.max("copies").alias("copies"))
    return rows.join(taken, ROW).drop(ROW)
