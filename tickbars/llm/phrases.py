"""Find benchmark passages in training documents through a positional inverted index.

Every run of ten benchmark words is a phrase. The index stores where the
phrases' rarest words stand in the training documents. A phrase's lists are
intersected from its rarest word on, each shifted by the word's place in the
phrase; only the places that survive are compared word by word.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.llm.storage import ROW, stored, table, with_row

#: All ASCII characters but letters and digits; anything else belongs to a word.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASE_WORDS = 10
#: A phrase's two rarest words may stand this many words nearer or farther for a near match.
SLACK = 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text in order, in their own case; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def plain(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, UPPER, LOWER)


def benchmark_phrases(items: DataFrame, item_col: str, text_col: str, size: int) -> tuple[DataFrame, DataFrame]:
    """Distinct phrases (phrase, phrase_text, n) and the items that hold them (phrase, item).

    An item of fewer than `size` words is one phrase; one without words has none.
    """
    split = items.select(F.col(item_col).alias("item"), words(plain(F.col(text_col))).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    held = split.select("item", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("w", i, size), " "))).alias("phrase_text"))
    phrases = stored(
        held.groupBy("phrase_text").agg(F.collect_set("item").alias("items"))
        .select(F.monotonically_increasing_id().alias("phrase"), "phrase_text", F.size(F.split("phrase_text", " ")).alias("n"), "items"),
        "phrases",
    )
    return phrases.drop("items"), phrases.select("phrase", F.explode("items").alias("item"))


def _term_places(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc, term, at) for each word of `docs` that is in `terms`; `at` counts from 1.

    Only A-Z are lower-cased: Unicode rules for a capital sigma depend on what follows the word.
    """
    tokens = docs.select("doc", F.posexplode(words(plain(F.col("text")))).alias("at", "word"))
    return tokens.join(terms, F.col("word") == F.col("term")).select("doc", "term", (F.col("at") + 1).alias("at"))


def rarest_words(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """(phrase, rarest, rarest_at, next, next_at): the two words of each phrase that the corpus has least often."""
    placed = phrases.select("phrase", F.posexplode(F.split("phrase_text", " ")).alias("at", "term"))
    terms = stored(placed.select("term").distinct(), "phrase-words")
    counts = stored(_term_places(docs, terms).groupBy("term").count(), "word-counts")
    firsts = placed.groupBy("phrase", "term").agg((F.min("at") + 1).alias("at"))
    order = Window.partitionBy("phrase").orderBy(F.coalesce("count", F.lit(0)), "term")
    two = firsts.join(counts, "term", "left").withColumn("rank", F.row_number().over(order)).where("rank <= 2")
    of = lambda rank, name: F.max(F.when(F.col("rank") == rank, F.col(name)))
    return two.groupBy("phrase").agg(of(1, "term").alias("rarest"), of(1, "at").alias("rarest_at"), of(2, "term").alias("next"), of(2, "at").alias("next_at")).select(
        "phrase", "rarest", "rarest_at", F.coalesce("next", "rarest").alias("next"), F.coalesce("next_at", "rarest_at").alias("next_at")
    )


def phrase_places(index: DataFrame, rarest: DataFrame, slack: int) -> DataFrame:
    """(doc, phrase, start, gap): where a phrase's two rarest words stand at their distance, give or take `slack`.

    `index` has (doc, term, at). A gap of 0 is a candidate for the exact phrase
    that would begin at word `start`. Places are matched in strips of words, so
    the join is on equal keys and a word that fills a document meets only its
    own neighbourhood.
    """
    strip = 2 * slack + 1
    first = index.join(rarest, F.col("term") == F.col("rarest")).select(
        "doc", "phrase", "next", (F.col("at") - F.col("rarest_at") + 1).alias("start"), (F.col("at") - F.col("rarest_at") + F.col("next_at")).alias("due")
    )
    first = first.withColumn("strip", F.explode(F.array_distinct(F.array(F.floor((F.col("due") - slack) / strip), F.floor((F.col("due") + slack) / strip)))))
    second = index.join(rarest.select("next").distinct(), F.col("term") == F.col("next"), "left_semi").select(
        F.col("doc").alias("in_doc"), "term", "at", F.floor(F.col("at") / strip).alias("in_strip")
    )
    same = F.col("doc").eqNullSafe(F.col("in_doc")) & (F.col("next") == F.col("term")) & (F.col("strip") == F.col("in_strip"))
    return first.join(second, same).withColumn("gap", F.abs(F.col("at") - F.col("due"))).where(F.col("gap") <= slack).select("doc", "phrase", "start", "gap")


def benchmark_matches(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", size: int = PHRASE_WORDS, slack: int = SLACK,
) -> DataFrame:
    """(id_col, n_words, n_hit, n_items, item_ids, n_near) for every row of `docs`.

    `n_hit` counts words inside an exact occurrence of a benchmark phrase,
    `item_ids` lists the items with such phrases as sorted texts, and `n_near`
    counts phrases whose two rarest words stand near their usual distance.
    Null and empty texts have no words and match nothing; items with a null id
    mark words but are not listed. Repeated rows each get their result.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    phrases, holders = benchmark_phrases(items, item_col, item_text_col, size)
    rarest = stored(rarest_words(docs, phrases), "rarest-words")
    needed = stored(rarest.select(F.explode(F.array("rarest", "next")).alias("term")).distinct(), "indexed-words")
    index = stored(_term_places(docs, needed), "positional-index")
    places = stored(phrase_places(index, rarest, slack), "phrase-places")
    exact = places.where("gap = 0 and start > 0").select("doc", "phrase", "start").distinct().join(phrases, "phrase")
    found = exact.groupBy("doc").agg(F.collect_list(F.struct("start", "n", "phrase", "phrase_text")).alias("places"))
    counts = stored(
        places.groupBy(F.col("doc").alias("in_doc")).agg(F.countDistinct("phrase").alias("n_near"), F.count_if(F.expr("gap = 0 and start > 0")).alias("n_exact")),
        "candidates",
    )
    # Chosen by id first, so that texts without places are never shuffled while the ids are few.
    candidates = docs.join(counts.where("n_exact > 0"), F.col("doc").eqNullSafe(F.col("in_doc")), "left_semi")
    checked = stored(_checked(candidates, found), "checked-documents")
    named = (
        checked.select("row", F.explode("phrases").alias("phrase")).join(holders, "phrase")
        .groupBy("row").agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("item_ids"))
    )
    hits = checked.join(named, "row", "left").select(F.col("doc").alias("hit_doc"), F.col("version").alias("hit_version"), "n_hit", "item_ids")
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return (
        docs.select("doc", _version(), F.size(words(F.col("text"))).cast("long").alias("n_words"))
        .join(counts.select("in_doc", "n_near"), F.col("doc").eqNullSafe(F.col("in_doc")), "left")
        .join(hits, F.col("doc").eqNullSafe(F.col("hit_doc")) & (F.col("version") == F.col("hit_version")), "left")
        .select(
            F.col("doc").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(ids).cast("long").alias("n_items"), ids.alias("item_ids"), F.coalesce("n_near", F.lit(0)).alias("n_near"),
        )
    )


def _version() -> Column:
    """Tells rows with one id apart by their text."""
    return F.xxhash64("text").alias("version")


def _checked(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(row, doc, version, n_words, n_hit, phrases) for each text of `docs`, its words compared with its places in `found`."""
    found = found.withColumnRenamed("doc", "in_doc")
    compared = (
        docs.join(found, F.col("doc").eqNullSafe(F.col("in_doc")))
        .withColumn("w", words(F.col("text")))
        .select(  # without n_words, Spark would split the text anew for each place
            "doc", _version(), F.size("w").alias("n_words"),
            F.filter("places", lambda p: plain(F.array_join(F.slice("w", p["start"], p["n"]), " ")) == p["phrase_text"]).alias("hits"),
        )
    )
    return compared.select(
        "doc", "version", "n_words",
        _covered(F.transform("hits", lambda p: F.struct(p["start"].alias("start"), (p["start"] + p["n"]).alias("end")))).alias("n_hit"),
        F.array_distinct(F.transform("hits", lambda p: p["phrase"])).alias("phrases"),
    ).dropDuplicates(["doc", "version"]).withColumn("row", F.monotonically_increasing_id())


def _covered(spans: Column) -> Column:
    """Length of the union of half-open spans (start, end)."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    add = lambda seen, s: F.struct(
        (seen["n"] + F.greatest(s["end"] - F.greatest(s["start"], seen["end"]), F.lit(0))).alias("n"), F.greatest(seen["end"], s["end"]).alias("end")
    )
    return F.aggregate(F.sort_array(spans), zero, add, lambda seen: seen["n"])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: words hit and the items they come from."""
    found = benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def clean_of_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of `docs` without any benchmark passage, unchanged."""
    rows = with_row(docs)
    hit = benchmark_matches(rows, items, id_col=ROW).where("n_hit > 0").select(ROW).distinct()
    return rows.join(hit, ROW, "left_anti").select(*docs.columns)
