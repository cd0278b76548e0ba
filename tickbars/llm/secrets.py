"""Find and mask credentials with regular expressions behind a trigram index.

From each rule's expression comes a Boolean query over trigrams that any match
must contain. The index lists the documents of every trigram that some query
asks for; intersecting the lists leaves a rule's candidates, and only those are
searched with the expression itself. A rule without mandatory trigrams searches
every document.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.storage import stored, table


@dataclass(frozen=True)
class Rule:
    """A kind of secret. The text of `group` in each match must have `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Key formats with a fixed beginning.
MORE_RULES = (
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("webtoken", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES
MASK = "[REDACTED]"


def mandatory_trigrams(pattern: str) -> list[list[list[str]]]:
    """The trigram query of an expression: all of its clauses must hold.

    A clause is a list of alternatives, an alternative a list of trigrams that
    must all occur. Trigrams are in lower case. Literal runs outside optional
    parts give clauses of one alternative; a choice gives one clause if each of
    its branches has trigrams. An empty query asks for nothing.
    """
    clauses: list[list[list[str]]] = []
    run: list[str] = []

    def close() -> None:
        text = "".join(run).lower()
        if len(text) >= 3:
            clauses.append([sorted({text[i: i + 3] for i in range(len(text) - 2)})])
        run.clear()

    def walk(parts) -> None:
        for kind, value in parts:
            name = str(kind)
            if name == "LITERAL":
                run.append(chr(value))
            elif name == "SUBPATTERN":
                walk(value[-1])
            elif name == "BRANCH":
                close()
                branches = [_all_of(mandatory_of(b)) for b in value[1]]
                if all(branches):
                    clauses.append(branches)
            elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[0] > 0:
                close()
                walk(value[2])
                close()
            else:
                close()

    def mandatory_of(parts) -> list[list[list[str]]]:
        nonlocal clauses, run
        outer, clauses, run = (clauses, run), [], []
        walk(parts)
        close()
        inner = clauses
        clauses, run = outer
        return inner

    def _all_of(query: list[list[list[str]]]) -> list[str]:
        return sorted({t for clause in query if len(clause) == 1 for t in clause[0]})

    return mandatory_of(re._parser.parse(pattern))


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc) for each of `trigrams` that a document's text contains in either case."""
    low = docs.select("doc", F.lower("text").alias("text"))
    held = F.filter(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]), lambda t: t.isNotNull())
    return low.select("doc", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc, kinds): the rules whose trigram query a document meets. Rules without a query are not listed."""
    has = lambda t: F.bool_or(F.col("trigram") == t)
    met = []
    for rule in rules:
        if query := mandatory_trigrams(rule.pattern):
            clauses = [reduce(Column.__or__, [reduce(Column.__and__, map(has, way)) for way in clause]) for clause in query]
            met.append(F.when(reduce(Column.__and__, clauses), F.lit(rule.kind)))
    lists = index.groupBy("doc").agg(F.array_compact(F.array(*met)).alias("kinds"))
    return lists.where(F.size("kinds") > 0)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with `value` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of numbers from 0 up, by `combine`.

    Totals of 1, 2, 4 and more neighbours are combined in turn, as growing an
    array entry by entry would copy it each time.
    """
    before = lambda seen, step: F.concat(F.array_repeat(F.lit(0), step), F.slice(seen, F.lit(1), F.size(seen) - step))
    doubled = lambda seen, step: F.when(step < F.size(seen), F.zip_with(seen, before(seen, step), combine)).otherwise(seen)
    return F.aggregate(F.array(*[F.lit(1 << i) for i in range(31)]), values, doubled)


def matches(text: Column, rule: Rule, length: Callable[[Column], Column] = F.length) -> Column:
    """Spans (start, end) of a rule's matches, leftmost first, without those that are too short.

    The texts between matches give the places, as Spark's functions return
    matches without them. `length` is F.length for places in code points or
    F.octet_length for places in bytes.
    """
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), lambda m: F.length(m)).alias("part"),
    )
    span = lambda m, end: F.struct((end - m["size"]).alias("start"), end.alias("end"), m["part"].alias("part"))
    placed = lambda all_: F.zip_with(all_, running(F.transform(all_, lambda m: m["gap"] + m["size"]), lambda a, b: a + b), span)
    return F.filter(_bound(F.filter(found, lambda m: m["size"].isNotNull()), placed), lambda s: s["part"] >= rule.least)


def _labelled(spans: Column, rank: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")
    ))


def secret_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES, length: Callable[[Column], Column] = F.length,
) -> DataFrame:
    """`docs` with a column `secrets`: an array of (start, rank, end, kind), by start, then in the rules' order.

    Places count code points, or bytes if `length` is F.octet_length; the end is
    exclusive. Null and empty texts have none. All columns and repeated rows of `docs` stay; an own column `secrets` is replaced.
    """
    asked = {t for rule in rules for clause in mandatory_trigrams(rule.pattern) for way in clause for t in way}
    docs = docs.drop("secrets")
    index = stored(trigram_index(docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")), sorted(asked)), "trigram-index")
    listed = stored(candidates(index, rules), "secret-candidates").select(F.col("doc").alias("secret_doc"), F.col("kinds").alias("secret_kinds"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    joined = docs.join(listed, F.col(id_col).eqNullSafe(F.col("secret_doc")), "left")
    parts = []
    for rank, rule in enumerate(rules):
        worth = F.array_contains("secret_kinds", rule.kind) if mandatory_trigrams(rule.pattern) else F.lit(True)
        spans = F.when(worth & F.regexp_like(text, F.lit(rule.pattern)), matches(text, rule, length))
        parts.append(F.coalesce(_labelled(spans, rank, rule.kind), F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")))
    return joined.withColumn("secrets", F.sort_array(F.concat(*parts))).drop("secret_doc", "secret_kinds")


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_spans(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return found.select("doc_id", *[count(r.kind) for r in BASE_RULES], F.sha2(_listing(base), 256).alias("base_sha256"), _listing(F.col("secrets")).alias("spans"))


def masked_documents(docs: DataFrame) -> DataFrame:
    """`docs` with every secret replaced by MASK, and `n_chars` counted anew where a text changed."""
    found = secret_spans(docs, length=F.octet_length)
    hit = F.size("secrets") > 0
    reached = running(F.transform("secrets", lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    part = lambda raw, start, end: F.substring(raw, start + 1, end - start).cast("string")

    def masked_text(raw: Column) -> Column:
        masked = lambda s, at: F.when(s["start"] >= at, F.concat(part(raw, at, s["start"]), F.lit(MASK))).otherwise("")
        before = lambda ends: F.concat(F.array(F.lit(0)), F.slice(ends, F.lit(1), F.size(ends) - 1))
        joined = lambda ends: F.concat(F.array_join(F.zip_with("secrets", before(ends), masked), ""), part(raw, F.element_at(ends, -1), F.octet_length(raw)))
        return _bound(reached, joined)

    masked = found.withColumn("masked", F.when(hit, _bound(F.col("text").cast("binary"), masked_text)).otherwise(F.col("text")))
    counted = F.when(hit, F.length("masked").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", counted).withColumn("text", F.col("masked")).select(*docs.columns)
