"""Replace personal data in texts by surrogates of the same kind and form.

An entity keeps one surrogate in the whole corpus, however it is spelled, so
texts stay coherent; persons of one family name share its surrogate, and a name
found once is replaced wherever its text repeats it. Two entities never share one, and no surrogate is itself an
entity of the corpus. Surrogates come from a keyed hash: without the key they
cannot be recomputed from guessed originals.

Names are found after a title. The corpus then tells given names: words that
stand between titles and several family names. Two capitalised words that begin
with a given name are a person too, without a title.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.llm.storage import stored, table

TITLES = {"m": "Mr|Mister|Herr|Monsieur|Señor|Господин", "f": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Госпожа"}
#: Tried in this order. Runs are bounded and begin at a word's start, so long unbroken texts cost linear time.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "address": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9A-Za-z])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z])(?:(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}|\+[0-9](?:[ .()-]{0,2}[0-9]){7,14})(?![0-9A-Za-z])",
    "number": r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
    "person": rf"(?<!\p{{L}})(?:{TITLES['m']}|{TITLES['f']})\.? \p{{Lu}}\p{{L}}{{1,30}}+(?: \p{{Lu}}\p{{L}}{{1,30}}+)?",
}
#: Two capitalised words; the match is one letter long, so that overlapping pairs are all found.
PAIR = r"(?<!\p{L})(?=(\p{Lu}\p{L}{1,30}+ \p{Lu}\p{L}{1,30}+))\p{Lu}"
#: Different family names that a given name must stand before, after titles, to be known as one.
FAMILIES = 2
#: A plus sign and the calling code of a country or of North America.
CALLING_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
ANY = "|".join(f"(?:{p})" for p in KINDS.values())
DIGITS = ("card", "phone", "number")
#: Given names by script and gender, and the syllables of family names.
GIVEN = {
    ("latin", "m"): "Adam Bruno David Felix Hugo Leon Oscar Victor", ("latin", "f"): "Alma Clara Diana Eva Julia Laura Nora Vera",
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Иван Олег Роман", ("cyrillic", "f"): "Алла Вера Дарья Елена Ирина Мария Нина Ольга",
}
SYLLABLES = {"latin": "ba be do fa ga ke la li ma mo na po ra so ta vi", "cyrillic": "ба бе до фа га ке ла ли ма мо на по ра со та ви"}
LONGER_AFTER, MOST_TRIES = 3, 40


def _number(digest: Column, at: Column, below: int) -> Column:
    """The number below `below` that eight hex digits of a digest from `at` on give; `at` counts from 0 and wraps."""
    return (F.conv(F.substring(digest, (at % 56 + 1).cast("int"), F.lit(8)), 16, 10).cast("long") % below).cast("int")


def _pick(options: str, digest: Column, at: int) -> Column:
    words = options.split()
    return F.element_at(F.array(*map(F.lit, words)), _number(digest, F.lit(at), len(words)) + 1)


def _digits(digest: Column, entity: Column, kind: Column) -> Column:
    """As many digits as the entity has. Cards keep their first digit and get a valid check digit, phones keep a calling code."""
    own = F.transform(F.sequence(F.lit(0), F.length(entity) - 1), lambda i: _number(digest, i * 5, 10))
    body = F.concat(F.array(F.substring(entity, 1, 1).try_cast("int")), F.slice(own, 2, F.length(entity) - 2))
    doubled = F.transform(F.reverse(body), lambda d, i: F.when(i % 2 == 0, F.when(d > 4, d * 2 - 9).otherwise(d * 2)).otherwise(d))
    check = (10 - F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10) % 10
    code = F.regexp_extract(entity, CALLING_CODE, 0)
    abroad = F.concat(code, F.array_join(F.slice(own, F.length(code) + 1, F.length(entity)), ""))
    return F.when(kind == "card", F.array_join(F.concat(body, F.array(check)), "")).when(code != "", abroad).otherwise(F.array_join(own, ""))


def _shaped(digest: Column, text: Column) -> Column:
    """A text with other letters and digits in the same places."""
    return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(c.rlike("[a-z]"), F.char(_number(digest, i * 5, 26) + 97))
                                    .when(c.rlike("[0-9]"), _number(digest, i * 5, 10).cast("string")).otherwise(c)), "")


def _family(digest: Column, entity: Column) -> Column:
    """A family name in the script that the entity `- script name` tells."""
    latin, cyrillic = (F.initcap(F.concat(*[_pick(SYLLABLES[script], digest, 8 * i) for i in range(1, 5)])) for script in ("latin", "cyrillic"))
    return F.when(F.split(entity, " ")[1] == "cyrillic", cyrillic).otherwise(latin)


def _family_of(person: Column) -> Column:
    """The entity `- script name` of the family name in `gender script words`."""
    part = F.split(person, " ")
    return F.concat_ws(" ", F.lit("-"), part[1], F.element_at(part, -1))


def full_names(people: DataFrame, families: DataFrame, key: str) -> DataFrame:
    """(kind, entity, surrogate) for persons `gender script words`; namesakes by family get different given names."""
    part, digest = F.split("entity", " "), F.sha2(F.concat_ws("|", F.lit(key), "family"), 256)
    order = Window.partitionBy("family", part[0], F.size(part)).orderBy(F.sha2(F.concat_ws("|", F.lit(key), "entity"), 256))
    at, given = F.col("at"), F.lit(None).cast("string")
    for (script, gender), names in GIVEN.items():
        words = names.split()
        name = F.element_at(F.array(*map(F.lit, words)), ((at + _number(digest, F.lit(0), len(words))) % len(words) + 1).cast("int"))
        more = F.when(at >= len(words), F.translate(F.hex(F.floor(at / len(words))), "0123456789ABCDEF", "abcdefghijklmnop")).otherwise("")
        given = F.when((part[0] == gender) & (part[1] == script), F.concat(name, more)).otherwise(given)
    named = people.withColumn("family", _family_of(F.col("entity"))).withColumn("at", F.row_number().over(order) - 1)
    families = families.where("kind = 'person'").select(F.col("entity").alias("family"), "surrogate")
    return named.join(families, "family").select("kind", "entity", F.when(F.size(part) > 3, F.concat_ws(" ", given, "surrogate")).otherwise(F.col("surrogate")).alias("surrogate"))


def _proposed(key: str) -> Column:
    """The surrogate that `kind`, `entity` and the number of the `attempt` give."""
    kind, entity = F.col("kind"), F.col("entity")
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, entity, F.col("attempt")), 256)
    longer = F.when(F.col("attempt") >= LONGER_AFTER, F.substring(digest, 40, 12)).otherwise("")
    return (
        F.when(kind == "email", F.concat(_shaped(digest, F.substring_index(entity, "@", 1)), longer, F.lit("@example."), _pick("com net org", digest, 50)))
        .when(kind == "address", F.concat_ws(".", *[_number(digest, F.lit(9 * i), 254) + 1 for i in range(4)]))
        .when(kind == "person", F.concat(_family(digest, entity), F.translate(longer, "0123456789", "ghijklmnop")))
        .otherwise(_digits(digest, entity, kind))
    )


def _entity(value: Column) -> tuple[Column, Column]:
    """The kind of a found text and what it names, the same for all its spellings."""
    kind = reduce(lambda a, k: a.when(F.regexp_like(value, F.lit(f"^(?:{KINDS[k]})$")), F.lit(k)), list(KINDS)[1:], F.when(F.regexp_like(value, F.lit(f"^(?:{KINDS['email']})$")), F.lit("email")))
    gender = F.when(F.regexp_like(value, F.lit(f"^(?:{TITLES['m']})[. ]")), "m").otherwise("f")
    script = F.when(F.regexp_like(value, F.lit(r"\p{IsCyrillic}$")), "cyrillic").otherwise("latin")
    name = F.lower(F.regexp_replace(value, r"^\p{L}+\.? ", ""))
    digits = F.regexp_replace(value, "[^0-9]", "")
    abroad = (kind == "phone") & F.startswith(value, F.lit("+"))
    return kind, F.when(abroad, F.concat(F.lit("+"), digits)).when(kind.isin(*DIGITS), digits).when(kind == "person", F.concat_ws(" ", gender, script, name)).otherwise(F.lower(value))


def assigned(entities: DataFrame, key: str) -> DataFrame:
    """(kind, entity, surrogate) with distinct surrogates, none of them an entity; `entities` has (kind, entity)."""
    real = entities.select("kind", F.when(F.col("kind") == "person", F.regexp_replace("entity", r"^\S+ \S+ ", "")).otherwise(F.col("entity")).alias("taken")).distinct()
    real, left, done = stored(real, "entity-texts"), entities.withColumn("attempt", F.lit(0)), []
    for _ in range(MOST_TRIES):
        tried = stored(left.withColumn("surrogate", _proposed(key)).withColumn("taken", F.lower("surrogate")), "surrogates")
        first = tried.groupBy("kind", "taken").agg(F.min("entity").alias("entity"))
        for used in [real, *(d.select("kind", F.lower("surrogate").alias("taken")) for d in done)]:
            first = first.join(used, ["kind", "taken"], "left_anti")
        first = stored(first, "distinct-surrogates")
        done.append(tried.join(first, ["kind", "taken", "entity"], "left_semi").select("kind", "entity", "surrogate"))
        left = stored(tried.join(first, ["kind", "entity"], "left_anti").select("kind", "entity", (F.col("attempt") + 1).alias("attempt")), "clashing-entities")
        if left.isEmpty():
            return reduce(DataFrame.unionByName, done)
    raise RuntimeError("more entities of one form than distinct surrogates")


def _replacement(value: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the spelling of the text it replaces: separators, title and capitals stay."""
    gaps, digits = F.split(value, "[0-9]", -1), F.split(F.ltrim(surrogate, F.lit("+")), "")
    spaced = F.array_join(F.zip_with(gaps, digits, lambda g, d: F.concat(g, F.coalesce(d, F.lit("")))), "")
    name = F.regexp_replace(value, r"^(\p{L}+\.? ).*$", "$1")
    named = F.concat(name, F.when(F.regexp_like(value, F.lit(r" \p{Lu}{2,}$")), F.upper(surrogate)).otherwise(surrogate))
    return F.when(kind.isin(*DIGITS), spaced).when(kind == "person", named).otherwise(surrogate)


def untitled_names(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """(row, value, alone) for the pairs of words (row, pair) that begin with a given name, put after a title.

    `values` holds the texts found after titles. `alone` tells whether the
    second word is a family name there, so that it means the person by itself;
    otherwise it may be an ordinary word, as nouns are capitalised in German.
    """
    part, title = F.split("value", " "), "|".join(TITLES.values())
    titled = values.where(F.regexp_like("value", F.lit(f"^(?:{KINDS['person']})$"))).select(part[0].alias("title"), part[1].alias("given"), F.element_at(part, -1).alias("family"), (F.size(part) > 2).alias("full"))
    given = titled.where("full").where(~F.regexp_like("given", F.lit(f"^(?:{title})$"))).groupBy("given").agg(
        F.count_distinct("family").alias("families"), F.mode("title", True).alias("title")
    )
    given = stored(given.where(F.col("families") >= FAMILIES).select("given", "title"), "given-names")
    families = stored(titled.select("family").distinct().withColumn("alone", F.lit(True)), "family-names")
    words = F.split("pair", " ")
    people = pairs.withColumn("given", words[0]).join(given, "given").withColumn("family", words[1]).join(families, "family", "left")
    return people.select("row", F.concat_ws(" ", "title", "pair").alias("value"), F.coalesce("alone", F.lit(False)).alias("alone"))


def with_surrogates(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, text_col, n_replaced) for every row of `docs`, personal data replaced.

    Finds e-mail and network addresses, card, phone and identity numbers, and
    names, with their other mentions in the same text. Null texts stay null and texts without personal data
    stay as they are, with `n_replaced` 0. Repeated rows stay, with the same surrogates.
    Rows are told apart by id and text, so ids may repeat or be null.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = stored(
        docs.select(
            F.col(id_col).alias("doc"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row"),
            F.array_distinct(F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).alias("hits"),
            F.array_distinct(F.regexp_extract_all(text, F.lit(PAIR), F.lit(1))).alias("word_pairs"),
        ),
        "texts-read",
    )
    found = read.select("row", F.explode("hits").alias("value")).withColumn("alone", F.lit(True))
    untitled = untitled_names(read.select("row", F.explode("word_pairs").alias("pair")), found.select("value").distinct())
    found = stored(found.unionByName(untitled).distinct(), "personal-data")
    kind, entity = _entity(F.col("value"))
    values = stored(found.select("value").distinct().select("value", kind.alias("kind"), entity.alias("entity")).where("kind is not null"), "personal-values")
    entities = values.select("kind", "entity").distinct()
    people = entities.where("kind = 'person'")
    single = stored(assigned(entities.where("kind <> 'person'").unionByName(people.select("kind", _family_of(F.col("entity")).alias("entity")).distinct()), key), "single-surrogates")
    surrogates = single.where("kind <> 'person'").unionByName(full_names(people, single, key))
    made = values.join(surrogates, ["kind", "entity"]).select("value", "kind", _replacement(F.col("value"), F.col("kind"), F.col("surrogate")).alias("new"))
    bare = lambda c: F.regexp_replace(c, r"^\p{L}+\.? ", "")
    pair = lambda old, new, name, part=False: F.struct(old.alias("value"), new.alias("new"), F.lit(name).alias("name"), F.lit(part).alias("part"))
    whole = pair(F.col("value"), F.col("new"), False)
    old, new = F.split(bare("value"), " "), F.split(bare("new"), " ")
    mentions = F.array(whole, pair(bare("value"), bare("new"), True), pair(old[0], new[0], True, True), pair(F.element_at(old, -1), F.element_at(new, -1), True, True))
    made = stored(made.select("value", F.when(F.col("kind") == "person", mentions).otherwise(F.array(whole)).alias("pairs")), "replacements")
    pairs = found.join(made, "value").select("row", "alone", F.inline("pairs")).where("alone OR NOT part").groupBy("row", "value").agg(
        F.min_by("new", F.struct("name", "new")).alias("new"), F.bool_or("name").alias("name")  # a name can also be a title with another name
    )
    names = F.array_join(F.sort_array(F.collect_list(F.when(F.col("name"), F.col("value"))), asc=False), "|")  # longer names first
    by_row = stored(pairs.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("value", "new"))).alias("new"), names.alias("names")), "document-replacements")
    pattern = F.when(F.col("names") > "", F.concat(F.lit(ANY + r"|(?<!\p{L})(?:"), "names", F.lit(r")(?!\p{L})"))).otherwise(ANY)
    hits = F.regexp_extract_all("text", pattern, F.lit(0))
    put = F.zip_with(F.split("text", pattern, -1), hits, lambda gap, hit: F.concat(gap, F.coalesce(F.try_element_at("new", hit), hit, F.lit(""))))
    holds = (F.size("hits") > 0) | (F.size("word_pairs") > 0)  # other texts need no join
    changed = read.where(holds).select("doc", "text", "row").join(by_row, "row", "left").select(
        F.col("doc").alias(id_col),
        F.when(F.col("new").isNull(), F.col("text")).otherwise(F.array_join(put, "")).alias(text_col),
        F.when(F.col("new").isNull(), 0).otherwise(F.size(hits)).alias("n_replaced"),
    )
    return read.where(~holds).select(F.col("doc").alias(id_col), F.col("text").alias(text_col), F.lit(0).alias("n_replaced")).unionByName(changed)


def document_surrogates(spark: SparkSession, folder: str, key: str = "example key, to be replaced") -> DataFrame:
    """Every document with its personal data replaced."""
    return with_surrogates(table(spark, folder, "documents"), key)
