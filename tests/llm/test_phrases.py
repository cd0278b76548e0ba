import random
import re

from pyspark.sql import functions as F

from tests.llm.texts import ODD, documents, prose, rows
from tickbars.llm import phrases

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return WORD.findall((text or "").translate(LOWER))


def _expected(text, items, size=10):
    words = _words(text)
    hit, found = set(), set()
    for item, item_text in items:
        own = _words(item_text)
        for run in {tuple(own[i: i + size]) for i in range(max(1, len(own) - size + 1))} if own else ():
            for i in range(len(words) - len(run) + 1):
                if tuple(words[i: i + len(run)]) == run:
                    hit |= set(range(i, i + len(run)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def _data():
    rng = random.Random(4)
    items = [(i, prose(rng, 25, 60)) for i in range(12)] + [(90, None), (91, ""), (92, "Ça É"), (93, "the of"), (94, "a " * 14)]
    items += [(95, items[0][1]), (95, items[1][1])]
    data = rows()
    for i, (_, t) in enumerate(items[:12]):
        inside = " ".join(t.split()[i: i + 9 + i % 4]).upper().replace(" ", ", ")
        data.append((1000 + i, f"{prose(rng, 30, 60)} {inside}! {prose(rng, 30, 60)} {inside}", "en", "s", 1))
    return data + [(2000, "de the of Ça é ÇA É ça É", None, None, None)], items


def test_matches_equal_brute_force(spark):
    data, items = _data()
    out = phrases.benchmark_matches(documents(spark, data), spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in out}
    assert len(out) == len(data)
    assert got == {r[0]: _expected(r[1], items) for r in data}
    assert sum(r.n_hit > 0 for r in out) > 8


def test_rows_with_one_id_are_told_apart_by_their_text(spark):
    passage = "one two three four five six seven eight nine ten"
    # Made-up rows: repeated and missing ids, a repeated row, missing and empty texts.
    data = [(1, f"so {passage}"), (1, f"so {passage}"), (1, "one ten"), (1, None), (None, passage), (None, "ten"), (None, None), (2, ""), (3, passage), (4, "or ten")]
    items = [(7, passage), (None, passage), (None, "or ten")]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    out = phrases.benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    near = {1: 1, None: 1, 3: 1, 4: 1}
    expected = [(i, *_expected(t, items)[:2], ["7"] if passage in (t or "") else [], near.get(i, 0)) for i, t in data]
    assert sorted(map(repr, [(r.doc_id, r.n_words, r.n_hit, r.item_ids, r.n_near) for r in out])) == sorted(map(repr, expected))
    assert {r.n_hit for r in out if r.doc_id == 4} == {2}


def test_only_texts_with_places_are_compared(spark, monkeypatch):
    data, items = _data()
    tables, store = {}, phrases.stored
    monkeypatch.setattr(phrases, "stored", lambda df, name: tables.setdefault(name, store(df, name)))
    out = phrases.benchmark_matches(documents(spark, data), spark.createDataFrame(items, "item_id long, text string"))
    assert out.count() == len(data)
    placed = tables["phrase-places"].where("gap = 0 and start > 0").select("doc").distinct().count()
    assert 0 < tables["checked-documents"].count() == placed < len(data)


def test_words_split_as_the_pattern_says(spark):
    out = documents(spark, [(i, t, None, None, None) for i, t in enumerate(ODD)])
    got = {r.doc_id: r.w for r in out.select("doc_id", phrases.plain(F.array_join(phrases.words(out.text), " ")).alias("w")).collect()}
    assert got == {i: " ".join(_words(t)) for i, t in enumerate(ODD)}


def test_near_matches_allow_extra_words(spark):
    items = spark.createDataFrame([(1, "alpha beta gamma delta epsilon zeta eta theta iota kappa")], "item_id long, text string")
    docs = documents(spark, [(1, "alpha beta or gamma delta epsilon zeta eta theta iota kappa", None, None, None), (2, "alpha", None, None, None)])
    assert {r.doc_id: (r.n_hit, r.n_near) for r in phrases.benchmark_matches(docs, items).collect()} == {1: (0, 1), 2: (0, 0)}


def test_clean_documents_stay_whole(spark):
    data, items = _data()
    docs = documents(spark, data + data[:3] + [(None, None, None, None, None)]).selectExpr("*", "1 AS doc", "2 AS term", "3 AS phrase")
    table = spark.createDataFrame(items, "item_id long, text string")
    kept = phrases.clean_of_benchmark(docs, table)
    clean = [r[0] for r in data + data[:3] if not _expected(r[1], items)[1]] + [None]
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted(clean, key=str)
    assert phrases.clean_of_benchmark(docs, table.limit(0)).count() == docs.count()
    assert phrases.clean_of_benchmark(docs.limit(0), table).count() == 0


def test_greek_capitals_match_whatever_parts_the_words(spark):
    greek = [f"{c}ΟΓΟΣ" for c in "ΑΒΓΔΕΖΗΘΙΚ"]
    docs = spark.createDataFrame([(1, ".".join(greek))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(greek))], "item_id long, text string")
    assert [(r.n_hit, r.item_ids) for r in phrases.benchmark_matches(docs, items).collect()] == [(10, ["7"])]
