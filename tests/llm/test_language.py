import random
import zlib

import numpy as np

from tests.llm.texts import ODD, documents
from tickbars.llm import language

PIECES = {"aa": "ka lo mi tu re sa no vi".split(), "bb": "sch ung ber ein ver ach tz ie".split(), "cc": "ción ad os ñ rr qu ez ar".split()}


def _data(n=300):
    rng = random.Random(2)
    out = []
    for i in range(n):
        lang = "abc"[i % 3] * 2
        text = " ".join("".join(rng.choices(PIECES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(8, 60)))
        out.append((i, text, lang if i % 10 else None, "s", len(text)))
    return out


def test_held_out_texts_get_their_language(spark):
    data = _data()
    docs = documents(spark, data)
    model = language.language_model(docs.where(language.fold("doc_id", 4) != 2))
    out = docs.select("doc_id", language.language_of(model)("text").alias("f")).collect()
    held = [r for r in out if zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert np.mean([r.f.lang == "abc"[r.doc_id % 3] * 2 for r in held]) > 0.95
    assert np.mean([r.f.rejected for r in out]) < 0.1
    assert all(0 <= r.f.score <= 1 for r in out)


def test_odd_texts(spark):
    model = language.language_model(documents(spark, _data(60) + _data(5)))
    docs = documents(spark, [(i, t, None, None, None) for i, t in enumerate([*ODD, "12 !? 3"])]).selectExpr("*", "1 AS label", "2 AS found")
    got = {r.doc_id: r.f for r in docs.select("doc_id", language.language_of(model)("text").alias("f")).collect()}
    for i, t in enumerate([*ODD, "12 !? 3"]):
        lettered = any(map(str.isalpha, t or ""))
        assert (got[i].lang in PIECES) == lettered and (got[i].lang == "und") != lettered
    nothing = language.language_model(docs)
    assert nothing.predict("text") == ("und", 0.0, True)
    assert docs.limit(0).select(language.language_of(model)("text")).count() == 0
