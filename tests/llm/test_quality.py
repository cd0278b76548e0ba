import random

import numpy as np

from tests.llm.texts import documents, prose, rows
from tickbars.llm import quality


def _labelled(n=500):
    """Prose is good; capitals with exclamation marks, and repeated words, are not."""
    rng, out, good = random.Random(9), [], {}
    for i in range(n):
        text = prose(rng, rng.randint(20, 120))
        good[i] = int(i % 4 != 0)
        if not good[i]:
            text = "!! ".join(text.upper().split()) if i % 8 else " ".join(w for w in text.split() for _ in range(6))
        out.append((i, text, "en", "s", len(text)))
    return out, good


def test_held_out_documents_are_told_apart(spark):
    data, good = _labelled()
    labels = spark.createDataFrame([(i, q) for i, q in good.items()], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.good_documents(documents(spark, data), labels).collect()}
    held = [i for i in good if __import__("zlib").crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(i in kept) == bool(good[i]) for i in held]) > 0.95


def test_pair_term_equals_the_sum_over_pairs():
    rng = np.random.default_rng(2)
    x, w, v = rng.random((3, 7)), rng.random(7), rng.random((7, 4))
    pairs = [sum(v[i] @ v[j] * r[i] * r[j] for i in range(7) for j in range(i)) for r in x]
    expected = 1 / (1 + np.exp(-(0.5 + x @ w + pairs)))
    assert np.allclose(quality.FactorisationMachine(0.5, w, v).score(x), expected)


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark, rows() + rows()[:3]).selectExpr("*", "1 AS score", "2 AS label", "0 AS x")
    none = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality.good_documents(docs, none)  # without labels every text scores 0.5
    assert kept.count() == docs.count() and kept.columns == docs.columns
    one = spark.createDataFrame([(3, 1), (6, 0), (9, None), (None, 1)], "doc_id long, quality int")
    assert quality.good_documents(docs, one).columns == docs.columns
    quality.good_documents(docs, one).collect()
    assert quality.good_documents(docs.limit(0), one).count() == 0
