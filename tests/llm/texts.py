"""Documents made up for the tests, odd ones included. No text, key or address in them is real."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " \n\t ", "x", "é", "a a a a a a a a a a a a a a a a", "🙂 " * 40, "ÀB Ça İstanbul Kelvin", "one,two;three"]


def prose(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"{'aeiou'[w % 5]}{'bcdfg'[w // 5 % 5]}{w}" for w in (int(rng.paretovariate(0.6)) % words for _ in range(n)))


def rows(seed: int = 3, n: int = 60) -> list[tuple]:
    """Prose of 1 to 400 words from uneven sources, with exact and near copies and odd texts."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.choice([1, 8, 40, 120, 400])) for _ in range(n)]
    texts += [texts[i] for i in (3, 3, 4)]
    texts += [texts[i].replace(" ", "  ", 2).upper() for i in (5, 6)] + [texts[i] + " tail" for i in (7, 8)] + ODD
    return [
        (i * 3, t, None if i % 11 == 0 else "en", None if i % 13 == 0 else f"s{min(i % 7, 3)}", None if t is None else len(t))
        for i, t in enumerate(texts)
    ]


def documents(spark: SparkSession, data: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rows() if data is None else data, SCHEMA)
