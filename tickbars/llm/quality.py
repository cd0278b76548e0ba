"""Text quality scores from a factorisation machine.

The machine weighs each feature and each pair of features, a pair by the
product of two short vectors, so it learns that, say, capitals matter
differently in texts full of exclamation marks. The sum over all pairs is taken
in linear time as half of (square of sums minus sum of squares).
"""

import zlib
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.sampling import fold, labelled_sample
from tickbars.llm.storage import table

WORD_BUCKETS = 4096
#: Most labelled documents that a model is fitted on.
SAMPLE_ROWS = 6000
KEEP_FROM = 0.3
HELD_OUT_FOLDS = 5


def _structure(text: str, spelled: list[str], words: Counter) -> list[float]:
    """Form and size of a text, each number near 0 to 1. `spelled` has its words in order, `words` counts them."""
    n = max(1, len(spelled))
    lines = text.split("\n")
    return [
        np.log1p(len(text)) / 12,
        np.log1p(len(spelled)) / 10,
        min(1.0, len(text) / n / 20),
        sum(map(str.isupper, spelled)) / n,
        sum(map(str.isalpha, spelled)) / n,
        sum(map(str.isdigit, spelled)) / n,
        sum(map(str.__eq__, spelled, spelled[1:])) / n,
        len(words) / n,
        max(words.values(), default=0) / n,
        len(set(lines)) / len(lines),
        min(1.0, len(lines) / n),
        sum(c for w, c in words.items() if w[-1] in "!$%&*#|") / n,
    ]


WIDTH = WORD_BUCKETS + len(_structure("", [], Counter()))


def text_features(text: str) -> np.ndarray:
    """Square roots of hashed word shares, which have unit length, then the structure statistics."""
    spelled = text.split()
    words, n = Counter(text.lower().split()), len(spelled)
    buckets = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) % WORD_BUCKETS for w in words), np.int64, len(words))
    shares = np.bincount(buckets, np.fromiter(words.values(), float, len(words)), WORD_BUCKETS) / max(1, n)
    return np.concatenate([np.sqrt(shares), _structure(text, spelled, words)])


@dataclass(frozen=True)
class FactorisationMachine:
    """bias + x·weights + the weighted sum of all pairs of features, through a sigmoid."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        sums = x @ self.factors
        pairs = 0.5 * ((sums**2).sum(axis=1) - (x**2) @ (self.factors**2).sum(axis=1))
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, rank: int = 8, steps: int = 2000, rate: float = 0.01, decay: float = 1e-4) -> FactorisationMachine:
    """Minimise the logistic loss with Adam over batches of 64 rows; reruns give the same model.

    Without rows, every text scores 0.5.
    """
    rng = np.random.default_rng(7)
    held = np.zeros((x.shape[1] + 1, rank + 1), dtype=np.float32)  # factors, then weights; the bias is the last weight
    if not len(x):
        return FactorisationMachine(0.0, held[:-1, -1], held[:-1, :-1])
    held[:-1, :-1] = rng.normal(0, 0.05, (x.shape[1], rank))
    mean, spread = np.zeros_like(held), np.zeros_like(held)
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(x), 64)
        part = x[rows]
        model = FactorisationMachine(held[-1, -1], held[:-1, -1], held[:-1, :-1])
        error = (model.score(part) - y[rows]) / len(rows)
        slope = decay * held
        slope[:-1, -1] += part.T @ error
        slope[-1, -1] += error.sum()
        slope[:-1, :-1] += part.T @ (error[:, None] * (part @ model.factors)) - model.factors * ((part**2).T @ error)[:, None]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        held = held - rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return FactorisationMachine(float(held[-1, -1]), held[:-1, -1], held[:-1, :-1])


def quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS
) -> FactorisationMachine:
    """A model fitted on at most `sample_rows` documents with a label; `labels` has (id_col, label 0 or 1)."""
    x, y = labelled_sample(docs, labels, id_col, text_col, text_features, WIDTH, sample_rows)
    return fit(x, np.array(y, dtype=np.float32))


def quality_score(model: FactorisationMachine) -> Callable:
    """A column function from a text to its score; null counts as the empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = [
            model.score(np.array([text_features(t or "") for t in texts.iloc[i: i + 256]], dtype=np.float32))
            for i in range(0, len(texts), 256)
        ]
        return pd.Series(np.concatenate(out) if out else [], dtype=float)

    return score


def _training_labels(labels: DataFrame) -> DataFrame:
    return labels.where(fold("doc_id", HELD_OUT_FOLDS) != 0).select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out of the fitting."""
    docs = table(spark, folder, "documents")
    score = quality_score(quality_model(docs, _training_labels(table(spark, folder, "labels"))))
    return docs.select(
        "doc_id", (fold("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"), score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that score KEEP_FROM or more, unchanged; `labels` has doc_id and quality."""
    score = quality_score(quality_model(docs, _training_labels(labels)))
    return docs.where(score(F.col("text")) >= KEEP_FROM)
