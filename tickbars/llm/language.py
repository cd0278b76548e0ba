"""Language identification from averaged embeddings of hashed subwords.

A text is the mean of the vectors of its subwords (runs of two to four letters,
with word ends), and a linear softmax turns that mean into one score for each
language. Both layers are linear, so a fitted model folds into one table of
scores per subword.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.sampling import fold, labelled_sample
from tickbars.llm.storage import table

SUBWORD_BUCKETS = 8192
#: Most labelled documents that a model is fitted on.
SAMPLE_ROWS = 3000
UNKNOWN = "und"
HELD_OUT_FOLDS = 4
#: Share of rightly named texts that rejection may cost.
LOST_SHARE = 0.01


def subwords(text: str) -> np.ndarray:
    """Bucket of every subword of a text in lower case; empty if it has no letter."""
    spaced = "".join(c if c.isalpha() else " " for c in set(text))
    table_ = dict(zip(map(ord, set(text)), spaced))
    joined = " ".join(["", *text.translate(table_).lower().split(), ""])
    if len(joined) < 3:
        return np.zeros(0, np.int64)
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    ends = codes == 32
    found, run = [], codes
    for size in (2, 3, 4):
        run = run[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1:]
        inside = np.zeros(len(run), bool)
        for k in range(1, size - 1):
            inside |= ends[k: k + len(run)]
        found.append(((run ^ (run >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40))[~inside])
    return (np.concatenate(found) % np.uint64(SUBWORD_BUCKETS)).astype(np.int64)


def subword_shares(text: str) -> np.ndarray:
    found = subwords(text)
    return np.bincount(found, minlength=SUBWORD_BUCKETS) * (100 / max(1, len(found)))  # in per cent, to suit half precision


@dataclass(frozen=True)
class LanguageModel:
    """Scores per subword and language; a text is rejected where its best probability is below `least`."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    least: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        found = subwords(text or "")
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0, True
        odds = _softmax((self.scores[found].mean(axis=0) + self.bias)[None])[0]
        best = int(odds.argmax())
        return self.languages[best], float(odds[best]), bool(odds[best] < self.least)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(x: np.ndarray, labels: list[str], size: int = 16, epochs: int = 30, rate: float = 0.5) -> LanguageModel:
    """Fit by stochastic gradient descent on subword shares in per cent.

    A fifth of the rows is kept apart to calibrate: one temperature makes the
    probabilities fit those rows, and `least` is set so that rejection costs at
    most LOST_SHARE of the rightly named ones. Without rows the model names nothing.
    """
    names = tuple(sorted(set(labels)))
    if not names:
        return LanguageModel((), np.zeros((SUBWORD_BUCKETS, 0)), np.zeros(0), 0.0)
    rng = np.random.default_rng(11)
    truth = np.searchsorted(names, labels)
    order = rng.permutation(len(x))
    apart, rows = (order[: len(x) // 5], order[len(x) // 5:]) if len(x) >= 50 else (order, order)
    vectors = rng.normal(0, 0.1, (x.shape[1], size)).astype(np.float32)
    softmax, bias = np.zeros((size, len(names)), np.float32), np.zeros(len(names), np.float32)
    steps = max(epochs * len(rows), 20_000) // 16
    for step in range(steps):
        some = rng.choice(rows, 16)
        mean = x[some] @ vectors
        error = _softmax(mean @ softmax + bias)
        error[np.arange(len(some)), truth[some]] -= 1
        pace = rate * (1 - step / steps) / len(some)
        back = x[some].T @ (error @ softmax.T)
        softmax -= pace * mean.T @ error
        bias -= pace * error.sum(axis=0)
        vectors -= pace * back
    logits = x[apart] @ vectors @ softmax + bias

    def loss(heat: float) -> float:
        return -np.log(_softmax(logits / heat)[np.arange(len(apart)), truth[apart]] + 1e-12).mean()

    heat = min(np.geomspace(0.25, 16, 25), key=loss)
    odds = _softmax(logits / heat)
    right = odds.max(axis=1)[odds.argmax(axis=1) == truth[apart]]
    least = float(np.quantile(right, LOST_SHARE, method="lower")) if len(right) else 0.0
    return LanguageModel(names, (100 / heat * vectors @ softmax).astype(np.float32), bias / heat, least)


def language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """A model fitted on at most `sample_rows` rows of `docs` that have a label."""
    labels = docs.select(id_col, F.col(label_col).cast("string").alias("label"))
    return fit(*labelled_sample(docs, labels, id_col, text_col, subword_shares, SUBWORD_BUCKETS, sample_rows))


def language_of(model: LanguageModel) -> Callable:
    """A column function from a text to (lang, score, rejected).

    Null texts and texts without letters are `und` with score 0, rejected.
    Other texts keep their best language even where `rejected` says that its
    probability is too low to trust.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "rejected"])

    return predict


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of the fitting."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", HELD_OUT_FOLDS) == 2
    found = language_of(language_model(docs.where(~held_out)))("text")
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"
    )
