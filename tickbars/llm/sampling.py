"""Bounded samples of labelled rows, on which the text classifiers are fitted."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id, written as text, modulo `folds`."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, features, width: int, rows: int
) -> tuple[np.ndarray, list]:
    """Feature matrix and labels of at most `rows` documents, the ones whose ids hash lowest.

    `labels` has (id_col, label). `features` turns a text into `width` numbers,
    which travel as half-precision floats, so the driver receives at most
    `rows * width * 2` bytes whatever the texts' lengths.
    """
    chosen = labels.where(F.col("label").isNotNull()).orderBy(F.xxhash64(id_col), id_col, "label").limit(rows)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.asarray(features(t), dtype=np.float16).tobytes())

    got = (
        docs.select(id_col, text_col)
        .join(F.broadcast(chosen), id_col)
        .select(packed(F.coalesce(F.col(text_col), F.lit(""))).alias("x"), "label")
        .limit(rows)
        .collect()
    )
    got.sort(key=lambda r: (bytes(r.x), str(r.label)))
    x = np.frombuffer(b"".join(bytes(r.x) for r in got), dtype=np.float16).astype(np.float32)
    return x.reshape(len(got), width), [r.label for r in got]
