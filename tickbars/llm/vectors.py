"""Vector columns as matrices in Python tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True for a vector of at least one entry without null or non-finite entries."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & whole, F.lit(False))


def integers(vector: Column, scale: int, offset: int = 0) -> Column:
    """floor(scale * entry) + offset for every entry, worked out in doubles."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + offset)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The rows of a list column whose lists have one length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
