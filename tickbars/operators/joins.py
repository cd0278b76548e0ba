"""Size-checked broadcast of small dimension tables.

A side is broadcast only after counting that it holds at most `max_rows`
rows; a larger side is left to the planner (shuffle join, with AQE free to
re-plan), so broadcast memory never grows with the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound for broadcasting a dimension such as a symbol directory or a
# watchlist: far above any listing count, far below executor memory.
MAX_BROADCAST_ROWS = 2_000_000


def fits(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when df holds at most max_rows rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """df with a broadcast hint when its row count is within the bound, else df."""
    return F.broadcast(df) if fits(df, max_rows) else df
