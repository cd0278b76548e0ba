"""Read whole groups of rows in a Python task without holding the whole partition."""

from collections.abc import Iterator

import pandas as pd


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str], rows: int) -> Iterator[pd.DataFrame]:
    """Frames of about `rows` rows or more in which every group of `keys` is whole; the input is sorted by them."""
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size < rows:
            continue
        joined = pd.concat(held, ignore_index=True)
        last = (joined[keys] == joined[keys].iloc[-1]).all(axis=1)  # may go on in the next batch
        if not last.all():
            yield joined[~last].reset_index(drop=True)
        held, size = [joined[last]], int(last.sum())
    if size:
        yield pd.concat(held, ignore_index=True)
