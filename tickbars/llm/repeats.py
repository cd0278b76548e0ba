"""Remove long byte strings that occur more than once in a corpus.

Every string of `size` bytes (a window) is assigned to its anchor, the short run
of bytes inside it with the smallest hash. Equal windows have equal anchors, so
only texts around equal anchors need comparing. Windows with one anchor in a row
form a segment. Equal segments are recognised by their hashes; segments that
share only the anchor are sorted by what follows it and by what precedes it, and
the common prefixes of both orders tell which windows are equal.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.grouping import whole_groups
from tickbars.llm.storage import stored, table
from tickbars.llm.suffixes import common_prefix, prefix_table

SIZE = 400
ANCHOR = 200
#: Segments around one anchor that are compared by sorting; more are compared window by window through hashes.
SORTED = 512
#: Bytes of a text handled at once; longer texts are read in overlapping pieces.
PIECE = 1 << 19
ROW = ["doc", "print"]


class Rolling:
    """Hashes of any stretch of a byte string, from running sums modulo 2^64."""

    def __init__(self, seed: int, longest: int = PIECE + 2 * SIZE):
        rng = np.random.default_rng(seed)
        self.values = rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        base = int(rng.integers(0, 2**60)) * 8 + 5
        powers = lambda b: np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(longest, b, np.uint64)]))
        self.up, self.down = powers(base), powers(pow(base, -1, 2**64))

    def sums(self, text: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[text] * self.up[: len(text)], dtype=np.uint64)])

    def hashes(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (sums[ends] - sums[starts]) * self.down[starts]
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return h ^ (h >> np.uint64(29))


def segments(text: bytes, size: int, anchor: int, first: Rolling, second: Rolling) -> np.ndarray:
    """Rows (anchor hash, content hash, start, windows, anchor's place in the segment) of a text, as signed numbers."""
    out = []
    for at in range(0, max(0, len(text) - size + 1), PIECE):
        part = np.frombuffer(text, np.uint8)[at: at + PIECE + size - 1]
        sums, other = first.sums(part), second.sums(part)
        grams = np.arange(len(part) - anchor + 1)
        hashes = first.hashes(sums, grams, grams + anchor)
        low = (hashes >> np.uint64(20) << np.uint64(20)) | grams.astype(np.uint64)
        span, width = 1, size - anchor + 1
        while 2 * span <= width:
            low, span = np.minimum(low[:-span], low[span:]), 2 * span
        low = np.minimum(low[: len(low) - (width - span)], low[width - span:])
        place = (low & np.uint64((1 << 20) - 1)).astype(np.int64)
        start = np.flatnonzero(np.diff(place, prepend=-1))
        count = np.diff(np.append(start, len(place)))
        content = second.hashes(other, start, start + count - 1 + size)
        out.append(np.stack([hashes[place[start]].view(np.int64), content.view(np.int64), start + at, count, place[start] - start], axis=1))
    return np.concatenate(out) if out else np.zeros((0, 5), np.int64)


SEGMENTS = "anchor long, content long, doc long, print long, start int, windows int, place int, copies int"


def _text_segments(docs: DataFrame, size: int, anchor: int) -> DataFrame:
    """The segments of all texts. Those repeated inside one text stand once, with 2 copies; their windows follow with a null anchor."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, second = Rolling(1), Rolling(2)
        for batch in batches:
            for at in range(0, len(batch), 500):
                frames = []
                for doc, mark, text in batch.iloc[at: at + 500].itertuples(index=False):
                    rows = segments(text, size, anchor, first, second)
                    if not len(rows):
                        continue
                    _, where, which, times = np.unique(rows[:, :2], axis=0, return_index=True, return_inverse=True, return_counts=True)
                    again = times[which.ravel()] > 1
                    frames.append((doc, mark, rows[where], np.minimum(times, 2)))
                    if again.any():
                        # Neighbouring repeated segments become one stretch of windows.
                        held, runs = rows[again], np.flatnonzero(np.diff(np.flatnonzero(again), prepend=-2) > 1)
                        held[runs, 3] = np.add.reduceat(held[:, 3], runs)
                        frames.append((doc, mark, held[runs], np.zeros(len(runs), np.int64)))
                if frames:
                    counts = [len(f[2]) for f in frames]
                    rows, copies = np.concatenate([f[2] for f in frames]), np.concatenate([f[3] for f in frames])
                    docs_ = pd.Series([f[0] for f in frames], dtype="Int64").repeat(counts).reset_index(drop=True)
                    yield pd.DataFrame({
                        "anchor": pd.Series(rows[:, 0], dtype="Int64").mask(copies == 0), "content": rows[:, 1], "doc": docs_,
                        "print": np.repeat([f[1] for f in frames], counts), "start": rows[:, 2], "windows": rows[:, 3], "place": rows[:, 4], "copies": copies,
                    })

    return docs.select(*ROW, "bytes").mapInPandas(read, SEGMENTS)


def equal_windows(texts: list[bytes], places: np.ndarray, windows: np.ndarray, size: int) -> list[np.ndarray]:
    """For each segment, which of its windows occur in another one; the anchors stand at `places`."""
    after, before = [t[p:] for t, p in zip(texts, places)], [t[:p][::-1] for t, p in zip(texts, places)]
    if len(texts) == 2:
        right, left = (np.array([[0, n], [n, 0]]) for n in (common_prefix(*after), common_prefix(*before)))
    else:
        right, left = prefix_table(after), prefix_table(before)
    out = []
    for i, (place, count) in enumerate(zip(places, windows)):
        # Window w has place - w bytes before the anchor and size - (place - w) from it on.
        low, high = np.maximum(place - left[i], 0), np.minimum(right[i] - size + place, count - 1)
        good = (low <= high) & (np.arange(len(texts)) != i)
        edge = np.bincount(low[good], minlength=count + 1) - np.bincount(high[good] + 1, minlength=count + 1)
        out.append(np.cumsum(edge)[:count] > 0)
    return out


def _compared(docs: DataFrame, asked: DataFrame, size: int) -> DataFrame:
    """Stretches of windows (doc, print, start, windows) that occur in another segment around the same anchor.

    `asked` has distinct segments with `crowd`, the number around their anchor.
    """
    fields = ["anchor", "content", "start", "windows", "place", "copies", "crowd"]
    by_text = asked.groupBy(*ROW).agg(F.collect_list(F.struct(*fields)).alias("asked"))
    same = docs["doc"].eqNullSafe(F.col("in_doc")) & (docs["print"] == F.col("in_print"))
    cut = (
        docs.join(by_text.withColumnsRenamed({"doc": "in_doc", "print": "in_print"}), same)
        .select(*ROW, "bytes", F.explode("asked").alias("s")).select(*ROW, "s.*", F.substring("bytes", F.col("s.start") + 1, F.col("s.windows") + size - 1).alias("text"))
    )
    cut = stored(cut, "segment-texts")
    keys = ["anchor"]

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, keys, 5_000):
            found = []
            for _, group in frame.groupby("anchor", sort=False):
                group = group.drop_duplicates("content")
                if len(group) < 2:
                    continue
                marks = equal_windows(list(group["text"]), group["place"].to_numpy(), group["windows"].to_numpy(), size)
                for (doc, mark, start), windows in zip(group[[*ROW, "start"]].itertuples(index=False), marks):
                    edges = np.flatnonzero(np.diff(windows.astype(np.int8), prepend=0, append=0))
                    found += [(doc, mark, start + a, b - a) for a, b in zip(edges[::2], edges[1::2])]
            yield pd.DataFrame(found, columns=[*ROW, "start", "windows"])

    few = cut.where(F.col("crowd") <= SORTED).repartition(*keys).sortWithinPartitions(*keys)
    few = few.select(*ROW, "anchor", "content", "start", "windows", "place", "text").mapInPandas(sort, "doc long, print long, start int, windows int")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, second = Rolling(3), Rolling(4)
        for batch in batches:
            for doc, mark, start, windows, copies, text in batch.itertuples(index=False):
                part, w = np.frombuffer(text, np.uint8), np.arange(windows)
                a, b = (r.hashes(r.sums(part), w, w + size).view(np.int64) for r in (first, second))
                yield pd.DataFrame({"doc": pd.Series([doc] * windows, dtype="Int64"), "print": mark, "start": start + w, "a": a, "b": b, "copies": copies})

    many = cut.where(F.col("crowd") > SORTED).dropDuplicates(["anchor", "content"]).select(*ROW, "start", "windows", "copies", "text")
    many = stored(many.mapInPandas(hashed, "doc long, print long, start int, a long, b long, copies int"), "window-hashes")
    again = many.groupBy("a", "b").agg(F.sum("copies").alias("n")).where("n > 1").select("a", "b")
    return few.unionByName(many.join(again, ["a", "b"]).select(*ROW, "start", F.lit(1).alias("windows")))


def repeated_stretches(docs: DataFrame, size: int = SIZE, anchor: int = ANCHOR) -> DataFrame:
    """Stretches (doc, print, start, windows) of window starts whose windows occur elsewhere; `docs` has (doc, print, bytes)."""
    found = stored(_text_segments(docs, size, anchor), "text-segments")
    shared = found.where("anchor IS NOT NULL").groupBy("anchor").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor")
    around = stored(found.join(shared, "anchor"), "shared-segments")
    contents = stored(
        around.groupBy("anchor", "content").agg(F.least(F.sum("copies"), F.lit(2)).cast("int").alias("copies"), F.min(F.struct(*ROW, "start", "windows", "place")).alias("one")),
        "distinct-segments",
    )
    crowds = contents.groupBy("anchor").agg(F.count("*").alias("crowd"), F.min("copies").alias("least")).where("crowd > 1 AND least = 1").drop("least")
    asked = contents.join(crowds, "anchor").select("anchor", "content", "copies", "crowd", "one.*")
    fields = [*ROW, "start", "windows"]
    copied = around.join(contents.where("copies > 1").select("anchor", "content"), ["anchor", "content"]).select(fields)
    return found.where("anchor IS NULL").select(fields).unionByName(copied).unionByName(_compared(docs, stored(asked, "asked-segments"), size).select(fields))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SIZE, anchor: int = ANCHOR) -> DataFrame:
    """(id_col, n_bytes, n_removed, n_spans, kept) for every row of `docs`.

    A byte is removed if a string of `size` bytes that covers it also starts
    anywhere else, in the same text or another. `kept` holds the remaining
    bytes. Null counts as empty; texts shorter than `size` stay whole; a
    repeated row is another text, so both lose their long strings.
    """
    if not 8 <= anchor < size:
        raise ValueError("anchor must be at least 8 and less than size")
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select("doc", F.xxhash64("text").alias("print"), F.col("text").cast("binary").alias("bytes"))
    stretches = stored(repeated_stretches(docs, size, anchor), "repeated-stretches")
    spans = stretches.groupBy(*ROW).agg(F.collect_set(F.struct("start", (F.col("start") + F.col("windows") - 1 + size).alias("end"))).alias("spans"))
    spans = stored(spans, "repeated-spans").withColumnsRenamed({"doc": "in_doc", "print": "in_print"})

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans_ in zip(texts, found):
            at, runs, kept = 0, 0, []
            for start, end in sorted((s["start"], s["end"]) for s in (spans_ if spans_ is not None else ())):
                if start > at or not runs:
                    kept.append(text[at:start])
                    runs += 1
                at = max(at, end)
            kept = b"".join([*kept, text[at:]])
            rows.append((len(text) - len(kept), runs, kept))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    same = docs["doc"].eqNullSafe(F.col("in_doc")) & (docs["print"] == F.col("in_print"))
    return docs.join(spans, same, "left").select(
        F.col("doc").alias(id_col), F.length("bytes").cast("long").alias("n_bytes"), cut("bytes", "spans").alias("cut")
    ).select(id_col, "n_bytes", "cut.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps without the strings of 400 bytes that occur elsewhere."""
    return without_repeats(table(spark, folder, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
