"""Exact search for the vectors with the highest inner products, by a bit-sliced index.

The index keeps blocks of integer vectors as bitmaps: one bitmap over a block's
rows for each binary digit of each dimension. A query adds the bitmaps of its
dimensions with bitwise arithmetic, which gives all the block's scores as
bitmaps again, one per binary digit. The best rows are then selected from the
highest digit downwards; rows that are still equal after the lowest one have
equal scores, and their ids decide.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.llm.storage import stored, table
from tickbars.llm.vectors import finite, integers, matrix

#: Rows of an index block and queries that are compared with it at a time; larger blocks suit larger tables.
BLOCK_ROWS, QUERY_ROWS = 8192, 256


def _chunks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(dims, ids, vectors) for each up to `most` rows of one length."""
    waiting: dict[int, list[pa.RecordBatch]] = defaultdict(list)

    def joined(rows: list[pa.RecordBatch]) -> tuple[int, np.ndarray, np.ndarray]:
        rows = pa.Table.from_batches(rows)
        x = matrix(rows["x"])
        return x.shape[1], rows["id"].to_numpy(), x

    for batch in batches:
        lengths = batch["dims"].to_numpy()
        for dims in np.unique(lengths):
            some = batch.filter(pa.array(lengths == dims))
            for at in range(0, some.num_rows, most):
                held = waiting[dims]
                held.append(some.slice(at, most))
                if sum(b.num_rows for b in held) >= most:
                    yield joined(held)
                    held.clear()
    yield from (joined(held) for held in waiting.values() if held)


def _bits(flags: np.ndarray) -> np.ndarray:
    """Flags as a bitmap of 64-bit words along the last axis."""
    padded = np.pad(flags, [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=-1, bitorder="little")).view(np.uint64)


def _rows_of(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def index(vectors: DataFrame) -> DataFrame:
    """(dims, ids, low, slices): a row per block of (id, dims, x).

    Rows of a block go by id. `slices` holds the bitmaps [dimension, digit,
    word] of x less `low`, the smallest entry of each dimension.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dims, ids, x in _chunks(batches, BLOCK_ROWS):
            order = np.argsort(ids, kind="stable")
            ids, x = ids[order], x[order]
            low = x.min(axis=0)
            above = (x - low).T
            digits = max(1, int(above.max()).bit_length())
            slices = np.stack([_bits(above >> digit & 1 == 1) for digit in range(digits)], axis=1)
            yield pa.record_batch({"dims": [dims], "ids": [ids.tobytes()], "low": [low.tobytes()], "slices": [slices.tobytes()]},
                                  schema=pa.schema([("dims", pa.int32()), ("ids", pa.binary()), ("low", pa.binary()), ("slices", pa.binary())]))

    return vectors.select("id", "dims", "x").mapInArrow(build, "dims int, ids binary, low binary, slices binary")


def added(terms: dict[int, np.ndarray]) -> list[np.ndarray]:
    """The sum of bitmaps, as bitmaps from the lowest digit up; `terms` has those of each digit, stacked.

    Three bitmaps of a digit become one of the same digit and one carry, until one is left.
    """
    total, digit = [], 0
    while digit <= max(terms):
        maps = terms.get(digit)
        carries = [terms[digit + 1]] if digit + 1 in terms else []
        while maps is not None and len(maps) > 1:
            third = len(maps) // 3
            if third:
                a, b, c = maps[:third], maps[third: 2 * third], maps[2 * third: 3 * third]
                odd = a ^ b
                carries.append(a & b | odd & c)
                maps = np.concatenate([odd ^ c, maps[3 * third:]])
            else:
                carries.append(maps[:1] & maps[1:])
                maps = maps[:1] ^ maps[1:]
        total.append(None if maps is None else maps[0])
        if carries:
            terms[digit + 1] = np.concatenate(carries)
        digit += 1
    blank = np.zeros_like(next(t for t in total if t is not None))
    return [blank if t is None else t for t in total]


def best_rows(digits: list[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest values among the bitmap `rows`; of equal values the first places."""
    sure, left, open_ = np.zeros_like(rows), k, rows
    for digit in reversed(digits):
        upper = open_ & digit
        n = int(np.bitwise_count(upper).sum())
        if n > left:
            open_ = upper
        else:
            sure, left, open_ = sure | upper, left - n, open_ & ~digit
    return np.append(_rows_of(sure), _rows_of(open_)[:left])


def _scores(query: np.ndarray, slices: np.ndarray, low: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Bitmaps of a query's inner products with a block, and the number to add to their values.

    A negative entry takes the complement of its dimension's digits, so that all terms are added.
    """
    width = slices.shape[1]
    size, minus = np.abs(query), query < 0
    base = int(query @ low) - int(size[minus].sum()) * ((1 << width) - 1)
    signed = np.where(minus[:, None, None], ~slices, slices)
    terms = defaultdict(list)
    for digit in range(int(size.max()).bit_length()):
        some = signed[size >> digit & 1 == 1]
        for own in range(width if len(some) else 0):
            terms[digit + own].append(some[:, own])
    return added({digit: np.concatenate(maps) for digit, maps in terms.items()} or {0: np.zeros_like(slices[:1, 0])}), base


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """(query_id, rank, id_col, score): the k rows of `vectors` with the highest inner products with each of `queries`.

    Entries count as the integers floor(scale * entry), and scores must fit a
    long. Ids are integers; rows with the query's own id are not compared, and of equal scores the
    smaller id ranks first. Vectors that are null, empty or hold null or
    non-finite entries take no part, and only vectors of one length are compared.
    Fewer than k rows are all returned, and other columns are ignored.
    """
    ready = lambda df: df.where(finite(F.col(vector_col))).select(F.col(id_col).cast("long").alias("id"), F.size(vector_col).alias("dims"), integers(F.col(vector_col), scale).alias("x"))
    blocks = stored(index(ready(vectors)), "bit-slices")
    lanes = max(1, min(blocks.count(), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))))

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dims, ids, x in _chunks(batches, QUERY_ROWS):
            yield pa.record_batch({"dims": pa.array([dims], pa.int32()), "query_ids": [ids.tobytes()], "queries": [x.tobytes()]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, low, query_ids = (np.frombuffer(pair[c], np.int64) for c in ("ids", "low", "query_ids"))
                slices = np.frombuffer(pair["slices"], np.uint64).reshape(len(low), -1, -(-len(ids) // 64))
                found = []
                for own, query in zip(query_ids, np.frombuffer(pair["queries"], np.int64).reshape(len(query_ids), -1)):
                    digits, base = _scores(query, slices, low)
                    at = best_rows(digits, _bits(ids != own), k)
                    values = sum((digit[at // 64] >> (at % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) << i for i, digit in enumerate(digits))
                    found.append((np.full(len(at), own), ids[at], values + base))
                yield pa.record_batch(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*found)))))

    # Each lane holds some of the blocks and all the queries, which are far smaller than the blocks.
    spread = lambda df: df.repartition(lanes, "lane")
    asked = ready(queries).mapInArrow(group, "dims int, query_ids binary, queries binary")
    asked = spread(asked.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))))
    blocks = spread(blocks.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int")))
    pairs = blocks.join(asked.hint("shuffle_hash"), ["lane", "dims"]).select("ids", "low", "slices", "query_ids", "queries")
    near = pairs.mapInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def document_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = table(spark, folder, "embeddings")
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"))
