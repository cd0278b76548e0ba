import numpy as np
import pytest

from tickbars.llm import topk


def _rows(seed=7, n=400, dims=10):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.3, size=(n, dims)).astype(np.float32)
    vectors[40:90] = vectors[30]  # equal scores
    vectors[90] = 0
    odd = [None, [], [None] * dims, [float("nan")] * dims, [float("inf")] * dims, [0.5, -0.5], [0.25, 1.0]]
    return [(i, [float(c) for c in v]) for i, v in enumerate(vectors)] + [(1000 + 25 * i, v) for i, v in enumerate(odd)]


def _expected(rows, k=5, every=50):
    usable = {i: np.floor(256 * np.array(v, float)).astype(np.int64) for i, v in rows if v and None not in v and np.isfinite(v).all()}
    out = []
    for query in (i for i in usable if i % every == 0):
        scores = sorted((-int(usable[query] @ x), i) for i, x in usable.items() if i != query and len(x) == len(usable[query]))
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block,queries", [(8192, 256), (64, 3), (37, 100)])
def test_matches_equal_brute_force(spark, monkeypatch, tmp_path, block, queries):
    monkeypatch.setattr(topk, "BLOCK_ROWS", block)
    monkeypatch.setattr(topk, "QUERY_ROWS", queries)
    frame = spark.createDataFrame(_rows(), "vec_id long, embedding array<float>").selectExpr("*", "1 AS id", "2 AS dims", "3 AS lane")
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, topk.document_matches(spark, str(tmp_path)).collect())) == _expected(_rows())


def test_few_rows_and_no_rows(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, -1.0]), (1, [0.5, -1.0])], "vec_id long, embedding array<double>")
    out = sorted(map(tuple, topk.top_matches(frame, frame).collect()))
    score = 256 * 128 - 512 * 256
    assert out == [(0, 1, 1, score), (0, 2, 1, score), (1, 1, 0, score), (1, 2, 0, score)]
    assert topk.top_matches(frame.limit(0), frame.limit(0)).count() == 0
    assert topk.top_matches(frame.limit(1), frame.limit(1)).count() == 0


def test_bitmaps_add_like_numbers():
    rng = np.random.default_rng(1)
    numbers = rng.integers(0, 1 << 9, size=(50, 130))
    total = topk.added({digit: topk._bits(numbers >> digit & 1 == 1) for digit in range(9)})
    values = sum(np.unpackbits(t.view(np.uint8), bitorder="little")[:130].astype(int) << i for i, t in enumerate(total))
    assert (values == numbers.sum(axis=0)).all()
