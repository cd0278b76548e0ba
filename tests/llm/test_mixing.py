import re

from tests.llm.texts import documents, rows
from tickbars.llm import mixing


def _targets(sizes: dict, share=1.5, most=2.0, weights=(3, 1, 2)) -> dict:
    """Share out by weight, cap, and share out again until no target is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while open_ and left > 1e-9:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if target[s] + level * weight[s] >= most * sizes[s]}
        if not full:
            for s in open_:
                target[s] += level * weight[s]
            break
        for s in full:
            left -= most * sizes[s] - target[s]
            target[s] = most * sizes[s]
        open_ -= full
    return target


def test_mix_meets_targets(spark):
    data = rows(5, 400)
    out = mixing.pareto_mix(documents(spark, data)).collect()
    assert sorted(r.doc_id for r in out) == sorted(r[0] for r in data)
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in data}
    source = {r[0]: r[3] for r in data}
    sizes: dict = {}
    for d, n in size.items():
        sizes[source[d]] = sizes.get(source[d], 0) + n
    targets = _targets(sizes)
    for s in sizes:
        own = [r for r in out if source[r.doc_id] == s]
        assert {r.source_size for r in own} == {sizes[s]}
        assert all(abs(r.target - targets[s]) < 1e-6 * (1 + targets[s]) for r in own)
        assert abs(sum(r.taken for r in own) - targets[s]) <= max(r["size"] for r in own) / 2 + 1e-6
    assert all(r["size"] == size[r.doc_id] and r.taken == r.copies * r["size"] and 0 <= r.copies <= 2 for r in out)
    assert sorted(out) == sorted(mixing.pareto_mix(documents(spark, data).repartition(5)).collect())


def test_preferred_documents_enter_more_often(spark):
    data = [(i, "w " * 20, "en", "abc"[i % 3], 40) for i in range(900)]
    docs = documents(spark, data).selectExpr("*", "if(doc_id % 2 = 0, 9.0, 1.0) AS liking")
    out = mixing.pareto_mix(docs, preference="liking", total_share=0.5, most_copies=1).collect()
    even = sum(r.copies for r in out if r.doc_id % 2 == 0)
    assert even > 1.5 * sum(r.copies for r in out if r.doc_id % 2)


def test_empty_table_repeated_rows_and_clashing_columns(spark):
    assert mixing.pareto_mix(documents(spark, [])).count() == 0
    docs = documents(spark, rows(n=20) * 2).selectExpr("*", "1 AS size", "'x' AS name", "2 AS copies", "3 AS target")
    assert mixing.pareto_mix(docs).count() == docs.count()
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns.count("copies") == 1
    assert mixed.where("copies < 1").count() == 0
