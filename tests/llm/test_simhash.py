import random

import numpy as np
import xxhash

from tests.llm.texts import documents, rows
from tickbars.llm import simhash
from tickbars.llm.components import connected_components, spanning_links


def _print(text, k=3):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i: i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _groups(prints: dict, bits: int) -> dict:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_brute_force(spark):
    data = rows()
    expected = {r[0]: _print(r[1]) for r in data}
    groups = _groups(expected, 3)
    out = simhash.simhash_groups(documents(spark, data)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in out} == expected
    assert {r.doc_id: r.component_id for r in out} == groups


def test_links_of_crowded_shards_join_all_near_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_NODES", 16)
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(100)}
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(120)}
    held = {p - 2**64 if p >> 63 else p: p for p in prints}
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in held], "fingerprint long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    expected = _groups(held, 3)
    assert {p: got.get(p, p) for p in held} == expected


def test_spanning_links_join_the_same_nodes():
    rng = np.random.default_rng(0)
    a, b = rng.integers(0, 300, 200), rng.integers(0, 300, 200)
    src, dst = spanning_links(a, b)
    again = spanning_links(np.concatenate([a, src]), np.concatenate([b, dst]))
    assert len(src) < len(np.unique([a, b])) and np.array_equal(np.sort(src), np.sort(again[0]))


def test_long_chain_is_one_component(spark):
    chain = spark.range(200).selectExpr("id AS src", "id + 1 AS dst")
    assert {r.component for r in connected_components(chain).collect()} == {0}


def test_one_row_of_each_group_stays(spark):
    data = rows()
    docs = documents(spark, data + data[:5] + [(None, data[1][1], None, None, None)]).selectExpr("*", "1 AS component_id", "2 AS fingerprint")
    kept = [r.doc_id for r in simhash.first_of_each_group(docs).collect()]
    groups = _groups({r[0]: _print(r[1]) for r in data}, 3)
    assert sorted(kept) == sorted(set(groups.values()))
    assert simhash.first_of_each_group(documents(spark, [])).count() == 0
