import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import documents, rows
from tickbars.llm import manifest


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(values):
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _reduced(nodes):
    """The root over nodes, and for each node its siblings (before, after) on the way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append((nodes[i - 1], "") if i % 2 else ("", "".join(nodes[i + 1: i + 2])))
        at = [i // 2 for i in at]
        nodes = [_h(*nodes[i: i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def _expected(data):
    """Plain version over (doc_id, text, lang, source, n_chars): (doc_id, leaf, subroot, root, proof, folded root, verified)."""
    groups = {}
    for doc, text, lang, source, n in data:
        changed = n if n is None or zlib.crc32(str(doc).encode()) % 7 else n + 1
        groups.setdefault(lang, []).append((doc, _leaf([doc, source, lang, n, text]), _leaf([doc, source, lang, changed, text])))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: _reduced([leaf for _, leaf, _ in sorted(groups[g])]) for g in names}
    root, upper = _reduced([subroots[g][0] for g in names])
    out = []
    for name, above in zip(names, upper):
        for (doc, leaf, now), path in zip(sorted(groups[name]), subroots[name][1]):
            folded = now
            for before, after in path + above:
                folded = _h(before, folded, after)
            proof = _h(*[before + after for before, after in path + above])
            out.append((doc, leaf, subroots[name][0], root, proof, folded, folded == root))
    return sorted(out)


@pytest.fixture
def data():
    return [(doc, text, [None, "en", "en", "en", "é", "z"][i % 6] if i else "alone", source, n) for i, (doc, text, _, source, n) in enumerate(rows())]


def test_documents_equal_plain_version(spark, data, tmp_path):
    documents(spark, data).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, manifest.document_manifest(spark, str(tmp_path)).collect()))
    assert got == _expected(data)
    changed = {doc for doc, *_, n in data if n is not None and zlib.crc32(str(doc).encode()) % 7 == 0}
    assert changed == {row[0] for row in got if not row[-1]}


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_block_size_changes_nothing(spark, data, levels):
    leaves = documents(spark, data).withColumn("leaf", manifest.leaf([F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]))
    found = manifest.versioned_tree(leaves.withColumn("current", F.col("leaf")), block_levels=levels)
    siblings = F.sha2(F.array_join(F.zip_with("before", "after", lambda b, a: F.concat(b, a)), ""), 256)
    got = found.select("doc_id", "leaf", "subroot", "root", siblings, F.element_at("version", -1) == F.col("root"))
    assert sorted(map(tuple, got.collect())) == [(*row[:5], True) for row in _expected(data)]


def test_versions_share_what_did_not_change(spark):
    leaves = spark.createDataFrame([(i, "en", _h(str(i)), _h("new") if i == 2 else _h(str(i))) for i in range(9)], "doc_id long, lang string, leaf string, current string")
    versions = {r.doc_id: r.version for r in manifest.versioned_tree(leaves, block_levels=2).collect()}
    assert len(versions[2]) == 5 and not set(versions[2]) & {node for doc, path in versions.items() if doc != 2 for node in path}
    assert versions[0][1:] == versions[1][1:] and versions[0][2:] == versions[3][2:]


def test_repeated_rows_one_row_and_no_rows(spark):
    twice = [(1, "a", "en", "s", 1), (1, "a", "en", "s", 1), (1, "b", "en", "s", 1), (None, None, None, None, None)]
    frame = documents(spark, twice).selectExpr("*", "sha2(coalesce(text, ''), 256) AS leaf", "1 AS node", "2 AS tree").withColumn("current", F.col("leaf"))
    out = manifest.versioned_tree(frame).collect()
    assert len(out) == 4 and all(r.version[-1] == r.root for r in out)
    (alone,) = manifest.versioned_tree(frame.where("text = 'b'")).collect()
    assert alone.root == alone.subroot == alone.leaf and alone.before == alone.after == []
    assert manifest.versioned_tree(frame.limit(0)).count() == 0
