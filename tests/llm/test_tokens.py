import base64
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from tests.llm.texts import documents, rows
from tickbars.llm import tokens


def test_edge_rules():
    sizes = np.array([3, 4, 2, 1])  # bytes 0-2, 3-6, 7-8, 9
    starts, ends = np.array([0, 4, 8]), np.array([4, 8, 9])
    assert tokens.token_sections(sizes, starts, ends, "first").tolist() == [0, 0, 1, -1]
    assert tokens.token_sections(sizes, starts, ends, "last").tolist() == [0, 1, 2, -1]
    assert tokens.token_sections(sizes, starts, ends, "most").tolist() == [0, 1, 1, -1]


def test_line_counts_add_up_to_the_whole_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANKS_FILE)
    data = rows() + [(900, "one\n\ntwo lines\n", "en", "s", 1), (901, "\n", "en", "s", 1), (902, "a" * 50_000, "en", "s", 1), (900, "again", "en", "s", 1)]
    docs = documents(spark, data).selectExpr("*", "1 AS n_tokens", "2 AS found", "3 AS line_tokens")
    for rule in tokens.RULES:
        out = tokens.line_tokens(docs, path, rule=rule).collect()
        assert len(out) == len(data)
        assert all(sum(r.line_tokens) == r.n_tokens for r in out)
    lines = sorted((r.doc_id, len(r.line_tokens)) for r in out)
    assert lines == sorted((r[0], len((r[1] or "").splitlines() if r[1] != " \n\t " else [1, 2])) for r in data)
    assert {tuple(r.line_tokens) for r in out if r.doc_id == 901} == {(1,)}
    assert tokens.line_tokens(docs.limit(0), path).count() == 0
    with pytest.raises(ValueError):
        tokens.line_tokens(docs, path, rule="none")


def test_long_blank_runs(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANKS_FILE)
    texts = [" " * 1_000_000, "a" + "\n" * 1_000_000 + " b", "\t " * 500_000 + "c"]
    out = tokens.line_tokens(documents(spark, [(i, t, None, None, None) for i, t in enumerate(texts)]), path).collect()
    assert all(r.n_tokens == sum(r.line_tokens) > 0 for r in out) and len(out) == 3

    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in open(path, "rb"))}
    encoding = tiktoken.Encoding("ranks", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    monkeypatch.setattr(tokens, "LONG_BLANK", re.compile(tokens.LONG_BLANK.pattern.replace("10000", "3")))
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choice(" \n\t  \x1c\x85 ab1!'s") for _ in range(rng.randint(0, 25)))
        assert tokens.tokens_of(encoding, text) == encoding.encode_ordinary(text)
