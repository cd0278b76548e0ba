"""Token counts of a text's sections from one encoding of the whole text.

Encoding sections apart gives other tokens at their edges, so the counts do not
add up to the text's own. Here each text is encoded once, its tokens' places
are matched with the sections' places, and a token that crosses an edge goes to
one section by a stated rule.
"""

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.storage import table

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last", "most")
#: Blank runs that the tokenizer's own pattern would fail on if they grew much longer.
LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def tokens_of(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a text of any length.

    SPLIT_PATTERN makes one piece of a blank run, less its last character if
    other text follows. Long runs are cut out in the same way and encoded alone.
    """
    found, at = [], 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        found += encoding.encode_ordinary(text[at: run.start()]) + encoding._encode_single_piece(text[run.start(): end])
        at = end
    return found + encoding.encode_ordinary(text[at:])


def token_sections(sizes: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token, -1 where none is.

    Tokens follow each other with `sizes` bytes; sections are the sorted,
    disjoint byte spans `starts` to `ends`. A token goes to the section of its
    first byte, of its last byte, or to the one that holds most of it (the
    earlier of two equals).
    """
    after = np.cumsum(sizes)
    first = after - sizes

    def at(place: np.ndarray) -> np.ndarray:
        section = np.searchsorted(starts, place, side="right") - 1
        return np.where((section >= 0) & (place < ends[section]), section, -1) if len(starts) else np.full(len(place), -1)

    head, tail = at(first), at(after - 1)
    if rule == "first":
        return head
    if rule == "last":
        return tail
    best = head.copy()
    for i in np.flatnonzero(head != tail):
        inside = np.minimum(ends, after[i]) - np.maximum(starts, first[i])
        best[i] = inside.argmax()
    return best


def line_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of a text's lines, each with its line feed; an empty text has none."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    ends = np.append(breaks, len(text)) if not len(breaks) or breaks[-1] < len(text) else breaks
    ends = ends[ends > 0]
    return np.append(0, ends[:-1])[: len(ends)], ends


def line_tokens(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", rule: str = "first") -> DataFrame:
    """(id_col, n_tokens, line_tokens) for every row of `docs`.

    `line_tokens` has one count for each line, and they add up to `n_tokens`.
    Null and empty texts have no tokens and no lines. The driver reads the
    vocabulary at `ranks_path` and sends it along; other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks_path, "rb") as file:
        vocabulary = file.read()

    @F.pandas_udf("n_tokens long, line_tokens array<int>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        size_of = np.zeros(max(ranks.values()) + 1, np.int64)
        size_of[list(ranks.values())] = [len(token) for token in ranks]
        for texts in batches:
            rows = []
            for text in texts:
                sizes = size_of[tokens_of(encoding, text or "")]
                starts, ends = line_spans((text or "").encode())
                rows.append((len(sizes), np.bincount(token_sections(sizes, starts, ends, rule), minlength=len(starts)).astype(np.int32)))
            yield pd.DataFrame(rows, columns=["n_tokens", "line_tokens"])

    return docs.select(F.col(id_col), count(F.col(text_col)).alias("found")).select(id_col, "found.*")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return line_tokens(table(spark, folder, "documents"), os.path.join(tokenizer_dir, RANKS_FILE))
