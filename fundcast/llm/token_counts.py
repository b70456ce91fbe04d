"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments at places where a pre-token always starts (before
white space that follows another character), so the tokens of a text are
those of its segments.  Each document keeps a segment tree: the lengths and
token counts of its segments, and their sums in the nodes above.  An edit
finds the touched segments from the root, encodes only them and the character
on either side, and updates the sums above.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pre-tokens of the byte-pair vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEGMENT_CHARS = 1024
_CUT = re.compile(r"\S(?=[ \n])")

TREE = "struct<chars: array<long>, tokens: array<long>>"
COUNTS = f"struct<tree: {TREE}, n_tokens: long, encoded_chars: long, text: string>"


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def segments(text: str) -> list[str]:
    """The text in segments of ``SEGMENT_CHARS`` characters or somewhat more."""
    found, start = [], 0
    while start < len(text):
        cut = _CUT.search(text, start + SEGMENT_CHARS - 1)
        end = cut.end() if cut else len(text)
        found.append(text[start:end])
        start = end
    return found


class SegmentTree:
    """Sums over segments; node i has the children 2i and 2i + 1, and node 1 is the whole text."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, chars: list[int], tokens: list[int]) -> SegmentTree:
        size = 1 << max(len(chars) - 1, 0).bit_length()
        sums = []
        for leaves in (chars, tokens):
            node = np.zeros(2 * size, np.int64)
            node[size : size + len(leaves)] = leaves
            for i in range(size - 1, 0, -1):
                node[i] = node[2 * i] + node[2 * i + 1]
            sums.append(node)
        return cls(*sums)

    @property
    def size(self) -> int:
        return len(self.chars) // 2

    def find(self, at: int) -> tuple[int, int]:
        """The segment holding character ``at``, or the last one, and its start."""
        at = max(0, min(at, int(self.chars[1]) - 1))
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if at >= start + self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node - self.size, start

    def replaced(self, first: int, last: int, chars: list[int], tokens: list[int]) -> SegmentTree:
        """The tree with segments ``first`` to ``last`` replaced."""
        if len(chars) != last - first + 1:
            leaves = [node[self.size :] for node in (self.chars, self.tokens)]
            used = leaves[0] > 0
            new = [
                [*old[:first][used[:first]].tolist(), *part, *old[last + 1 :][used[last + 1 :]].tolist()]
                for old, part in zip(leaves, (chars, tokens))
            ]
            return SegmentTree.of(*new)
        for i, values in enumerate(zip(chars, tokens), self.size + first):
            grown = values[0] - self.chars[i], values[1] - self.tokens[i]
            while i:
                self.chars[i] += grown[0]
                self.tokens[i] += grown[1]
                i //= 2
        return self


def build(text: str, encoding: tiktoken.Encoding) -> SegmentTree:
    parts = segments(text)
    return SegmentTree.of([len(p) for p in parts], [len(encoding.encode_ordinary(p)) for p in parts])


def edit(text: str, tree: SegmentTree, at: int, removed: int, inserted: str, encoding: tiktoken.Encoding) -> tuple[str, SegmentTree, int]:
    """Text and tree after an edit, and how many characters were encoded.

    Positions beyond the text are moved to its end.
    """
    at = max(0, min(at, len(text)))
    end = min(at + max(removed, 0), len(text))
    new = text[:at] + inserted + text[end:]
    if not text:
        return new, build(new, encoding), len(new)
    # The characters before and after decide whether the cuts beside them stand.
    first, start = tree.find(at - 1)
    last, last_start = tree.find(end)
    stop = last_start + int(tree.chars[tree.size + last]) + len(new) - len(text)
    parts = segments(new[start:stop])
    counts = [len(encoding.encode_ordinary(p)) for p in parts]
    return new, tree.replaced(first, last, [len(p) for p in parts], counts), stop - start


def _ranks(docs: DataFrame, ranks_path: str | None):
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def count_tokens(docs: DataFrame, text: str = "text", ranks_path: str | None = None) -> DataFrame:
    """``row`` (the document), ``tree`` and ``n_tokens``; a null text is empty."""
    ranks = _ranks(docs, ranks_path)

    @F.pandas_udf(TREE)
    def tree(texts: pd.Series) -> pd.DataFrame:
        trees = [build(t or "", _encoding(ranks.value)) for t in texts]
        return pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    counted = docs.select(F.struct("*").alias("row"), tree(F.col(f"`{text}`").cast("string")).alias("tree"))
    return counted.withColumn("n_tokens", F.col("tree.tokens")[1])


def apply_edits(counted: DataFrame, edits: str, text: str = "text", ranks_path: str | None = None) -> DataFrame:
    """``counted`` with each document's edits applied to its text, tree and count.

    ``edits`` names a column of ``row``: an array of structs (``at``,
    ``removed``, ``inserted``), applied in order, each to the text that the
    one before it left.  Null edits and null fields change nothing.  Adds
    ``text`` (after the edits), ``n_before`` and ``encoded_chars``.
    """
    ranks = _ranks(counted, ranks_path)

    @F.pandas_udf(COUNTS)
    def changed(texts: pd.Series, trees: pd.DataFrame, lists: pd.Series) -> pd.DataFrame:
        rows = []
        for body, chars, tokens, changes in zip(texts, trees["chars"], trees["tokens"], lists):
            body, encoded = body or "", 0
            tree = SegmentTree(np.array(chars), np.array(tokens))
            for change in changes if changes is not None else ():
                if change is not None:
                    at, removed, inserted = change["at"] or 0, change["removed"] or 0, change["inserted"] or ""
                    body, tree, size = edit(body, tree, int(at), int(removed), inserted, _encoding(ranks.value))
                    encoded += size
            rows.append(({"chars": tree.chars, "tokens": tree.tokens}, int(tree.tokens[1]), encoded, body))
        return pd.DataFrame(rows, columns=["tree", "n_tokens", "encoded_chars", "text"])

    body = F.col(f"row.`{text}`").cast("string")
    after = counted.select("row", F.col("n_tokens").alias("n_before"), changed(body, F.col("tree"), F.col(f"row.`{edits}`")).alias("after"))
    return after.select("row", "n_before", "after.*")
