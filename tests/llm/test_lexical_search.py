"""Ranked search against scores written out for every query and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fundcast.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = {b: b + 32 for b in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(A_TO_Z))


def by_brute_force(docs, queries, k):
    held = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs if terms(t)]
    size, length = len(held), sum(n for _, _, n in held)
    found = Counter(t for _, own, _ in held for t in own)
    out = []
    for query, text in queries:
        scores = []
        for i, own, n in held:
            norm = 100 - 75 + (75 * n * size) // length
            score = sum(
                math.floor(1000 * math.log((2 * size + 2) / (2 * found[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * norm))
                for t in terms(text) if own[t]
            )
            if score > 0:
                scores.append((-score, i is not None, i))
        out += [(query, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def made_up(seed, size):
    """Made-up documents: copies, nulls, empty texts, a long one, marks, digits and letters beyond ASCII."""
    draw = random.Random(seed)
    words = [f"w{int(draw.paretovariate(0.7)) % 300}" for _ in range(2000)] + ["Ñandú", "日本", "it's", "ÉA-x"]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(0, 40)))) for i in range(size)]
    docs += [(size + i, docs[3][1]) for i in range(size // 3)] + [(5000, None), (5001, "..."), (5002, "w1 w7\x00W1 " * 20_000)]
    draw.shuffle(docs)
    queries = [(i, " ".join(draw.choices(words, k=draw.randint(1, 12)))) for i in range(30)]
    return docs, queries + [(90, docs[5][1]), (91, None), (92, "unseen"), (93, "w1 w1 W1")]


def test_same_as_brute_force(spark):
    docs, queries = made_up(1, 600)
    # Columns of the tables may be called like those made on the way.
    table = spark.createDataFrame([(*d, 1, 2.0) for d in docs], "doc_id long, text string, query int, score double").repartition(5)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = lexical_search.search(table, asked, k=4)
    assert sorted(map(tuple, found.collect()), key=str) == by_brute_force(docs, queries, 4)


def test_queries_in_blocks_and_unknown_ids(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES", 9)
    docs, queries = made_up(2, 60)
    docs = [(None if i == 7 else str(i), t) for i, t in docs]
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id string, text string"),
                                  spark.createDataFrame(queries * 2, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == by_brute_force(docs, queries, 10)


@pytest.mark.parametrize("docs, queries", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])])
def test_empty_tables(spark, docs, queries):
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(queries, "item_id long, text string"))
    assert found.columns == ["query_id", "rank", "id", "score"]
    assert found.collect() == []


@pytest.mark.parametrize("leaf", [1, 3, 16])
def test_tree_passes_over_branches_that_cannot_win(leaf):
    draw = np.random.default_rng(leaf)
    docs = []
    for i in range(400):
        held = np.unique(draw.integers(0, 40, draw.integers(1, 12))).astype("<u4")
        docs.append((held, draw.integers(1, 5, len(held)).astype("<u4"), int(draw.integers(25, 200)), [i]))
    tree = lexical_search.DocumentTree(docs, leaf)
    for _ in range(40):
        weights = np.where(draw.random(40) < 0.2, draw.integers(0, 9000, 40), 0)
        scores = [sum(int(weights[t]) * lexical_search.saturation(int(n), norm) for t, n in zip(held, counts)) for held, counts, norm, _ in docs]
        expected = sorted((-s, True, i) for i, s in enumerate(scores) if s > 0)[:5]
        assert tree.search(weights, [], 5) == expected
