"""Comparison of sources against counts and sums written out over every pair and term."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from fundcast.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = {b: b + 32 for b in range(65, 91)}


def by_brute_force(rows, least_docs, top):
    """rows: (lang, source, text)."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = TERM.findall(text.translate(A_TO_Z))
        groups[lang].add(source)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        own = {s: {t: counts[lang, s][t] for t in kept} for s in sources}
        own[None] = {t: sum(own[s][t] for s in sources) for t in kept}
        share = {
            s: {t: 1 + 10**9 * (n + 5) // (sum(found.values()) + 5 * len(kept)) for t, n in found.items()} for s, found in own.items()
        }
        for s in sources:
            pair = [(sum(abs(share[s][t] - share[o][t]) for t in kept), o) for o in sources if o != s]
            term = [(share[s][t] - share[None][t], t) for t in kept if own[s][t] and share[s][t] > share[None][t]]
            for part, found, most in (("pair", pair, None), ("term", term, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def texts():
    """Made-up rows: copies within and across sources, nulls, empty texts, one long text, letters beyond ASCII."""
    words = "the river Ñandú éa O'Brien x2y 日本 and of to".split()
    rows = [(("en", "de", None)[i % 3], f"s{i % 4}", " ".join(words[(i * k) % 7] for k in range(i % 9))) for i in range(60)]
    rows += [("en", "s0", "the same, THE same")] * 9 + [("en", "s1", "the same, THE same")] * 4 + [("en", None, None), ("fr", "s9", "")]
    return rows + [("en", "s2", "river " * 50_000 + "\x00\x85of to"), ("en", "only", "unseen")]


@pytest.mark.parametrize("tile, counts, cells, held", [(512, 200_000, 2_000_000, 500_000), (2, 7, 9, 3)])
def test_same_as_brute_force(spark, monkeypatch, tile, counts, cells, held):
    for name, value in {"TILE": tile, "COUNTS": counts, "CELLS": cells, "HELD_COUNTS": held}.items():
        monkeypatch.setattr(source_divergence, name, value)
    rows = texts()
    # Columns of the table may be called like those made on the way.
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, term int, digest string")
    found = source_divergence.audit(docs, least_docs=4, top=3)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == by_brute_force(rows, 4, 3)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.audit(docs).collect() == []


def test_no_common_terms(spark):
    docs = spark.createDataFrame([("en", "a", "one"), ("en", "b", "two")], "lang string, source string, text string")
    assert sorted(map(tuple, source_divergence.audit(docs).collect())) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
