"""Corpus operators on texts against brute force, round trips and held-out labels.

All documents here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundcast.llm import (
    language_id,
    license_scan,
    packing,
    quality_classifier,
    quality_rules,
    simhash_dedup,
    source_mixing,
    token_counts,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def _word(rng, letters="etaoinshrdlu"):
    return "".join(rng.choice(letters) for _ in range(rng.randint(1, 8)))


def _text(rng, n, letters="etaoinshrdlu"):
    return " ".join(_word(rng, letters) + rng.choice(["", "", "", ",", ".", "\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, rng.choice([3, 30, 300])), "en", f"host{i % 3}", "x") for i in range(60)]
    rows += [(100, None, None, None, None), (101, "", "en", None, "x"), (102, " \n\t ", "en", "host1", "x")]
    rows += [(103, rows[5][1], "en", "host0", "x"), rows[7], (None, rows[9][1], "en", "host1", "x")]
    rows += [(104, "spam ham " * 60, "en", "host2", "x"), (105, _text(rng, 20_000), "en", "host2", "x")]
    rows += [(108, "ΣΑΣ. ΑΣ naïve, e\u0301x don't WE'LL it's, A.B. x² <|endoftext|>b (a) ab12!! İ", "en", "host2", "x")]
    rows += [(106, "one two\none two\none three\n" * 9, "en", "host2", "x"), (107, "### $$$ é ß 字 𝔘", "en", "host2", "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_word_measures_equal_brute_force(docs):
    judged = quality_rules.judge(quality_rules.measure(docs))
    rows = judged.select("row.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    assert len(rows) == docs.count()
    for text, *measures, failed, kept in rows:
        assert tuple(measures) == _measures(text)
        assert failed == (measures[0] < 20 or 100 * measures[4] > 30 * measures[0])
        assert not (kept and failed)


def test_a_bad_host_is_rejected_and_a_small_one_is_not(spark):
    rng = random.Random(2)
    rows = [(i, _text(rng, 40) if i % 10 == 0 else "bad", "en", "bad", "") for i in range(200)]
    rows += [(1000 + i, _text(rng, 40), "en", f"good{i % 10}", "") for i in range(400)]
    rows += [(2000, "bad", "en", "new", ""), (2001, _text(rng, 40), "en", "new", "")]
    judged = quality_rules.judge(quality_rules.measure(spark.createDataFrame(rows, SCHEMA)))
    kept = {r["doc_id"] for r in judged.where("kept").select("row.doc_id").collect()}
    assert kept == {1000 + i for i in range(400)} | {2001}


def test_filters_keep_columns_and_work_on_empty_tables(docs):
    for stage in (quality_rules.keep_good, simhash_dedup.keep_one, source_mixing.interleave):
        assert stage(docs).columns == docs.columns
        assert stage(docs.limit(0)).count() == 0


def test_quality_ranking_orders_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, _text(rng, 60) if i % 3 else _text(rng, 60, "#$%&") + "!!", "", "", "") for i in range(300)] + [(None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(3, None)], "doc_id long, quality int")
    features = quality_classifier.featurise(docs, keep=["doc_id"])
    found = quality_classifier.score(features, quality_classifier.fit(features, labels)).select("id", "score", "predicted").collect()
    assert all(r["predicted"] == int(r["id"] % 3 > 0) for r in found if r["id"] is not None)
    assert all(0 <= r["score"] <= 1 for r in found)
    neutral = quality_classifier.fit(features, labels.limit(0))
    assert {r["score"] for r in quality_classifier.score(features, neutral).collect()} == {0.5}


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    letters = {"aa": "etaoin", "bb": "etzukw", "cc": "абвгд"}
    rows = [(i, _text(rng, 12, letters[x]), x, "", "") for i in range(240) for x in [rng.choice(list(letters))]]
    docs = spark.createDataFrame(rows + [(900, None, "aa", "", ""), (901, "12 -- !", None, "", "")], SCHEMA)
    model = language_id.fit(docs.where("doc_id < 120"))
    found = language_id.identify(docs.where("doc_id >= 120"), model).select("row.doc_id", "row.lang", "lang_pred", "score").collect()
    right = [r["lang"] == r["lang_pred"] for r in found if r["doc_id"] < 900]
    assert np.mean(right) > 0.95
    assert {r["lang_pred"] for r in found if r["doc_id"] >= 900} == {"und"}
    assert language_id.identify(docs, language_id.fit(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def _components(marks, max_bits):
    """Least id reachable over all pairs of fingerprints."""
    group = list(range(len(marks)))
    for i, (_, a) in enumerate(marks):
        for j, (_, b) in enumerate(marks[:i]):
            if (a ^ b).bit_count() <= max_bits:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((d for (d, _), h in zip(marks, group) if h == g and d is not None), default=None) for g in group}
    return [least[g] for g in group]


def test_near_duplicates_equal_all_pairs(docs):
    found = simhash_dedup.near_duplicates(docs).select("id", "fingerprint", "component").collect()
    marks = [(r["id"], r["fingerprint"] & (1 << 64) - 1) for r in found]
    assert _components(marks, 2) == [r["component"] for r in found]
    kept = [r["doc_id"] for r in simhash_dedup.keep_one(docs).select("doc_id").collect()]
    assert sorted(kept) == sorted({r["component"] for r in found})


@pytest.mark.parametrize("crowded", [64, 1])
def test_links_connect_close_fingerprints(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash_dedup, "CROWDED", crowded)
    rng = random.Random(5)
    values = {0}
    for _ in range(25):
        value = rng.getrandbits(63)
        for _ in range(8):
            values.add(value)
            value ^= sum(1 << b for b in rng.sample(range(63), rng.choice([1, 2, 3])))
    nodes = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    rows = simhash_dedup.components(simhash_dedup.links(nodes)).collect()
    roots = {v: v for v in values} | {r["node"]: r["root"] for r in rows}
    ordered = sorted(values)
    assert [roots[v] for v in ordered] == _components([(v, v) for v in ordered], 2)


def test_fingerprint_known_cases():
    assert simhash_dedup.fingerprint(None) == simhash_dedup.fingerprint(" \n") == 0
    assert simhash_dedup.fingerprint("A b\tC") == simhash_dedup.fingerprint("a B  c")
    assert simhash_dedup.fingerprint("É x y") != simhash_dedup.fingerprint("é x y")


def test_the_most_frequent_word_is_found_wherever_it_stands():
    words = [f"w{i}" for i in range(320)]
    words[1::20] = words[3::20] = ["often"] * 16
    found = dict(zip(quality_classifier.FEATURES, quality_classifier.text_features(" ".join(words))))
    assert found["common_word"] == 32 / 320


def test_mixture_stays_within_a_block_of_its_weights(spark, monkeypatch):
    many = {"half": 1000.0} | {f"host{i}": 1.0 for i in range(1000)}
    for weights in ({"a": 5, "b": 3, "c": 0.01}, {"half": 19.0} | {f"host{i}": 1.0 for i in range(19)}, many):
        total = sum(weights.values())
        slots = source_mixing.slots_of(weights, {s: int(5000 * w / total) + 2 for s, w in weights.items()})
        assert len(set(np.concatenate(list(slots.values())).tolist())) == sum(map(len, slots.values()))
        for source, own in slots.items():
            taken = np.searchsorted(own, np.arange(5000))
            assert np.abs(taken - np.arange(5000) * weights[source] / total).max() < 1 + 1e-9
    monkeypatch.setattr(source_mixing, "BLOCK_CHARS", 100)
    monkeypatch.setattr(source_mixing, "SHARD_CHARS", 3000)
    rows = [(i, "x" * 100, "", "ab"[i % 4 == 0], "") for i in range(400)] + [(900, None, None, None, None)]
    mixed = source_mixing.interleave(spark.createDataFrame(rows, SCHEMA), {"a": 1, "b": 3}).collect()
    assert sorted(r["doc_id"] for r in mixed) == [*range(400), 900]
    # Source b has a quarter of the rows and three quarters of the weight.
    assert abs(sum(r["source"] == "b" for r in mixed[:120]) - 90) <= 2


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_packing_is_an_exact_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack(docs).collect()
    by_sequence, by_doc = {}, Counter()
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"] > 0
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        by_doc[p["id"]] += p["length"]
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE
    assert sum(sum(x for _, x in p) < packing.SEQUENCE for p in by_sequence.values()) <= docs.rdd.getNumPartitions()
    wanted = Counter()
    texts = {}
    for r in docs.collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [packing.END_ID]
        wanted[r["doc_id"]] += len(ids)
        texts[r["doc_id"]] = np.array(ids, "<u4")
    assert by_doc == wanted
    for p in pieces:
        assert texts[p["id"]][p["start"] : p["start"] + p["length"]].tobytes() == p["ids"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_remembered_words_give_the_ids_of_the_tokenizer(monkeypatch):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    # Made-up texts with marks, digits, other numbers and letters, and spaces of many kinds.
    rng = random.Random(3)
    parts = ["It's", "DON'T", "x", "é", "É!", "\u0130stanbul", "\u039f\u03a3", "1", "\u00bd", "\u2167", "_", "...", "!?", "'", "'s", "$%", "\u2026", "\u3002",
             "\u65e5\u672c", "e\u0301", " ", "\n", "\t", "\u00a0", "\u0085", "\x1c", "\x00", "<|", "<|endoftext|>", "the", "Of", "ing"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)] + ["word " * 200_000]
    known, plain = packing.WordTokens(definition), Tokenizer.from_str(definition)
    wanted = [np.array([*plain.encode(t, add_special_tokens=False).ids, packing.END_ID], "<u4").tobytes() for t in texts]
    monkeypatch.setattr(packing, "REMEMBERED", 10_000)
    for start in range(0, len(texts), 100):
        assert known.encode([t.encode() for t in texts[start : start + 100]]) == wanted[start : start + 100]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_many_words_are_tokenised_once(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        known = packing.WordTokens(file.read())
    # Every word of four letters, 456,976 in all.
    words = list(map("".join, product(ascii_lowercase, repeat=4)))
    texts = [" ".join(words[start : start + 50_000]).encode() for start in range(0, len(words), 50_000)]
    first = [known.encode([t]) for t in texts]
    monkeypatch.setattr(known, "_learn", lambda pieces: pytest.fail("words were forgotten"))
    assert [known.encode([t]) for t in texts] == first


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_stretches_keep_their_place(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, _text(rng, 300), "", "", "") for i in range(400)], SCHEMA).coalesce(1)
    pieces = packing.pack(docs, stretch=10_000).collect()
    lengths = {p["id"]: p["doc_tokens"] for p in pieces}
    starts = dict(zip(sorted(lengths), np.cumsum([0, *(lengths[i] for i in sorted(lengths))])))
    # A sequence may take the end of one stretch and the start of the next.
    assert all(abs((starts[p["id"]] + p["start"]) // 10_000 - p["sequence_id"] // 10_000) <= 1 for p in pieces)
    assert len({starts[p["id"]] // 10_000 for p in pieces}) > 5


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_packing_of_empty_and_stored_tables(spark, tmp_path):
    assert packing.pack(spark.createDataFrame([], SCHEMA)).collect() == []
    # A column may have the name of the file columns.
    spark.createDataFrame([(1, "one two", 5)], "doc_id long, text string, _metadata int").write.parquet(f"{tmp_path}/named")
    assert [p["length"] for p in packing.pack(spark.read.parquet(f"{tmp_path}/named"), stored=True).collect()] == [3]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_close_documents_meet_from_anywhere(spark):
    rng = random.Random(8)
    words = [[_word(rng) + _word(rng) for _ in range(60)] for _ in range(40)]
    # Topic i % 40: documents of a topic are stored far from each other.
    rows = [(i, " ".join(rng.choices(words[i % 40], k=30)), "", "", "") for i in range(800)]
    pieces = packing.pack(spark.createDataFrame(rows, SCHEMA).repartition(8)).collect()
    topics = {}
    for p in pieces:
        topics.setdefault(p["sequence_id"], []).append(p["id"] % 40)
    same = sum(max(Counter(t).values()) for t in topics.values())
    assert same > 0.6 * len(pieces)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_sequences_are_numbered_in_the_order_of_the_files(spark, tmp_path):
    rng = random.Random(9)
    # The files grow, so that Spark reads the last one first.
    for i in range(4):
        rows = [(100 * i + k, _text(rng, 1500), "", "", "") for k in range(4 ** i)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/docs/part={i}")
    pieces = packing.pack(spark.read.parquet(f"{tmp_path}/docs"), stored=True).where("offset = 0").collect()
    opened = [(p["id"], p["start"]) for p in sorted(pieces, key=lambda p: p["sequence_id"])]
    assert len({p["sequence_id"] for p in pieces}) == len(pieces) > 50
    assert opened == sorted(opened)


def test_index_scores_equal_the_formula():
    rng = np.random.default_rng(0)
    docs = [rng.integers(0, 500, rng.integers(5, 60)) for _ in range(40)]
    index = packing.Bm25Index(docs)
    mean = np.mean([len(d) for d in docs])
    for seed in range(5):
        for i, doc in enumerate(docs):
            score = 0.0
            for term in set(docs[seed].tolist()):
                found, count = sum(term in d for d in docs), int((doc == term).sum())
                weight = count + packing.K1 * (1 - packing.B + packing.B * len(doc) / mean)
                score += np.log1p((40 - found + 0.5) / (found + 0.5)) * count * (packing.K1 + 1) / weight
            assert index.scores(seed)[i] == pytest.approx(score)


def test_neighbours_follow_the_scores_but_few_need_them_in_full(monkeypatch):
    rng = np.random.default_rng(5)
    # Some documents are copies, so that scores are equal too.
    docs = [rng.zipf(1.3, rng.integers(20, 400)) % 3000 for _ in range(300)]
    docs += docs[:10]
    index = packing.Bm25Index(docs)
    for seed in range(0, 310, 7):
        find, waiting = index.closest(seed), np.ones(310, bool)
        for _ in range(20):
            found = find(waiting)
            assert found == np.where(waiting, index.scores(seed), -1.0).argmax()
            waiting[found] = False
    scores, calls = packing.Bm25Index.scores, []
    monkeypatch.setattr(packing.Bm25Index, "scores", lambda index, doc: calls.append(doc) or scores(index, doc))
    sequences = sum(opens for *_, opens in packing.pack_shard(docs[:300], 0, 512))
    assert sequences > 100 and len(calls) < sequences / 5


def test_documents_of_each_term_are_counted_once():
    rng = np.random.default_rng(6)
    docs = [rng.integers(0, 50, rng.integers(1, 80)) for _ in range(600)]
    assert packing.document_counts(iter(docs), 60).tolist() == [sum(term in d for d in docs) for term in range(60)]


def test_index_is_built_in_little_more_than_its_tokens_need():
    rng = np.random.default_rng(2)
    docs = [rng.integers(0, 1000, 2000).astype("<u2") for _ in range(500)]
    tracemalloc.start()
    try:
        packing.Bm25Index(docs)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 24 * sum(map(len, docs))


def test_copies_and_early_matches_are_neighbours():
    rng = np.random.default_rng(1)
    topic, others = np.arange(1000, 1100), [rng.integers(0, 900, 100) for _ in range(30)]
    # Half of the documents are copies; one long document has the topic only at its start.
    copies = packing.Bm25Index([*others, *[topic] * 30])
    assert (copies.scores(59)[30:] > copies.scores(59)[:30].max()).all()
    long = np.concatenate([topic, rng.integers(0, 900, 3000)])
    pieces = list(packing.pack_shard([topic, *others, long], 0, 2048))
    assert [doc for doc, *_ in pieces[:2]] == [0, 31]


@pytest.mark.parametrize("text, wanted", [
    ("Licensed under the MIT License.", {"mit"}),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", {"cc-by-4.0"}),
    ("Text available under CC BY-SA 3.0", {"cc-by-sa-3.0"}),
    ("It is licensed under the GNU General Public License, version 2.", {"gpl-2.0"}),
    ("It is licensed under the GNU Lesser General Public License, version 3.", {"lgpl-3.0"}),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
     "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
     {"gpl-notice"}),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
     "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later "
     "version.", {"lgpl-notice"}),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
     "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", {"mpl-2.0"}),
])
def test_common_licences_are_told_apart(text, wanted):
    found = license_scan.Templates(license_scan.TEMPLATES).find([f"Some words before. {text} And some after it."])
    assert {hit["license"] for hit in found[0]} == wanted


def test_licences_are_found_whole_and_with_small_changes(spark):
    rng = random.Random(6)
    notice = license_scan.TEMPLATES["mit-notice"]
    rows = [(i, _text(rng, i * 7), "", "", "") for i in range(40)]
    rows += [(100 + i, f"{_text(rng, i)} {notice.upper()} {_text(rng, 30)}", "", "", "") for i in range(40)]
    rows += [(200, notice.replace("free of charge", "gratis"), "", "", ""), (201, notice[:60], "", "", ""), (202, None, "", "", "")]
    rows += [(203, "Released under the MIT License.", "", "", ""), (204, "Released under the MIT License.", "", "", "")]
    found = license_scan.scan(spark.createDataFrame(rows, SCHEMA)).select("row.doc_id", "license", "share").collect()
    assert sorted((r["doc_id"], r["license"]) for r in found if r["doc_id"] != 200) == [
        *((100 + i, "mit-notice") for i in range(40)), (203, "mit"), (204, "mit"),
    ]
    assert 1 - (1 - 0.8 / 2.2) ** license_scan.bands_needed() > 0.999


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_counts_after_edits_equal_a_full_count(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding = token_counts._encoding(file.read())
    rng = random.Random(7)
    for n in (0, 1, 40, 3000):
        text = _text(rng, n) + " \n  it's  we'll  x"
        tree = token_counts.build(text, encoding)
        for _ in range(40):
            at, removed = rng.randint(0, len(text) + 3), rng.choice([0, 1, 5, 900])
            inserted = rng.choice(["", " ", "'", "ll", "\n\n", "é", _text(rng, 400)])
            text, tree, encoded = token_counts.edit(text, tree, at, removed, inserted, encoding)
            assert tree.tokens[1] == len(encoding.encode_ordinary(text)) and tree.chars[1] == len(text)
            assert encoded <= len(inserted) + 4 * token_counts.SEGMENT_CHARS
    change = "array<struct<at: long, removed: long, inserted: string>>"
    rows = [(1, "a b c", [(1, 2, " long word"), None]), (2, None, [(5, 1, "new")]), (3, "same", None), (4, "", [])]
    counted = token_counts.count_tokens(spark.createDataFrame(rows, f"doc_id long, text string, edits {change}"))
    after = {r["doc_id"]: r for r in token_counts.apply_edits(counted, "edits").select("row.doc_id", "text", "n_tokens").collect()}
    assert [after[i]["text"] for i in (1, 2, 3, 4)] == ["a long word c", "new", "same", ""]
    assert all(r["n_tokens"] == len(encoding.encode_ordinary(r["text"])) for r in after.values())


def test_crc_of_ids_is_that_of_their_bytes(spark):
    ids = np.array([3, 70_000], "<u4").tobytes()
    assert spark.createDataFrame([(bytearray(ids),)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(ids)
