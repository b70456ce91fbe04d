"""Near-duplicate documents by SimHash and pivot distance tables.

A fingerprint has one bit per position of the 64-bit hashes of the text's
word shingles: set when more than half of them have it set.  Two documents
are linked when their fingerprints differ in at most ``max_bits`` bits.

Links are found among distinct fingerprints.  Each one keeps its Hamming
distances to a table of reference fingerprints, split by segment of the
word.  A pair within ``max_bits`` agrees in all but ``max_bits`` segments,
and so in the distances recorded for them: fingerprints meet only where
those are equal.  Pairs whose full distance to any reference differs by more
than ``max_bits`` are then discarded (triangle inequality), and the rest is
verified bit by bit.
"""

from __future__ import annotations

import random
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.llm.components import components
from fundcast.session import cut_lineage

HASH_SEED = 42
N_REFERENCES = 12
# More fingerprints than this with the same key meet at their bit flips instead.
CROWDED = 64


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


_random = random.Random(0)
REFERENCES = [_random.getrandbits(64) for _ in range(N_REFERENCES)]


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a text; 0 when it has no word.

    ASCII letters are lower-cased and words end at ASCII white space.  A text
    with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        joined = iter([b" ".join(words)])
    else:
        joined = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), joined), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start : start + 65536].view(np.uint8)
        votes += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``id``, ``content`` (hash of the text) and ``fingerprint`` per document."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    body = F.col(f"`{text}`").cast("string")
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(body).alias("content"), simhash(body).alias("fingerprint"))


def _segments(n: int) -> list[int]:
    bounds = [64 * i // n for i in range(n + 1)]
    return [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(bounds, bounds[1:])]


def _distance(bits: Column, reference: int, mask: int = (1 << 64) - 1) -> Column:
    return F.bit_count(bits.bitwiseXOR(F.lit(_signed(reference))).bitwiseAND(F.lit(_signed(mask))))


def pivot_table(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Per fingerprint and choice of segments: ``key``, and the distances to all references."""
    segments = _segments(max_bits + 3)
    bits = F.col("fingerprint")
    packed = [
        F.array(*[_distance(bits, r, mask).cast("byte") for r in REFERENCES]).alias(f"segment_{i}")
        for i, mask in enumerate(segments)
    ]
    full = F.array(*[_distance(bits, r).cast("byte") for r in REFERENCES]).alias("distances")
    keys = [
        F.xxhash64(F.lit(k), *[F.col(f"segment_{i}") for i in chosen])
        for k, chosen in enumerate(combinations(range(len(segments)), len(segments) - max_bits))
    ]
    return nodes.select("fingerprint", full, *packed).select("fingerprint", "distances", F.explode(F.array(*keys)).alias("key"))


def _at_flips(crowd: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints that share a crowded key, one row per meeting point.

    Two words within two bits share one that is at most one flip from both
    (within four bits: two flips), so each fingerprint is linked to the least
    one at every such point.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << b)) for b in range(64)])
    radius = F.explode(F.transform(flips, lambda f: F.col("fingerprint").bitwiseXOR(f)))
    met = crowd.select("fingerprint", radius.alias("point"))
    for _ in range(1, max_bits // 2):
        met = met.select("fingerprint", F.explode(F.transform(flips, lambda f: F.col("point").bitwiseXOR(f))).alias("point")).distinct()
    least = met.groupBy("point").agg(F.min("fingerprint").alias("other"), F.max("fingerprint").alias("last")).where("other < last")
    links = met.join(least, "point").select(F.col("fingerprint").alias("a"), F.col("other").alias("b")).where("a <> b")
    return links.distinct()


def links(nodes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints within ``max_bits`` bits.

    Keys shared by up to ``CROWDED`` fingerprints give every link; those with
    more give enough links to connect the same fingerprints.  ``max_bits``
    must be even.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    table = pivot_table(nodes, max_bits)
    sizes = table.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = cut_lineage(table.join(sizes, "key"))
    left = shared.where(F.col("n") <= CROWDED).select("key", F.col("fingerprint").alias("a"), F.col("distances").alias("to_a"))
    right = left.select("key", F.col("a").alias("b"), F.col("to_a").alias("to_b"))
    apart = F.array_max(F.zip_with("to_a", "to_b", lambda x, y: F.abs(x.cast("int") - y.cast("int"))))
    near = (
        left.join(right, "key")
        .where("a > b")
        .where(apart <= max_bits)
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .select("a", "b")
    )
    crowd = shared.where(F.col("n") > CROWDED).select("fingerprint").distinct()
    return near.union(_at_flips(crowd, max_bits)).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``id``, ``content``, ``fingerprint``, ``group`` and ``component`` of every document.

    ``group`` names the connected fingerprints and ``component`` is the least
    id among them.  Texts without a word share fingerprint 0 and are linked
    like any other.  Null ids are never least; a group without any id has a
    null component.
    """
    marked = cut_lineage(fingerprints(docs, id_col, text, shingle))
    nodes = cut_lineage(marked.groupBy("fingerprint").agg(F.min("id").alias("first")))
    roots = cut_lineage(components(links(nodes.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint"))
    least = nodes.join(roots, "fingerprint").groupBy("root").agg(F.min("first").alias("least"))
    named = nodes.join(roots.join(least, "root"), "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("root", "fingerprint").alias("group"),
        F.when(F.col("root").isNull(), F.col("first")).otherwise(F.col("least")).alias("component"),
    )
    return marked.join(named, "fingerprint", "left").select("id", "content", "fingerprint", "group", "component")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group: the one with the least id.

    Rows repeated with the same id and text count as one document.  A
    document without an id stays only where its whole group has none.
    """
    found = near_duplicates(docs, id_col, text, shingle, max_bits)
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "content")).alias("first")
    chosen = found.groupBy("group").agg(first).select(
        F.col("first.id").alias("chosen_id"), F.col("first.content").alias("chosen_content")
    )
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(f"`{id_col}`").alias("id"),
        F.xxhash64(F.col(f"`{text}`").cast("string")).alias("content"),
    )
    same = F.col("id").eqNullSafe(F.col("chosen_id")) & (F.col("content") == F.col("chosen_content"))
    return rows.join(chosen, same, "left_semi").dropDuplicates(["id", "content"]).select("row.*")
