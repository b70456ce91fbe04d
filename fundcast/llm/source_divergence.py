"""How far the sources of each language differ in the words they use.

Identical texts of a language are collapsed first: each is split into terms
once, however many copies there are, and its counts are weighted by the number
of copies in every source.  What is left are sparse rows, one per term, with
the sources that hold it.  Pairs of sources are compared over blocks of such
rows; a term that neither of a pair holds adds a constant and is never visited.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundcast.llm.terms import LETTERS, terms_of
from fundcast.session import cut_lineage

SCALE = 1_000_000_000
# A task hands on its counts when it holds so many.
HELD_COUNTS = 500_000
# A task compares so many sources with so many others, over about so many counts.
TILE, COUNTS = 512, 200_000
# Shares that a comparison holds as a full table.
CELLS = 2_000_000

COUNTED = "lang string, source string, term binary, count long, docs long"


def _count_terms(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source, handed on when there are over ``most``."""
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    docs: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), own in counts.items():
            found, n = docs[lang, source], len(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(own), pa.binary()),
                 pa.array(list(own.values()), pa.int64()), pa.array([found[t] for t in own], pa.int64())],
                ["lang", "source", "term", "count", "docs"],
            )
        counts.clear()
        docs.clear()

    for batch in batches:
        for lang, text, copies in zip(*(batch.column(c).to_pylist() for c in ("lang", "text", "copies"))):
            terms = terms_of(text, LETTERS)
            if len(copies) == 1 and copies[0]["n"] == 1:
                key = lang, copies[0]["source"]
                counts[key].update(terms)
                docs[key].update(set(terms))
                continue
            once = Counter(terms)
            for copy in copies:
                own, found, n = counts[lang, copy["source"]], docs[lang, copy["source"]], copy["n"]
                for term, count in once.items():
                    own[term] += count * n
                    found[term] += n
        if sum(map(len, counts.values())) > most:
            yield from counted()
    yield from counted()


def _collapsed(rows: DataFrame) -> DataFrame:
    """One row per language and different text, with its number of ``copies`` in every source."""
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    per_source = rows.groupBy("lang", "digest", "source").agg(F.count("*").alias("n"))
    copies = per_source.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    texts = rows.select("lang", "digest", "text").dropDuplicates(["lang", "digest"])
    return texts.join(copies, ["lang", "digest"]).select("lang", "text", "copies")


def _share(count: Column, total: Column, terms: Column, smoothing: int) -> Column:
    """Smoothed share of a term in units of 1 / SCALE, rounded down, plus 1."""
    above = F.lit(SCALE).cast("decimal(10,0)") * (count + smoothing).cast("decimal(19,0)")
    below = F.greatest(total + smoothing * terms, F.lit(1)).cast("decimal(19,0)")
    return 1 + F.call_function("div", above, below)


def _compare(rows: pd.DataFrame, cells: int) -> pd.DataFrame:
    """Differences of shares, summed over a block's terms, between two tiles of sources.

    Rows without a term give a source's share of terms that it does not hold.
    Differences between such shares are left out: they are the same for every
    term, and are added for all terms at once.  ``cells`` shares are held as a
    full table at a time.
    """
    lang, first, last = rows["lang"].iloc[0], int(rows["first"].iloc[0]), int(rows["last"].iloc[0])
    base = rows[rows["term"].isna()].sort_values("number")
    numbers, absent = base["number"].to_numpy(np.int64), base["share"].to_numpy(np.int64)
    held = rows[rows["term"].notna()]
    at, terms = pd.factorize(held["term"])
    order = np.argsort(at, kind="stable")
    at, share = at[order], held["share"].to_numpy(np.int64)[order]
    column = np.searchsorted(numbers, held["number"].to_numpy(np.int64)[order])
    left, right = (np.flatnonzero(base["tile"].to_numpy(np.int64) == tile) for tile in (first, last))
    total = -len(terms) * np.abs(absent[left][:, None] - absent[right])
    step = max(1, cells // len(numbers))
    for start in range(0, len(terms), step):
        lo, hi = np.searchsorted(at, [start, start + step])
        shares = np.repeat(absent[:, None], min(step, len(terms) - start), axis=1)
        shares[column[lo:hi], at[lo:hi] - start] = share[lo:hi]
        for i, one in enumerate(left):
            total[i] += np.abs(shares[right] - shares[one]).sum(1)
    a, b = np.repeat(numbers[left], len(right)), np.tile(numbers[right], len(left))
    return pd.DataFrame({"lang": lang, "a": a, "b": b, "value": total.ravel()})[a < b]


def _pairs(kept: DataFrame, groups: DataFrame, smoothing: int) -> DataFrame:
    """Sum of share differences over all kept terms for every two sources of a language."""
    blocks = groups.withColumn("blocks", F.expr(f"entries div {COUNTS} + 1"))
    absent = blocks.select("lang", "number", "sources", F.expr("explode(sequence(0, blocks - 1))").alias("block"),
                           F.lit(None).cast("binary").alias("term"), F.col("absent").alias("share"))
    held = kept.select("lang", "term", F.inline("held")).join(blocks, ["lang", "source"]).select(
        "lang", "number", "sources", F.expr("pmod(xxhash64(term), blocks)").alias("block"), "term",
        _share(F.col("count"), F.col("total"), F.col("terms"), smoothing).alias("share"),
    )
    cells, tile = CELLS, F.col("tile")
    met = absent.unionByName(held).withColumn("tile", F.floor(F.col("number") / TILE)).withColumn("other", F.explode(F.sequence(F.lit(0), F.floor((F.col("sources") - 1) / TILE))))
    met = met.select("lang", "block", F.least(tile, "other").alias("first"), F.greatest(tile, "other").alias("last"), "tile", "number", "term", "share")
    found = met.groupBy("lang", "block", "first", "last").applyInPandas(lambda rows: _compare(rows, cells), "lang string, a long, b long, value long")
    found = found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    for side in ("a", "b"):
        found = found.join(groups.select("lang", F.col("number").alias(side), F.col("source").alias(f"{side}_source"),
                                         F.col("absent").alias(f"{side}_absent"), F.col("terms").alias(f"{side}_terms")), ["lang", side])
    value = F.col("value") + F.col("a_terms") * F.abs(F.col("a_absent") - F.col("b_absent"))
    both = F.array(*[F.struct(F.col(f"{x}_source").alias("source"), F.col(f"{y}_source").alias("item")) for x, y in ("ab", "ba")])
    return found.select("lang", value.alias("value"), F.inline(both))


def audit(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_docs: int = 30,
          smoothing: int = 5, top: int = 50) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of every language.

    Part ``pair`` holds every other source of the language with the sum of
    differences between the two sources' shares of all terms, largest first.
    Part ``term`` holds up to ``top`` terms that the source uses more than its
    language does, with the difference.  Shares are in billionths, smoothed by
    ``smoothing`` occurrences of every term; terms in fewer than ``least_docs``
    documents of the language are left out.  Equal values come in the order of
    ``item``.

    Null and empty texts have no terms, but their source is compared; a null
    language or source is the empty one.  Repeated rows count each.  An empty
    table gives no rows.
    """
    def filled(name: str) -> Column:
        return F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))

    rows = docs.select(filled(lang).alias("lang"), filled(source).alias("source"), filled(text).cast("binary").alias("text"))
    most = HELD_COUNTS
    counted = _collapsed(rows).mapInArrow(lambda batches: _count_terms(batches, most), COUNTED)
    # Sums per source and then per term both find their rows in place.
    counted = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    kept = cut_lineage(
        counted.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("count").alias("in_lang"), F.collect_list(F.struct("source", "count")).alias("held"))
        .where(F.col("docs") >= least_docs)
    )
    of_lang = kept.groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"), F.sum(F.size("held")).alias("entries")
    )
    of_source = kept.select("lang", F.inline("held")).groupBy("lang", "source").agg(F.sum("count").alias("total"))
    by_name = Window.partitionBy("lang").orderBy("source")
    groups = rows.select("lang", "source").distinct().join(of_lang, "lang", "left").join(of_source, ["lang", "source"], "left")
    groups = groups.fillna(0, ["terms", "lang_total", "entries", "total"]).select(
        "*", (F.row_number().over(by_name) - 1).cast("long").alias("number"), F.count("*").over(Window.partitionBy("lang")).alias("sources"),
        _share(F.lit(0), F.col("total"), F.col("terms"), smoothing).alias("absent"),
    )
    groups = cut_lineage(groups)

    more = _share(F.col("count"), F.col("total"), F.col("terms"), smoothing) - _share(
        F.col("in_lang"), F.col("lang_total"), F.col("terms"), smoothing)
    found = kept.select("lang", "term", "in_lang", F.inline("held")).join(groups, ["lang", "source"])
    found = found.select("lang", "source", F.col("term").cast("string").alias("item"), more.alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    pairs = _pairs(kept, groups, smoothing).withColumn("rank", F.row_number().over(order))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(terms.withColumn("part", F.lit("term")).select(columns))
