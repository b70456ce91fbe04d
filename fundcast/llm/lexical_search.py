"""The best documents for each query text, by branch and bound over document trees.

Every document is reduced to the terms that some query holds, the most
frequent first.  Each task arranges its documents in a tree in which those
with the same first terms share a path.  A node knows, for all documents
below it, how often each term occurs at most and the least length norm, which
bounds their scores.  A query descends depth first into the most promising
branch and passes over those that cannot reach its best documents so far.

Documents with the same terms, counts and norm are one entry of the tree,
however many there are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundcast.llm.terms import LETTERS_AND_DIGITS, terms_of
from fundcast.session import cut_lineage

# So many queries are answered in one pass over the documents.
QUERIES = 10_000
# A branch with so few entries is not divided further.
LEAF = 128
# A tree ends at so many terms of documents.
TREE_TERMS = 2_000_000


def saturation(count, norm):
    """What ``count`` occurrences are worth: more for more of them and for a smaller norm."""
    return 1_000_000_000 * count // (1000 * count + 8 * norm)


@dataclass
class Node:
    """Entries ``first`` to ``last`` of a tree and the bounds of their terms."""

    first: int
    last: int
    children: list[Node]
    terms: np.ndarray | None = None
    counts: np.ndarray | None = None
    norm: int = 0
    # Terms and bounds of all children in a row, and where each child starts.
    below: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None


def _most(terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each term once, with its largest count."""
    order = np.argsort(terms, kind="stable")
    terms, counts = terms[order], counts[order]
    starts = np.flatnonzero(np.diff(terms, prepend=-1))
    return terms[starts], np.maximum.reduceat(counts, starts)


class DocumentTree:
    """Documents as (terms, counts, norm, ids): terms ascending by number, the most frequent being 0."""

    def __init__(self, docs: list[tuple[np.ndarray, np.ndarray, int, list]], leaf: int = LEAF) -> None:
        # Written with the high byte first, paths sort term by term.
        paths = [terms.astype(">u4").tobytes() for terms, _, _, _ in docs]
        order = sorted(range(len(docs)), key=paths.__getitem__)
        self.docs = [docs[i] for i in order]
        self.paths = [docs[i][0] for i in order]
        self.norms = np.array([d[2] for d in self.docs], np.int64)
        self.starts = np.cumsum([0, *map(len, self.paths)])
        self.terms = np.concatenate(self.paths).astype(np.int64)
        self.counts = np.concatenate([d[1] for d in self.docs]).astype(np.int64)
        self.worth = saturation(self.counts, np.repeat(self.norms, np.diff(self.starts)))
        self.root = Node(0, len(docs), [])
        nodes = [self.root]
        for node in nodes:
            if node.last - node.first > leaf:
                node.children = self._branches(node.first, node.last, leaf)
                nodes.extend(node.children)
        for node in reversed(nodes):
            self._bound(node)

    def _branches(self, first: int, last: int, leaf: int) -> list[Node]:
        """Entries divided by the term after the path they share; small neighbours stay together."""
        a, b = self.paths[first], self.paths[last - 1]
        shared = min(len(a), len(b))
        differ = np.flatnonzero(a[:shared] != b[:shared])
        depth = int(differ[0]) if len(differ) else shared
        following = np.array([p[depth] if len(p) > depth else -1 for p in self.paths[first:last]], np.int64)
        ends = [*(np.flatnonzero(np.diff(following)) + 1).tolist(), last - first]
        if len(ends) == 1:
            # The same terms throughout: only counts and norms differ.
            ends = [*range(leaf, last - first, leaf), last - first]
        branches, start, before = [], 0, 0
        for end in ends:
            if before > start and end - start > leaf:
                branches.append(Node(first + start, first + before, []))
                start = before
            before = end
        return [*branches, Node(first + start, last, [])]

    def _bound(self, node: Node) -> None:
        node.norm = int(self.norms[node.first : node.last].min())
        if not node.children:
            held = slice(self.starts[node.first], self.starts[node.last])
            node.terms, node.counts = _most(self.terms[held], self.counts[held])
            return
        terms = np.concatenate([c.terms for c in node.children])
        counts = np.concatenate([c.counts for c in node.children])
        sizes = [len(c.terms) for c in node.children]
        worth = saturation(counts, np.repeat([c.norm for c in node.children], sizes))
        node.below = terms, worth, np.cumsum([0, *sizes[:-1]])
        node.terms, node.counts = _most(terms, counts)

    def search(self, weights: np.ndarray, best: list[tuple], k: int) -> list[tuple]:
        """``best``, the smallest ``k`` of (-score, id is known, id), with the documents of this tree.

        ``weights`` has one number for each term.
        """
        waiting = [(None, self.root)]
        while waiting:
            bound, node = waiting.pop()
            least = -best[-1][0] if len(best) == k else 1
            if bound is not None and bound < least:
                continue
            if node.children:
                terms, worth, starts = node.below
                bounds = np.add.reduceat(weights[terms] * worth, starts)
                order = np.argsort(bounds, kind="stable")
                waiting.extend((bounds[i], node.children[i]) for i in order.tolist() if bounds[i] >= least)
                continue
            held = slice(self.starts[node.first], self.starts[node.last])
            scores = np.add.reduceat(weights[self.terms[held]] * self.worth[held], self.starts[node.first : node.last] - held.start)
            if len(scores) > k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            found = [(-int(scores[i]), known is not None, known) for i in np.flatnonzero(scores >= least).tolist()
                     for known in self.docs[node.first + i][3]]
            if found:
                best = nsmallest(k, best + found)
        return best


def _trees(batches: Iterator[pa.RecordBatch], docs: int, length: int, k: int) -> Iterator[DocumentTree]:
    """Trees of bounded size; of equal documents only the first ``k`` ids can be among the best."""
    entries: dict[tuple, list] = {}
    size = 0

    def tree() -> DocumentTree:
        return DocumentTree([
            (np.frombuffer(terms, "<u4"), np.frombuffer(counts, "<u4"), norm, [i for _, i in nsmallest(k, ids)])
            for (terms, counts, norm), ids in entries.items()
        ])

    for batch in batches:
        for name, n, terms, counts in zip(*(batch.column(c).to_pylist() for c in ("id", "n", "terms", "counts"))):
            ids = entries.setdefault((terms, counts, 25 + 75 * n * docs // length), [])
            size += 0 if ids else len(terms) // 4
            ids.append((name is not None, name))
            if len(ids) > 1000 + k:
                ids[:] = nsmallest(k, ids)
            if size > TREE_TERMS:
                yield tree()
                entries, size = {}, 0
    if entries:
        yield tree()


def _search_block(docs: DataFrame, queries: list[tuple[int, bytes]], k: int) -> DataFrame:
    """``query``, ``id`` and ``score`` of the best documents for numbered queries."""
    wanted = {number: Counter(terms_of(text, LETTERS_AND_DIGITS)) for number, text in queries}
    context = docs.sparkSession.sparkContext
    vocabulary = context.broadcast({t: i for i, t in enumerate(sorted(set().union(*wanted.values())))})

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value.get
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text").to_pylist():
                found = terms_of(text, LETTERS_AND_DIGITS)
                held = Counter(map(number, found))
                held.pop(None, None)
                lengths.append(len(found))
                terms.append(np.fromiter(held, "<u4", len(held)).tobytes())
                counts.append(np.fromiter(held.values(), "<u4", len(held)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                ["id", "n", "terms", "counts"],
            )

    id_type = docs.schema["id"].dataType.simpleString()
    restricted = docs.mapInArrow(restrict, f"id {id_type}, n long, terms binary, counts binary").where("n > 0")
    restricted = cut_lineage(restricted)
    size, length = restricted.agg(F.count("*"), F.sum("n")).first()
    terms = len(vocabulary.value)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(terms, np.int64)
        for batch in batches:
            held = b"".join(batch.column("terms").to_pylist())
            found += np.bincount(np.frombuffer(held, "<u4"), minlength=terms)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["term", "docs"])

    # As many rows as the queries have terms.
    frequency = np.zeros(terms, np.int64)
    for row in restricted.select("terms").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).collect():
        frequency[row["term"]] = row["docs"]
    # Terms are renumbered, the most frequent first.
    place = np.empty(terms, np.int64)
    place[np.argsort(-frequency, kind="stable")] = np.arange(terms)
    weight = {t: math.floor(1000 * math.log((2 * size + 2) / (2 * int(frequency[i]) + 1))) for t, i in vocabulary.value.items()}
    weighted = {
        q: (place[[vocabulary.value[t] for t in own]], np.array([weight[t] * n for t, n in own.items()], np.int64))
        for q, own in wanted.items() if own
    }
    known = context.broadcast((place, weighted))

    def renumbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = known.value[0]
        for batch in batches:
            terms, counts = [], []
            for own, found in zip(batch.column("terms").to_pylist(), batch.column("counts").to_pylist()):
                path = place[np.frombuffer(own, "<u4")]
                order = np.argsort(path)
                terms.append(path[order].astype("<u4").tobytes())
                counts.append(np.frombuffer(found, "<u4")[order].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n"), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                                             ["id", "n", "terms", "counts"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple]] = {q: [] for q in known.value[1]}
        weights = np.zeros(terms, np.int64)
        for tree in _trees(renumbered(batches), size, length, k):
            for query, (own, worth) in known.value[1].items():
                weights[own] = worth
                best[query] = tree.search(weights, best[query], k)
                weights[own] = 0
        found = [(query, name, -score) for query, own in best.items() for score, _, name in own]
        queries, names, scores = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(queries, pa.int64()), pa.array(names, id_arrow), pa.array(scores, pa.int64())],
                                         ["query", "id", "score"])

    id_arrow = restricted.limit(0).select("id").toArrow().schema.field("id").type
    # Documents without any of the terms count for the statistics only.
    return restricted.where(F.length("terms") > 0).mapInArrow(search, f"query long, id {id_type}, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of the ``k`` documents that score highest for each query.

    A term weighs the more, the fewer documents hold it; a document scores the
    sum over the query's terms, repeats included, of weight times a share that
    grows with the term's occurrences and falls with the document's length.
    All but the logarithm of the weights is integer arithmetic, so scores are
    the same on every machine.  Equal scores come in the order of ``id``.

    Documents that share no term with a query are not returned; null and empty
    texts have no terms.  Repeated documents are ranked each for itself;
    repeated query rows are answered once for each distinct id and text.
    ``queries`` pass through the driver in blocks of a fixed size, each of
    which is one pass over the documents.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text}`").cast("string").cast("binary").alias("text"))
    asked = queries.select(F.col(f"`{query_id}`").alias("query_id"), F.col(f"`{query_text}`").cast("string").cast("binary").alias("text"))
    asked = cut_lineage(asked.distinct().select(F.monotonically_increasing_id().alias("query"), "*"))
    blocks = -(-asked.count() // QUERIES)
    found = []
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "text").collect()
        found.append(_search_block(rows, [(r["query"], bytes(r["text"] or b"")) for r in own], k))
    if not found:
        empty = F.lit(None).cast("long")
        return asked.join(rows.select("id"), F.lit(False)).select("query_id", empty.alias("rank"), "id", empty.alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.select("query", "query_id"), "query").select("query_id", "rank", "id", "score")
