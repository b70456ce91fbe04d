"""Approximate nearest neighbours by inner product in a k-means tree.

The tree is fitted on a bounded sample and every vector is put into one of
its leaves.  A query goes through the tree best bin first: a priority queue
holds the nodes seen so far, the one whose centre has the largest inner
product with the query is opened next, and leaves are visited in that order.
How many leaves are visited is calibrated: a set of queries is answered
exactly against all rows, and visits widen until the wanted share of their
true neighbours lies in the visited leaves.

Leaves and the queries that visit them are cut into blocks of bounded size
that meet pairwise, so a leaf that holds a third of all rows is many tasks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundcast.session import cut_lineage

BRANCHES = 16
SAMPLE_ROWS = 50_000
MAX_LEAVES = 16_384
BLOCK_ROWS, BLOCK_QUERIES = 4096, 2048
CALIBRATION_QUERIES = 128


def _centres(rows: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Means after a few rounds of k-means; fewer than ``k`` where rows coincide."""
    centres = np.unique(rows[rng.permutation(len(rows))[: 4 * k]], axis=0)
    centres = centres[rng.permutation(len(centres))[:k]]
    for _ in range(8):
        nearest = _nearest(rows, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * (rows @ centres.T)).argmin(1)


@dataclass
class KMeansTree:
    """``centres[n]`` and ``children[n]`` of inner node n; a child below 0 is leaf ``-1 - child``."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    n_leaves: int = 0

    @classmethod
    def fit(cls, sample: np.ndarray, leaves: int) -> KMeansTree:
        tree, rng = cls(), np.random.default_rng(0)
        smallest = max(1, len(sample) // max(leaves, 1))

        def grow(rows: np.ndarray) -> int:
            centres = _centres(rows, min(BRANCHES, -(-len(rows) // smallest)), rng) if len(rows) > smallest else rows[:1]
            if len(centres) < 2:
                tree.n_leaves += 1
                return -tree.n_leaves
            node = len(tree.centres)
            tree.centres.append(centres)
            tree.children.append([])
            nearest = _nearest(rows, centres)
            tree.children[node] = [grow(rows[nearest == i]) if (nearest == i).any() else grow(centres[i : i + 1]) for i in range(len(centres))]
            return node

        grow(sample)
        return tree

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Leaf of every row: the nearest centre at each level."""
        leaf = np.zeros(len(rows), np.int64)
        waiting = [(0, np.arange(len(rows)))] if self.centres else []
        while waiting:
            node, members = waiting.pop()
            nearest = _nearest(rows[members], self.centres[node])
            for i, child in enumerate(self.children[node]):
                part = members[nearest == i]
                if child < 0:
                    leaf[part] = -1 - child
                elif len(part):
                    waiting.append((child, part))
        return leaf

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves for one query, best bin first."""
        queue = [(0.0, 0 if self.centres else -1)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
                continue
            for near, child in zip((self.centres[node] @ query).tolist(), self.children[node]):
                heapq.heappush(queue, (-near, child))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.float64)


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of one block for each query, ties to smaller ids.

    Only rows that reach the query's bound count.  A matrix product selects;
    the scores kept are sums of the products in one fixed order, so equal
    vectors have equal scores.
    """
    order = np.argsort(ids)
    ids, rows = ids[order], rows[order]
    longest = (rows**2).sum(1).max()
    found = []
    for start in range(0, len(queries), 256):
        part, names = queries[start : start + 256], query_ids[start : start + 256]
        rough = part @ rows.T
        rough[names[:, None] == ids] = -np.inf
        least = bounds[start : start + 256]
        if len(ids) > k:
            least = np.maximum(least, np.partition(rough, -k, axis=1)[:, -k])
        least = np.maximum(least - 1e-12 * np.sqrt((part**2).sum(1) * longest), -np.finfo(float).max)
        asked, near = np.nonzero(rough >= least[:, None])
        exact = np.concatenate([np.empty(0)] + [
            (part[asked[i : i + 65536]] * rows[near[i : i + 65536]]).sum(1) for i in range(0, len(asked), 65536)
        ])
        order = np.lexsort((ids[near], -exact, asked))
        place = np.arange(len(order)) - np.searchsorted(asked[order], asked[order])
        best = order[place < k]
        found.append(pd.DataFrame({"query_id": names[asked[best]], "id": ids[near[best]], "score": exact[best]}))
    return pd.concat(found)


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that take part.

    Null ids, null and all-zero vectors, vectors with a null or non-finite
    component and those of another length than most are left out.  An id that
    occurs more than once counts once, with its least vector.
    """
    rows = table.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("vector")).where(
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0)).groupBy("id").agg(F.min("vector").alias("vector"))


def _top(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _pieces(count: Column, size: int) -> Column:
    return F.ceil(count / size).cast("int")


def _meet(placed: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """Best rows of every block for the queries that visit its leaf."""
    rows = placed.groupBy("leaf").agg(F.count("*").alias("n"))
    queries = visits.groupBy("leaf").agg(F.count("*").alias("m"))
    # One row per leaf, so at most MAX_LEAVES rows.
    cuts = F.broadcast(
        rows.join(queries, "leaf").select("leaf", _pieces(F.col("n"), BLOCK_ROWS).alias("n"), _pieces(F.col("m"), BLOCK_QUERIES).alias("m"))
    )

    def dealt(table: DataFrame, key: str, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64(key), F.col(own)).cast("int")
        return table.join(cuts, "leaf").select(
            table["*"], block.alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        )

    def nearest(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        return best_in_block(queries["query_id"].to_numpy(), _matrix(queries["vector"]), queries["bound"].to_numpy(), rows["id"].to_numpy(), _matrix(rows["vector"]), k)

    left = dealt(visits, "query_id", "m", "n").groupBy("leaf", "n", "m")
    right = dealt(placed, "id", "n", "m").groupBy("leaf", "n", "m")
    return left.cogroup(right).applyInPandas(nearest, "query_id long, id long, score double")


def search(table: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding",
           k: int = 20, recall: float = 0.97) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of the nearest rows found.

    Queries are the rows of ``table`` for which ``queries``, a condition on
    ``id``, holds; a query never finds itself.  With fewer than ``k`` other
    rows all are returned.  ``recall`` is the share of true neighbours that
    the calibration asks for.
    """
    spark = table.sparkSession
    vectors = cut_lineage(usable_vectors(table, id_col, vector_col))
    n_rows = vectors.count()
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toPandas()
    tree = KMeansTree.fit(_matrix(sample["vector"]), min(MAX_LEAVES, math.ceil(math.sqrt(n_rows) / 2))) if n_rows else KMeansTree()
    # At most MAX_LEAVES centres and their parents.
    shared = spark.sparkContext.broadcast(tree)
    kind = vectors.schema["vector"].dataType.simpleString()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=shared.value.place(_matrix(batch["vector"])) if len(batch) else [])

    placed = cut_lineage(vectors.mapInPandas(place, f"id long, vector {kind}, leaf long"))
    asked = vectors.where(queries).select(F.col("id").alias("query_id"), "vector")

    trial = asked.orderBy(F.xxhash64("query_id", F.lit(1)), "query_id").limit(CALIBRATION_QUERIES)
    leaves = placed.select("leaf").distinct()
    unbounded = F.lit(float("-inf")).alias("bound")
    everywhere = cut_lineage(trial.select("*", unbounded).withColumn("leaf", F.explode(F.lit([r["leaf"] for r in leaves.collect()]).cast("array<long>"))))
    true = _top(_meet(placed, everywhere, k), k).join(placed.select("id", "leaf"), "id").select("query_id", "leaf").toPandas()
    places = []
    vector_of = dict(trial.select("query_id", "vector").toPandas().itertuples(index=False, name=None))
    for query_id, found in true.groupby("query_id")["leaf"]:
        at = {leaf: i for i, leaf in enumerate(tree.visit(np.array(vector_of[query_id], dtype=float)), 1)}
        places += [at[leaf] for leaf in found]
    visits = int(np.quantile(places, recall, method="higher")) if places else 1

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.iloc[start : start + 1024]
                order = [[leaf for leaf, _ in zip(shared.value.visit(q), range(visits))] for q in _matrix(part["vector"])]
                turns = [range(len(leaves)) for leaves in order]
                yield part.assign(leaf=order, turn=turns).explode(["leaf", "turn"]).astype({"leaf": "int64", "turn": "int64"})

    # What the first leaves give bounds what the others may return; with the
    # root of all visits both parts return about equally much.
    opening = math.ceil(math.sqrt(visits))
    visited = cut_lineage(asked.mapInPandas(visit, f"query_id long, vector {kind}, leaf long, turn long"))
    first = cut_lineage(_top(_meet(placed, visited.where(F.col("turn") < opening).select("*", unbounded), k), k))
    bounds = first.where(F.col("rank") == k).select("query_id", F.col("score").alias("reached"))
    later = visited.where(F.col("turn") >= opening).join(bounds, "query_id", "left")
    later = later.withColumn("bound", F.coalesce("reached", F.lit(float("-inf"))))
    found = first.select("query_id", "id", "score").union(_meet(placed, later, k))
    return _top(found, k).select("query_id", "rank", "id", "score")
