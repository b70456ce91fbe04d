"""Pairwise quality ranking of texts.

Documents get scores from a Bradley-Terry model: of two documents, the one
marked good wins with a probability that is the logistic function of the
difference of their scores, and a score is a weighted sum of features of the
text.  The weights minimise the logistic loss over (good, bad) pairs.  The
cut between keeping and rejecting is a quantile of the scores of all labelled
documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_words", "log_word_length", "upper", "digits", "marks", "symbols", "shouts",
    "lines", "distinct_words", "common_word", "packed_size", "ends_without_letter",
)

# Class of each UTF-8 byte: 0 other letters, 1 upper case, 2 digits, 3 white
# space, 4 sentence marks, 5 exclamation and question marks, 6 other symbols.
_CLASS = np.zeros(256, np.uint8)
for _code in range(128):
    _char = chr(_code)
    _CLASS[_code] = (
        1 if _char.isupper() else 0 if _char.isalpha() else 2 if _char.isdigit()
        else 3 if _char.isspace() else 4 if _char in ".,;:'\"()-" else 5 if _char in "!?" else 6
    )


def text_features(text: str | None) -> np.ndarray:
    """The features of one text; all zero when it has no word."""
    words = (text or "").split()
    if not words:
        return np.zeros(len(FEATURES))
    raw = text.encode("utf-8", "replace")
    kinds = np.bincount(_CLASS[np.frombuffer(raw, np.uint8)], minlength=7)
    n, size = len(words), len(raw)
    counts = Counter(words)
    return np.array([
        np.log1p(n), np.log(size / n), kinds[1] / size, kinds[2] / size, kinds[4] / n, kinds[6] / n, kinds[5] / n,
        text.count("\n") / n, len(counts) / n, max(counts.values()) / n, len(zlib.compress(raw, 1)) / size,
        sum(not w[-1].isalpha() for w in words) / n,
    ])


def featurise(docs: DataFrame, id_col: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns ``keep``, default all), ``id`` and ``features``."""

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts])

    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"),
        F.col(f"`{id_col}`").alias("id"),
        features(F.col(f"`{text}`").cast("string")).alias("features"),
    )


@dataclass(frozen=True)
class Ranking:
    """Weights of the features, and the score that separates good from bad."""

    weights: tuple[float, ...]
    threshold: float

    def raw(self) -> Column:
        return sum((F.col("features")[i] * w for i, w in enumerate(self.weights)), F.lit(0.0))


def fit_pairs(good: np.ndarray, bad: np.ndarray, pairs: int = 100_000, penalty: float = 1e-3) -> np.ndarray:
    """Weights minimising the logistic loss over ``pairs`` (good, bad) pairs.

    Every good and every bad row takes part as often as any other of its
    kind.  Without rows of both kinds there is no preference: zero weights.
    """
    if not len(good) or not len(bad):
        return np.zeros(len(FEATURES))
    scale = np.vstack([good, bad]).std(0)
    scale[scale == 0] = 1.0
    rng = np.random.default_rng(0)
    n = max(pairs, len(good), len(bad))
    diff = (good[rng.permutation(n) % len(good)] - bad[rng.permutation(n) % len(bad)]) / scale
    weights = np.zeros(diff.shape[1])
    for _ in range(25):
        lost = 1 / (1 + np.exp(np.clip(diff @ weights, -30, 30)))
        slope = diff.T @ lost / n - penalty * weights
        curve = (diff * (lost * (1 - lost))[:, None]).T @ diff / n + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights / scale


def fit(featurised: DataFrame, labels: DataFrame, id_col: str = "doc_id", label: str = "quality",
        max_rows: int = 20_000) -> Ranking:
    """Learn the ranking from ``labels`` (1 good, 0 bad; others are ignored).

    The weights are fitted on at most ``max_rows`` rows of each label, taken
    by the hash of their id.  The cut is chosen among a thousand quantiles of
    the scores of all labelled rows as the one that separates the labels
    best, each label weighing as much as the other.  A document labelled
    twice counts twice.
    """
    marked = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label}`").cast("int").alias("good")).where("good IN (0, 1)")
    rows = featurised.select("id", "features").join(marked, "id")
    samples = []
    for value in (1, 0):
        found = rows.where(F.col("good") == value).orderBy(F.xxhash64("id"), "id").limit(max_rows).select("features").toPandas()
        samples.append(np.array(found["features"].tolist(), dtype=float).reshape(-1, len(FEATURES)))
    weights = fit_pairs(*samples)
    if not weights.any():
        return Ranking(tuple(weights.tolist()), 0.0)
    scored = rows.select("good", Ranking(tuple(weights.tolist()), 0.0).raw().alias("raw"))
    cuts = scored.agg(F.percentile_approx("raw", [i / 1000 for i in range(1001)], 10_000)).first()[0]
    cuts = sorted(set(cuts))

    @F.pandas_udf("int")
    def bin_of(raw: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, raw.to_numpy(), side="right"))

    bins = scored.groupBy("good", bin_of("raw").alias("bin")).count().collect()
    counts = np.zeros((2, len(cuts) + 1))
    for row in bins:
        counts[row["good"], row["bin"]] += row["count"]
    shares = counts / counts.sum(1, keepdims=True)
    # Rows at or above cuts[i] lie in bins from i + 1 on.
    right = np.cumsum(shares[0])[:-1] + 1 - np.cumsum(shares[1])[:-1]
    best = int(right.argmax())
    return Ranking(tuple(weights.tolist()), (cuts[best] + cuts[max(best - 1, 0)]) / 2)


def score(featurised: DataFrame, model: Ranking) -> DataFrame:
    """``featurised`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Empty and null texts are scored like any other, from zero features.
    Without a fit every score is 0.5 and nothing is rejected.
    """
    return featurised.withColumn("score", 1 / (1 + F.exp(F.lit(model.threshold) - model.raw()))).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
