"""Language identification by multinomial naive Bayes.

A text is the bag of its character n-grams (one to three letters, words
padded with a space), hashed into a fixed number of buckets.  Training counts
buckets per language in every task and sums them; the matrix of log
probabilities has languages x buckets cells whatever the size of the corpus
and is broadcast.  Scoring lays the n-grams of a batch out as one sparse
matrix and adds up the log probabilities row by row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 16
UNKNOWN = "und"
_SPACE = 32
# n-grams laid out together; bounds the memory of a batch.
_BATCH = 1_000_000


@lru_cache(maxsize=1)
def _fold() -> np.ndarray:
    """Lower-case letter of each code point below 65536, a space for the rest."""
    lower = [chr(c).lower() for c in range(65536)]
    return np.array([ord(x[0]) if x[0].isalpha() else _SPACE for x in lower], dtype=np.uint32)


def ngram_ids(text: str | None) -> np.ndarray:
    """Bucket of every n-gram of the text; empty when it has no letter."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    letters = _fold()[np.minimum(codes, 65535)]
    beyond = np.flatnonzero(codes > 65535)
    letters[beyond] = [c if chr(c).isalpha() else _SPACE for c in codes[beyond].tolist()]
    letters = np.concatenate([[_SPACE], letters, [_SPACE]]).astype(np.uint32)
    inside = letters != _SPACE
    if not inside.any():
        return np.empty(0, np.int64)
    inside[1:] |= inside[:-1]
    inside[0] = True
    one = letters[inside]
    two = one[:-1] * np.uint32(0x9E3779B1) + one[1:]
    three = two[:-1] * np.uint32(0x85EBCA6B) + one[2:]
    grams = np.concatenate([one, two + np.uint32(0x51ED270B), three + np.uint32(0xC2B2AE35)])
    return (grams * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BITS)


def _in_batches(rows: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """The rows in lists of about ``_BATCH`` n-grams."""
    batch: list[np.ndarray] = []
    size = 0
    for ids in rows:
        batch.append(ids)
        size += len(ids)
        if size >= _BATCH:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray  # buckets x languages


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row with a language; rows without a letter add nothing."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last cell of a language counts its documents.
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros((1 << BITS) + 1, np.int64))
        for batch in batches:
            for value, texts in batch.groupby("lang")["text"]:
                for grams in _in_batches(ngram_ids(t) for t in texts):
                    totals[value][:-1] += np.bincount(np.concatenate(grams), minlength=1 << BITS)
                    totals[value][-1] += sum(len(g) > 0 for g in grams)
        for value, total in totals.items():
            found = np.flatnonzero(total)
            yield pd.DataFrame({"lang": value, "bucket": found, "n": total[found]})

    known = docs.select(F.col(f"`{text}`").cast("string").alias("text"), F.col(f"`{lang}`").cast("string").alias("lang")).where("lang IS NOT NULL")
    counts = known.mapInPandas(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros(((1 << BITS) + 1, len(languages)))
    table[counts["bucket"], counts["lang"].map({x: i for i, x in enumerate(languages)}).astype(int)] = counts["n"]
    n_docs, grams = table[-1], table[:-1] + smoothing
    return LanguageModel(languages, np.log(n_docs / max(n_docs.sum(), 1)), np.log(grams / grams.sum(0)))


def _score_batch(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], list[float]]:
    names, scores = [], []
    for grams in _in_batches(map(ngram_ids, texts)):
        full = [i for i, g in enumerate(grams) if len(g)] if model.languages else []
        found, sure = [UNKNOWN] * len(grams), [0.0] * len(grams)
        if full:
            starts = np.cumsum([0] + [len(grams[i]) for i in full[:-1]])
            logs = np.add.reduceat(model.log_prob[np.concatenate(grams)], starts, axis=0) + model.log_prior
            shares = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
            for i, best, share in zip(full, logs.argmax(1).tolist(), shares.tolist()):
                found[i], sure[i] = model.languages[best], share
        names += found
        scores += sure
    return names, scores


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` as ``row`` with ``lang_pred`` and its posterior ``score``.

    A null text or one without a letter is ``und`` with score 0, and so is
    every text under a model that has seen no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = _score_batch(shared.value, texts.tolist())
        return pd.DataFrame({"lang": names, "score": scores})

    found = docs.select(F.struct("*").alias("row"), predict(F.col(f"`{text}`").cast("string")).alias("found"))
    return found.select("row", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
