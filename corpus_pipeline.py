"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; what it
returns is written and read again as the next stage's documents.  All but the
last return the columns of the documents.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fundcast.llm import packing, quality_classifier, quality_rules, simhash_dedup, source_mixing
from fundcast.session import checkpoint_dir, cut_lineage


# Sequences hold documents of the same stretch of the mixture, of so many tokens.
STRETCH = 1 << 26


def rule_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, on hosts that do."""
    return quality_rules.keep_good(docs)


def quality_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality ranking, learnt from the labelled ones, does not reject."""
    features = cut_lineage(quality_classifier.featurise(docs, keep=["doc_id"]))
    model = quality_classifier.fit(features, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality_classifier.score(quality_classifier.featurise(docs), model).where("predicted = 1").select("row.*")


def near_duplicate_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.keep_one(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, sources interleaved to their target weights."""
    return source_mixing.interleave(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 2048 tokens, numbered along the mixture, with their token ids."""
    return packing.pack(docs, stored=True, stretch=STRETCH).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", rule_filter),
    ("quality classifier", quality_filter),
    ("near duplicates", near_duplicate_filter),
    ("source mixture", source_mixture),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order; stage results are kept in the checkpoint folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4()}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
