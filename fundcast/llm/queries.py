"""The operators applied to the tables of one folder, with production settings.

Every function takes (spark, data_dir) and returns one row per document, page,
vector or piece, with integer keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.llm import (
    html_extraction,
    language_id,
    lexical_search,
    license_scan,
    nearest_neighbours,
    packing,
    quality_classifier,
    quality_rules,
    simhash_dedup,
    source_divergence,
    source_mixing,
    url_filter,
)
from fundcast.session import cut_lineage


# Parts of the web that are always taken or always left out.
URL_RULES = {
    "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block",
}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with the CRC-32 of their ids."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), stored=True)
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labelled ids."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    features = cut_lineage(quality_classifier.featurise(docs, keep=["doc_id"]))
    labels = _table(spark, data_dir, "labels").where(~held_out)
    model = quality_classifier.fit(features, labels)
    scored = quality_classifier.score(features, model).select("row.doc_id", "score", "predicted")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the ids."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.fit(docs.where(~held_out))
    found = language_id.identify(docs.drop("lang"), model).select("row.doc_id", "lang_pred", "score")
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word measures of every document and the verdict of the rules and its host."""
    docs = _table(spark, data_dir, "documents")
    measured = cut_lineage(quality_rules.measure(docs, keep=["doc_id", "source"]))
    return quality_rules.judge(measured).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host_rejected",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = simhash_dedup.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth id."""
    found = nearest_neighbours.search(_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    found = html_extraction.extract(_table(spark, data_dir, "pages"))
    return found.select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mixture that weighs sources by the root of their length."""
    docs = _table(spark, data_dir, "documents")
    return source_mixing.schedule(docs, keep=["doc_id", "source"]).select("row.doc_id", "row.source", "block", "slot", "place")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_scan.scan(_table(spark, data_dir, "documents"), keep=["doc_id"]).select(
        "row.doc_id", "license", "share", "first_word", "n_words"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of every page is to be crawled, by rule or by the classifier."""
    model = url_filter.fit(url_filter.labelled_urls(spark))
    found = url_filter.judge(_table(spark, data_dir, "pages"), model, URL_RULES, keep=["page_id"])
    return found.select("row.page_id", "host", "path", "rule", "verdict", "score")


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which."""
    return source_divergence.audit(_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    found = lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
