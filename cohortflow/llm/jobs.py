"""Corpus jobs over a folder of tables: each takes ``(spark, data_dir)``.

They apply this package's operators with production settings to the whole
tables ``documents``, ``pages``, ``labels`` and ``embeddings``. The folder of
the tokenizer files comes from the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import (bpe, embedding_dedup, html_extraction, language, packing, phrases, quality_classifier,
                            quality_rules, sharding, simhash, url_filter, warc)

#: Listed URL prefixes: host, path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every web page, without menus, adverts and other page furniture."""
    return html_extraction.extract_main_text(table(spark, data_dir, "pages"))


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    return quality_rules.quality_verdicts(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score of every document."""
    return quality_classifier.score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 1,024 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(table(spark, data_dir, "pages"), rules)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC and list the records as read back."""
    return warc.archive_round_trip(table(spark, data_dir, "pages"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label."""
    return embedding_dedup.near_duplicate_embeddings(table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document, out of 8 with nearly the same number of bytes."""
    placed = sharding.shard_documents(table(spark, data_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those that name theirs."""
    return language.predict_languages(table(spark, data_dir, "documents"))


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return phrases.collocations(table(spark, data_dir, "documents"))
