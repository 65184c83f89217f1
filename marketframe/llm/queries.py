"""Corpus jobs over a folder of tables, each a function of (session, folder).

``documents`` has ``doc_id, text, lang, source``; ``benchmark`` has ``item_id,
text``, ``pages`` has ``page_id, url``.  Vocabulary files are looked up in the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketframe.llm import (
    byte_bpe,
    decontamination,
    language_id,
    line_frequency,
    minhash,
    personal_data,
    scratch,
    suffix_dedup,
    token_counts,
    token_files,
    url_filter,
)
from marketframe.llm.url_filter import Rule


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the repetition rules and keep text beside shared lines."""
    return line_frequency.judge(_documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return minhash.near_duplicates(_documents(spark, folder), words=3, percent=85)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold personal data."""
    return personal_data.personal_data_report(_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-byte passages of earlier ones."""
    return suffix_dedup.repeated_bytes_report(_documents(spark, folder))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of each document under a unigram model."""
    return token_counts.count_tokens(_documents(spark, folder), vocabulary_path("piece_bpe_32k.model"))


def byte_level_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token ids of each document and the text they decode to, as digests."""
    ranks = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.round_trip_digests(_documents(spark, folder), ranks)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.contamination(_documents(spark, folder), items)


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as binary token files and read every document back."""
    files = token_files.write(
        _documents(spark, folder),
        vocabulary_path("word_bpe_49k.json"),
        scratch.new_folder(spark, "token-files"),
    )
    return token_files.checksums(spark, files)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the labelled ones."""
    return language_id.languages_learned_from_labels(_documents(spark, folder))


#: What is known about hosts before any address is judged by its characters.
URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, judged by their address alone."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")
