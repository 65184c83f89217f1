"""A raw corpus to training tokens, stage by stage.

Each stage takes what the one before it kept and returns the columns of
``documents``; the last returns token ids and the text they decode to.
:func:`run` keeps each stage's result as Parquet in the shared folder, so a
later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import byte_bpe, decontamination, language_id, minhash, personal_data
from marketframe.llm.queries import vocabulary_path
from marketframe.llm.scratch import new_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognised language."""
    return language_id.drop_unknown_languages(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return minhash.keep_one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and the text decoded from them."""
    ranks = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.round_trip(docs, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.col("decoded").cast("string").alias("text"),
    )


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("personal data", redact_personal_data),
    ("byte-level tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        place = new_folder(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(place)
        docs = spark.read.parquet(place)
    return docs
