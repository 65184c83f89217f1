"""Telling apart rows that share an id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.scratch import settle


def numbered_rows(documents: DataFrame) -> DataFrame | None:
    """The documents with a number ``_row`` per id and text; None if ``doc_id`` serves as it is.

    One text of an id goes by that id.  Any other, and any text without an id, has
    a number above all ids.  Equal rows share theirs.
    """
    copy = F.xxhash64("text")
    repeated = settle(
        documents.groupBy("doc_id")
        .agg(F.min(copy).alias("_first"), F.count("*").alias("n"))
        .where("n > 1 or doc_id is null")
        .select("doc_id", "_first")
    )
    if repeated.isEmpty():
        return None
    number = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    by_id = F.col("doc_id").isNotNull() & (F.coalesce("_first", copy) == copy)
    return documents.join(repeated, "doc_id", "left").withColumn(
        "_row", F.when(by_id, F.col("doc_id").cast("long")).otherwise(number)
    )
