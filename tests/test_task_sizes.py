"""Work per task and per load stays bounded as tables grow."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marketframe.operators import rates
from marketframe.sources.files import land_json
from marketframe.sources.tables import TableStore


def test_documents_of_one_file_are_cleaned_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(rates, "TASK_DOCUMENTS", 50)
    documents = spark.range(1000).coalesce(1).select(
        F.lit("2024-01-05").alias("date"), F.concat(F.lit("t"), "id").alias("ingested_at"), "id"
    )
    dealt = rates.dealt_out(documents)
    sizes = [row["count"] for row in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000
    assert max(sizes) < 100


def test_rows_of_a_load_are_counted_without_the_others(spark, scratch_dir, monkeypatch):
    store = TableStore(spark, scratch_dir)
    for size in (1, 2, 3):
        store.append(spark.range(size), "raw.numbers", f"load{size}")
    monkeypatch.setattr(store, "read", None)
    assert [store.load_rows("raw.numbers", f"load{size}") for size in (1, 2, 3, 4)] == [1, 2, 3, 0]


def test_documents_of_a_day_are_landed_in_one_file(spark, scratch_dir):
    documents = spark.range(200).repartition(4).select("id", (F.col("id") % 20).alias("day"))
    path = os.path.join(scratch_dir, "documents")
    land_json(documents, path, ["day"])
    landed = spark.read.schema("id long, day long").json(path)
    assert sorted(row["id"] for row in landed.collect()) == list(range(200))
    files = landed.select("day", F.col("_metadata.file_path").alias("file")).distinct().groupBy("day").count().collect()
    assert [row["count"] for row in files] == [1] * 20
