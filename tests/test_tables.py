"""Table store: commits, stopped writes, partition replacement, raw state."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketframe.operators.columns import (
    cast_columns,
    filter_assets,
    rename_columns,
    stamp_ingested_at,
)
from marketframe.sources.tables import TableStore


def test_stopped_write_leaves_previous_snapshot(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    run1 = spark.range(10).withColumnRenamed("id", "k")
    store.overwrite(run1, "silver.t")
    # A second write stopped before its commit: data files but no marker.
    partial = os.path.join(store.location("silver.t"), "load_id=stopped")
    spark.range(3).withColumnRenamed("id", "k").write.parquet(partial)
    assert store.read("silver.t").count() == 10
    store.overwrite(spark.range(20).withColumnRenamed("id", "k"), "silver.t")
    assert store.read("silver.t").count() == 20


def test_overwrite_from_own_contents(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.overwrite(spark.range(5).withColumnRenamed("id", "k"), "silver.t")
    doubled = store.read("silver.t").drop("load_id").withColumn("k", F.col("k") * 2)
    store.overwrite(doubled, "silver.t")
    assert sorted(r.k for r in store.read("silver.t").collect()) == [0, 2, 4, 6, 8]


def test_replace_partitions_keeps_other_months(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    a = spark.createDataFrame([("2024-01", 1), ("2024-02", 2)], "month string, v int")
    store.overwrite(a, "silver.m", ["month"])
    loc = os.path.join(store.location("silver.m"), f"load_id={store.current_load('silver.m')}")
    jan_files = sorted(os.listdir(os.path.join(loc, "month=2024-01")))
    store.replace_partitions(spark.createDataFrame([("2024-02", 5)], "month string, v int"), "silver.m", ["month"])
    got = sorted((r.month, r.v) for r in store.read("silver.m").collect())
    assert got == [("2024-01", 1), ("2024-02", 5)]
    assert sorted(os.listdir(os.path.join(loc, "month=2024-01"))) == jan_files


def test_empty_load_reads_with_schema(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.overwrite(spark.createDataFrame([], "a int, b string"), "silver.e")
    df = store.read("silver.e")
    assert df.count() == 0 and df.columns[:2] == ["a", "b"]


def test_load_state_marks_and_unmarks(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.append(spark.range(3), "bronze.r", "l1")
    store.append(spark.range(2), "bronze.r", "l2")
    store.append(spark.range(2), "bronze.r", "l2")  # same load id again: no duplicate
    assert store.read("bronze.r").count() == 5
    store.mark_loads("bronze.r", ["l1"], dt.datetime(2024, 1, 1))
    pending = store.read_raw("bronze.r").where(F.col("processed_at").isNull())
    assert pending.count() == 2
    store.mark_loads("bronze.r", ["l1"], None)
    assert store.read_raw("bronze.r").where(F.col("processed_at").isNull()).count() == 5


def test_column_helpers(spark):
    df = spark.createDataFrame([("GLD", "1.5", None), ("gld", "x", None)], "`^asset` string, v string, ingested_at timestamp")
    out = cast_columns(rename_columns(df, {"^asset": "asset"}), {"v": "double"})
    assert [r.v for r in out.collect()] == [1.5, None]
    assert filter_assets(out, ["GLD"]).count() == 1
    stamped = stamp_ingested_at(out, dt.datetime(2024, 1, 1))
    assert all(r.ingested_at == dt.datetime(2024, 1, 1) for r in stamped.collect())


def test_rows_of_one_load_are_read_by_many_tasks(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.append(spark.range(400).repartition(4).withColumn("processed_at", F.lit(None).cast("timestamp")), "bronze.t", "a")
    rows = store.read_raw("bronze.t")
    assert rows.where("processed_at is null").count() == 400
    assert rows.select(F.spark_partition_id()).distinct().count() > 1
