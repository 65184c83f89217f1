"""Raw input tables stored as one Parquet file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw input ``name`` from ``folder`` (``<folder>/<name>.parquet``).

    Column pruning and filters of later operators reach this scan.
    """
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
