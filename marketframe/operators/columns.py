"""Column-level operators: rename, cast, audit stamps, simple filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.common import run_time


def rename_columns(df: DataFrame, mapping: dict[str, str], keep_others: bool = True) -> DataFrame:
    """Select and rename columns; names may hold characters such as '^' or '.'.

    A source name may address a struct field (``"kv.asset"``).  With
    ``keep_others`` the remaining columns follow unchanged.
    """
    picked = [F.col(src if "." in src and src.split(".")[0] in df.columns else f"`{src}`").alias(dst)
              for src, dst in mapping.items()]
    rest = [F.col(f"`{c}`") for c in df.columns if c not in mapping] if keep_others else []
    return df.select(*picked, *rest)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns; values that do not convert become NULL."""
    return df.withColumns({c: F.col(f"`{c}`").try_cast(t) for c, t in types.items()})


def mark_unprocessed(df: DataFrame) -> DataFrame:
    """Add ``processed_at`` as a typed NULL (raw rows not yet cleaned)."""
    return df.withColumn("processed_at", F.lit(None).cast("timestamp"))


def filter_unprocessed(df: DataFrame) -> DataFrame:
    """Raw rows whose ``processed_at`` is NULL."""
    return df.where(F.col("processed_at").isNull())


def stamp_processed_at(df: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Overwrite ``processed_at`` with the run time (default: query start)."""
    return df.withColumn("processed_at", run_time(run_ts))


def stamp_ingested_at(df: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Give rows without an ingestion time the run time, keeping existing ones."""
    if "ingested_at" not in df.columns:
        return df.withColumn("ingested_at", run_time(run_ts))
    return df.withColumn("ingested_at", F.coalesce(F.col("ingested_at"), run_time(run_ts)))


def filter_assets(df: DataFrame, assets: list[str], column: str = "asset") -> DataFrame:
    """Rows whose asset is one of ``assets`` (exact, case-sensitive; NULL dropped)."""
    return df.where(F.col(column).isin(list(assets)))
