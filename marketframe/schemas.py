"""Declared schemas and fixed lists shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

# The four listed assets: provider ticker -> column name in the wide price and
# analysis tables.
ASSET_COLUMNS: dict[str, str] = {
    "GLD": "gld",
    "USO": "uso",
    "^STOXX50E": "stoxx50e",
    "^TNX": "us_10y_yield",
}

# Provider ticker -> column name in a wide price download (the ticker without
# a leading '^').
DOWNLOAD_COLUMNS: dict[str, str] = {
    "GLD": "GLD",
    "USO": "USO",
    "^STOXX50E": "STOXX50E",
    "^TNX": "TNX",
}

PRICE_COLUMNS: list[str] = list(ASSET_COLUMNS.values())

RATE_KEYS: list[str] = ["currency", "exchange_date"]
PRICE_KEYS: list[str] = ["market_date", "asset"]

RATES_MAP = T.MapType(T.StringType(), T.DoubleType())

# One landed rate snapshot document (daily files hold one, historical files up
# to fourteen).
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("base", T.StringType()),
        T.StructField("results", RATES_MAP),
        T.StructField("ingested_at", T.StringType()),
    ]
)

# One landed wide price download row.
DOWNLOAD_SCHEMA = T.StructType(
    [
        T.StructField("GLD", T.DoubleType()),
        T.StructField("USO", T.DoubleType()),
        T.StructField("STOXX50E", T.DoubleType()),
        T.StructField("TNX", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("Date", T.TimestampNTZType()),
    ]
)

# Captured answer of the rate API.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("request_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

SILVER_RATE_COLUMNS = [
    "base_currency",
    "exchange_date",
    "currency",
    "rate",
    "ingested_at",
    "processed_at",
]
SILVER_PRICE_COLUMNS = ["market_date", "asset", "value", "ingested_at", "processed_at"]
GOLD_COLUMNS = [
    "exchange_date",
    "base_currency",
    "currency",
    "rate",
    "ingested_at",
    "processed_at",
    *PRICE_COLUMNS,
]
