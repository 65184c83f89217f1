"""The analysis (gold) table: rates with asset prices carried per currency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.dates import month_of
from marketframe.operators import prices as price_ops
from marketframe.operators import timeseries
from marketframe.plans import silver
from marketframe.schemas import GOLD_COLUMNS, PRICE_COLUMNS, RATE_KEYS
from marketframe.sources.tables import TableStore

GOLD = "gold.fx_macro_daily"
MONTH = "month"
_NO_PRICES = "market_date date, asset string, value double, ingested_at timestamp, processed_at timestamp"
_VALUE_COLUMNS = ["base_currency", "rate", "ingested_at", *PRICE_COLUMNS]


def build_gold(rates: DataFrame, silver_prices: DataFrame, run_ts) -> DataFrame:
    """Rates joined with same-day wide prices, then carried along each currency."""
    wide = price_ops.widen_prices(silver_prices)
    g = timeseries.enrich_rates(rates.drop("processed_at"), wide)
    return g.withColumn("processed_at", F.lit(run_ts).cast("timestamp")).select(*GOLD_COLUMNS)


def high_watermark(store: TableStore) -> dt.date | None:
    """Largest exchange_date stored in gold; None if missing or empty."""
    g = store.read(GOLD)
    if g is None:
        return None
    return g.agg(F.max("exchange_date")).first()[0]


def _sources(store: TableStore) -> dict:
    """Versions of the cleaned tables, stored with each build to tell whether they changed."""
    return {name: store.version(name) for name in (silver.RATES, silver.PRICES)}


def _from_cleaned(store: TableStore, run_ts: dt.datetime) -> DataFrame:
    px = store.read(silver.PRICES)
    if px is None:
        px = store.spark.createDataFrame([], _NO_PRICES)
    return build_gold(store.read(silver.RATES).select(*silver.SILVER_RATE_COLUMNS), px, run_ts)


def build_full(store: TableStore, run_ts: dt.datetime) -> dict:
    """First build of gold from all of silver; no rate rows: nothing written."""
    rates = store.read(silver.RATES)
    if rates is None or rates.isEmpty():
        return {"written": 0, "status": "no new rows"}
    sources = _sources(store)
    out = _from_cleaned(store, run_ts).withColumn(MONTH, month_of("exchange_date"))
    store.overwrite(out, GOLD, [MONTH], note=sources)
    rows = store.read(GOLD).count()
    return {"read": rows, "written": rows, "status": "built"}


def refresh_incremental(store: TableStore, run_ts: dt.datetime) -> dict:
    """Bring gold up to date so that it equals a full rebuild.

    Nothing is read if the cleaned tables are those of the last build.
    Otherwise their rows are compared with what is stored, value by value, so
    late, corrected and withdrawn rows count whatever their dates and whenever
    their runs were stamped.  Only months with a difference are replaced, all at
    once; rows with equal values keep their processed_at.
    """
    sources = _sources(store)
    if store.note(GOLD) == sources:
        return {"read": 0, "written": 0, "status": "no new rows"}
    latest = high_watermark(store)
    old = store.read(GOLD).select(
        *RATE_KEYS, *[F.col(c).alias(f"o_{c}") for c in [*_VALUE_COLUMNS, "processed_at"]]
    )
    same = F.col("o_processed_at").isNotNull() & F.col("processed_at").isNotNull()
    for c in _VALUE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"o_{c}"))
    compared = _from_cleaned(store, run_ts).join(old, RATE_KEYS, "full").withColumn("_same", same)
    kept_time = F.when(F.col("_same"), F.col("o_processed_at")).otherwise(F.col("processed_at"))
    result = store.stage(
        compared.withColumn("processed_at", kept_time)
        .select(*GOLD_COLUMNS, "_same")
        .withColumn(MONTH, month_of("exchange_date"))
    )
    # At most one row per month of the calendar span.
    changes = result.where(~F.col("_same")).groupBy(MONTH).agg(
        F.count("processed_at").alias("changed"), F.min("exchange_date").alias("first")
    ).collect()
    months = [row[MONTH] for row in changes]
    current = result.where(F.col(MONTH).isin(months) & F.col("processed_at").isNotNull()).drop("_same")
    store.replace_partitions(current, GOLD, [MONTH], [f"{MONTH}={month}" for month in months], note=sources)
    if not changes:
        return {"read": result.count(), "written": 0, "status": "no new rows"}
    first, changed = min(row["first"] for row in changes), sum(row["changed"] for row in changes)
    status = f"{changed} rows new or changed from {first} on; the latest day was {latest}"
    return {"read": result.count(), "written": changed, "status": status}


def refresh(store: TableStore, run_ts: dt.datetime) -> dict:
    """Full build when gold is missing, incremental refresh otherwise."""
    if store.read(GOLD) is None:
        return build_full(store, run_ts)
    return refresh_incremental(store, run_ts)
