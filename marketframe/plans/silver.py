"""Cleaned (silver) tables: one rate per currency and day, one price per asset and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.dates import month_of
from marketframe.operators import prices, rates
from marketframe.operators.columns import filter_unprocessed
from marketframe.operators.merge import merge_changed_only, merge_replace_all, unique_by_key
from marketframe.operators.upsert import merge_newest
from marketframe.plans import bronze
from marketframe.schemas import PRICE_KEYS, RATE_KEYS, SILVER_PRICE_COLUMNS, SILVER_RATE_COLUMNS
from marketframe.sources.tables import TableStore, new_load_id

RATES = "silver.exchange_rates"
PRICES = "silver.macro_finance"
RATE_VERSIONS = "silver.rate_versions"
RATE_REJECTS = "quarantine.rate_rejects"
MONTH = "month"


def _with_month(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn(MONTH, month_of(date_col))


def _touched_months(df: DataFrame, date_col: str) -> list[str]:
    # At most one value per month of the calendar span.
    return [r[0] for r in df.select(month_of(date_col)).distinct().collect()]


def write_rejects(
    store: TableStore, raw: DataFrame, run_ts: dt.datetime, source: str, load_id: str | None = None
) -> int:
    """Store documents without a valid date; returns how many were stored."""
    rej = rates.bad_date_rejects(raw).select(
        F.lit(source).alias("source"),
        "file_path",
        "date",
        "base",
        "results",
        "ingested_at",
        "reason",
        F.lit(run_ts).cast("timestamp").alias("rejected_at"),
    )
    load_id = load_id or new_load_id(run_ts)
    store.append(rej, RATE_REJECTS, load_id)
    return store.load_rows(RATE_REJECTS, load_id)


def rebuild_rates_from_history(store: TableStore, run_ts: dt.datetime) -> dict:
    """Replace the cleaned rates with the historical snapshots, partitioned by month.

    Rejected documents (no valid date) go to the quarantine table.  Daily raw
    loads are marked pending again, so the next daily run merges them back.
    """
    raw = store.read_raw(bronze.RATES_HISTORY)
    if raw is None:
        return {"written": 0, "rejected": 0}
    clean = rates.clean_rates(raw, run_ts).select(*SILVER_RATE_COLUMNS)
    load_id = store.overwrite(_with_month(clean, "exchange_date"), RATES, [MONTH])
    rejected = write_rejects(store, raw, run_ts, bronze.RATES_HISTORY)
    daily = store.read(bronze.RATES_DAILY)
    if daily is not None:
        store.mark_loads(
            bronze.RATES_DAILY, [r[0] for r in daily.select("load_id").distinct().collect()], None
        )
    return {"read": raw.count(), "written": store.load_rows(RATES, load_id), "rejected": rejected}


def merge_changed_rates(store: TableStore, source: DataFrame, run_ts: dt.datetime) -> None:
    """Upsert cleaned rates, changing a stored rate only where it differs.

    Creates the table if it is missing; otherwise reads and replaces only the
    months that the source touches.  A source with repeated keys is refused.
    """
    current = store.read(RATES)
    if current is None:
        store.overwrite(_with_month(unique_by_key(source, RATE_KEYS), "exchange_date"), RATES, [MONTH])
        return
    months = _touched_months(source, "exchange_date")
    target = current.where(F.col(MONTH).isin(months)).select(*SILVER_RATE_COLUMNS)
    merged = merge_changed_only(target, source, RATE_KEYS, "rate", ["rate"], run_ts)
    store.replace_partitions(_with_month(merged.drop("action"), "exchange_date"), RATES, [MONTH])


def merge_daily_rates(store: TableStore, run_ts: dt.datetime) -> dict:
    """Upsert pending daily snapshots into the cleaned rates.

    A matched key changes only when its rate differs (then also its
    processed_at); the stored base and ingestion time are kept.  Only the
    months the batch touches are read and rewritten.  Loaded raw loads are
    marked processed once the write succeeded.
    """
    raw = store.read_raw(bronze.RATES_DAILY)
    if raw is None:
        return {"read": 0, "written": 0, "rejected": 0}
    pending = filter_unprocessed(raw)
    loads = [r[0] for r in pending.select("load_id").distinct().collect()]
    if not loads:
        return {"read": 0, "written": 0, "rejected": 0}
    pending = pending.where(F.col("load_id").isin(loads))
    # Cleaned once and staged: the months, the merge and the counts reuse it.
    source = store.stage(rates.clean_rates(pending, run_ts).select(*SILVER_RATE_COLUMNS))
    merge_changed_rates(store, source, run_ts)
    rejected = write_rejects(store, pending, run_ts, bronze.RATES_DAILY)
    store.mark_loads(bronze.RATES_DAILY, loads, run_ts)
    return {"read": raw.where(F.col("load_id").isin(loads)).count(), "written": source.count(), "rejected": rejected}


def merge_documents(
    store: TableStore, documents: DataFrame, run_ts: dt.datetime, source: str, load_id: str | None = None
) -> dict:
    """Bring snapshot documents of any kind into the cleaned rates, the newest delivery winning.

    Batch runs and streams may take turns in any order and with any share of the
    documents: a stored row is replaced, whole, only by a newer delivery (ties:
    larger rate).  Only months with new rows are read and replaced.  Documents
    without a valid date go to the quarantine.  A repeated ``load_id`` is
    skipped, so a micro-batch that is played again changes nothing.
    """
    clean = store.stage(_with_month(rates.clean_rates(documents, run_ts), "exchange_date"))
    rejected = write_rejects(store, documents, run_ts, source, load_id)
    months = [row[0] for row in clean.select(MONTH).distinct().collect()]
    current = store.read(RATES)
    if current is None:
        store.overwrite(clean.select(*SILVER_RATE_COLUMNS, MONTH), RATES, [MONTH], load_id)
    elif months:
        merged = merge_newest(
            current.where(F.col(MONTH).isin(months)).select(*SILVER_RATE_COLUMNS),
            clean.select(*SILVER_RATE_COLUMNS),
            RATE_KEYS,
            ["ingested_at", "rate", "base_currency"],
        )
        store.replace_partitions(_with_month(merged, "exchange_date"), RATES, [MONTH], load_id=load_id)
    return {"written": clean.count(), "rejected": rejected}


def write_rate_versions(store: TableStore, documents: DataFrame) -> None:
    """Store every version of each rate with the period in which it was current."""
    versions = rates.rate_versions(rates.normalize_rates(documents, keep_file_path=False))
    store.overwrite(_with_month(versions, "exchange_date"), RATE_VERSIONS, [MONTH])


def merge_prices(store: TableStore, run_ts: dt.datetime) -> dict:
    """Reshape pending price downloads, keep the newest delivery, create or merge.

    A matched row is replaced whole by the incoming row when that row is the
    newer delivery (later ingested_at; ties: non-NULL, then larger value), so
    an old download loaded late never overwrites a newer price and the table
    always equals the newest delivery per key.  The unpartitioned table is
    rewritten as a new snapshot that becomes current only after it is fully
    written.
    """
    raw = store.read_raw(bronze.PRICES)
    if raw is None:
        return {"read": 0, "written": 0}
    pending = filter_unprocessed(raw)
    loads = [r[0] for r in pending.select("load_id").distinct().collect()]
    if not loads:
        return {"read": 0, "written": 0}
    pending = pending.where(F.col("load_id").isin(loads))
    source = store.stage(prices.clean_prices(pending, run_ts).select(*SILVER_PRICE_COLUMNS))
    current = store.read(PRICES)
    if current is None:
        store.overwrite(source, PRICES)
    else:
        merged = merge_newest(
            current.select(*SILVER_PRICE_COLUMNS), source, PRICE_KEYS, ["ingested_at", "value"]
        )
        store.overwrite(merged, PRICES)
    store.mark_loads(bronze.PRICES, loads, run_ts)
    return {"read": raw.where(F.col("load_id").isin(loads)).count(), "written": source.count()}


def create_or_merge(store: TableStore, source: DataFrame, name: str, keys: list[str]) -> None:
    """Create ``name`` from ``source`` or merge it in, replacing matched rows whole."""
    current = store.read(name)
    if current is None:
        store.overwrite(source, name)
        return
    merged = merge_replace_all(current.select(*source.columns), source, keys).drop("action")
    store.overwrite(merged, name)
