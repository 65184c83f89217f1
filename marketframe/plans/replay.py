"""Rebuilding every table from captured API responses and daily bars alone."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.payloads import OK
from marketframe.operators import ingest, prices
from marketframe.operators.columns import filter_assets
from marketframe.plans import bronze, gold, silver
from marketframe.schemas import ASSET_COLUMNS, SILVER_PRICE_COLUMNS
from marketframe.sources.files import land_json, land_parquet
from marketframe.sources.tables import TableStore, new_load_id

RAW_BARS = "bronze.price_bars"
REJECTED = "quarantine.rejected_responses"

#: Where the documents of each endpoint are landed, and the raw table they go to.
ENDPOINTS = {
    "historical": ("forex_historical_data", bronze.RATES_HISTORY),
    "latest": ("forex_daily_data", bronze.RATES_DAILY),
}


def replay_captured_inputs(
    store: TableStore, responses: DataFrame, bars: DataFrame, landing: str, run_ts: dt.datetime
) -> dict:
    """Make the tables say what these inputs say, as after the loss of all landing files.

    Accepted responses become landing files again and take the usual way through
    the raw and cleaned tables; the closes of the listed assets come from the
    newest bar of each day.  Rejected responses are stored with their outcome,
    documents without a valid date in the quarantine.  Every table is replaced,
    so a second replay gives the same rows.
    """
    documents = store.stage(ingest.classified_documents(responses))
    accepted = F.col("outcome") == OK
    rejects = documents.where(~accepted).select("response_id", "endpoint", "request_date", "outcome")
    store.overwrite(rejects, REJECTED, load_id=new_load_id(run_ts))
    for endpoint, (folder, table) in ENDPOINTS.items():
        path = os.path.join(landing, folder)
        of_endpoint = documents.where(accepted & (F.col("endpoint") == endpoint))
        land_json(of_endpoint.select("date", "base", "results", "ingested_at"), path)
        bronze.ingest_raw(store, path, table, "json", "overwrite", run_ts, multi_line=False)
    land_parquet(filter_assets(bars, list(ASSET_COLUMNS), "ticker"), os.path.join(landing, "price_bars"))
    bronze.ingest_raw(
        store, os.path.join(landing, "price_bars"), RAW_BARS, "parquet", "overwrite", run_ts, schema=bars.schema
    )
    silver.rebuild_rates_from_history(store, run_ts)
    silver.merge_daily_rates(store, run_ts)
    closes = prices.prices_from_bars(store.read(RAW_BARS), run_ts)
    store.overwrite(closes.select(*SILVER_PRICE_COLUMNS), silver.PRICES, load_id=new_load_id(run_ts))
    return gold.refresh(store, run_ts)
