"""Taking landing files back, as if they had never been delivered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.dates import month_of, parse_mixed_date
from marketframe.operators import prices, rates
from marketframe.plans import bronze, gold, silver
from marketframe.schemas import RATE_KEYS, SILVER_PRICE_COLUMNS, SILVER_RATE_COLUMNS
from marketframe.sources.tables import TableStore, new_load_id

RAW_RATES = {bronze.RATES_HISTORY: rates.HISTORICAL_MARK, bronze.RATES_DAILY: rates.DAILY_MARK}


def files_with_bad_dates(store: TableStore) -> DataFrame:
    """``file_path`` of the loaded rate files in which any document lacks a valid date."""
    raw = [table for name in RAW_RATES if (table := store.read(name)) is not None]
    bad = [rates.bad_date_rejects(table).select("file_path") for table in raw]
    none = store.spark.createDataFrame([], "file_path string")
    return none.union(bad[0]).union(bad[-1]).distinct() if bad else none


def withdraw_files(store: TableStore, files: DataFrame, run_ts: dt.datetime) -> dict:
    """Take the documents of some landing files back out of every table.

    ``files`` holds their ``file_path`` as the raw tables have it.  The files are
    remembered, so later loads skip them although they still lie in their
    folder.  Cleaned rates and prices then say what the remaining deliveries
    say, and the analysis table follows.  Files that no table holds, or that were
    withdrawn before, change nothing.

    The raw tables are corrected last: a run that was stopped finds the documents
    still there and does everything again.
    """
    tables = [name for name in (*RAW_RATES, bronze.PRICES) if store.exists(name)]
    held = {name: bronze.loaded_files(store, name) for name in tables}
    remembered = store.read(bronze.WITHDRAWN)
    asked = files.select("file_path").distinct()
    if remembered is not None:
        asked = asked.join(remembered, "file_path", "left_anti")
    for name in tables:
        # Each table's share is a load of its own, so nothing unknown is remembered.
        known = store.stage(asked.join(held[name], "file_path", "left_semi"))
        if not known.isEmpty():
            store.append(known, bronze.WITHDRAWN, new_load_id(run_ts))
    withdrawn = store.read(bronze.WITHDRAWN)
    if withdrawn is None:
        return {"written": 0, "status": "nothing to withdraw"}
    withdrawn = withdrawn.select("file_path").distinct()
    loads = {
        name: [row[0] for row in held[name].join(withdrawn, "file_path", "left_semi").select("load_id").distinct().collect()]
        for name in tables
    }
    if not any(loads.values()):
        return {"written": 0, "status": "nothing to withdraw"}
    if any(loads.get(name) for name in RAW_RATES):
        _correct_rates(store, withdrawn, run_ts)
    if loads.get(bronze.PRICES):
        _correct_prices(store, withdrawn, run_ts)
    for name in tables:
        _rewrite(store, name, held[name], withdrawn, loads[name], run_ts)
    return gold.refresh(store, run_ts)


def _correct_rates(store: TableStore, withdrawn: DataFrame, run_ts: dt.datetime) -> None:
    """Compute the months that withdrawn documents touch from all remaining ones."""
    raw = None
    for name, mark in RAW_RATES.items():
        if (table := store.read(name)) is not None:
            # The mark tells both kinds apart wherever their files were landed.
            part = table.select("file_path", "date", "base", "results", "ingested_at", F.lit(mark).alias("kind"))
            raw = part if raw is None else raw.unionByName(part)
    month = month_of(parse_mixed_date("date"))
    gone = raw.join(withdrawn, "file_path", "left_semi").select(month.alias("month")).where("month is not null")
    # At most one value per month of the calendar span.
    months = [row[0] for row in gone.distinct().collect()]
    left = raw.where(month.isin(months)).join(withdrawn, "file_path", "left_anti").withColumn("file_path", F.col("kind"))
    now = rates.merged_history_and_daily(left, run_ts)
    before = store.read(silver.RATES).where(F.col(silver.MONTH).isin(months))
    values = ["base_currency", "rate", "ingested_at"]
    old = before.select(*RATE_KEYS, F.struct(*values).alias("old"), F.col("processed_at").alias("old_time"))
    same = F.struct(*values).eqNullSafe(F.col("old"))
    corrected = now.join(old, RATE_KEYS, "left").withColumn(
        "processed_at", F.when(same, F.col("old_time")).otherwise(F.col("processed_at"))
    )
    store.replace_partitions(
        corrected.select(*SILVER_RATE_COLUMNS, month_of("exchange_date").alias(silver.MONTH)),
        silver.RATES,
        [silver.MONTH],
        [f"{silver.MONTH}={month}" for month in months],
    )


def _correct_prices(store: TableStore, withdrawn: DataFrame, run_ts: dt.datetime) -> None:
    left = store.read(bronze.PRICES).join(withdrawn, "file_path", "left_anti")
    store.overwrite(prices.clean_prices(left, run_ts).select(*SILVER_PRICE_COLUMNS), silver.PRICES)


def _rewrite(
    store: TableStore, name: str, held: DataFrame, withdrawn: DataFrame, loads: list[str], run_ts: dt.datetime
) -> None:
    """Write the loads that hold withdrawn files again without them, and record what is left."""
    if not loads:
        return
    raw, contents = store.read(name), {}
    for old in loads:
        of_load = F.col("load_id") == old
        contents[old] = (new := new_load_id(run_ts)), raw.where(of_load).join(withdrawn, "file_path", "left_anti")
        bronze.record_files(store, name, held.where(of_load).join(withdrawn, "file_path", "left_anti"), new)
    store.rewrite_loads(name, contents)
