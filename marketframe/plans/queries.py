"""Named queries over a folder of raw input tables.

Each function takes a session and the folder holding the raw tables
(``rate_responses``, ``rate_snapshots``, ``macro_downloads``,
``price_bars``, one Parquet file or folder each) and returns a lazy
DataFrame; nothing is collected.  They compose the operators exactly as the
jobs do, without storing intermediate tables, so Catalyst optimises each
query end to end (column pruning and filters reach the Parquet scans).

Run-time columns (``processed_at``) take the query's start time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.dates import parse_mixed_date
from marketframe.operators import (
    hindsight,
    ingest,
    prices,
    rates,
    timeseries,
)
from marketframe.schemas import ASSET_COLUMNS
from marketframe.sources.inputs import read_input


# -- inputs -----------------------------------------------------------------

def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "rate_snapshots")


def _downloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "macro_downloads")


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "rate_responses")


def _bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "price_bars")


# -- shared building blocks -------------------------------------------------

def candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Typed long rate rows of every snapshot document (no deduplication)."""
    return rates.normalize_rates(_snapshots(spark, folder))


def latest_rates(spark: SparkSession, folder: str) -> DataFrame:
    """One rate per currency and day over all deliveries, with delivery counts."""
    return rates.latest_rate_per_key(candidates(spark, folder))


def silver_history(spark: SparkSession, folder: str, run_ts=None) -> DataFrame:
    """Cleaned rates rebuilt from the historical landing files only."""
    return rates.clean_rates(rates.historical_files(_snapshots(spark, folder)), run_ts)


def silver_rates(spark: SparkSession, folder: str, run_ts=None) -> DataFrame:
    """Cleaned rates: history rebuilt, then daily snapshots merged in.

    A matched key takes the daily rate only when it differs from the stored
    one; the daily rate wins whatever the ingestion times.  Computed in one
    pass over the snapshots (see ``rates.merged_history_and_daily``); the
    stored-table job applies the same rule with ``merge_changed_only``.
    """
    return rates.merged_history_and_daily(_snapshots(spark, folder), run_ts)


def silver_prices(spark: SparkSession, folder: str, run_ts=None) -> DataFrame:
    """Cleaned prices: one row per market day and asset, newest delivery."""
    return prices.clean_prices(_downloads(spark, folder), run_ts)


def wide_prices(spark: SparkSession, folder: str) -> DataFrame:
    """One row per market day with gld, uso, stoxx50e and us_10y_yield."""
    return prices.widen_prices(silver_prices(spark, folder))


def gold(spark: SparkSession, folder: str, run_ts=None) -> DataFrame:
    """The analysis table: each cleaned rate with carried asset prices."""
    r = silver_rates(spark, folder, run_ts).drop("processed_at")
    g = timeseries.enrich_rates(r, wide_prices(spark, folder))
    return g.select(
        "exchange_date",
        "base_currency",
        "currency",
        "rate",
        "ingested_at",
        F.current_timestamp().alias("processed_at") if run_ts is None else F.lit(run_ts).cast("timestamp").alias("processed_at"),
        *ASSET_COLUMNS.values(),
    )


def rate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day changes of the deduplicated rates."""
    return rates.daily_rate_changes(latest_rates(spark, folder))


# -- named queries ----------------------------------------------------------

def parse_mixed_date_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct date text of the snapshots and the day it denotes."""
    return (
        _snapshots(spark, folder)
        .select(F.col("date").alias("date_text"))
        .distinct()
        .withColumn("exchange_date", parse_mixed_date("date_text"))
    )


def explode_rates_query(spark: SparkSession, folder: str) -> DataFrame:
    """One row per map entry of every snapshot, text as delivered."""
    return rates.explode_rates(_snapshots(spark, folder))


def normalize_rates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Typed long rate rows of all documents with a valid date."""
    return candidates(spark, folder)


def latest_rate_per_key_query(spark: SparkSession, folder: str) -> DataFrame:
    """Newest delivered rate per currency and day, with delivery counts."""
    return latest_rates(spark, folder)


def normalize_prices_query(spark: SparkSession, folder: str) -> DataFrame:
    """Wide downloads unpivoted to one row per market day and asset."""
    return prices.normalize_prices(_downloads(spark, folder))


def silver_rates_history_query(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rates from all historical snapshots, newest delivery winning."""
    return silver_history(spark, folder)


def silver_rates_daily_query(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rates after merging the daily snapshots into the history."""
    return silver_rates(spark, folder)


def silver_prices_query(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned prices, one row per market day and asset."""
    return silver_prices(spark, folder)


def widen_prices_query(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned prices pivoted to one row per market day."""
    return wide_prices(spark, folder)


def left_join_on_date_query(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rates with the same-day wide prices, nothing carried."""
    r = silver_rates(spark, folder).drop("processed_at")
    return timeseries.left_join_on_date(r, wide_prices(spark, folder)).select(
        "exchange_date", "base_currency", "currency", "rate", "ingested_at",
        *ASSET_COLUMNS.values(),
    )


def forward_fill_prices_query(spark: SparkSession, folder: str) -> DataFrame:
    """Same-day prices carried forward along each currency's rows."""
    return timeseries.forward_fill(left_join_on_date_query(spark, folder))


def gold_full_build_query(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis table built from scratch."""
    return gold(spark, folder)


def asof_prices_for_rates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned rate with the latest price per asset on or before its day."""
    r = silver_rates(spark, folder)
    return timeseries.asof_prices(r, wide_prices(spark, folder)).select(
        "exchange_date", "currency", "rate", *ASSET_COLUMNS.values(), "price_date_gld"
    )


def calendar_filled_prices_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar day of the price span with the last known prices."""
    return timeseries.calendar_filled_prices(wide_prices(spark, folder))


def daily_rate_changes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Relative and log change of each currency's rate per observed day."""
    return rate_changes(spark, folder)


def monthly_rate_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly first, last, low, high and mean rate per currency."""
    return rates.monthly_rate_summary(latest_rates(spark, folder))


def cross_rates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rate between every ordered pair of currencies on each day."""
    return rates.cross_rates(latest_rates(spark, folder))


def rebase_rates_query(spark: SparkSession, folder: str, new_base: str = "USD") -> DataFrame:
    """Each day's rates re-expressed against ``new_base``."""
    return rates.rebase_rates(latest_rates(spark, folder), new_base)


def top_movers_query(spark: SparkSession, folder: str) -> DataFrame:
    """Five largest relative movers per day."""
    return rates.top_movers(rate_changes(spark, folder))


def rate_jump_flags_query(spark: SparkSession, folder: str, threshold: float = 0.10) -> DataFrame:
    """Zero rates and moves larger than ``threshold``."""
    return rates.rate_jump_flags(rate_changes(spark, folder), threshold)


def rate_revision_history_query(spark: SparkSession, folder: str) -> DataFrame:
    """Currency-days delivered with different rates, and their spread."""
    return rates.rate_revision_history(candidates(spark, folder))


def new_currency_first_seen_query(spark: SparkSession, folder: str) -> DataFrame:
    """When each currency code first and last appears in the deliveries."""
    return rates.new_currency_first_seen(candidates(spark, folder))


def currency_coverage_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per currency: quoted span, days present and days missing inside it."""
    return (
        latest_rates(spark, folder)
        .groupBy("currency")
        .agg(
            F.min("exchange_date").alias("first_date"),
            F.max("exchange_date").alias("last_date"),
            F.count(F.lit(1)).alias("days_present"),
        )
        .withColumn(
            "days_missing",
            (F.datediff("last_date", "first_date") + 1 - F.col("days_present")).cast("bigint"),
        )
    )


def rate_calendar_gaps_query(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive days without a rate inside each currency's span."""
    ch = rate_changes(spark, folder)
    gap = F.datediff("exchange_date", "prev_date") - 1
    return ch.where(gap > 0).select(
        "currency",
        F.date_add("prev_date", 1).alias("gap_start"),
        F.date_sub("exchange_date", 1).alias("gap_end"),
        gap.cast("int").alias("gap_days"),
    )


def backfill_calendar_query(
    spark: SparkSession, folder: str, as_of: str = "2025-01-01", days: int = 14
) -> DataFrame:
    """Days a backfill before ``as_of`` must request, per base currency."""
    return ingest.backfill_calendar(_snapshots(spark, folder), as_of, days)


def backfill_missing_dates_query(
    spark: SparkSession, folder: str, as_of=None, days: int = 14
) -> DataFrame:
    """Backfill-window days with no stored rate of any currency."""
    lr = latest_rates(spark, folder)
    if as_of is None:
        as_of_col = F.date_add(lr.select(F.max("exchange_date")).scalar(), 1)
    else:
        as_of_col = F.lit(as_of).cast("date")
    window = spark.range(1).select(
        F.explode(ingest.backfill_days(as_of_col, days)).alias("request_date")
    )
    stored = lr.select(F.col("exchange_date").alias("request_date")).distinct()
    return window.join(stored, "request_date", "left_anti").withColumn(
        "request_text", F.date_format("request_date", "yyyy-MM-dd")
    )


def triage_responses_query(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every captured API response."""
    return ingest.triage_responses(_responses(spark, folder))


def validate_payloads_query(spark: SparkSession, folder: str) -> DataFrame:
    """Typed valid documents and rejects with a reason."""
    return ingest.validate_payloads(_responses(spark, folder))


def resolve_date_alias_query(spark: SparkSession, folder: str) -> DataFrame:
    """Where each JSON object payload takes its date from."""
    return ingest.resolve_date_alias(_responses(spark, folder))


def response_outcome_daily_query(spark: SparkSession, folder: str) -> DataFrame:
    """API outcomes per request day and endpoint."""
    return ingest.response_outcome_daily(_responses(spark, folder))


def reject_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected input per source and reason."""
    resp = (
        ingest.triage_responses(_responses(spark, folder))
        .where(F.col("outcome") != F.lit("ok"))
        .groupBy(F.lit("rate_responses").alias("source"), F.col("outcome").alias("reason"))
        .agg(F.count(F.lit(1)).alias("rejects"))
    )
    snaps = (
        rates.bad_date_rejects(_snapshots(spark, folder))
        .groupBy(F.lit("rate_snapshots").alias("source"), "reason")
        .agg(F.count(F.lit(1)).alias("rejects"))
    )
    return resp.unionByName(snaps)


def land_daily_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted latest-rate responses as snapshot documents."""
    docs = ingest.accepted_documents(
        _responses(spark, folder).where(F.col("endpoint") == F.lit("latest"))
    )
    return docs.select("response_id", "request_date", "date", "base", "results", "ingested_at")


def land_historical_documents(
    spark: SparkSession, folder: str, as_of=None, days: int = 14
) -> DataFrame:
    """One backfill snapshot per window day, from historical responses."""
    return ingest.historical_backfill(_responses(spark, folder), as_of, days)


def land_macro_rows(
    spark: SparkSession, folder: str, as_of=None, run_ts=None
) -> DataFrame:
    """One month of closes of the listed assets, one wide row per day."""
    return prices.close_prices_for_landing(_bars(spark, folder), None, as_of, run_ts)


def latest_bar_per_day_query(spark: SparkSession, folder: str) -> DataFrame:
    """Newest bar per ticker and market day."""
    return prices.latest_bar_per_day(_bars(spark, folder))


def ticker_daily_returns_query(spark: SparkSession, folder: str) -> DataFrame:
    """Close-to-close daily return of every ticker."""
    return prices.ticker_daily_returns(prices.latest_bar_per_day(_bars(spark, folder)))


def asset_monthly_returns_query(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end value and month-over-month return of each listed asset."""
    wide = wide_prices(spark, folder)
    long = wide.select(
        "market_date",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("asset"), F.col(c).alias("value"))
                    for c in ASSET_COLUMNS.values()
                ]
            )
        ).alias("p"),
    ).select("market_date", "p.asset", "p.value").where(F.col("value").isNotNull())
    month_end = long.groupBy("asset", F.date_format("market_date", "yyyy-MM").alias("month")).agg(
        F.max_by(F.struct("market_date", "value"), "market_date").alias("e")
    ).select(
        "asset",
        "month",
        F.col("e.market_date").alias("month_end_date"),
        F.col("e.value").alias("month_end_value"),
    )
    prev = month_end.select(
        "asset",
        F.date_format(
            F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), 1), "yyyy-MM"
        ).alias("month"),
        F.col("month_end_value").alias("prev_value"),
    )
    out = month_end.join(prev, ["asset", "month"], "left")
    return out.select(
        "asset",
        "month",
        "month_end_date",
        "month_end_value",
        "prev_value",
        F.when(F.col("prev_value") != 0, F.col("month_end_value") / F.col("prev_value") - 1).alias(
            "monthly_return"
        ),
    )


def approx_distinct_currencies_per_month_query(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct currency codes per month (HyperLogLog++)."""
    return (
        candidates(spark, folder)
        .groupBy(F.date_format("exchange_date", "yyyy-MM").alias("month"))
        .agg(F.approx_count_distinct("currency", 0.01).alias("currencies"))
    )


def gold_price_gaps_query(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days without a close in the cleaned prices, with their cause."""
    return prices.price_gaps(silver_prices(spark, folder))


def carried_price_age_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many days old each carried price is, per currency and day."""
    r = silver_rates(spark, folder).drop("processed_at")
    return timeseries.carried_price_age(timeseries.left_join_on_date(r, wide_prices(spark, folder)))


def rate_rejects_by_file_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rate documents per landing file and reason."""
    return (
        rates.bad_date_rejects(_snapshots(spark, folder))
        .groupBy("file_path", "reason")
        .agg(
            F.count(F.lit(1)).alias("rejects"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def backtest_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of each rate and of the asset prices on its day, and the rate that followed."""
    deliveries = prices.normalize_prices(_downloads(spark, folder))
    return hindsight.backtest_table(candidates(spark, folder), deliveries, latest_rates(spark, folder))


def asset_prices_in_currency_query(spark: SparkSession, folder: str) -> DataFrame:
    """Gold, oil and the equity index priced in every currency on every day."""
    return prices.prices_in_currencies(asof_prices_for_rates_query(spark, folder))
