"""Price downloads and daily bars -> cleaned long prices -> wide price rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.columns import cast_columns, filter_assets, stamp_processed_at
from marketframe.operators.common import calendar_date, latest_by, run_time
from marketframe.schemas import ASSET_COLUMNS, DOWNLOAD_COLUMNS


def normalize_prices(
    downloads: DataFrame, columns: dict[str, str] | None = None
) -> DataFrame:
    """Unpivot wide downloads into (market_date, asset, value, ingested_at).

    Every input row gives one row per asset in ``columns`` (ticker -> download
    column), NULL values kept; there is no deduplication.  ``unpivot`` is a
    narrow Expand, so this step never shuffles.
    """
    columns = columns or DOWNLOAD_COLUMNS
    wide = downloads.select(
        calendar_date(downloads, "Date").alias("market_date"),
        "ingested_at",
        *[F.col(f"`{c}`").alias(t) for t, c in columns.items()],
    )
    return cast_columns(wide, dict.fromkeys(columns, "double")).unpivot(
        ["market_date", "ingested_at"], list(columns), "asset", "value"
    ).select("market_date", "asset", "value", "ingested_at")


def latest_price_per_key(prices: DataFrame) -> DataFrame:
    """Keep the newest delivery per (market_date, asset).

    The latest ``ingested_at`` wins even when its value is NULL (a newer NULL
    replaces an older price); ties go to a non-NULL value, then the larger
    one.  NULL ingestion times rank last.
    """
    ts, v = F.col("ingested_at"), F.col("value")
    return (
        prices.groupBy("market_date", "asset")
        .agg(latest_by([ts.isNotNull(), ts, v.isNotNull(), v], [v, ts]).alias("w"))
        .select(
            "market_date",
            "asset",
            F.col("w.p.value").alias("value"),
            F.col("w.p.ingested_at").alias("ingested_at"),
        )
    )


def clean_prices(downloads: DataFrame, run_ts=None) -> DataFrame:
    """Cleaned prices: one row per (market_date, asset), newest delivery."""
    return stamp_processed_at(latest_price_per_key(normalize_prices(downloads)), run_ts)


def widen_prices(prices: DataFrame, assets: dict[str, str] | None = None) -> DataFrame:
    """One row per market_date with a named column per listed asset.

    Only listed assets count (matched exactly), so a day holding only other
    assets gives no row.  The pivot values are fixed, so this is a single
    hash aggregation with map-side combine and no extra job to find them.
    """
    assets = assets or ASSET_COLUMNS
    listed = filter_assets(prices, list(assets))
    return listed.groupBy("market_date").agg(
        *[
            F.max(F.when(F.col("asset") == F.lit(t), F.col("value"))).alias(c)
            for t, c in assets.items()
        ]
    )


def latest_bar_per_day(bars: DataFrame) -> DataFrame:
    """Newest bar per (ticker, market day); tickers compare exactly.

    Ties on ``ingested_at``: non-NULL Close first, then larger Close, then
    larger Volume (NULL last).  Aggregated map-side, so a ticker that holds a
    large share of all bars is combined before the shuffle.
    """
    ts, c, vol = F.col("ingested_at"), F.col("Close"), F.col("Volume")
    payload = [F.col(n) for n in ("Open", "High", "Low", "Close", "Volume", "ingested_at")]
    return (
        bars.withColumn("market_date", calendar_date(bars, "Date"))
        .groupBy("ticker", "market_date")
        .agg(
            latest_by(
                [ts.isNotNull(), ts, c.isNotNull(), c, vol.isNotNull(), vol], payload
            ).alias("w")
        )
        .select(
            "ticker",
            "market_date",
            *[F.col(f"w.p.{n}").alias(n) for n in ("Open", "High", "Low", "Close", "Volume", "ingested_at")],
        )
    )


def ticker_daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close return of each ticker against its previous market day."""
    w = Window.partitionBy("ticker").orderBy("market_date")
    out = bars.select(
        "ticker",
        "market_date",
        F.col("Close").alias("close"),
        F.lag("market_date").over(w).alias("prev_date"),
        F.lag("Close").over(w).alias("prev_close"),
    )
    return out.withColumn(
        "daily_return",
        F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1),
    )


def close_prices_for_landing(
    bars: DataFrame,
    tickers: dict[str, str] | None = None,
    as_of=None,
    run_ts=None,
) -> DataFrame:
    """One month of closes of the listed tickers, one wide row per market day.

    Keeps bars of ``tickers`` (matched exactly) dated after ``as_of`` minus
    one calendar month and on or before ``as_of`` (default: the latest bar
    date of those tickers).  The newest bar per (ticker, day) supplies the
    close.  Columns: Date (zone-less midnight), one column per ticker named
    in ``tickers``, ingested_at = ``run_ts``.
    """
    tickers = tickers or DOWNLOAD_COLUMNS
    listed = bars.where(F.col("ticker").isin(list(tickers)))
    day = calendar_date(listed, "Date")
    listed = listed.withColumn("_day", day)
    if as_of is None:
        # Scalar subquery: one value, planned by Spark, no join.
        as_of_col = listed.select(F.max("_day")).scalar()
    else:
        as_of_col = F.lit(as_of).cast("date")
    kept = listed.where(
        (F.col("_day") > F.add_months(as_of_col, -1)) & (F.col("_day") <= as_of_col)
    )
    ts, c = F.col("ingested_at"), F.col("Close")
    winners = kept.groupBy("ticker", "_day").agg(
        latest_by([ts.isNotNull(), ts, c.isNotNull(), c], [c]).alias("w")
    )
    wide = winners.groupBy("_day").agg(
        *[
            F.max(F.when(F.col("ticker") == F.lit(t), F.col("w.p.Close"))).alias(n)
            for t, n in tickers.items()
        ]
    )
    return wide.select(
        F.col("_day").cast("timestamp_ntz").alias("Date"),
        *list(tickers.values()),
        run_time(run_ts).alias("ingested_at"),
    )


def prices_from_bars(bars: DataFrame, run_ts=None) -> DataFrame:
    """Cleaned price rows of the listed assets from daily bars, the newest bar per day winning."""
    latest = latest_bar_per_day(filter_assets(bars, list(ASSET_COLUMNS), "ticker"))
    return latest.select(
        "market_date",
        F.col("ticker").alias("asset"),
        F.col("Close").alias("value"),
        "ingested_at",
        run_time(run_ts).alias("processed_at"),
    )


def price_gaps(prices: DataFrame, assets: list[str] | None = None) -> DataFrame:
    """Runs of calendar days without a close, per asset, and what causes them.

    The span reaches from the first to the last market day of any asset.  A day
    in it lacks a close if the asset has no row or a NULL value.  A run with a
    weekday without any row is a 'missing_download'; otherwise one with a NULL
    value is a 'holiday', and the rest are a 'weekend'.
    """
    assets = assets or list(ASSET_COLUMNS)
    span = prices.agg(F.min("market_date").alias("first"), F.max("market_date").alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("market_date")).select(
        "market_date", F.explode(F.array(*map(F.lit, assets))).alias("asset")
    )
    rows = prices.select("market_date", "asset", "value", F.lit(True).alias("has_row"))
    open_days = days.join(rows, ["market_date", "asset"], "left").where(F.col("value").isNull())
    # Consecutive days keep the same distance from their row number.
    number = F.row_number().over(Window.partitionBy("asset").orderBy("market_date"))
    missing = F.col("has_row").isNull() & (F.weekday("market_date") < 5)
    return (
        open_days.withColumn("_run", F.date_sub("market_date", number))
        .groupBy("asset", "_run")
        .agg(
            F.min("market_date").alias("gap_start"),
            F.max("market_date").alias("gap_end"),
            F.count("*").cast("int").alias("gap_days"),
            F.count("has_row").cast("int").alias("null_days"),
            F.count_if(missing).cast("int").alias("missing_weekdays"),
        )
        .drop("_run")
        .withColumn(
            "cause",
            F.when(F.col("missing_weekdays") > 0, "missing_download")
            .when(F.col("null_days") > 0, "holiday")
            .otherwise("weekend"),
        )
    )


def prices_in_currencies(rates: DataFrame) -> DataFrame:
    """Gold, oil and the equity index in every currency of a day, and in euros.

    Input: rates per euro with that day's asset prices, gold and oil in dollars.
    A price is NULL if the asset price or a rate of the day that it needs is
    missing, NaN or not above zero.  A day's rates, at most one per currency,
    are handled as one list, so no day is joined with itself.
    """
    usable = lambda c: F.when((c > 0) & ~F.isnan(c), c)
    days = rates.groupBy("exchange_date").agg(
        *[usable(F.max(c)).alias(f"_{c}") for c in ("gld", "uso", "stoxx50e")],
        usable(F.max(F.when(F.col("currency") == "USD", F.col("rate")))).alias("_usd"),
        F.collect_list(F.when(~F.col("currency").eqNullSafe("EUR"), F.struct("currency", "rate"))).alias("quoted"),
    )
    euro = F.array(F.struct(F.lit("EUR").alias("currency"), F.lit(1.0).alias("rate")))
    rate = usable(F.col("quote.rate"))
    return days.select("*", F.explode(F.concat("quoted", euro)).alias("quote")).select(
        "exchange_date",
        "quote.currency",
        (F.col("_gld") * rate / F.col("_usd")).alias("gld"),
        (F.col("_uso") * rate / F.col("_usd")).alias("uso"),
        (F.col("_stoxx50e") * rate).alias("stoxx50e"),
    )
