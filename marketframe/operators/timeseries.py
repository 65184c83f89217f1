"""Aligning rates with prices: same-day join, forward fill, as-of lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.schemas import PRICE_COLUMNS


def left_join_on_date(rates: DataFrame, wide: DataFrame) -> DataFrame:
    """Attach the same-day wide prices to every rate row.

    Every rate row stays exactly once (the wide side has one row per
    market_date); price-only dates vanish.  No strategy hint: the wide side
    is bounded by the calendar span, and adaptive execution turns the join
    into a broadcast once the measured size is under the threshold.
    """
    right = wide.withColumnRenamed("market_date", "exchange_date")
    return rates.join(right, "exchange_date", "left")


def forward_fill(
    df: DataFrame,
    columns: list[str] | None = None,
    partition_by: str = "currency",
    order_by: str = "exchange_date",
) -> DataFrame:
    """Carry each column's last non-NULL value forward within a partition.

    Columns fill independently, with no age limit; leading NULLs stay, no rows
    are added and other columns are untouched.  All columns share one window
    spec in one ``withColumns``, so Spark plans a single exchange, sort and
    window.
    """
    columns = columns or PRICE_COLUMNS
    w = (
        Window.partitionBy(partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


def enrich_rates(rates: DataFrame, wide: DataFrame) -> DataFrame:
    """Rates with the same-day prices, then carried along each currency."""
    return forward_fill(left_join_on_date(rates, wide))


def fill_series(
    df: DataFrame,
    order_by: str,
    columns: list[str],
    with_source_date: str | None = None,
) -> DataFrame:
    """Forward fill of a single series (one row per ``order_by`` value).

    A single series has no natural partition key, and a global window would
    pull it into one task.  This is a two-level scan instead: rows are filled
    within their year (a partitioned window), each year's last non-NULL
    values are carried into later years through a small per-year summary,
    and the carry fills what the year itself could not.
    ``with_source_date`` also returns, as ``price_date_<column>``, the
    ``order_by`` value a filled value of that column came from.
    """
    yr = F.year(order_by)
    d = F.col(order_by)
    w_in = (
        Window.partitionBy("_yr")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    base = df.withColumn("_yr", yr)
    filled = {}
    for c in columns:
        filled[c] = F.last(c, ignorenulls=True).over(w_in)
        filled[f"_src_{c}"] = F.last(F.when(F.col(c).isNotNull(), d), ignorenulls=True).over(w_in)
    inner = base.withColumns(filled)
    # Per year: last non-NULL value and its date per column (tiny: one row a year).
    summary = base.groupBy("_yr").agg(
        *[
            F.max_by(F.struct(F.col(c).alias("v"), d.alias("d")), F.when(F.col(c).isNotNull(), d)).alias(
                f"_y_{c}"
            )
            for c in columns
        ]
    )
    w_years = Window.orderBy("_yr").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "_yr",
        *[
            F.last(F.when(F.col(f"_y_{c}.d").isNotNull(), F.col(f"_y_{c}")), ignorenulls=True)
            .over(w_years)
            .alias(f"_c_{c}")
            for c in columns
        ],
    )
    joined = inner.join(carry, "_yr", "left")
    out = {}
    for c in columns:
        out[c] = F.coalesce(F.col(c), F.col(f"_c_{c}.v"))
        out[f"_src_{c}"] = F.coalesce(F.col(f"_src_{c}"), F.col(f"_c_{c}.d"))
    result = joined.withColumns(out)
    keep = [order_by, *columns]
    if with_source_date:
        keep.append(F.col(f"_src_{with_source_date}").alias(f"price_date_{with_source_date}"))
    return result.select(*[c for c in df.columns if c not in columns and c != order_by], *keep)


def calendar_filled_prices(wide: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every calendar day from the first to the last market_date, prices carried.

    Weekends and holidays get the last known value of each column; columns
    fill independently and stay NULL before their first value.
    """
    columns = columns or PRICE_COLUMNS
    span = wide.agg(F.min("market_date").alias("lo"), F.max("market_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    on_days = days.join(wide.withColumnRenamed("market_date", "day"), "day", "left")
    return fill_series(on_days, "day", columns).select("day", *columns)


def asof_prices(rates: DataFrame, wide: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each rate with the latest known price per column on or before its day.

    Unlike :func:`enrich_rates`, prices dated on days when the currency has
    no rate are seen.  Instead of a range join, prices are filled over a
    calendar that covers every rate day, and rates take the filled row of
    their own day with an equi-join.  ``price_date_gld`` tells which market
    day the gold price came from.
    """
    columns = columns or PRICE_COLUMNS
    # The calendar runs from the first price day to the last price or rate day.
    dates = wide.select(F.col("market_date").alias("d"), F.lit(True).alias("is_price")).unionByName(
        rates.select(F.col("exchange_date").alias("d"), F.lit(False).alias("is_price"))
    )
    span = dates.agg(
        F.min(F.when(F.col("is_price"), F.col("d"))).alias("lo"), F.max("d").alias("hi")
    )
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    on_days = days.join(wide.withColumnRenamed("market_date", "day"), "day", "left")
    filled = fill_series(on_days, "day", columns, with_source_date=columns[0]).withColumnRenamed(
        "day", "exchange_date"
    )
    return rates.select("exchange_date", "currency", "rate").join(
        filled, "exchange_date", "left"
    )


def carried_price_age(joined: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Days since each carried price was last seen on the currency's own rows.

    Input: rates with same-day prices (before the fill).  For every column,
    ``<column>_age_days`` = exchange_date minus the latest date on or before
    it where that column was present for the currency; NULL before the
    first one.  Large ages show prices carried across long gaps.
    """
    columns = columns or PRICE_COLUMNS
    w = (
        Window.partitionBy("currency")
        .orderBy("exchange_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    seen = {
        f"{c}_age_days": F.datediff(
            "exchange_date",
            F.last(F.when(F.col(c).isNotNull(), F.col("exchange_date")), ignorenulls=True).over(w),
        )
        for c in columns
    }
    return joined.select("currency", "exchange_date", *[v.alias(k) for k, v in seen.items()])
