"""What was known on a day: the latest value among deliveries made by then.

A value is current from the day it was delivered until a newer delivery of the
same market day replaces it.  Asking each day for the newest current value is a
join of days with periods.  To keep it an equality join, each period is cut into
aligned blocks of 1, 2, 4, ... days, at most two of each length, and a day looks
up the one block of each length that it lies in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.rates import rate_versions
from marketframe.schemas import ASSET_COLUMNS

#: Block lengths, as powers of two; together they reach past the year 9999.
LENGTHS = 23


def _utc_day(instant: Column) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_seconds(instant) / 86400).cast("int")


def latest_known(versions: DataFrame, wanted: DataFrame) -> DataFrame:
    """``series, as_of, day, value``: the newest non-NULL value known on each wanted day.

    ``versions`` has ``series, day, value, valid_from, valid_to``; ``wanted`` has
    distinct ``series, as_of``.  A version counts on days from ``day`` and from the
    UTC day of ``valid_from`` on, until the one of ``valid_to``.  Days on which
    nothing was known give no row.
    """
    lengths = F.explode(F.sequence(F.lit(0), F.lit(LENGTHS - 1))).alias("length")
    periods = versions.where("value IS NOT NULL").select(
        "series",
        F.struct("day", "value").alias("known"),
        F.greatest(_utc_day(F.col("valid_from")), F.unix_date("day")).alias("start"),
        F.coalesce(_utc_day(F.col("valid_to")), F.lit(1 << (LENGTHS - 1))).alias("stop"),
    )
    # The whole blocks of a length within the period are low .. high - 1.  Only an
    # odd first and an even last one are not covered by a block twice as long.
    blocks = (
        periods.where("start < stop")
        .select("*", lengths)
        .withColumn("low", F.expr("shiftright(start + shiftleft(1, length) - 1, length)"))
        .withColumn("high", F.expr("shiftright(stop, length)"))
        .where("low < high")
        .select(
            "series",
            "length",
            F.explode(F.expr("array_compact(array(IF(low & 1 = 1, low, NULL), IF(high & 1 = 1, high - 1, NULL)))")).alias(
                "block"
            ),
            "known",
        )
        .groupBy("series", "length", "block")
        .agg(F.max("known").alias("known"))
    )
    return (
        wanted.select("series", "as_of", lengths)
        .withColumn("block", F.expr("shiftright(unix_date(as_of), length)"))
        .join(blocks, ["series", "length", "block"])
        .groupBy("series", "as_of")
        .agg(F.max("known").alias("known"))
        .select("series", "as_of", "known.day", "known.value")
    )


def backtest_table(candidates: DataFrame, prices: DataFrame, latest: DataFrame) -> DataFrame:
    """Per currency and day, what was known then and the rate that followed.

    ``candidates`` and ``prices`` hold every delivery of a rate or price, ``latest``
    one rate per currency and day.  ``known_rate`` (of ``known_rate_date``) and the
    prices use only deliveries made by the end of ``exchange_date`` in UTC;
    ``next_date`` and ``next_rate`` are the currency's next row, with hindsight.
    """
    in_time = Window.partitionBy("currency").orderBy("exchange_date")
    days = latest.select(
        "currency",
        "exchange_date",
        F.lead("exchange_date").over(in_time).alias("next_date"),
        F.lead("rate").over(in_time).alias("next_rate"),
    )
    names = {"currency": "series", "exchange_date": "day", "rate": "value"}
    known = latest_known(
        rate_versions(candidates).withColumnsRenamed(names),
        latest.select(F.col("currency").alias("series"), F.col("exchange_date").alias("as_of")),
    ).toDF("currency", "exchange_date", "known_rate_date", "known_rate")

    deliveries = prices.where(F.col("asset").isin(list(ASSET_COLUMNS))).select(
        F.col("asset").alias("currency"), F.col("market_date").alias("exchange_date"), F.col("value").alias("rate"), "ingested_at"
    )
    assets = F.explode(F.array(*map(F.lit, ASSET_COLUMNS))).alias("series")
    priced = (
        latest_known(
            rate_versions(deliveries).withColumnsRenamed(names),
            latest.select(F.col("exchange_date").alias("as_of")).distinct().select(assets, "as_of"),
        )
        .groupBy(F.col("as_of").alias("exchange_date"))
        .agg(*[F.max(F.when(F.col("series") == asset, F.col("value"))).alias(c) for asset, c in ASSET_COLUMNS.items()])
    )
    return (
        days.join(known, ["currency", "exchange_date"], "left")
        .join(priced, "exchange_date", "left")
        .select(
            "currency", "exchange_date", "known_rate", "known_rate_date", *ASSET_COLUMNS.values(), "next_date", "next_rate"
        )
    )
