"""The analysis table follows the cleaned tables; streams and wrong paths lose nothing."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from marketframe.functions.dates import parse_mixed_date
from marketframe.plans import gold, silver
from marketframe.schemas import GOLD_COLUMNS
from marketframe.sources.tables import TableStore

DAY = dt.date(2024, 1, 1)
NOW = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _store_silver(store, rates, prices):
    rate_rows = [(DAY + dt.timedelta(d), "EUR", c, r, NOW, NOW) for d, c, r in rates]
    price_rows = [(DAY + dt.timedelta(d), a, v, NOW, NOW) for d, a, v in prices]
    frame = store.spark.createDataFrame(
        rate_rows,
        "exchange_date date, base_currency string, currency string, rate double, "
        "ingested_at timestamp, processed_at timestamp",
    )
    store.overwrite(frame, silver.RATES)
    store.overwrite(
        store.spark.createDataFrame(
            price_rows, "market_date date, asset string, value double, ingested_at timestamp, processed_at timestamp"
        ),
        silver.PRICES,
    )


def _values(frame):
    columns = [c for c in GOLD_COLUMNS if c != "processed_at"]
    return sorted(map(str, frame.select(*columns).collect()))


def test_refresh_equals_a_rebuild_after_any_change(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    rates = [(d, c, 1.0 + d) for d in range(40) for c in ("USD", "CHF")]
    prices = [(0, "GLD", 10.0), (20, "GLD", 11.0)]
    _store_silver(store, rates, prices)
    gold.refresh(store, NOW)
    changes = [
        (rates[1:], prices),  # a withdrawn row
        (rates[1:] + [(50, "JPY", 3.0)], prices),  # a new currency
        (rates[1:] + [(50, "JPY", 3.0)], [*prices, (5, "GLD", 12.0)]),  # a late price
    ]
    for step, (now_rates, now_prices) in enumerate(changes):
        _store_silver(store, now_rates, now_prices)
        # Each run is stamped earlier than the one before.
        assert gold.refresh(store, NOW - dt.timedelta(days=step + 1))["written"] > 0
        full = gold.build_gold(
            store.read(silver.RATES).select(*silver.SILVER_RATE_COLUMNS), store.read(silver.PRICES), NOW
        )
        assert _values(store.read(gold.GOLD)) == _values(full)
        load = store.current_load(gold.GOLD)
        assert gold.refresh(store, NOW)["written"] == 0
        assert store.current_load(gold.GOLD) == load


def _land(folder, name, currency):
    # A made-up snapshot document.
    os.makedirs(folder, exist_ok=True)
    document = {"date": "2024-01-05", "base": "EUR", "results": {currency: 1.5}, "ingested_at": "2024-01-05T10:00:00Z"}
    with open(os.path.join(folder, name), "w") as out:
        json.dump([document], out)


def test_dates_ignore_any_white_space(spark):
    frame = spark.createDataFrame([("\t2024-01-05\n",), ("\n2024-01-05T23:30:00-05:00 ",)], "d string")
    assert [row[0] for row in frame.select(parse_mixed_date("d")).collect()] == [dt.date(2024, 1, 5), dt.date(2024, 1, 6)]
