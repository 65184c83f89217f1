"""Merge cases: equal, changed, new, target-only, NULLs, duplicates, empty."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from marketframe.operators.merge import merge_changed_only, merge_replace_all

SCHEMA = "base_currency string, exchange_date date, currency string, rate double, ingested_at timestamp"
D = dt.date(2024, 1, 5)
T0, T1 = dt.datetime(2024, 1, 5, 6), dt.datetime(2024, 1, 6, 6)
RUN = dt.datetime(2024, 1, 7, 0, 0)

TARGET = [
    ("EUR", D, "EQ", 1.0, T0),
    ("EUR", D, "CH", 1.0, T0),
    ("EUR", D, "TO", 1.0, T0),
    ("EUR", D, "TN", None, T0),
    ("EUR", D, "SN", 1.0, T0),
    ("EUR", None, "NK", 1.0, T0),
]
SOURCE = [
    ("XXX", D, "EQ", 1.0, T1),
    ("XXX", D, "CH", 2.0, T1),
    ("XXX", D, "NW", 3.0, T1),
    ("XXX", D, "TN", 5.0, T1),
    ("XXX", D, "SN", None, T1),
    ("XXX", None, "NK", 9.0, T1),
]


def _rows(df):
    return {(r.currency, r.exchange_date): r for r in df.collect()}


def test_merge_changed_only_cases(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame(SOURCE, SCHEMA)
    out = merge_changed_only(t, s, ["currency", "exchange_date"], run_ts=RUN)
    rows = list(out.collect())
    got = _rows(out)
    assert got[("EQ", D)].action == "unchanged" and got[("EQ", D)].processed_at is None
    ch = got[("CH", D)]
    assert (ch.action, ch.rate, ch.base_currency, ch.ingested_at, ch.processed_at) == (
        "updated", 2.0, "EUR", T0, RUN,
    )
    assert got[("TO", D)].action == "target_only"
    nw = got[("NW", D)]
    assert (nw.action, nw.rate, nw.base_currency, nw.processed_at) == ("inserted", 3.0, "XXX", RUN)
    assert got[("TN", D)].action == "unchanged" and got[("TN", D)].rate is None
    assert got[("SN", D)].action == "unchanged" and got[("SN", D)].rate == 1.0
    # NULL keys never match: both rows survive.
    nk = [r for r in rows if r.currency == "NK"]
    assert sorted(r.action for r in nk) == ["inserted", "target_only"]
    assert len(rows) == 8


def test_null_safe_option_updates_null_sides(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame(SOURCE, SCHEMA)
    got = _rows(merge_changed_only(t, s, ["currency", "exchange_date"], run_ts=RUN, null_safe=True))
    assert got[("TN", D)].action == "updated" and got[("TN", D)].rate == 5.0
    assert got[("SN", D)].action == "updated" and got[("SN", D)].rate is None


def test_merge_replace_all_cases(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame(SOURCE, SCHEMA)
    got = _rows(merge_replace_all(t, s, ["currency", "exchange_date"]))
    sn = got[("SN", D)]
    assert (sn.action, sn.rate, sn.base_currency, sn.ingested_at) == ("replaced", None, "XXX", T1)
    assert got[("TO", D)].action == "target_only"
    assert got[("NW", D)].action == "inserted"


def test_duplicate_source_keys_fail(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame(SOURCE + [("XXX", D, "CH", 7.0, T1)], SCHEMA)
    for fn in (merge_changed_only, merge_replace_all):
        with pytest.raises((PySparkException, Py4JJavaError)):
            fn(t, s, ["currency", "exchange_date"]).collect()


def test_empty_source_changes_nothing(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame([], SCHEMA)
    got = merge_changed_only(t, s, ["currency", "exchange_date"], run_ts=RUN)
    assert sorted(r.action for r in got.collect()) == ["target_only"] * 6
    got = merge_replace_all(t, s, ["currency", "exchange_date"])
    assert sorted((r.currency, r.rate) for r in got.collect() if r.rate is not None) == sorted(
        (c, r) for _, _, c, r, _ in TARGET if r is not None
    )


def test_one_pass_merge_equals_clean_then_merge(spark, odd):
    import os

    from marketframe.operators import rates

    snaps = spark.read.parquet(os.path.join(odd, "rate_snapshots.parquet"))
    run = dt.datetime(2025, 1, 1)
    target = rates.clean_rates(rates.historical_files(snaps), run)
    source = rates.clean_rates(rates.daily_files(snaps), run)
    two_step = merge_changed_only(target, source, ["currency", "exchange_date"], run_ts=run).drop("action")
    one_pass = rates.merged_history_and_daily(snaps, run)
    cols = two_step.columns
    assert one_pass.select(*cols).exceptAll(two_step).isEmpty()
    assert two_step.exceptAll(one_pass.select(*cols)).isEmpty()
