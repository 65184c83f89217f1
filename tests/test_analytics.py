"""Analytics and approximations against brute-force pandas/numpy versions."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from marketframe.plans import queries as q


@pytest.fixture(scope="module")
def folder(sf01):
    return sf01


def _pdf(df):
    return pd.DataFrame([r.asDict() for r in df.collect()])


def test_approx_distinct_within_five_percent(spark, folder):
    got = {r.month: r.currencies for r in q.approx_distinct_currencies_per_month_query(spark, folder).collect()}
    exact = {
        r.month: r.n
        for r in q.candidates(spark, folder)
        .groupBy(F.date_format("exchange_date", "yyyy-MM").alias("month"))
        .agg(F.count_distinct("currency").alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
