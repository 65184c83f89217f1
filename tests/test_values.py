"""Jobs and queries over a few hand-made rows whose results are known."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from marketframe.operators import  rates
from marketframe.plans import gold, silver
from marketframe.plans import queries as q
from marketframe.plans.replay import REJECTED, replay_captured_inputs
from marketframe.sources.tables import TableStore


def day(text):
    return dt.date.fromisoformat(text)


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def body(date, **results):
    return json.dumps({"date": date, "base": "EUR", "results": results})


# Made-up API answers: id, endpoint, day asked for, time of the answer, status, body.
RESPONSES = [
    (1, "historical", day("2024-01-05"), at("2024-01-08T06:00"), 200, body("2024-01-05", USD=1.1)),
    (2, "historical", day("2024-01-05"), at("2024-01-09T06:00"), 200, body("2024-01-05", USD=1.2)),
    (3, "historical", day("2024-01-08"), at("2024-01-09T06:00"), 200, body("2024-01-08", USD=1.3)),
    (4, "historical", day("2024-01-08"), at("2024-01-10T06:00"), 503, None),
    (5, "latest", day("2024-01-08"), at("2024-01-08T07:00"), 200, body("2024-01-08", USD="1.4", CHF=0.9)),
    (6, "latest", day("2024-01-08"), at("2024-01-08T08:00"), 404, "gone"),
    (7, "latest", day("2024-01-09"), at("2024-01-09T08:00"), 200, body("2024-02-30", USD=7)),
    (8, "latest", day("2024-01-09"), at("2024-01-09T09:00"), 200, "{cut"),
    (9, "other", day("2024-01-09"), at("2024-01-09T09:00"), 200, body("2024-01-09", USD=8)),
]
# Made-up daily bars; one day was delivered twice, and two symbols are misspelt.
BARS = [
    ("GLD", "2024-01-05", 190.0, "2024-01-06T00:00"), ("GLD", "2024-01-05", 191.0, "2024-01-07T00:00"),
    ("GLD", "2023-12-05", 180.0, "2024-01-06T00:00"), ("GLD", "2023-12-08", 181.0, "2024-01-06T00:00"),
    ("^TNX", "2024-01-08", 4.0, "2024-01-09T00:00"), ("USO", "2024-01-08", None, "2024-01-09T00:00"),
    ("GLD ", "2024-01-09", 1.0, "2024-01-10T00:00"), ("uso", "2024-01-09", 1.0, "2024-01-10T00:00"),
]
SNAPSHOTS = [
    ("a", "2024-01-05", "EUR", {"USD": 1.0}, "2024-01-05T10:00:00Z"),
    ("a", "2024-01-06", "EUR", {"USD": 1.0}, "2024-01-08T10:00:00Z"),
    ("b", "2024-01-07", "EUR", {"USD": 1.0}, "2024-01-17T10:00:00Z"),
    ("b", "junk", "EUR", {"USD": 1.0}, "2024-01-17T10:00:00Z"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("raw"))
    bars = [(t, dt.datetime.fromisoformat(d), c, c, c, c, 5, at(i)) for t, d, c, i in BARS]
    tables = {
        "rate_responses": (
            RESPONSES,
            "response_id long, endpoint string, request_date date, fetched_at timestamp, status_code int, body string",
        ),
        "price_bars": (
            bars,
            "ticker string, Date timestamp_ntz, Open double, High double, Low double, Close double, Volume long, "
            "ingested_at timestamp",
        ),
        "rate_snapshots": (
            SNAPSHOTS, "file_path string, date string, base string, results map<string,double>, ingested_at string"
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def raw(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def rows(frame, *columns):
    return sorted((tuple(row) for row in frame.select(*columns).collect()), key=str)


def test_outcomes_per_day(spark, folder):
    found = rows(q.response_outcome_daily_query(spark, folder), "request_date", "endpoint", "outcome", "responses")
    assert (day("2024-01-05"), "historical", "ok", 2) in found
    assert (day("2024-01-08"), "historical", "temporary_error", 1) in found
    assert (day("2024-01-09"), "latest", "malformed_json", 1) in found
    assert len(found) == 8 and sum(row[3] for row in found) == len(RESPONSES)


def test_rejects_per_reason(spark, folder):
    assert rows(q.reject_report_query(spark, folder), "source", "reason", "rejects") == [
        ("rate_responses", "malformed_json", 1), ("rate_responses", "permanent_error", 1),
        ("rate_responses", "temporary_error", 1), ("rate_snapshots", "bad_date", 1),
    ]


def test_versions_of_a_rate(spark):
    deliveries = [(1, 1.0), (2, 1.0), (3, 2.0), (3, 1.5), (4, 1.0), (5, None), (5, None), (6, None), (7, 1.0)]
    table = [("USD", day("2024-01-05"), r, at(f"2024-02-0{k}")) for k, r in deliveries]
    table.append(("USD", day("2024-01-05"), 9.0, None))
    schema = "currency string, exchange_date date, rate double, ingested_at timestamp"
    found = rates.rate_versions(spark.createDataFrame(table[::-1], schema)).orderBy("version")
    begins = lambda column: F.dayofmonth(column)
    assert [tuple(r) for r in found.select("version", "rate", begins("valid_from"), begins("valid_to")).collect()] == [
        (1, 1.0, 1, 3), (2, 2.0, 3, 4), (3, 1.0, 4, 5), (4, None, 5, 7), (5, 1.0, 7, None),
    ]


def test_replay_from_captured_inputs(spark, folder, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    inputs = raw(spark, folder, "rate_responses"), raw(spark, folder, "price_bars")
    for run in ("2024-02-01", "2024-02-02"):
        replay_captured_inputs(store, *inputs, os.path.join(scratch_dir, "landing"), at(run))
        found = rows(store.read(gold.GOLD), "currency", "exchange_date", "rate", "gld", "us_10y_yield")
        # The latest answer wins over the historical one of its day.
        assert found == [
            ("CHF", day("2024-01-08"), 0.9, None, 4.0),
            ("USD", day("2024-01-05"), 1.2, 191.0, None), ("USD", day("2024-01-08"), 1.4, 191.0, 4.0),
        ]
    assert rows(store.read(REJECTED), "response_id") == [(4,), (6,), (8,)]
    assert {row["date"] for row in store.read(silver.RATE_REJECTS).collect()} == {"2024-02-30"}
