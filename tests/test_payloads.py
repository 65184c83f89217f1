"""Response triage and payload validation on hand-made responses."""

from __future__ import annotations

import datetime as dt

from marketframe.operators import ingest

# Made-up API responses for the test: (status, body, expected outcome).
RESPONSES = [
    (200, '{"date":"2024-01-05","base":"EUR","results":{"USD":1.1}}', "ok"),
    (200, '{"updated":"2024-01-05 10:00:00","base":"EUR","results":{"USD":"1.1"},"ms":4}', "ok"),
    (200, '{"date":"2024-01-05","base":"EUR","results":{}}', "ok"),
    (200, '{"date":"2024-01-05","results":{"USD":1.1}}', "invalid_schema"),
    (200, '{"date":"2024-01-05","base":5,"results":{"USD":1.1}}', "invalid_schema"),
    (200, '{"date":"2024-01-05","base":"EUR","results":{"USD":null}}', "invalid_schema"),
    (200, '{"date":null,"updated":"2024-01-05","base":"EUR","results":{}}', "invalid_schema"),
    (200, '{"date":"2024-01-05","base":"EUR","results":{"USD":"abc"}}', "invalid_schema"),
    (200, '{"date":"2024-01-05","base":"EUR","results":{"USD":true}}', "invalid_schema"),
    (200, '{"date":"2024-01-05","base":"EUR","results":[1]}', "invalid_schema"),
    (200, '"just text"', "invalid_schema"),
    (200, "{oops", "malformed_json"),
    (200, "", "malformed_json"),
    (200, None, "malformed_json"),
    (200, '{"date":"2024-01-05","base":"EUR","results":{}} trailing', "malformed_json"),
    (200, '\n{"date":"2024-01-05","base":"EUR","results":{"USD":1.1}}\n', "ok"),
    (200, '{"date":"2024-01-05","base":"EUR","results":{}}}', "malformed_json"),
    (200, '{"date":"2024-01-05","base":"EUR","results":{}} {}', "malformed_json"),
    (200, "12 34", "malformed_json"),
    (200, '{"date":"2024-01-05","base":"EUR","results":{"USD":"1.5d"}}', "invalid_schema"),
    (200, "<html><body>Bad gateway</body></html>", "malformed_json"),
    (404, '{"date":"2024-01-05","base":"EUR","results":{"USD":1.1}}', "permanent_error"),
    (503, "anything", "temporary_error"),
    (None, None, "temporary_error"),
]


def _frame(spark):
    rows = [
        (i, "historical", dt.date(2024, 1, 5), dt.datetime(2024, 1, 6, 6, 0), s, b)
        for i, (s, b, _) in enumerate(RESPONSES)
    ]
    return spark.createDataFrame(
        rows,
        "response_id long, endpoint string, request_date date, fetched_at timestamp, "
        "status_code int, body string",
    )


def test_triage_outcomes(spark):
    got = {r.response_id: r.outcome for r in ingest.triage_responses(_frame(spark)).collect()}
    assert got == {i: o for i, (_, _, o) in enumerate(RESPONSES)}


def test_validated_documents(spark):
    rows = {r.response_id: r for r in ingest.validate_payloads(_frame(spark)).collect()}
    assert rows[0].reason is None and rows[0].results == {"USD": 1.1}
    assert rows[1].date == "2024-01-05 10:00:00" and rows[1].results == {"USD": 1.1}
    assert rows[2].results == {}
    assert rows[5].reason == "invalid_schema" and rows[5].results is None
    assert rows[11].reason == "malformed_json"
    assert 13 not in rows  # NULL bodies are not validated


def test_date_alias(spark):
    rows = {r.response_id: r for r in ingest.resolve_date_alias(_frame(spark)).collect()}
    assert (rows[0].source_key, rows[0].date_text) == ("date", "2024-01-05")
    assert (rows[1].source_key, rows[1].date_text) == ("updated", "2024-01-05 10:00:00")
    assert (rows[6].source_key, rows[6].date_text) == ("date", None)
    assert 11 not in rows and 10 not in rows


def test_backfill_picks_latest_fetch(spark):
    base = dt.datetime(2024, 1, 10, 6, 0)
    body = '{"date":"%s","base":"EUR","results":{"USD":%s}}'
    rows = [
        (1, "historical", dt.date(2024, 1, 8), base, 200, body % ("2024-01-08", "1.1")),
        (2, "historical", dt.date(2024, 1, 8), base + dt.timedelta(hours=1), 200, body % ("2024-01-08", "1.2")),
        (3, "historical", dt.date(2024, 1, 8), base + dt.timedelta(hours=2), 500, None),
        (4, "historical", dt.date(2024, 1, 9), base, 200, "{bad"),
        (5, "historical", dt.date(2023, 12, 1), base, 200, body % ("2023-12-01", "1.0")),
    ]
    df = spark.createDataFrame(
        rows, "response_id long, endpoint string, request_date date, fetched_at timestamp, status_code int, body string"
    )
    got = ingest.historical_backfill(df, dt.date(2024, 1, 10), 14).collect()
    assert [(r.request_date, r.response_id) for r in got] == [(dt.date(2024, 1, 8), 2)]
    assert ingest.historical_backfill(df, dt.date(2024, 1, 10), 0).count() == 0


def _outcome_by_rules(status, body):
    """The triage rules restated in plain Python with a strict JSON parser."""
    import json

    if status is None or status >= 500:
        return "temporary_error"
    if 400 <= status <= 499:
        return "permanent_error"
    if body is None or body.strip() == "":
        return "malformed_json"
    try:
        obj = json.loads(body)
    except ValueError:
        return "malformed_json"
    if not isinstance(obj, dict):
        return "invalid_schema"
    if "date" in obj:
        date = obj["date"]
    else:
        date = obj.get("updated")
    if not isinstance(date, str) or not isinstance(obj.get("base"), str):
        return "invalid_schema"
    results = obj.get("results")
    if not isinstance(results, dict):
        return "invalid_schema"
    for v in results.values():
        if isinstance(v, bool) or v is None:
            return "invalid_schema"
        if isinstance(v, str):
            try:
                float(v)
            except ValueError:
                return "invalid_schema"
        elif not isinstance(v, (int, float)):
            return "invalid_schema"
    return "ok"


def test_triage_matches_rules_on_captured_responses(spark, sf01, odd):
    import os

    for folder in (sf01, odd):
        df = spark.read.parquet(os.path.join(folder, "rate_responses.parquet"))
        want = {r.response_id: _outcome_by_rules(r.status_code, r.body) for r in df.collect()}
        got = {r.response_id: r.outcome for r in ingest.triage_responses(df).collect()}
        assert got == want
