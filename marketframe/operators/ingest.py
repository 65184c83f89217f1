"""Captured API responses -> outcomes, validated documents, backfill days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.payloads import OK, payload_columns, response_outcome


def triage_responses(responses: DataFrame) -> DataFrame:
    """Label every response: ok, permanent/temporary error, malformed, invalid."""
    return responses.select(
        "response_id",
        "endpoint",
        "request_date",
        response_outcome("status_code", "body").alias("outcome"),
    )


def validate_payloads(responses: DataFrame) -> DataFrame:
    """Validate non-NULL bodies whatever their status.

    Valid rows get reason NULL and the typed document (date text from 'date'
    or, when that key is absent, 'updated'; base; results as a code-to-double
    map with numeric strings converted).  Rejects get 'malformed_json' or
    'invalid_schema' and NULL document fields; one bad rate rejects the
    whole document.
    """
    p = payload_columns("body")
    reason = F.when(p.malformed, F.lit("malformed_json")).when(p.invalid, F.lit("invalid_schema"))
    out = responses.where(F.col("body").isNotNull()).select(
        "response_id",
        reason.alias("reason"),
        p.date_text.alias("date"),
        p.base.alias("base"),
        p.results.alias("results"),
    )
    ok = F.col("reason").isNull()
    return out.select(
        "response_id",
        "reason",
        *[F.when(ok, F.col(c)).alias(c) for c in ("date", "base", "results")],
    )


def resolve_date_alias(responses: DataFrame) -> DataFrame:
    """Which key a payload's date comes from, and its text.

    Only bodies that parse as a JSON object are kept.  'date' wins when the
    key is present, even with a null value; 'updated' is used only when
    'date' is absent.
    """
    p = payload_columns("body")
    is_object = F.schema_of_variant(F.try_parse_json("body")).startswith("OBJECT<") & ~p.malformed
    return responses.where(is_object).select(
        "response_id",
        p.source_key.alias("source_key"),
        p.date_text.alias("date_text"),
    )


def accepted_documents(responses: DataFrame) -> DataFrame:
    """Responses whose outcome is ok, as landed snapshot documents.

    Columns: response_id, endpoint, request_date, date, base, results,
    ingested_at (= fetched_at).
    """
    p = payload_columns("body")
    return responses.select(
        "response_id",
        "endpoint",
        "request_date",
        response_outcome("status_code", "body").alias("outcome"),
        p.date_text.alias("date"),
        p.base.alias("base"),
        p.results.alias("results"),
        F.col("fetched_at").alias("ingested_at"),
    ).where(F.col("outcome") == F.lit(OK))


def classified_documents(responses: DataFrame) -> DataFrame:
    """Every response with its outcome; document fields only for ok ones."""
    p = payload_columns("body")
    out = responses.select(
        "response_id",
        "endpoint",
        "request_date",
        response_outcome("status_code", "body").alias("outcome"),
        p.date_text.alias("date"),
        p.base.alias("base"),
        p.results.alias("results"),
        F.col("fetched_at").alias("ingested_at"),
    )
    ok = F.col("outcome") == F.lit(OK)
    return out.select(
        "response_id",
        "endpoint",
        "request_date",
        "outcome",
        *[F.when(ok, F.col(c)).alias(c) for c in ("date", "base", "results", "ingested_at")],
    )


def backfill_days(as_of, days: int = 14):
    """Column of the days a backfill requests: as_of - days .. as_of - 1.

    Weekends included; ``days <= 0`` gives an empty array (``sequence``
    would otherwise count down).
    """
    a = as_of if not isinstance(as_of, (dt.date, str)) else F.lit(as_of).cast("date")
    if days <= 0:
        return F.array().cast("array<date>")
    return F.sequence(F.date_sub(a, days), F.date_sub(a, 1))


def backfill_calendar(snapshots: DataFrame, as_of="2025-01-01", days: int = 14) -> DataFrame:
    """Per distinct base currency, one row per day the backfill must request."""
    bases = snapshots.select(F.col("base").alias("base_currency")).distinct()
    return bases.select(
        "base_currency", F.explode(backfill_days(as_of, days)).alias("request_date")
    ).withColumn("request_text", F.date_format("request_date", "yyyy-MM-dd"))


def historical_backfill(responses: DataFrame, as_of=None, days: int = 14) -> DataFrame:
    """The snapshot to land for each backfill day, from historical responses.

    For every day of the window, the ok historical response with the latest
    fetched_at supplies the snapshot (tie: larger response_id).  Days without
    one are skipped.  ``as_of`` defaults to the day after the latest
    request_date.
    """
    if as_of is None:
        as_of_col = F.date_add(responses.select(F.max("request_date")).scalar(), 1)
    else:
        as_of_col = F.lit(as_of).cast("date")
    if days <= 0:
        window = F.lit(False)
    else:
        window = (F.col("request_date") >= F.date_sub(as_of_col, days)) & (
            F.col("request_date") <= F.date_sub(as_of_col, 1)
        )
    docs = accepted_documents(
        responses.where((F.col("endpoint") == F.lit("historical")) & window)
    )
    w = Window.partitionBy("request_date").orderBy(
        F.col("ingested_at").desc(), F.col("response_id").desc()
    )
    return (
        docs.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("request_date", "response_id", "date", "base", "results", "ingested_at")
    )


def response_outcome_daily(responses: DataFrame) -> DataFrame:
    """Per request day, endpoint and outcome: responses and last fetch time."""
    return (
        responses.withColumn("outcome", response_outcome("status_code", "body"))
        .groupBy("request_date", "endpoint", "outcome")
        .agg(F.count(F.lit(1)).alias("responses"), F.max("fetched_at").alias("last_fetched_at"))
    )
