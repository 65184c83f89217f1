"""Checks and extraction for rate API response bodies, without Python UDFs.

A body is valid when it is one complete JSON object in which

* the ``date`` value -- or, only when the ``date`` key is absent, the
  ``updated`` value -- is a string (a present ``null`` date does not fall
  back),
* ``base`` is a string, and
* ``results`` is an object whose every value is a number or a string holding
  a number.

A key that is given twice has its last value.  Other keys are ignored; the date format and the sign of a rate are not
checked, and an empty ``results`` object is valid.  Bodies are parsed once
into Spark's VARIANT type and inspected with ``variant_get`` and
``schema_of_variant``.  Spark refuses repeated keys unless the session says
otherwise, so building these expressions sets that option.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

OK = "ok"
PERMANENT_ERROR = "permanent_error"
TEMPORARY_ERROR = "temporary_error"
MALFORMED_JSON = "malformed_json"
INVALID_SCHEMA = "invalid_schema"

OUTCOMES = [OK, PERMANENT_ERROR, TEMPORARY_ERROR, MALFORMED_JSON, INVALID_SCHEMA]


@dataclass(frozen=True)
class PayloadColumns:
    """Expressions derived from one body column."""

    malformed: Column
    """Body is NULL, empty or not one complete JSON value."""
    invalid: Column
    """Body is JSON but not an object obeying the payload rules."""
    source_key: Column
    """'date' if the object has that key (even null), else 'updated' if present."""
    date_text: Column
    """String value under ``source_key``; NULL if absent or not a string."""
    base: Column
    """``base`` when it is a string."""
    results: Column
    """``results`` as map<string,double>, numeric strings converted."""


#: A decimal number; casts alone would also take suffixes such as "1.5d".
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _has_key(v: Column, key: str) -> Column:
    # variant_get gives SQL NULL for a missing key and a variant null for a
    # present JSON null.
    return F.variant_get(v, f"$.{key}", "variant").isNotNull()


def payload_columns(body: Column | str) -> PayloadColumns:
    """Build the validation and extraction expressions for a body column."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    b = F.col(body) if isinstance(body, str) else body
    v = F.try_parse_json(b)
    kind = F.schema_of_variant(v)
    # The parser stops after the first complete value.  Text after it breaks
    # one of two frames around the body: a list, or the value of a field.
    whole = (
        F.try_parse_json(F.concat(F.lit("["), b, F.lit("\n]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"v":'), b, F.lit("\n}"))).isNotNull()
    )
    malformed = b.isNull() | v.isNull() | ~whole

    is_object = kind.startswith("OBJECT<")
    has_date = _has_key(v, "date")
    has_updated = _has_key(v, "updated")
    source_key = (
        F.when(is_object & has_date, F.lit("date"))
        .when(is_object & has_updated, F.lit("updated"))
    )
    date_type = F.when(has_date, _type_of(v, "$.date")).otherwise(_type_of(v, "$.updated"))
    date_text = F.when(
        date_type == F.lit("STRING"),
        F.when(has_date, F.variant_get(v, "$.date", "string")).otherwise(
            F.variant_get(v, "$.updated", "string")
        ),
    )
    base_ok = _type_of(v, "$.base") == F.lit("STRING")
    raw_results = F.try_variant_get(v, "$.results", "map<string,string>")
    numbers = F.transform_values(raw_results, lambda k, x: F.when(x.rlike(_NUMBER), x.try_cast("double")))
    results_ok = (
        _type_of(v, "$.results").startswith("OBJECT<")
        & raw_results.isNotNull()
        & F.forall(F.map_values(numbers), lambda x: x.isNotNull())
    )
    valid = is_object & date_text.isNotNull() & base_ok & results_ok
    invalid = ~malformed & ~F.coalesce(valid, F.lit(False))
    return PayloadColumns(
        malformed=malformed,
        invalid=invalid,
        source_key=source_key,
        date_text=date_text,
        base=F.when(base_ok, F.variant_get(v, "$.base", "string")),
        results=numbers,
    )


def response_outcome(status_code: Column | str, body: Column | str) -> Column:
    """Outcome of one captured response; the first matching rule wins.

    NULL status (no connection) or 5xx is a temporary error, 4xx a permanent
    one; otherwise the body decides between malformed JSON, an invalid schema
    and ok.
    """
    s = F.col(status_code) if isinstance(status_code, str) else status_code
    p = payload_columns(body)
    return (
        F.when(s.isNull() | (s >= 500), F.lit(TEMPORARY_ERROR))
        .when((s >= 400) & (s <= 499), F.lit(PERMANENT_ERROR))
        .when(p.malformed, F.lit(MALFORMED_JSON))
        .when(p.invalid, F.lit(INVALID_SCHEMA))
        .otherwise(F.lit(OK))
    )
