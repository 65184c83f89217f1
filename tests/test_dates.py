"""Mixed date text -> calendar day, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest

from marketframe.functions.dates import parse_mixed_date, read_instant

CASES = [
    ("2024-01-05", dt.date(2024, 1, 5)),
    ("2024-01-05 23:30:00", dt.date(2024, 1, 5)),
    ("2024-01-05 23:30:00-05:00", dt.date(2024, 1, 5)),
    ("2024-01-05T23:30:00Z", dt.date(2024, 1, 5)),
    ("2024-01-05T23:30:00-0500", dt.date(2024, 1, 6)),
    ("2024-01-05T23:30:00-05:00", dt.date(2024, 1, 6)),
    ("2024-01-05T23:30:00.123Z", dt.date(2024, 1, 5)),
    ("2024-01-05T23:30:00", dt.date(2024, 1, 5)),
    ("2024-01-05 23:30:00 UTC", dt.date(2024, 1, 5)),
    ("  2024-01-05  ", dt.date(2024, 1, 5)),
    ("2024-01-06T01:00:00+02:00", dt.date(2024, 1, 5)),
    ("2024-02-30", None),
    ("2024-02-30T10:00:00Z", None),
    ("T10:00:00", None),
    ("junk", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_parse_mixed_date_table(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
        got = [r[0] for r in df.select(parse_mixed_date("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [want for _, want in CASES]


def test_read_instant_applies_offsets(spark):
    df = spark.createDataFrame(
        [("2024-01-05T23:30:00-05:00",), ("2024-01-06T04:30:00Z",), ("2024-01-06T04:30:00",), ("nope",)],
        "t string",
    )
    got = [r[0] for r in df.select(read_instant("t").alias("x")).selectExpr("unix_micros(x)").collect()]
    assert got[0] == got[1] == got[2]
    assert got[3] is None
