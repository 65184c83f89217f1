"""Amounts in euros on hand-made orders and rates."""

from __future__ import annotations

import datetime as dt

from marketframe.operators.rates import amounts_in_euros


def test_orders_take_the_last_usable_rate_of_their_day(spark):
    day = lambda k: dt.date(2024, 3, k)
    rates = spark.createDataFrame(
        [("USD", day(1), 2.0), ("USD", day(3), 0.0), ("USD", day(4), float("nan")), ("USD", day(9), 4.0), ("EUR", day(1), 7.0)],
        "currency string, exchange_date date, rate double",
    )
    orders = [
        (1, day(1), "USD", 10.0),
        (2, day(5), "USD", 10.0),
        (2, day(5), "USD", 10.0),
        (3, day(10), "USD", 10.0),
        (4, dt.date(2024, 2, 1), "USD", 10.0),
        (5, day(2), "EUR", 10.0),
        (6, None, "EUR", 10.0),
        (7, day(2), None, 10.0),
        (8, day(2), "XXX", 10.0),
        (9, day(9), "USD", None),
    ]
    frame = spark.createDataFrame(orders, "id int, order_date date, currency string, amount double")
    found = amounts_in_euros(frame, rates).select("id", "rate_date", "rate", "amount_eur").collect()
    none = (None, None, None)
    expected = [
        (1, day(1), 2.0, 5.0), (2, day(1), 2.0, 5.0), (2, day(1), 2.0, 5.0), (3, day(9), 4.0, 2.5), (4, *none),
        (5, day(2), 1.0, 10.0), (6, *none), (7, *none), (8, *none), (9, day(9), 4.0, None),
    ]
    assert sorted(map(tuple, found), key=lambda row: row[0]) == expected
