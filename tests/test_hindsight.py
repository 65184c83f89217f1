"""What was known on a day, against a plain search over hand-made deliveries."""

from __future__ import annotations

import datetime as dt
import random

from marketframe.operators.hindsight import latest_known

START = dt.date(2023, 12, 20)


def test_latest_known_matches_a_plain_search(spark):
    draw = random.Random(5)
    day = lambda k: START + dt.timedelta(days=k)
    noon = lambda k: dt.datetime.combine(day(k), dt.time(12), dt.timezone.utc)
    versions = []
    for k in range(40):
        # Deliveries from the day itself to weeks later; some withdraw the value.
        times = sorted(draw.sample(range(k, k + 30), draw.randint(0, 3)))
        for start, stop in zip(times, [*times[1:], None]):
            value = draw.choice([None, float(k), k + 0.5])
            versions.append(("a", day(k), value, noon(start), None if stop is None else noon(stop)))
    wanted = [("a", day(k)) for k in range(-3, 80)] + [("never delivered", START)]
    expected = set()
    for series, as_of in wanted:
        known = [
            (d, value)
            for name, d, value, start, stop in versions
            if name == series and value is not None and d <= as_of and start.date() <= as_of
            and (stop is None or stop.date() > as_of)
        ]
        if known:
            expected.add((series, as_of, *max(known)))
    found = latest_known(
        spark.createDataFrame(versions, "series string, day date, value double, valid_from timestamp, valid_to timestamp"),
        spark.createDataFrame(wanted, "series string, as_of date"),
    )
    assert {tuple(row) for row in found.collect()} == expected
    assert len(expected) > 50
