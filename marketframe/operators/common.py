"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.dates import utc_date


def calendar_date(df: DataFrame, name: str) -> Column:
    """Calendar date of a DATE, zone-less TIMESTAMP_NTZ or instant column.

    Instants are dated in UTC so the result never depends on the session
    time zone.
    """
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampType):
        return utc_date(F.col(name))
    return F.to_date(F.col(name))


def run_time(run_ts=None) -> Column:
    """Processing time stamped on written rows: ``run_ts`` or query start."""
    if run_ts is None:
        return F.current_timestamp()
    if isinstance(run_ts, Column):
        return run_ts
    return F.lit(run_ts).cast("timestamp")


def latest_by(order: list[Column], payload: list[Column]) -> Column:
    """Aggregate picking the payload of the row with the greatest ``order``.

    ``max`` over a struct compares field by field, so the ordering struct
    comes first; Spark combines it map-side before the shuffle, which keeps a
    hot key from landing whole in one task.
    """
    return F.max(F.struct(F.struct(*order).alias("o"), F.struct(*payload).alias("p")))
