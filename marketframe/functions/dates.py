"""Date and instant parsing that never depends on the session time zone.

The rate provider writes the day a snapshot is valid for in many shapes:
``2024-01-05``, ``2024-01-05 23:30:00``, ISO instants with ``Z``, ``-05:00``
or ``-0500`` offsets, fractional seconds, no zone, a trailing `` UTC``, and
occasionally text that holds no date at all.  These helpers turn such text
into calendar dates with built-in expressions only, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# A zone designator at the end of the time part of an ISO instant.
_ZONE_SUFFIX = r"(?i)(z|utc|gmt|[+-]\d{2}(:?\d{2})?)$"
# Leading calendar date, and the same followed directly by 'T'.
_LEADING_DATE = r"^\d{4}-\d{2}-\d{2}"
_LEADING_INSTANT = r"^\d{4}-\d{2}-\d{2}T"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(text: Column | str) -> Column:
    """Text without white space of any kind around it."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP (instant), whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def read_instant(text: Column | str) -> Column:
    """Read ISO-8601 text as an instant; text without a zone is taken as UTC.

    Offsets ``Z``, ``+hh:mm``, ``+hhmm``, ``+hh`` and a `` UTC`` suffix are
    applied.  Unreadable text gives NULL instead of an error.
    """
    t = stripped(text)
    time_part = F.substring_index(t, "T", -1)
    zoned = F.when(
        t.contains("T") & ~time_part.rlike(_ZONE_SUFFIX), F.concat(t, F.lit("Z"))
    ).otherwise(t)
    # A date-only or space-separated value without a zone is also UTC.
    zoned = F.when(
        ~t.contains("T") & ~t.rlike(_ZONE_SUFFIX) & t.rlike(r"\d$"),
        F.concat(t, F.lit("Z")),
    ).otherwise(zoned)
    return zoned.try_cast("timestamp")


def parse_mixed_date(text: Column | str) -> Column:
    """Calendar date of the provider's mixed date text, NULL if it holds none.

    * Surrounding white space is ignored.
    * ``yyyy-MM-ddT...`` is an instant: its offset is applied (none means
      UTC), fractional seconds are allowed, and the result is its UTC date.
    * Any other text that starts with a valid ``yyyy-MM-dd`` gives that date;
      a time, offset or zone name after it is ignored.
    * Impossible dates, time-only text and junk give NULL.
    """
    t = stripped(text)
    leading = F.substring(t, 1, 10)
    as_date = F.when(t.rlike(_LEADING_DATE), F.try_to_date(leading, "yyyy-MM-dd"))
    instant = read_instant(t)
    # An instant whose calendar part is impossible must not roll over.
    return F.when(
        t.rlike(_LEADING_INSTANT),
        F.when(as_date.isNotNull(), utc_date(instant)),
    ).otherwise(as_date)


def month_of(d: Column | str) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(_col(d), "yyyy-MM")
