"""Column expressions shared by the jobs that run inside Spark's own engine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The ASCII white space that separates words.
SPACES = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Name a value inside an expression, so that it is computed once per row.

    A column used inside a function over an array may otherwise be inlined
    there and computed again for every element.
    """
    return F.transform(F.array(value), lambda named: body(named))[0]


def split_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[ \t\n\x0B\f\r]+")
    )
