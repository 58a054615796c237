"""Counts, ratios and durations shared by checks and reports."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WIDE_INTEGER = DecimalType(28, 0)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical OR."""
    return reduce(operator.or_, conditions)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_ratio(
    numerator: Column, denominator: Column | int, decimal_places: int
) -> Column:
    """Divide an integer by a positive integer exactly, rounding half away from zero.

    Rounding a double would get ties wrong: 201 of 20,000 is 1.005 percent, but the nearest double
    is slightly less than 1.005.
    """
    scale = 10**decimal_places
    scaled_numerator = numerator.cast(_WIDE_INTEGER) * (2 * scale)
    wide_denominator = F.lit(denominator).cast(_WIDE_INTEGER)
    rounding_offset = F.when(numerator < 0, -wide_denominator).otherwise(
        wide_denominator
    )
    return (
        integer_divide(scaled_numerator + rounding_offset, wide_denominator * 2) / scale
    )


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or wall-clock timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def month_index(timestamp: Column | str) -> Column:
    """Return a calendar month index that is consecutive across year boundaries."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def elapsed_time(start: Column, end: Column, unit: str) -> Column:
    """Count whole wall-clock units (``second``, ``minute``, ...) from ``start`` to ``end``.

    ``timestamp_diff`` is avoided because it applies the session's daylight saving rules.
    """
    return (end - start).cast(f"interval {unit}").cast("long")


def is_closed() -> Column:
    """Check that a stored request has a ``closed_date`` at or after its ``created_date``."""
    return F.col("closed_date") >= F.col("created_date")


def minutes_to_close() -> Column:
    """Return whole minutes from creation to closure, or null without a valid ``closed_date``."""
    return F.when(
        is_closed(), elapsed_time(F.col("created_date"), F.col("closed_date"), "minute")
    )
