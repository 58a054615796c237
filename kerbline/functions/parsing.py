"""Parse keys, timestamps and coordinates from trimmed strings.

The strict parsers accept only the documented export format and determine what gets loaded.
The lenient parsers accept any unambiguous value. Both return null for all other input and
never raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from kerbline.schema import COORDINATE, NUMBER, TIMESTAMP_NTZ

# Documented export formats. ``\z`` is used because ``$`` allows a trailing newline.
KEY_PATTERN = r"^(0|[1-9][0-9]{0,18})\z"
DATE_PATTERN = (
    r"(?i)^(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[1-9][0-9]{3}"
    r" (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)\z"
)
COORDINATE_PATTERN = r"^[+-]?[0-9]{1,3}([.][0-9]{1,20})?\z"

_LENIENT_DATE_PATTERN = (
    r"(?i)^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/(?!0000)[0-9]{4}"
    r" (0?[1-9]|1[0-2]):[0-5]?[0-9]:[0-5]?[0-9] (AM|PM)\z"
)
_DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"
_UNROUNDED_COORDINATE = DecimalType(23, 20)


def source_key() -> Column:
    """Return a raw row's trimmed ``unique_key`` as a string."""
    return F.trim("unique_key")


def is_digits(text: Column) -> Column:
    """Check whether a string is non-empty and contains only ASCII digits."""
    return text.rlike(r"^[0-9]+\z")


def valid_id(key: Column) -> Column:
    """Parse a key that is a non-negative bigint in canonical decimal form."""
    return F.when(key.rlike(KEY_PATTERN), key.try_cast(NUMBER))


def parse_id_lenient(key: Column) -> Column:
    """Parse an all-digit key that fits in a bigint, allowing leading zeros."""
    return F.when(is_digits(key), key.try_cast(NUMBER))


def matches_date_format(text: Column) -> Column:
    """Check whether a string matches ``MM/dd/yyyy hh:mm:ss AM``; the date need not exist."""
    return text.rlike(DATE_PATTERN)


def valid_time(text: Column) -> Column:
    """Parse a wall-clock timestamp, requiring the export format and a valid calendar date."""
    return F.when(matches_date_format(text), _parse_padded_timestamp(text))


def lenient_time(text: Column) -> Column:
    """Parse like :func:`valid_time`, but require zero padding only for the year."""
    return F.when(matches_date_format(text), _parse_padded_timestamp(text)).when(
        text.rlike(_LENIENT_DATE_PATTERN), _parse_unpadded_timestamp(text)
    )


def _parse_padded_timestamp(text: Column) -> Column:
    # Reordering fixed-width fields and casting is several times faster than a format pattern.
    year = text.substr(7, 4)
    month = text.substr(1, 2)
    day = text.substr(4, 2)
    timestamp_12h = F.concat(
        year, F.lit("-"), month, F.lit("-"), day, text.substr(11, 9)
    )
    is_pm = (text.contains("P") | text.contains("p")).cast("int")
    is_hour_12 = text.contains(" 12:").cast("int")
    return timestamp_12h.try_cast(TIMESTAMP_NTZ) + (12 * (is_pm - is_hour_12)).cast(
        "interval hour"
    )


def _parse_unpadded_timestamp(text: Column) -> Column:
    # Spark has no null-on-error parser for TIMESTAMP_NTZ. Parsing as UTC preserves times that
    # fall in a daylight saving gap, regardless of the session time zone.
    utc_timestamp = F.try_to_timestamp(
        F.concat(text, F.lit("Z")), F.lit("M/d/yyyy h:m:s aX")
    )
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + F.unix_seconds(utc_timestamp).cast("interval second")


def classify_coordinate(text: Column, bound: int) -> Column:
    """Classify as ``missing``, ``bad_format``, ``out_of_range`` or ``valid``, before rounding."""
    return (
        F.when(text.isNull() | (text == ""), "missing")
        .when(~text.rlike(COORDINATE_PATTERN), "bad_format")
        .when(_is_within_bound(text, bound), "valid")
        .otherwise("out_of_range")
    )


def parse_valid_coordinate(text: Column, bound: int) -> Column:
    """Parse a well-formed coordinate within ``bound``, rounding half away from zero to 9 places."""
    is_valid = text.rlike(COORDINATE_PATTERN) & _is_within_bound(text, bound)
    return F.when(is_valid, text.try_cast(COORDINATE))


def _is_within_bound(text: Column, bound: int) -> Column:
    return F.abs(text.try_cast(_UNROUNDED_COORDINATE)) <= bound


def lenient_coordinate(text: Column) -> Column:
    """Parse any decimal, such as ``-.5`` or ``3.8e1``, that fits the stored coordinate type."""
    # Screen extreme exponents as doubles: expanding 1e-99999999 exactly would stall a task.
    magnitude = F.abs(text.try_cast("double"))
    scientific = F.when(magnitude < 1e-10, "0").when(magnitude < 1e4, text)
    return (
        F.when(text.rlike(_DECIMAL_PATTERN + r"\z"), text)
        .when(text.rlike(_DECIMAL_PATTERN + r"[eE][+-]?[0-9]+\z"), scientific)
        .try_cast(COORDINATE)
    )
