"""Row-level validation rules that determine whether a raw row can be loaded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.measures import any_of
from kerbline.functions.parsing import (
    source_key,
    parse_valid_coordinate,
    valid_id,
    valid_time,
)
from kerbline.functions.reuse import built_once
from kerbline.functions.text import is_blank
from kerbline.schema import (
    BYTE_LIMITS,
    COORDINATE_BOUNDS,
    LENGTH_LIMITS,
    REQUIRED_COLUMNS,
)

# Maps each raw column that needs parsing to the typed column added by `with_parsed`.
PARSED_COLUMNS = {
    "unique_key": "request_id",
    "created_date": "created_at",
    "closed_date": "closed_at",
    "latitude": "latitude_value",
    "longitude": "longitude_value",
}


def with_parsed(raw: DataFrame) -> DataFrame:
    """Add the typed columns listed in ``PARSED_COLUMNS``; invalid values become null.

    The rules below share these columns, so each value is parsed only once.
    """
    return raw.withColumns(
        {PARSED_COLUMNS[name]: expr for name, expr in _valid_values().items()}
    )


@built_once
def _valid_values() -> Mapping[str, Column]:
    return {
        "unique_key": valid_id(source_key()),
        **{name: valid_time(F.trim(name)) for name in ("created_date", "closed_date")},
        **{
            name: parse_valid_coordinate(F.trim(name), bound)
            for name, bound in COORDINATE_BOUNDS.items()
        },
    }


@built_once
def is_invalid(column: str) -> Column:
    """Check whether a raw value is present but invalid. Requires :func:`with_parsed`; never null."""
    return F.col(PARSED_COLUMNS[column]).isNull() & ~is_blank(column)


def has_invalid_point() -> Column:
    """Check whether either coordinate is present but invalid. Requires :func:`with_parsed`."""
    return is_invalid("latitude") | is_invalid("longitude")


@built_once
def lacks_required() -> Column:
    """Check whether any required field is blank."""
    return any_of(is_blank(column) for column in REQUIRED_COLUMNS)


@built_once
def is_too_long(column: str) -> Column:
    """Check whether a trimmed value exceeds its column's length limit; null for null input."""
    limit = LENGTH_LIMITS[column]
    length_fn = F.octet_length if column in BYTE_LIMITS else F.length
    # Check the byte length first: it needs no string scan and short-circuits for most values.
    return (F.octet_length(column) > limit) & (length_fn(F.trim(column)) > limit)


def failed_checks(is_duplicate: Column) -> Column:
    """Return the comma-separated names of a row's failed checks, empty for a valid row.

    ``is_duplicate`` indicates whether another row has the same key. Requires :func:`with_parsed`.
    """
    checks = {
        "missing_required": lacks_required(),
        "invalid_key": is_invalid("unique_key"),
        "repeated_key": is_duplicate & ~is_blank("unique_key"),
        "invalid_created_date": is_invalid("created_date"),
        "invalid_closed_date": is_invalid("closed_date"),
        "invalid_latitude": is_invalid("latitude"),
        "invalid_longitude": is_invalid("longitude"),
        "too_long": any_of(is_too_long(column) for column in LENGTH_LIMITS),
    }
    return F.concat_ws(",", *(F.when(failed, name) for name, failed in checks.items()))
