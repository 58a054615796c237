"""Convert raw text to typed, denormalized request rows without a shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.measures import any_of
from kerbline.functions.parsing import (
    lenient_coordinate,
    parse_id_lenient,
    lenient_time,
    source_key,
)
from kerbline.functions.text import cleaned, fold, is_blank, label
from kerbline.operators.shaping import filter_without_pushdown
from kerbline.raw.rules import PARSED_COLUMNS, with_parsed
from kerbline.schema import LOCATION, REQUIRED_COLUMNS, STANDARD_AGENCY_NAMES


def standard_agency_name(
    code: Column,
    name: Column,
    standard_names: Mapping[str, str] = STANDARD_AGENCY_NAMES,
) -> Column:
    """Return the standard name for an agency code, falling back to ``name``."""
    for standard_code, standard_name in standard_names.items():
        name = F.when(
            fold(code) == fold(F.lit(standard_code)), standard_name
        ).otherwise(name)
    return name


def checked_fields() -> dict[str, Column]:
    """Return the typed field expressions, with blanks as null. Requires the parsed columns."""
    return {
        "request_id": F.col("request_id"),
        "agency_code": cleaned("agency"),
        "agency_name": standard_agency_name(F.trim("agency"), cleaned("agency_name")),
        **{
            name: cleaned(name)
            for name in ("problem", "problem_detail", *LOCATION.text_fields)
        },
        **{
            name: F.col(PARSED_COLUMNS[name])
            for name in ("latitude", "longitude", "created_date", "closed_date")
        },
        "status": cleaned("status"),
        "submission_channel": cleaned("channel_type"),
        "location_type": cleaned("location_type"),
        "resolution_description": cleaned("resolution_description"),
    }


def dated_requests(raw: DataFrame) -> DataFrame:
    """Select the creation date, normalized agency code and ID, dropping rows where any is null."""
    columns = {
        "request_date": F.to_date("created_at"),
        "agency_code": label("agency"),
        "request_id": F.col("request_id"),
    }
    requests = with_parsed(raw).select(
        *(expr.alias(name) for name, expr in columns.items())
    )
    return filter_without_pushdown(requests, ~any_of(map(F.isnull, columns)))


def typed_requests(staging: DataFrame) -> DataFrame:
    """Convert all staged rows leniently, without validating formats, ranges or lengths.

    An unparseable value becomes null and sets ``conversion_failed``. Empty strings are preserved
    in required text columns and converted to null in optional ones.
    """
    parse_exprs = {
        "unique_key": parse_id_lenient(source_key()),
        **{
            name: lenient_time(F.trim(name)) for name in ("created_date", "closed_date")
        },
        **{
            name: lenient_coordinate(F.trim(name)) for name in ("latitude", "longitude")
        },
    }
    code = F.trim("agency")
    fields = {
        "source_key": source_key(),
        **checked_fields(),
        "agency_code": code,
        "agency_name": standard_agency_name(code, F.trim("agency_name")),
        "problem": F.trim("problem"),
        "conversion_failed": any_of(
            (
                F.isnull(parsed_col)
                if raw_col in REQUIRED_COLUMNS
                else F.isnull(parsed_col) & ~is_blank(raw_col)
            )
            for raw_col, parsed_col in PARSED_COLUMNS.items()
        ),
    }
    parsed = staging.withColumns(
        {PARSED_COLUMNS[name]: expr for name, expr in parse_exprs.items()}
    )
    return parsed.select(*(expr.alias(name) for name, expr in fields.items()))
