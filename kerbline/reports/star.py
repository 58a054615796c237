"""Star schema joins from requests and their aggregates to the dimension tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.text import fold
from kerbline.operators.joins import lookup_join
from kerbline.runtime.scratch import ScratchSpace
from kerbline.schema import BOROUGHS, FOREIGN_KEYS


def agency_key() -> Column:
    """Return ``agency_code`` normalized for use as a join key."""
    return fold("agency_code").alias("agency_key")


def with_agency(totals: DataFrame, agencies: DataFrame) -> DataFrame:
    """Replace ``agency_key`` with the agency dimension's code and name, dropping unmatched rows."""
    agency_lookup = agencies.select(agency_key(), "agency_code", "agency_name")
    value_columns = [column for column in totals.columns if column != "agency_key"]
    joined = lookup_join(totals, agency_lookup, "agency_key", "inner")
    return joined.select("agency_code", "agency_name", *value_columns)


def canonical_borough() -> Column:
    """Return the normalized ``borough`` if it is one of the five boroughs, otherwise null."""
    borough = fold("borough")
    return F.when(borough.isin(*BOROUGHS), borough)


def _join_dimensions(
    requests: DataFrame, tables: Mapping[str, DataFrame], how: str
) -> DataFrame:
    agency_names = tables["agency"].select(agency_key(), "agency_name")
    joined = lookup_join(
        requests.select("*", agency_key()), agency_names, "agency_key", how
    )
    return lookup_join(
        joined.drop("agency_key"), tables["problem_category"], "category_id", how
    )


def denormalize_requests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Left join requests to the agency, category and location dimensions.

    The location join may shuffle, so it runs first, while the rows are still narrow.
    """
    joined = lookup_join(
        tables["service_request"], tables["incident_location"], "location_id"
    )
    return _join_dimensions(joined, tables, "left")


def first_requests(
    tables: Mapping[str, DataFrame], limit: int = 10, keep_orphans: bool = True
) -> DataFrame:
    """Return the requests with the lowest IDs, denormalized as a sanity check of the joins.

    If ``keep_orphans`` is false, requests without a matching agency or category are excluded
    before the limit is applied. Only the selected rows are denormalized.
    """
    candidates = tables["service_request"].select(
        "request_id", *FOREIGN_KEYS, "created_date", "status"
    )
    if not keep_orphans:
        candidates = _join_dimensions(candidates, tables, "left_semi")
    selected = candidates.orderBy("request_id").limit(limit)
    selected = ScratchSpace(selected.sparkSession).save_if_large(selected)
    return (
        denormalize_requests({**tables, "service_request": selected})
        .select(
            *("request_id", "agency_name", "problem", "problem_detail"),
            *("borough", "city", "created_date", "status"),
        )
        .orderBy("request_id")
        .limit(limit)
    )
