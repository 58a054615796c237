"""Deduplicate reported locations into a master directory with one entry per real address.

The same address can be reported with different spellings or entrances, without a zip code or
with outlier coordinates. An entry is a standardized street address within a zip code. Its city,
borough and point are the values reported most frequently across its requests.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.text import is_blank, label, match_key
from kerbline.operators.joins import lookup_join
from kerbline.quality.locations import has_point, is_outlier, with_zip_centre
from kerbline.reports.star import canonical_borough
from kerbline.runtime.scratch import ScratchSpace
from kerbline.sources.store import TableStore

# Street suffix abbreviations and their expanded forms.
STREET_TYPES = {
    "AL": "ALLEE",
    "AV": "AVENUE",
    "AVE": "AVENUE",
    "BLVD": "BOULEVARD",
    "CT": "COURT",
    "DR": "DRIVE",
    "LN": "LANE",
    "PDE": "PARADE",
    "PKWY": "PARKWAY",
    "PL": "PLACE",
    "RD": "ROAD",
    "SQ": "SQUARE",
    "ST": "STREET",
    "TER": "TERRACE",
}

# Matches a trailing designator for an entrance or unit within the same address.
_UNIT_PATTERN = r" (?:(?:APARTMENT|APT|FL|FLOOR|GATE|RM|ROOM|STE|SUITE|UNIT) |# ?)(?:\w*[0-9]\w*|[A-Z])\z"

# Maximum distance, in degrees, for a location without a zip code to match a known address.
_COORDINATE_TOLERANCE = Decimal("0.005")


def with_standard_address(locations: DataFrame) -> DataFrame:
    """Add ``standard_address``: normalize case, strip punctuation and unit, expand the suffix."""
    cleaned = F.trim(F.regexp_replace(label("incident_address"), r"[\s.,]+", " "))
    address = F.col("standard_address")
    last_word = F.substring_index(address, " ", -1)
    suffix_map = F.map_from_arrays(
        F.lit(list(STREET_TYPES)), F.lit(list(STREET_TYPES.values()))
    )
    expanded = F.concat(
        F.left(address, F.length(address) - F.length(last_word)),
        F.coalesce(F.try_element_at(suffix_map, last_word), last_word),
    )
    without_unit = locations.withColumn(
        "standard_address", F.regexp_replace(cleaned, _UNIT_PATTERN, "")
    )
    return without_unit.withColumn("standard_address", expanded)


def build_directory(
    locations: DataFrame, requests: DataFrame, store: TableStore
) -> DataFrame:
    """Publish ``address_directory`` and the ``location_address`` crosswalk; return the directory.

    ``address_id`` is the entry's lowest location id. ``point_status`` is ``confirmed`` for a point
    near its zip code's centre, ``unverified`` if no centre is available, and ``missing`` if all
    reported points are outliers or absent. Locations without an address have no entry.
    """
    with store.writing(), ScratchSpace(store.spark) as scratch:
        standardized = scratch.save(_standardized_locations(locations, requests))
        standardized = scratch.save_if_large(_with_entry_key(standardized))
        entries = scratch.save(_entries(standardized))
        crosswalk = lookup_join(
            standardized, entries.select("entry", "address_id"), "entry", "inner"
        )
        tables = {
            "address_directory": entries.drop("entry"),
            "location_address": crosswalk.select("location_id", "address_id"),
        }
        store.commit(replace=store.write_all(tables))
    return store.read("address_directory")


def _standardized_locations(locations: DataFrame, requests: DataFrame) -> DataFrame:
    """Standardize locations with an address, add request counts and null out outlier points."""
    request_counts = requests.groupBy("location_id").agg(F.count("*").alias("requests"))
    has_zip_centre = F.isnotnull("median_latitude")
    point = F.struct(has_zip_centre.alias("is_confirmed"), "latitude", "longitude")
    return (
        with_standard_address(
            with_zip_centre(locations).where(~is_blank("incident_address"))
        )
        .join(request_counts, "location_id", "left")
        .select(
            "location_id",
            "standard_address",
            label("incident_zip").alias("incident_zip"),
            label("city").alias("city"),
            canonical_borough().alias("borough"),
            F.when(has_point() & ~(has_zip_centre & is_outlier()), point).alias(
                "point"
            ),
            F.coalesce("requests", F.lit(0)).alias("requests"),
        )
    )


def _with_entry_key(locations: DataFrame) -> DataFrame:
    """Add ``entry``, the deduplication key built from the standard address and zip code.

    A missing zip code is imputed when the address has exactly one known zip code, unless the
    location's coordinates are too far from the address's known point.
    """
    axes = ("latitude", "longitude")
    unambiguous_zips = (
        locations.where(F.isnotnull("incident_zip"))
        .groupBy("standard_address")
        .agg(
            F.min("incident_zip").alias("only_zip"),
            F.max("incident_zip").alias("last_zip"),
            F.max("point").alias("known_point"),
        )
        .where(F.col("only_zip") == F.col("last_zip"))
    )
    distance = F.greatest(
        *(F.abs(F.col("point")[axis] - F.col("known_point")[axis]) for axis in axes)
    )
    imputed_zip = F.when(
        distance.isNull() | (distance <= _COORDINATE_TOLERANCE), F.col("only_zip")
    )
    return (
        lookup_join(
            locations.where(F.col("standard_address") != ""),
            unambiguous_zips,
            "standard_address",
        )
        .withColumn("incident_zip", F.coalesce("incident_zip", imputed_zip))
        .select(
            *locations.columns,
            match_key(["standard_address", "incident_zip"]).alias("entry"),
        )
    )


def _entries(locations: DataFrame) -> DataFrame:
    entries = locations.groupBy("entry").agg(
        F.min("location_id").alias("address_id"),
        F.min("standard_address").alias("standard_address"),
        F.min("incident_zip").alias("incident_zip"),
        F.count("*").alias("locations"),
        F.sum("requests").alias("total_requests"),
    )
    for most_frequent in (
        _most_frequent_value(locations, "city"),
        _most_frequent_value(locations, "borough"),
        _most_frequent_value(locations, "point", F.col("point.is_confirmed")),
    ):
        entries = entries.join(most_frequent, "entry", "left")
    status = (
        F.when(F.isnull("point"), "missing")
        .when(F.col("point.is_confirmed"), "confirmed")
        .otherwise("unverified")
    )
    return entries.select(
        *("entry", "address_id", "standard_address", "city", "borough", "incident_zip"),
        *("point.latitude", "point.longitude", status.alias("point_status")),
        *("locations", "total_requests"),
    )


def _most_frequent_value(
    locations: DataFrame, column: str, *priority_cols: Column
) -> DataFrame:
    """Return each entry's most frequent non-null value, counting every location and request once.

    Any ``priority_cols`` take precedence over frequency.
    """
    return (
        locations.where(F.isnotnull(column))
        .groupBy("entry", column)
        .agg(F.sum(F.col("requests") + 1).alias("votes"))
        .groupBy("entry")
        .agg(F.max(F.struct(*priority_cols, "votes", column))[column].alias(column))
    )
