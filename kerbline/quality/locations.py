"""Location quality checks: completeness, coordinate outliers and duplicate clustering."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.measures import any_of, total
from kerbline.functions.text import is_blank, label, match_key
from kerbline.operators.components import connected_components
from kerbline.operators.joins import lookup_join
from kerbline.operators.quantiles import median_points
from kerbline.runtime.scratch import ScratchSpace, materialize_result

OUTLIER_THRESHOLD_DEGREES = Decimal("0.05")
_MIN_POINTS_FOR_MEDIAN = 3
_AXES = ("latitude", "longitude")


def has_point() -> Column:
    """Return whether both latitude and longitude are non-null."""
    return F.isnotnull("latitude") & F.isnotnull("longitude")


def completeness(locations: DataFrame, requests: DataFrame) -> DataFrame:
    """Count locations, unused locations and requests per combination of populated fields."""
    request_counts = requests.groupBy("location_id").count()
    presence_flags = {
        "has_address": ~is_blank("incident_address"),
        "has_city": ~is_blank("city"),
        "has_borough": ~is_blank("borough"),
        "has_zip": ~is_blank("incident_zip"),
        "has_coordinates": has_point(),
    }
    return (
        locations.select(
            "location_id", *(flag.alias(name) for name, flag in presence_flags.items())
        )
        .join(request_counts, "location_id", "left")
        .groupBy(*presence_flags)
        .agg(
            F.count("*").alias("locations"),
            F.count_if(F.isnull("count")).alias("unused_locations"),
            total("count").alias("total_requests"),
        )
    )


def with_zip_centre(locations: DataFrame) -> DataFrame:
    """Add the median coordinates of each location's zip code, or null if it has too few points."""
    with_zip_key = locations.withColumn("zip_key", label("incident_zip"))
    points = with_zip_key.where(has_point() & ~is_blank("incident_zip"))
    zip_medians = median_points(points, "zip_key").where(
        F.col("points") >= _MIN_POINTS_FOR_MEDIAN
    )
    zip_medians = ScratchSpace(locations.sparkSession).save_if_large(
        zip_medians.drop("points")
    )
    return lookup_join(with_zip_key, zip_medians, "zip_key").drop("zip_key")


def is_outlier(degrees: Decimal = OUTLIER_THRESHOLD_DEGREES) -> Column:
    """Flag points over ``degrees`` from their zip median. Requires :func:`with_zip_centre`."""
    return any_of(
        F.abs(F.col(axis) - F.col(f"median_{axis}")) > degrees for axis in _AXES
    )


def coordinate_outliers(
    locations: DataFrame, degrees: Decimal = OUTLIER_THRESHOLD_DEGREES
) -> DataFrame:
    """Return locations more than ``degrees`` from their zip code's median on either axis."""
    return (
        with_zip_centre(locations.where(has_point()))
        .where(is_outlier(degrees))
        .select(
            "location_id", "incident_zip", *_AXES, "median_latitude", "median_longitude"
        )
    )


def address_clusters(locations: DataFrame) -> DataFrame:
    """Cluster locations into connected components linked by shared addresses or coordinates.

    Each row links only to the lowest id with the same address and the lowest id with the same
    coordinates. This avoids pairwise edges and caps the edge count at twice the row count.
    """
    has_address = ~is_blank("incident_address") & ~is_blank("incident_zip")
    match_keys = F.array(
        F.when(has_address, match_key(["incident_address", "incident_zip"])),
        F.when(has_point(), match_key([], _AXES)),
    )
    location_keys = locations.select(
        F.col("location_id").alias("source"),
        F.posexplode(match_keys).alias("kind", "link"),
    ).dropna()
    with ScratchSpace(locations.sparkSession) as scratch:
        shared_keys = scratch.save_if_large(
            location_keys.groupBy("kind", "link")
            .agg(F.min("source").alias("target"), F.count("*").alias("holders"))
            .where(F.col("holders") > 1)
        )
        edges = lookup_join(
            location_keys, shared_keys, ["kind", "link"], "inner", key_rows="holders"
        )
        components = materialize_result(connected_components(edges, scratch))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    members = lookup_join(components, clusters, "component", "inner")
    return locations.join(
        members, F.col("location_id") == F.col("node"), "left"
    ).select(
        "location_id",
        F.coalesce("cluster_id", "location_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )
