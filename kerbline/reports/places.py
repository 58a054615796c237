"""Request reports by borough and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.measures import elapsed_time
from kerbline.functions.text import fold, is_blank
from kerbline.operators.joins import lookup_join
from kerbline.reports.star import canonical_borough
from kerbline.runtime.scratch import ScratchSpace


def requests_by_borough(requests: DataFrame, locations: DataFrame) -> DataFrame:
    """Count requests per borough, using ``Unknown`` when the location or borough is missing."""
    return (
        requests.groupBy("location_id")
        .count()
        .join(locations, "location_id", "left")
        .groupBy(F.coalesce("borough", F.lit("Unknown")).alias("spelling"))
        .agg(F.sum("count").alias("count"))
        .groupBy(fold("spelling").alias("borough_key"))
        .agg(F.min("spelling").alias("borough"), F.sum("count").alias("total_requests"))
        .drop("borough_key")
        .orderBy(F.desc("total_requests"), "borough")
    )


def busiest_locations(
    requests: DataFrame, locations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` locations by request count in each of the five boroughs.

    Locations without an address are excluded.
    """
    locations_with_address = (
        locations.where(~is_blank("incident_address"))
        .select("location_id", "incident_address", canonical_borough().alias("borough"))
        .dropna()
    )
    metrics = {
        "total_requests": F.count("*"),
        "categories": F.count_distinct("category_id"),
        "last_created_date": F.max("created_date"),
    }
    rank_window = Window.partitionBy("borough").orderBy(
        F.desc("total_requests"), "location_id"
    )
    # Spark applies the rank limit within each task, before the shuffle by borough.
    return (
        requests.groupBy("location_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(locations_with_address, "location_id")
        .withColumn("place_in_borough", F.row_number().over(rank_window))
        .where(F.col("place_in_borough") <= top_n)
        .select(
            "borough", "place_in_borough", "location_id", "incident_address", *metrics
        )
    )


def repeat_episodes(
    requests: DataFrame, locations: DataFrame, gap_hours: int = 24
) -> DataFrame:
    """Sessionize requests by address and category, returning episodes with two or more requests.

    A gap longer than ``gap_hours`` starts a new episode. Requests in the same fixed ``gap_hours``
    time bucket cannot exceed that gap, so each bucket is pre-aggregated. The gap detection window
    then runs over buckets, regardless of how many requests an address has.
    """
    group_keys = ("location_id", "category_id")
    created = F.col("created_date")
    hours = elapsed_time(F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"), created, "hour")
    bucket_window = Window.partitionBy(*group_keys).orderBy("slot")
    gap = F.col("first.created_date") - F.lag("last_created_date").over(bucket_window)
    episodes = (
        requests.where(F.isnotnull("location_id"))
        .groupBy(*group_keys, F.floor(hours / gap_hours).alias("slot"))
        .agg(
            F.min(F.struct(created, "request_id")).alias("first"),
            F.max(created).alias("last_created_date"),
            F.count("*").alias("total_requests"),
        )
        .withColumn("after_gap", gap > F.make_dt_interval(hours=F.lit(gap_hours)))
        .withColumn("episode", F.count_if("after_gap").over(bucket_window))
        .groupBy(*group_keys, "episode")
        .agg(
            F.min_by("first.request_id", "slot").alias("first_request_id"),
            F.sum("total_requests").alias("total_requests"),
            F.min("first.created_date").alias("first_created_date"),
            F.max("last_created_date").alias("last_created_date"),
        )
        .where(F.col("total_requests") > 1)
    )
    locations_with_address = locations.where(~is_blank("incident_address")).select(
        "location_id"
    )
    episodes = ScratchSpace(requests.sparkSession).save_if_large(episodes)
    return lookup_join(
        episodes, locations_with_address, "location_id", "left_semi"
    ).select(
        "first_request_id",
        *group_keys,
        "total_requests",
        "first_created_date",
        "last_created_date",
    )
