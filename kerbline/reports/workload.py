"""Request workload by agency and submission channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.measures import month_start, rounded_ratio
from kerbline.functions.text import cleaned, fold, label
from kerbline.operators.joins import lookup_join
from kerbline.reports.star import agency_key, with_agency
from kerbline.runtime.scratch import ScratchSpace

# 2**14 registers give a standard error of 0.8%.
_SKETCH_SIZE_BITS = 14


def _count_by_agency(requests: DataFrame) -> DataFrame:
    return requests.groupBy(agency_key()).agg(F.count("*").alias("total_requests"))


def requests_by_agency(requests: DataFrame, agencies: DataFrame) -> DataFrame:
    """Count requests per agency, sorted by descending count."""
    totals = with_agency(_count_by_agency(requests), agencies)
    return totals.orderBy(F.desc("total_requests"), "agency_code")


def above_average_agencies(requests: DataFrame, agencies: DataFrame) -> DataFrame:
    """Return agencies whose request count exceeds the mean across all codes in ``requests``."""
    totals = _count_by_agency(requests)
    above_avg = totals.where(
        F.col("total_requests") > totals.agg(F.avg("total_requests")).scalar()
    )
    return with_agency(above_avg, agencies).orderBy(
        F.desc("total_requests"), "agency_code"
    )


def channel_share(requests: DataFrame) -> DataFrame:
    """Return each channel's request count and percentage of the total; blanks count as ``Unknown``."""
    channel = F.coalesce(cleaned("submission_channel"), F.lit("Unknown")).alias(
        "spelling"
    )
    channel_counts = (
        requests.groupBy("submission_channel").count().select(channel, "count")
    )
    total_count = requests.agg(F.count("*")).scalar()
    share = rounded_ratio(100 * F.col("total_requests"), total_count, 2)
    return (
        channel_counts.groupBy(fold("spelling"))
        .agg(
            F.min("spelling").alias("submission_channel"),
            F.sum("count").alias("total_requests"),
        )
        .select(
            "submission_channel", "total_requests", share.alias("pct_of_all_requests")
        )
        .orderBy(F.desc("total_requests"), "submission_channel")
    )


def channel_by_agency(requests: DataFrame, agencies: DataFrame) -> DataFrame:
    """Count requests by agency and channel, with each channel's percentage of the agency total."""
    channel = label("submission_channel", blank="UNKNOWN").alias("submission_channel")
    channel_counts = ScratchSpace(requests.sparkSession).save_if_large(
        requests.groupBy(agency_key(), channel).agg(
            F.count("*").alias("total_requests")
        )
    )
    totals = channel_counts.groupBy("agency_key").agg(
        F.sum("total_requests").alias("agency_requests")
    )
    share = rounded_ratio(100 * F.col("total_requests"), F.col("agency_requests"), 2)
    return with_agency(
        lookup_join(channel_counts, totals, "agency_key", "inner"), agencies
    ).select(
        "agency_code",
        "submission_channel",
        "total_requests",
        share.alias("pct_of_agency"),
    )


def locations_served(requests: DataFrame, agencies: DataFrame) -> DataFrame:
    """Estimate each agency's distinct location count per month and overall (null month).

    The overall estimate merges the monthly HyperLogLog sketches, so requests are scanned once and
    no location IDs are shuffled.
    """
    month = F.explode(F.array("request_month", F.lit(None))).alias("request_month")
    metrics = (
        requests.groupBy(
            agency_key(), month_start("created_date").alias("request_month")
        )
        .agg(
            F.count("*").alias("requests"),
            F.hll_sketch_agg("location_id", _SKETCH_SIZE_BITS).alias("sketch"),
        )
        .select("agency_key", month, "requests", "sketch")
        .groupBy("agency_key", "request_month")
        .agg(
            F.sum("requests").alias("total_requests"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "estimated_locations"
            ),
        )
    )
    return with_agency(metrics, agencies).drop("agency_name")
