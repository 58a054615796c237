"""Tables prepared for dashboards and reporting tools."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.measures import minutes_to_close, total
from kerbline.functions.text import fold, label
from kerbline.operators.joins import lookup_join
from kerbline.operators.shaping import union_by_name
from kerbline.reports.star import denormalize_requests
from kerbline.schema import CATEGORY, LOCATION, REQUEST_DETAILS
from kerbline.sources.store import TableStore


def _aggregate_base_metrics(
    requests: DataFrame, locations: DataFrame, group_col: Column
) -> DataFrame:
    """Aggregate additive metrics by agency, borough and ``group_col``, then normalize labels."""
    minutes = minutes_to_close()
    return (
        lookup_join(requests, locations.select("location_id", "borough"), "location_id")
        .groupBy(group_col, "agency_code", "borough")
        .agg(
            F.count("*").alias("requests"),
            F.count(minutes).alias("closed"),
            F.sum(minutes).alias("minutes"),
        )
        .withColumn("agency_code", fold(F.trim("agency_code")))
        .withColumn("borough", label("borough", blank="UNKNOWN"))
    )


def _metric_columns() -> list[Column]:
    return [
        total("requests").alias("total_requests"),
        total("closed").alias("closed_requests"),
        F.try_divide(F.sum("minutes"), F.sum("closed") * 60).alias(
            "avg_hours_to_close"
        ),
    ]


def dashboard_metrics(requests: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute request volume and mean time to close by year, agency and borough, with all subtotals.

    Rolled-up dimensions are null. Subtotals are built from the finest-grain aggregates to avoid
    replicating request rows for each grouping set.
    """
    dimensions = ("request_year", "agency_code", "borough")
    base_metrics = _aggregate_base_metrics(
        requests, locations, F.year("created_date").alias("request_year")
    )
    grouping_sets = [
        subset for size in (3, 2, 1) for subset in combinations(dimensions, size)
    ]
    # Compute the grand total separately because a cube returns no rows for empty input.
    return union_by_name(
        [
            base_metrics.groupingSets(grouping_sets, *dimensions).agg(
                *_metric_columns()
            ),
            base_metrics.agg(*_metric_columns()),
        ]
    )


def workload_summary(requests: DataFrame, locations: DataFrame) -> DataFrame:
    """Summarize volume, distinct category count and mean time to close by agency and borough."""
    request_count, *closure_metrics = _metric_columns()
    return (
        _aggregate_base_metrics(requests, locations, F.col("category_id"))
        .groupBy("agency_code", "borough")
        .agg(
            request_count,
            F.count_distinct("category_id").alias("categories"),
            *closure_metrics,
        )
    )


def export_flat_requests(
    tables: Mapping[str, DataFrame], store: TableStore
) -> DataFrame:
    """Publish and return the denormalized ``flat_request`` table, partitioned by year.

    The previous export is replaced only after the new row count is verified.
    """
    flat_requests = denormalize_requests(tables).select(
        "request_id",
        "agency_code",
        "agency_name",
        *CATEGORY.fields,
        *LOCATION.fields,
        *REQUEST_DETAILS,
        minutes_to_close().alias("minutes_to_close"),
        F.year("created_date").alias("request_year"),
    )
    with store.writing():
        part = store.write("flat_request", flat_requests, partition_by=["request_year"])
        store.require_rows(tables["service_request"].count(), part)
        store.commit(replace={"flat_request": part})
    return store.read("flat_request")
