"""Linear trends in monthly request volume per agency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.measures import month_index
from kerbline.raw.typed import dated_requests
from kerbline.runtime.scratch import ScratchSpace


def fit_volume_trends(staging: DataFrame) -> DataFrame:
    """Fit a least-squares trend to each agency's monthly volume and forecast the next month.

    Volume is the count of distinct staged keys. All agencies are fitted over the same period, from
    the first to the last month in staging. Months without requests count as 0; they contribute
    nothing to the sums, so no gap filling is needed.
    """
    month, volume = F.col("month"), F.col("volume")
    agency_stats = ScratchSpace(staging.sparkSession).save(
        dated_requests(staging)
        .groupBy("agency_code", month_index("request_date").alias("month"))
        .agg(F.count_distinct("request_id").alias("volume"))
        .groupBy("agency_code")
        .agg(
            F.sum(volume).alias("total_requests"),
            F.sum(month * volume).alias("moment"),
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
        )
    )
    start = F.min("first_month")
    period = agency_stats.agg(
        F.struct(start.alias("first"), (F.max("last_month") - start + 1).alias("size"))
    )

    num_months = F.col("span.size").cast("double")
    total_requests = F.col("total_requests")
    mean_month = (num_months - 1) / 2
    ss_xy = (
        F.col("moment")
        - F.col("span.first") * total_requests
        - mean_month * total_requests
    )
    ss_xx = num_months * (num_months * num_months - 1) / 12
    slope = F.coalesce(F.try_divide(ss_xy, ss_xx), F.lit(0.0))
    intercept = total_requests / num_months - slope * mean_month
    return agency_stats.withColumn("span", period.scalar()).select(
        "agency_code",
        F.col("span.size").alias("fitted_months"),
        total_requests,
        slope.alias("slope"),
        intercept.alias("intercept"),
        (intercept + slope * num_months).alias("next_month_forecast"),
    )
