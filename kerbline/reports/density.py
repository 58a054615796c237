"""Request density on a latitude/longitude grid, for maps at multiple zoom levels."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.text import fold
from kerbline.operators.joins import lookup_join

CELL_SIZES = (Decimal("0.1"), Decimal("0.01"), Decimal("0.001"))

_CELL_COLUMNS = ("cell_size", "cell_row", "cell_column")


def density_map(
    requests: DataFrame,
    locations: DataFrame,
    categories: DataFrame,
    cell_sizes: Sequence[Decimal] = CELL_SIZES,
) -> DataFrame:
    """Return the request count, distinct location count and top problem per non-empty grid cell.

    Cell sizes are in degrees, with up to three decimal places. Row and column indexes are computed
    exactly as ``floor(coordinate / cell_size)``. Requests missing either coordinate are excluded.
    Problem names are normalized and ties are broken lexicographically. Uncategorized requests
    count only towards the totals; a cell with only these has a null top problem with a count of 0.
    """
    if not cell_sizes or any(
        not 0 < size < 10 or size != round(size, 3) for size in cell_sizes
    ):
        raise ValueError(
            f"Cell sizes must be thousandths from 0.001 to 9.999, not {cell_sizes}"
        )
    sizes = F.array(
        *(F.lit(size).cast("decimal(4,3)") for size in dict.fromkeys(cell_sizes))
    )
    sort_key = F.struct((-F.col("requests")).alias("rank"), "problem", "requests")
    top_problem = F.min(F.when(F.isnotnull("problem"), sort_key))
    return (
        _count_problems_by_location(requests, locations, categories)
        .withColumn("cell_size", F.explode(sizes))
        .withColumn(
            "cell_row", F.floor(F.col("latitude") / F.col("cell_size")).cast("long")
        )
        .withColumn(
            "cell_column", F.floor(F.col("longitude") / F.col("cell_size")).cast("long")
        )
        .groupBy(*_CELL_COLUMNS, "problem")
        .agg(
            F.sum("requests").alias("requests"),
            F.count_if("is_first").alias("locations"),
        )
        .groupBy(*_CELL_COLUMNS)
        .agg(
            F.sum("requests").alias("total_requests"),
            F.sum("locations").alias("locations"),
            top_problem.problem.alias("top_problem"),
            F.coalesce(top_problem.requests, F.lit(0)).alias("top_problem_requests"),
        )
    )


def _count_problems_by_location(
    requests: DataFrame, locations: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count requests by problem for each location that has coordinates.

    Aggregating before the join limits even high-volume locations to one row per problem. Each
    location falls in one cell per size, so flagging one of its rows as ``is_first`` lets a sum
    replace the distinct count.
    """
    problems = categories.select(
        "category_id", fold(F.trim("problem")).alias("problem")
    )
    coordinates = locations.select("location_id", "latitude", "longitude").dropna()
    row_number = F.row_number().over(
        Window.partitionBy("location_id").orderBy("problem")
    )
    return (
        lookup_join(
            requests.select("location_id", "category_id"), problems, "category_id"
        )
        .groupBy("location_id", "problem")
        .agg(F.count("*").alias("requests"))
        .join(coordinates, "location_id")
        .withColumn("is_first", row_number == 1)
    )
