"""Exact order statistics for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.measures import integer_divide
from kerbline.operators.joins import lookup_join
from kerbline.runtime.scratch import ScratchSpace

_TARGET_RANK_COLUMNS = ("group_rows", "_percent", "_place")


def exact_percentiles(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    buckets: Sequence[Column],
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact nearest-rank percentiles and the row count (``group_rows``) per group.

    ``percentiles`` maps output columns to percents; each selects the value at rank
    ``ceil(group_rows * percent / 100)``. ``buckets`` bin the values into ordered ranges, each
    subdividing the previous one. Each pass counts rows per bucket to locate the target ranks, and
    the next searches only those buckets, down to individual values. A task therefore processes
    the counts within one bucket, never a whole group's rows. Group keys and values must not be
    null.
    """
    scratch = ScratchSpace(df.sparkSession)
    coarsest, *finer = buckets
    target_rank = integer_divide(F.col("group_rows") * F.col("_percent") + 99, 100)
    targets = _find_rank_buckets(
        df.groupBy(*group_columns, coarsest.alias("_bucket"))
        .count()
        .withColumn(
            "group_rows", F.sum("count").over(Window.partitionBy(*group_columns))
        )
        .withColumn("_percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("_place", target_rank),
        group_columns,
    )
    for outer, inner in pairwise([coarsest, *finer, F.col(value_column)]):
        bucketed = df.select(
            *group_columns, outer.alias("_bucket"), inner.alias("_inner")
        )
        candidates = lookup_join(
            bucketed, scratch.save(targets), [*group_columns, "_bucket"], "inner"
        )
        counts = candidates.groupBy(
            *group_columns, *_TARGET_RANK_COLUMNS, F.col("_inner").alias("_bucket")
        ).count()
        targets = _find_rank_buckets(counts.repartition(*group_columns), group_columns)
    return targets.groupBy(*group_columns, "group_rows").agg(
        *(
            F.min(F.when(F.col("_percent") == percent, F.col("_bucket"))).alias(name)
            for name, percent in percentiles.items()
        )
    )


def _find_rank_buckets(counts: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Find the bucket containing each target rank (``_place``) and make the rank relative to it."""
    bucket_window = Window.partitionBy(*group_columns, "_percent").orderBy("_bucket")
    preceding_count = F.sum("count").over(bucket_window) - F.col("count")
    return (
        counts.withColumn("_place", F.col("_place") - preceding_count)
        .where(F.col("_place").between(1, F.col("count")))
        .select(*group_columns, *_TARGET_RANK_COLUMNS, "_bucket")
    )


def median_points(points: DataFrame, group_column: str) -> DataFrame:
    """Return the point count (``points``) and lower median of each coordinate per group."""
    coordinates = points.unpivot(
        group_column, ["latitude", "longitude"], "axis", "degrees"
    )
    buckets = [F.floor(F.col("degrees") * scale) for scale in (10**3, 10**6)]
    medians = exact_percentiles(
        coordinates, [group_column, "axis"], "degrees", buckets, {"median": 50}
    )
    return medians.groupBy(group_column, F.col("group_rows").alias("points")).agg(
        *(
            F.min(F.when(F.col("axis") == axis, F.col("median"))).alias(
                f"median_{axis}"
            )
            for axis in ("latitude", "longitude")
        )
    )
