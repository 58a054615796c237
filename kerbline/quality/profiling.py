"""Staging data profiling for schema design and load sizing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.measures import total
from kerbline.functions.text import cleaned, fold, label
from kerbline.operators.dimensions import member_of
from kerbline.operators.shaping import union_by_name, build_summary_rows
from kerbline.raw.rules import has_invalid_point, with_parsed
from kerbline.raw.typed import checked_fields
from kerbline.runtime.literal import literal_table
from kerbline.runtime.scratch import ScratchSpace
from kerbline.schema import CATEGORY, LOCATION

CANDIDATE_DEPENDENCIES = (
    ("agency", "agency_name"),
    ("problem", "problem_detail"),
    ("problem", "agency"),
    ("incident_zip", "borough"),
    ("incident_zip", "city"),
    ("incident_address", "incident_zip"),
)

# 2**14 retained hashes give a standard error of 0.8%; counts are exact below that cardinality.
_SKETCH_SIZE_BITS = 14
_SKETCHES_PER_MERGE = 1000


def column_profile(df: DataFrame) -> DataFrame:
    """Return the null, empty and exact distinct counts and max length of each string column.

    Columns are unpivoted to (column, value) pairs and counted in one scan, so skewed values are
    partially aggregated before the shuffle and high-cardinality columns spread across all tasks.
    """
    position = F.col("position")
    value = F.col("value")
    row_count = F.col("count")
    value_counts = (
        df.select(
            F.posexplode(F.array(*map(F.trim, df.columns))).alias("position", "value")
        )
        .groupBy(position, value)
        .count()
    )
    positions = [(index,) for index in range(len(df.columns))]
    metrics = {
        "null_values": total(F.when(value.isNull(), row_count)),
        "empty_values": total(F.when(value == "", row_count)),
        "distinct_values": F.count_if(value != ""),
        "max_length": F.max(F.length(value)),
    }
    return (
        union_by_name(
            [value_counts, literal_table(df.sparkSession, positions, "position int")]
        )
        .groupBy(position)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            F.lit(df.columns)[position].alias("column_name"),
            (position + 1).alias("column_position"),
            *metrics,
        )
    )


def functional_dependencies(
    df: DataFrame, candidates: Sequence[tuple[str, str]] = CANDIDATE_DEPENDENCIES
) -> DataFrame:
    """Check each candidate functional dependency on rows where both columns are non-blank.

    ``minority_rows`` is how many rows would have to change for the dependency to hold.
    """
    columns = sorted({column for candidate in candidates for column in candidate})
    pairs = [
        F.struct(
            F.lit(index).alias("pair"), F.col(left).alias("x"), F.col(right).alias("y")
        )
        for index, (left, right) in enumerate(candidates)
    ]
    determinants = (
        df.select(*(label(column).alias(column) for column in columns))
        .select(F.inline(F.array(*pairs)))
        .dropna()
        .groupBy("pair", "x", "y")
        .count()
        .groupBy("pair", "x")
        .agg((F.sum("count") - F.max("count")).alias("minority"))
    )
    pair_indices = [(index,) for index in range(len(candidates))]
    column_names = F.lit([list(candidate) for candidate in candidates])[F.col("pair")]
    metrics = {
        "determinant_values": F.count("x"),
        "violating_values": F.count_if(F.col("minority") > 0),
        "minority_rows": total("minority"),
        "holds": total("minority") == 0,
    }
    return (
        union_by_name(
            [determinants, literal_table(df.sparkSession, pair_indices, "pair int")]
        )
        .groupBy("pair")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            column_names[0].alias("determinant"),
            column_names[1].alias("dependent"),
            *metrics,
        )
    )


def agency_name_variants(staging: DataFrame, agency_code: str = "DHS") -> DataFrame:
    """Count staging rows per name variant for the given agency code."""
    return (
        staging.where(fold(F.trim("agency")) == fold(F.lit(agency_code)))
        .groupBy(F.trim("agency_name").alias("spelling"))
        .count()
        .groupBy(fold("spelling").alias("name"))
        .agg(F.min("spelling").alias("agency_name"), F.sum("count").alias("requests"))
        .drop("name")
    )


def _merge_group() -> Column:
    """Bucket input partitions so their sketches merge in two stages rather than in one task."""
    return F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE).alias("merge_group")


def estimated_table_sizes(staging: DataFrame) -> DataFrame:
    """Estimate the number of distinct requests, agencies, categories and locations in staging.

    Builds four theta sketches in one scan. The sketches retain the smallest hashes, so the
    estimates are unaffected by row order or duplicates.
    """
    fields = checked_fields()
    typed_df = with_parsed(staging).select(
        "unique_key",
        "agency",
        has_invalid_point().alias("invalid_point"),
        *(fields[name].alias(name) for name in CATEGORY.fields + LOCATION.fields),
    )
    entity_keys = {
        "requests": cleaned("unique_key"),
        "agencies": label("agency"),
        "categories": F.when(F.isnotnull("problem"), member_of(CATEGORY)),
        "locations": F.when(~F.col("invalid_point"), member_of(LOCATION)),
    }
    sketches = (
        typed_df.select(*(key.alias(name) for name, key in entity_keys.items()))
        .groupBy(_merge_group())
        .agg(
            *(
                F.theta_sketch_agg(name, _SKETCH_SIZE_BITS).alias(name)
                for name in entity_keys
            )
        )
    )

    def build_estimate_row(name: str) -> dict[str, Column | str]:
        merged_sketch = F.theta_union_agg(name, _SKETCH_SIZE_BITS)
        return {
            "entity": name,
            "estimated_rows": F.theta_sketch_estimate(merged_sketch),
        }

    return build_summary_rows(sketches, map(build_estimate_row, entity_keys))


def frequent_values(
    df: DataFrame, column: str, min_support: float = 0.002
) -> DataFrame:
    """Find normalized values that occur in at least ``min_support`` of a column's non-blank rows.

    Uses frequent-items sketches in a single scan, without shuffling the values. Sketching and
    top-k truncation each add an error of at most ``min_support / 8``, so no value with a
    frequency below ``min_support / 2`` is reported.
    """
    top_k = math.ceil(8 / min_support)
    max_tracked = math.ceil(24 / min_support)
    total_entry = F.struct(
        F.lit(None).cast("string").alias("item"), F.count("*").alias("count")
    )
    entries = F.array_append(
        F.expr(f"approx_top_k(value, {top_k}, {max_tracked})"), total_entry
    )
    counts = ScratchSpace(df.sparkSession).save_if_large(
        df.where(F.trim(column) != "")
        .select(fold(F.trim(column)).alias("value"))
        .groupBy(_merge_group())
        .agg(entries.alias("entries"))
        .select(F.inline("entries"))
        .groupBy(F.col("item").alias(column))
        .agg(F.sum("count").alias("estimated_rows"))
    )
    non_blank_count = counts.agg(F.max("estimated_rows")).scalar()
    return counts.where(
        F.col("estimated_rows") >= 0.75 * min_support * non_blank_count
    ).dropna()
