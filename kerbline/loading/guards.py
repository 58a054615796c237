"""Pre-write validation of new requests against the stored dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.measures import total
from kerbline.loading.agencies import NAME_CONFLICT, collect_agency_names
from kerbline.loading.normalize import is_valid_row
from kerbline.loading.passes import Batches, is_new
from kerbline.operators.dimensions import member_of, stored_members
from kerbline.operators.joins import lookup_join
from kerbline.operators.shaping import union_by_name
from kerbline.quality.coverage import find_unloaded_rows
from kerbline.raw.rules import has_invalid_point, with_parsed
from kerbline.raw.typed import checked_fields
from kerbline.runtime.scratch import ScratchSpace
from kerbline.schema import CATEGORY, DIMENSIONS, LOCATION, Dimension
from kerbline.sources.store import BATCH_NO, TableStore


def match_stored_dimensions(
    staging: DataFrame, requests: DataFrame, categories: DataFrame, locations: DataFrame
) -> DataFrame:
    """Look up the matching dimension rows for each staged row whose request is not yet loaded.

    ``category_id`` and ``location_id`` are the lowest matching ids, or null if there is no match.
    ``matches`` is the number of rows an inner join to both tables would produce. Invalid
    coordinates never match.
    """
    fields = checked_fields()
    typed = with_parsed(find_unloaded_rows(staging, requests)).select(
        "request_id",
        has_invalid_point().alias("invalid_point"),
        *(fields[name].alias(name) for name in CATEGORY.fields + LOCATION.fields),
    )
    rows = ScratchSpace(staging.sparkSession).save_if_large(
        typed.select(
            "request_id",
            member_of(CATEGORY).alias(CATEGORY.table),
            F.when(~F.col("invalid_point"), member_of(LOCATION)).alias(LOCATION.table),
            F.lit(1).alias("matches"),
        )
    )
    for dimension, dimension_df in ((LOCATION, locations), (CATEGORY, categories)):
        keyed = rows.withColumnRenamed(dimension.table, "member")
        rows = (
            lookup_join(keyed, stored_members(dimension_df, dimension), "member")
            .withColumn("matches", F.col("matches") * F.coalesce("copies", F.lit(0)))
            .drop("member", "copies")
        )
    return rows.select("request_id", "category_id", "location_id", "matches")


def summarize_join_cardinality(matched: DataFrame) -> DataFrame:
    """Count the :func:`match_stored_dimensions` rows that an inner join would drop or fan out."""
    matches = F.col("matches")
    expected, mapped = F.count("*"), total(matches)
    return matched.agg(
        expected.alias("expected"),
        mapped.alias("mapped"),
        F.count_if(matches == 0).alias("lost_rows"),
        F.count_if(matches > 1).alias("multiplied_rows"),
        (mapped == expected).alias("counts_match"),
    )


def find_duplicate_members(
    store: TableStore, scratch: ScratchSpace
) -> dict[Dimension, DataFrame]:
    """Return the duplicate members of each dimension that has any. Loading never creates them."""
    duplicates = {}
    for dimension in DIMENSIONS:
        members = stored_members(store.read(dimension.table), dimension)
        duplicate_members = scratch.save(
            members.where(F.col("copies") > 1).select("member")
        )
        if not duplicate_members.isEmpty():
            duplicates[dimension] = duplicate_members
    return duplicates


def find_first_violations(
    batches: Batches, store: TableStore, duplicates: Mapping[Dimension, DataFrame]
) -> dict[str, int]:
    """Map each guard violated by the validated ``batches`` to the first batch that violates it.

    All batches can be checked at once: loading one does not change :func:`find_duplicate_members`,
    and it affects later batches only through its agency names, whose first batches are known.
    """
    guard = F.explode(F.split("reasons", ",")).alias("guard")
    row_violations = batches.summary.where(~is_valid_row()).select(guard, BATCH_NO)

    name_rank = F.row_number().over(Window.partitionBy("agency_key").orderBy(BATCH_NO))
    name_conflicts = (
        collect_agency_names(
            batches.summary.where(is_valid_row()), store.read("agency")
        )
        .withColumn("nth_name", name_rank)
        .where(F.col("nth_name") == 2)
        .select(F.lit(NAME_CONFLICT).alias("guard"), BATCH_NO)
    )

    violations = [row_violations, name_conflicts]
    if duplicates:
        violations.append(
            _find_ambiguous_matches(batches.rows.where(is_new()), duplicates)
        )
    return dict(
        union_by_name(violations).groupBy("guard").agg(F.min(BATCH_NO)).collect()
    )


def _find_ambiguous_matches(
    rows: DataFrame, duplicates: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return the ``guard`` and batch for each match to a duplicate member, in a single scan."""
    guards = {dimension: f"ambiguous_{dimension.table}" for dimension in duplicates}
    for dimension, guard in guards.items():
        guard_lookup = duplicates[dimension].withColumn(guard, F.lit(guard))
        rows = lookup_join(
            rows.withColumn("member", member_of(dimension)), guard_lookup, "member"
        )
    return rows.select(
        F.explode(F.array(*guards.values())).alias("guard"), BATCH_NO
    ).dropna()
