"""Enforce one name per agency code. Conflicts are reported, never resolved automatically."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.measures import total
from kerbline.functions.text import fold
from kerbline.operators.joins import lookup_join
from kerbline.operators.shaping import union_by_name
from kerbline.raw.typed import standard_agency_name
from kerbline.sources.store import BATCH_NO

AGENCY_FIELDS = ("agency_code", "agency_name")
NAME_CONFLICT = "agency_name_conflict"


def collect_agency_names(df: DataFrame, stored_agencies: DataFrame) -> DataFrame:
    """Return one row per distinct code and standardized name across ``df`` and the stored table.

    ``agency_key`` and ``name_key`` are the normalized code and name. ``stored_code`` and
    ``stored_name`` are set for stored pairs. ``batch_no`` is the first batch containing the pair,
    or 0 if it is already stored. If ``df`` is pre-aggregated, its ``row_count`` column gives the
    number of source rows each row represents.
    """
    row_count = F.sum("row_count") if "row_count" in df.columns else F.count("*")
    staged = df.groupBy("agency_code", "agency_name").agg(
        row_count.alias("staged_rows"), F.min(BATCH_NO).alias(BATCH_NO)
    )
    code = F.col("agency_code")
    name = F.col("agency_name")
    existing = stored_agencies.withColumns(
        {"stored_code": code, "stored_name": name, BATCH_NO: F.lit(0).cast("long")}
    )
    min_columns = ("agency_code", "agency_name", "stored_code", "stored_name", BATCH_NO)
    return (
        union_by_name([staged, existing])
        .withColumn("agency_name", standard_agency_name(code, name))
        .groupBy(fold(code).alias("agency_key"), fold(name).alias("name_key"))
        .agg(
            *(F.min(column).alias(column) for column in min_columns),
            total("staged_rows").alias("staged_rows"),
        )
    )


def build_agency_merge_plan(agency_names: DataFrame) -> DataFrame:
    """Return one row per code from :func:`collect_agency_names`, with its merge outcome.

    ``outcome`` is ``unchanged`` or ``updated`` for a stored code, which keeps its spelling and,
    unless a standard name is defined, its name. A new code is ``inserted`` if it has one name and
    ``held`` if it has several. ``conflicting_rows`` counts the rows that do not match the
    stored name.
    """
    is_stored = F.isnotnull("stored_code")
    canonical_name = F.min(
        standard_agency_name(F.col("stored_code"), F.col("stored_name"))
    )
    outcome = (
        F.when(F.col("stored_name") == F.col("agency_name"), "unchanged")
        .when(F.isnotnull("stored_name"), "updated")
        .when(F.col("name_count") == 1, "inserted")
        .otherwise("held")
    )
    return (
        agency_names.groupBy("agency_key")
        .agg(
            F.coalesce(F.min("stored_code"), F.min("agency_code")).alias("agency_code"),
            F.coalesce(canonical_name, F.min("agency_name")).alias("agency_name"),
            F.min("stored_name").alias("stored_name"),
            F.count("*").alias("name_count"),
            total(F.when(~is_stored, F.col("staged_rows"))).alias("conflicting_rows"),
            F.min(BATCH_NO).alias(BATCH_NO),
        )
        .withColumn("outcome", outcome)
    )


def build_staged_merge_plan(
    staging: DataFrame, stored_agencies: DataFrame
) -> DataFrame:
    """Build the merge plan from stored agencies and all raw rows that have a code and a name."""
    code = F.trim("agency")
    name = F.trim("agency_name")
    staged_agencies = staging.where((code != "") & (name != "")).select(
        code.alias("agency_code"), name.alias("agency_name"), F.lit(1).alias(BATCH_NO)
    )
    return build_agency_merge_plan(
        collect_agency_names(staged_agencies, stored_agencies)
    )


def get_accepted_agencies(merge_plan: DataFrame) -> DataFrame:
    """Return the merge plan rows that belong in the agency table, excluding held codes."""
    return merge_plan.where(F.col("outcome") != "held")


def find_name_conflicts(merge_plan: DataFrame) -> DataFrame:
    """Return the agency codes that have more than one name."""
    return merge_plan.where(F.col("name_count") > 1).select(
        "agency_code", "name_count", "stored_name", "conflicting_rows"
    )


def with_name_check(df: DataFrame, merge_plan: DataFrame) -> DataFrame:
    """Set a rejection reason on otherwise valid rows with no accepted code and name match."""
    accepted_agencies = get_accepted_agencies(merge_plan).select(
        "agency_key", fold("agency_name").alias("name_key")
    )
    is_conflict = (F.col("reasons") == "") & ~fold("agency_name").eqNullSafe(
        F.col("name_key")
    )
    return (
        lookup_join(
            df.withColumn("agency_key", fold("agency_code")),
            accepted_agencies,
            "agency_key",
        )
        .withColumn(
            "reasons", F.when(is_conflict, NAME_CONFLICT).otherwise(F.col("reasons"))
        )
        .select(df.columns)
    )
