"""Jobs that backfill, validate or sample a staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.measures import month_start
from kerbline.functions.parsing import source_key, valid_id
from kerbline.functions.text import label
from kerbline.operators.joins import lookup_join, prefilter_by_keys
from kerbline.operators.quantiles import exact_percentiles
from kerbline.operators.shaping import filter_without_pushdown
from kerbline.quality.validation import with_failure_reasons
from kerbline.raw.rules import with_parsed
from kerbline.runtime.scratch import ScratchSpace, materialize_result
from kerbline.schema import STAGED_KEY, STAGING_COLUMNS
from kerbline.sources.csv_export import field_count, first_field
from kerbline.sources.store import TableStore


def find_missing_rows(candidates: DataFrame, staging: DataFrame) -> DataFrame:
    """Return the raw candidate rows whose key is non-blank and not in staging."""
    key = source_key().alias("_key")
    keyed = candidates.select("*", key).where(F.col("_key") != "")
    staged_keys = prefilter_by_keys(staging.select(key), keyed, ["_key"]).distinct()
    return lookup_join(keyed, staged_keys, "_key", "left_anti").drop("_key")


def find_unstaged_records(records: DataFrame, staging: DataFrame) -> DataFrame:
    """Return well-formed export records whose key is not in staging, adding ``unique_key``."""
    text = F.col("record_text")
    keyed = records.where(F.col("record_no") != 0).withColumn(
        "unique_key", first_field(text)
    )
    return filter_without_pushdown(
        find_missing_rows(keyed, staging), field_count(text) == len(STAGING_COLUMNS)
    )


def backfill(store: TableStore, repair_rows: DataFrame) -> DataFrame:
    """Append repair rows whose key is missing from the target's staging table, and return them.

    Identical repair rows are deduplicated. Differing rows with the same key are all kept, so that
    validation can report them. The job is idempotent: repeating a repair appends nothing.
    """
    with store.writing():
        staging = store.read("staging_request")
        missing = find_missing_rows(
            repair_rows.select(*STAGING_COLUMNS), staging
        ).distinct()
        if STAGED_KEY in staging.columns:
            missing = missing.withColumn(STAGED_KEY, source_key())
        part = store.write("staging_request", missing)
        appended = store.read_parts(part).select(*STAGING_COLUMNS)
        if appended_count := appended.count():
            store.require_rows(
                staging.count() + appended_count, *store.parts("staging_request"), part
            )
            store.commit(append={"staging_request": part})
        return appended


def split_staging(staging: DataFrame, store: TableStore) -> None:
    """Publish valid rows as ``checked_staging`` and invalid rows as ``staging_quarantine``."""
    with store.writing():
        valid_part, invalid_part = store.write_split(
            "checked_staging",
            with_failure_reasons(staging),
            F.col("reasons") != "",
            accepted_columns=staging.columns,
            rejected_columns=[*staging.columns, "reasons"],
        )
        store.require_rows(staging.count(), valid_part, invalid_part)
        store.commit(
            replace={"checked_staging": valid_part, "staging_quarantine": invalid_part}
        )


def assign_strata(staging: DataFrame) -> DataFrame:
    """Return each row's ``request_id``, ``request_month`` and ``agency_code`` (null if invalid)."""
    return with_parsed(staging).select(
        "request_id",
        month_start("created_at").alias("request_month"),
        label("agency").alias("agency_code"),
    )


def representative_subset(
    staging: DataFrame, percent: int = 20, seed: int = 0
) -> DataFrame:
    """Sample the raw rows of exactly ``ceil(n * percent / 100)`` requests per month and agency.

    Only rows with a valid, unique key, a valid creation date and an agency are eligible. The
    requests with the smallest id hashes are selected from each stratum, so the sample is uniform
    and independent of row order. Hashing a single 64-bit value is one-to-one, so there are no ties.
    """
    if not 1 <= percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    strata_cols = ["request_month", "agency_code"]
    with ScratchSpace(staging.sparkSession) as scratch:
        eligible = scratch.save(
            assign_strata(staging)
            .groupBy("request_id")
            .agg(
                F.count("*").alias("copies"),
                *(F.first(name).alias(name) for name in strata_cols),
            )
            .where(F.col("copies") == 1)
            .dropna()
            .select("request_id", *strata_cols)
        ).withColumn("draw", F.xxhash64(F.lit(seed), "request_id"))
        hash_prefixes = [F.shiftright("draw", 64 - bits) for bits in (8, 20)]
        cutoffs = exact_percentiles(
            eligible, strata_cols, "draw", hash_prefixes, {"cutoff": percent}
        )
        sampled_ids = materialize_result(
            lookup_join(eligible, scratch.save(cutoffs), strata_cols, "inner")
            .where(F.col("draw") <= F.col("cutoff"))
            .select("request_id")
        )
    keyed = staging.withColumn("request_id", valid_id(source_key()))
    return lookup_join(keyed, sampled_ids, "request_id", "left_semi").select(
        staging.columns
    )
