"""Pre-load staging validation. Checks include duplicate rows and never raise on invalid values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.measures import month_start, rounded_ratio, total
from kerbline.functions.parsing import (
    classify_coordinate,
    matches_date_format,
    is_digits,
    parse_id_lenient,
    source_key,
    valid_id,
)
from kerbline.functions.text import fold, is_blank
from kerbline.operators.joins import lookup_join
from kerbline.operators.shaping import union_by_name, build_summary_rows
from kerbline.raw.rules import (
    PARSED_COLUMNS,
    failed_checks,
    is_invalid,
    is_too_long,
    with_parsed,
)
from kerbline.runtime.scratch import ScratchSpace
from kerbline.runtime.sizing import repartition_for_parallelism
from kerbline.schema import (
    BYTE_LIMITS,
    CHARACTER_LIMITS,
    COORDINATE_BOUNDS,
    LENGTH_LIMITS,
    REQUIRED_COLUMNS,
)


def duplicate_keys(staging: DataFrame) -> DataFrame:
    """Return duplicate trimmed keys with their counts. Null and empty keys form separate groups."""
    return (
        staging.groupBy(source_key().alias("request_id_check"))
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def key_profile(staging: DataFrame) -> DataFrame:
    """Profile keys by length: row count, non-digit key count and min/max all-digit key.

    If all-digit keys vary in length, the lexicographic order used by the loader differs from
    numeric order.
    """
    key = source_key()
    return (
        staging.where(key.isNotNull())
        .select(
            F.length(key).alias("id_length"),
            F.when(is_digits(key), key).alias("digits"),
        )
        .groupBy("id_length")
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_if(F.isnull("digits")).alias("nondigit_ids"),
            F.min("digits").alias("first_key"),
            F.max("digits").alias("last_key"),
        )
    )


def roundtrip_failures(staging: DataFrame) -> DataFrame:
    """Return non-blank keys that fail a string-to-number round trip, with the failure reason."""
    key = source_key()
    parsed_id = parse_id_lenient(key)
    reason = (
        F.when(~is_digits(key), "not_digits")
        .when(parsed_id.isNull(), "too_large")
        .otherwise("leading_zero")
    )
    return staging.where((key != "") & valid_id(key).isNull()).select(
        key.alias("source_key"), parsed_id.alias("request_id"), reason.alias("reason")
    )


def missing_values(
    staging: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Count null, empty (including space-only) and total missing values per column."""

    def summarize_column(column: str) -> dict[str, Column | str]:
        null_count = F.count_if(F.isnull(column))
        empty_count = F.count_if(F.trim(column) == "")
        return {
            "column_name": column,
            "null_values": null_count,
            "empty_values": empty_count,
            "missing_values": null_count + empty_count,
        }

    return build_summary_rows(staging, map(summarize_column, columns))


def text_lengths(staging: DataFrame) -> DataFrame:
    """Return the maximum length and over-limit count for each length-limited column.

    Character limits apply to trimmed text; the byte limit applies to untrimmed text.
    """

    def summarize_column(column: str) -> dict[str, Column | str | int]:
        limit = LENGTH_LIMITS[column]
        length = (
            F.octet_length(column)
            if column in BYTE_LIMITS
            else F.length(F.trim(column))
        )
        return {
            "column_name": column,
            "length_limit": limit,
            "max_length": F.max(length),
            "over_limit": F.count_if(length > limit),
        }

    return build_summary_rows(staging, map(summarize_column, LENGTH_LIMITS))


def _is_bad_date(column: str) -> Column:
    if column in REQUIRED_COLUMNS:
        return F.isnull(PARSED_COLUMNS[column])
    return is_invalid(column)


def _is_bad_date_format(column: str) -> Column:
    return _is_bad_date(column) & (
        F.isnull(column) | ~matches_date_format(F.trim(column))
    )


def date_validity(staging: DataFrame) -> DataFrame:
    """Return the missing count, invalid counts and date range for each date column.

    ``invalid_calendar`` includes both format errors and nonexistent dates. A blank created date
    also counts as invalid; a blank closed date counts only as missing.
    """
    return build_summary_rows(
        with_parsed(staging),
        (
            {
                "column_name": column,
                "missing_values": F.count_if(is_blank(column)),
                "invalid_format": F.count_if(_is_bad_date_format(column)),
                "invalid_calendar": F.count_if(_is_bad_date(column)),
                "earliest": F.min(PARSED_COLUMNS[column]),
                "latest": F.max(PARSED_COLUMNS[column]),
            }
            for column in ("created_date", "closed_date")
        ),
    )


def coordinate_states(staging: DataFrame) -> DataFrame:
    """Count rows by latitude and longitude validation state to show whether they fail together."""
    states = [
        classify_coordinate(F.trim(column), bound).alias(f"{column}_state")
        for column, bound in COORDINATE_BOUNDS.items()
    ]
    return staging.groupBy(*states).agg(F.count("*").alias("staged_rows"))


def validation_report(staging: DataFrame) -> DataFrame:
    """Summarize all pre-load checks in one row, using one value scan and one key-only scan."""
    key = source_key()
    blank_check_columns = (*REQUIRED_COLUMNS, "closed_date", *COORDINATE_BOUNDS)
    metrics = {
        "nondigit_ids": F.count_if(F.isnull("request_id") & ~is_digits(key)),
        "max_id_length": F.max(F.length(key)),
        **{
            f"missing_{column}": F.count_if(is_blank(column))
            for column in blank_check_columns
        },
        "overlong_values": sum(
            F.count_if(is_too_long(column)) for column in CHARACTER_LIMITS
        ),
        "invalid_created_format": F.count_if(_is_bad_date_format("created_date")),
        "invalid_closed_format": F.count_if(_is_bad_date_format("closed_date")),
        "invalid_created_calendar": F.count_if(_is_bad_date("created_date")),
        "invalid_closed_calendar": F.count_if(_is_bad_date("closed_date")),
        **{
            f"invalid_{column}": F.count_if(is_invalid(column))
            for column in COORDINATE_BOUNDS
        },
        "max_resolution_bytes": F.max(F.octet_length("resolution_description")),
    }
    duplicate_key_count = duplicate_keys(staging).agg(F.count("*")).scalar()
    return (
        with_parsed(staging)
        .agg(
            F.count("*").alias("staging_rows"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select(
            "staging_rows", duplicate_key_count.alias("duplicate_id_groups"), *metrics
        )
    )


def constraint_violations(staging: DataFrame, agencies: DataFrame) -> DataFrame:
    """Count staged rows violating each not-null, length, primary key and foreign key constraint.

    Parquet enforces none of these. As in a database, an empty string is not null, while a key
    or date that cannot be parsed is.
    """

    def build_rule_row(
        rule: str, column: str, violations: Column
    ) -> dict[str, Column | str]:
        return {"rule_name": rule, "column_name": column, "violations": violations}

    value_rules = [
        build_rule_row(
            "not_null", column, F.count_if(F.isnull(PARSED_COLUMNS.get(column, column)))
        )
        for column in REQUIRED_COLUMNS
    ] + [
        build_rule_row("max_length", column, F.count_if(is_too_long(column)))
        for column in LENGTH_LIMITS
    ]

    is_valid = valid_id(F.col("request_id_check")).isNotNull()
    duplicate_count = total(F.when(is_valid, F.col("occurrences") - 1))

    code_counts = staging.groupBy(fold(F.trim("agency")).alias("code")).count().dropna()
    unmatched_codes = lookup_join(
        code_counts,
        agencies.select(fold("agency_code").alias("code")),
        "code",
        "left_anti",
    )
    return union_by_name(
        [
            build_summary_rows(with_parsed(staging), value_rules),
            build_summary_rows(
                duplicate_keys(staging),
                [build_rule_row("primary_key", "unique_key", duplicate_count)],
            ),
            build_summary_rows(
                unmatched_codes,
                [build_rule_row("foreign_key", "agency", total("count"))],
            ),
        ]
    )


def with_failure_reasons(staging: DataFrame) -> DataFrame:
    """Add a ``reasons`` column of comma-separated failed checks, empty for valid rows."""
    duplicates = ScratchSpace(staging.sparkSession).save_if_large(
        duplicate_keys(staging).toDF("_key", "_copies")
    )
    joined = lookup_join(
        repartition_for_parallelism(staging).withColumn("_key", source_key()),
        duplicates,
        "_key",
    )
    reasons = failed_checks(F.col("_copies").isNotNull())
    return with_parsed(joined).select(*staging.columns, reasons.alias("reasons"))


def failures_by_month(staging: DataFrame) -> DataFrame:
    """Return the count and percentage of each creation month's rows that fail each check.

    Shows when an export's data quality changed. Rows without a valid created date are grouped
    under a null month.
    """
    reason_counts = (
        with_parsed(with_failure_reasons(staging))
        .groupBy(month_start("created_at").alias("request_month"), "reasons")
        .count()
        .withColumn(
            "staged_rows", F.sum("count").over(Window.partitionBy("request_month"))
        )
    )
    failed_count = F.sum("count")
    return (
        reason_counts.where(F.col("reasons") != "")
        .withColumn("reason", F.explode(F.split("reasons", ",")))
        .groupBy("request_month", "reason", "staged_rows")
        .agg(
            failed_count.alias("failed_rows"),
            rounded_ratio(100 * failed_count, F.col("staged_rows"), 2).alias(
                "pct_failed"
            ),
        )
    )
