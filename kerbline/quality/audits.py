"""Integrity audits of the stored tables, needed because Parquet does not enforce keys."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.errors import ReconciliationError
from kerbline.functions.measures import total
from kerbline.functions.text import cleaned, fold
from kerbline.operators.dimensions import stored_members
from kerbline.operators.shaping import union_by_name, build_summary_rows
from kerbline.schema import (
    BYTE_LIMITS,
    FOREIGN_KEYS,
    LENGTH_LIMITS,
    PRIMARY_KEYS,
    RAW_NAMES,
    SCHEMAS,
    Dimension,
)

_AUDITED_KEYS = {**PRIMARY_KEYS, "staging_request": "unique_key"}


def _normalize_key(column: str) -> Column:
    """Normalize a key column for comparison and alias it as ``key``."""
    normalize = {"agency_code": fold, "unique_key": cleaned}.get(column, F.col)
    return normalize(column).alias("key")


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("total_rows"))
        for name, df in tables.items()
    )


def audit_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null and duplicate primary keys per table and report whether the constraint holds."""
    row_count = F.col("count")
    null_keys = total(F.when(F.isnull("key"), row_count))
    duplicate_keys = F.count_if(F.isnotnull("key") & (row_count > 1))
    return union_by_name(
        df.groupBy(_normalize_key(_AUDITED_KEYS[name]))
        .count()
        .agg(
            F.lit(name).alias("table_name"),
            F.lit(_AUDITED_KEYS[name]).alias("column_name"),
            total(row_count).alias("total_rows"),
            null_keys.alias("null_keys"),
            duplicate_keys.alias("duplicate_keys"),
            (null_keys + duplicate_keys == 0).alias("holds"),
        )
        for name, df in tables.items()
    )


def audit_foreign_key(tables: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Count orphaned requests and distinct missing parent keys for one foreign key.

    Requests are pre-aggregated by key so that hot keys do not skew the join.
    """
    parent_table = FOREIGN_KEYS[column]
    key_counts = (
        tables["service_request"].groupBy(_normalize_key(column)).count().dropna()
    )
    parent_keys = tables[parent_table].select(
        _normalize_key(column), F.lit(True).alias("is_stored")
    )
    is_orphan = F.isnull("is_stored")
    return key_counts.join(parent_keys, "key", "left").agg(
        F.lit("service_request").alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(parent_table).alias("referenced_table_name"),
        F.lit(PRIMARY_KEYS[parent_table]).alias("referenced_column_name"),
        total("count").alias("checked_rows"),
        total(F.when(is_orphan, F.col("count"))).alias("orphans"),
        F.count_if(is_orphan).alias("missing_keys"),
    )


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run :func:`audit_foreign_key` on all three foreign keys. Nulls do not count as orphans."""
    return union_by_name(audit_foreign_key(tables, column) for column in FOREIGN_KEYS)


def count_orphaned_requests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row counting requests with no matching agency, category or location."""
    aliases = {
        "agency_code": "missing_agency",
        "category_id": "missing_category",
        "location_id": "missing_location",
    }
    return audit_foreign_keys(tables).agg(
        *(
            total(F.when(F.col("column_name") == column, F.col("orphans"))).alias(name)
            for column, name in aliases.items()
        )
    )


def audit_column_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count violations of each not-null and max-length constraint in the stored tables."""

    def build_checks(table: str) -> Iterator[dict[str, Column | str]]:
        for field in SCHEMAS[table]:
            raw_name = RAW_NAMES.get(field.name, field.name)
            violation_conditions = (
                {} if field.nullable else {"not_null": F.isnull(field.name)}
            )
            if raw_name in LENGTH_LIMITS:
                length_fn = F.octet_length if raw_name in BYTE_LIMITS else F.length
                violation_conditions["max_length"] = (
                    length_fn(field.name) > LENGTH_LIMITS[raw_name]
                )
            for rule, is_violated in violation_conditions.items():
                yield {
                    "table_name": table,
                    "column_name": field.name,
                    "rule_name": rule,
                    "violations": F.count_if(is_violated),
                }

    return union_by_name(
        build_summary_rows(df, build_checks(table)) for table, df in tables.items()
    )


def top_duplicate_members(
    dimension_df: DataFrame, dimension: Dimension, limit: int = 10
) -> DataFrame:
    """Return a dimension's most duplicated natural keys, using each key's lowest-id row."""
    id_column = dimension.id_column
    sort_order = (F.desc("copies"), id_column)
    top_duplicates = (
        stored_members(dimension_df, dimension)
        .where(F.col("copies") > 1)
        .orderBy(*sort_order)
        .limit(limit)
    )
    return (
        dimension_df.join(top_duplicates, id_column)
        .orderBy(*sort_order)
        .limit(limit)
        .select(
            F.col(id_column).alias(f"first_{id_column}"),
            *dimension.fields,
            F.col("copies").alias("duplicate_count"),
        )
    )


def require_integrity(tables: Mapping[str, DataFrame]) -> None:
    """Raise :class:`ReconciliationError` on any primary or foreign key violation."""
    qualified_name = F.concat_ws(".", "table_name", "column_name").alias("name")
    violations = union_by_name(
        [
            audit_primary_keys(tables).where(~F.col("holds")).select(qualified_name),
            audit_foreign_keys(tables)
            .where(F.col("orphans") > 0)
            .select(qualified_name),
        ]
    ).collect()
    if violations:
        raise ReconciliationError(
            f"Broken keys: {', '.join(sorted(row.name for row in violations))}"
        )
