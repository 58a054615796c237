"""Dimension maintenance jobs: merge staged values and deduplicate rows.

A merge starts from ``stored`` only if the table does not exist in the target. Later merges extend
the target's table, so rows and ids remain stable once written.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.errors import ReconciliationError
from kerbline.functions.measures import any_of
from kerbline.functions.text import cleaned
from kerbline.loading.agencies import (
    get_accepted_agencies,
    find_name_conflicts,
    build_staged_merge_plan,
)
from kerbline.operators.dimensions import merge_members, superseded_ids
from kerbline.operators.joins import lookup_join
from kerbline.operators.shaping import union_by_name, filter_without_pushdown
from kerbline.quality.audits import audit_foreign_key
from kerbline.raw.rules import has_invalid_point, is_too_long, with_parsed
from kerbline.raw.typed import checked_fields
from kerbline.runtime.parallel import run_concurrently
from kerbline.runtime.scratch import ScratchSpace
from kerbline.schema import CATEGORY, DIMENSIONS, LOCATION, SCHEMAS, Dimension
from kerbline.sources.store import TableStore


def upsert_agencies(
    staging: DataFrame, stored: DataFrame, store: TableStore
) -> DataFrame:
    """Standardize agency names and insert new codes, then publish and return the table.

    Codes with multiple names are written to ``agency_name_conflict`` and, if new, are not inserted.
    """
    with store.writing(), ScratchSpace(store.spark) as scratch:
        plan = scratch.save(
            build_staged_merge_plan(
                staging, _read_current_table(store, "agency", stored)
            )
        )
        tables = {
            "agency": get_accepted_agencies(plan).select(
                "agency_code", "agency_name", "outcome"
            ),
            "agency_name_conflict": find_name_conflicts(plan),
        }
        store.commit(replace=store.write_all(tables))
    return store.read("agency")


def merge_categories(
    staging: DataFrame, stored: DataFrame, store: TableStore
) -> DataFrame:
    """Insert new (problem, detail) pairs, then publish and return the category table."""
    pairs = staging.select(*(cleaned(name).alias(name) for name in CATEGORY.fields))
    pairs = pairs.where(F.isnotnull("problem")).distinct()
    return _merge_dimension(pairs, stored, CATEGORY, store)


def merge_locations(
    staging: DataFrame, stored: DataFrame, store: TableStore
) -> DataFrame:
    """Insert new locations that pass coordinate and length checks; publish and return the table."""
    fields = checked_fields()
    is_invalid = any_of([has_invalid_point(), *map(is_too_long, LOCATION.text_fields)])
    valid_rows = filter_without_pushdown(
        with_parsed(staging), ~is_invalid.eqNullSafe(True)
    )
    locations = valid_rows.select(
        *(fields[name].alias(name) for name in LOCATION.fields)
    )
    return _merge_dimension(locations, stored, LOCATION, store)


def _merge_dimension(
    rows: DataFrame, stored: DataFrame, dimension: Dimension, store: TableStore
) -> DataFrame:
    table = dimension.table
    with store.writing():
        merged = merge_members(
            rows, _read_current_table(store, table, stored), dimension
        )
        store.commit(replace={table: store.write(table, merged)})
    return store.read(table)


def _read_current_table(store: TableStore, table: str, stored: DataFrame) -> DataFrame:
    return store.read(table).select(stored.columns) if store.has(table) else stored


def deduplicate_dimensions(
    tables: Mapping[str, DataFrame], store: TableStore
) -> DataFrame:
    """Deduplicate categories and locations, keeping the lowest id and remapping requests to it.

    ``tables`` holds the request, category and location tables. All three are published together
    after verifying that the request and orphan counts are unchanged. Returns a log of the updated
    requests with their old and new foreign keys.
    """
    with store.writing(), ScratchSpace(store.spark) as scratch:
        requests = tables["service_request"]
        results, log_columns, change_conditions = {}, ["request_id"], []
        for dimension in DIMENSIONS:
            key, stored = dimension.id_column, tables[dimension.table]
            id_mapping = scratch.save(superseded_ids(stored, dimension))
            results[dimension.table] = stored.join(id_mapping, key, "left_anti")
            requests = (
                lookup_join(requests, id_mapping, key)
                .withColumns(
                    {f"old_{key}": F.col(key), key: F.coalesce("survivor_id", key)}
                )
                .drop("survivor_id")
            )
            log_columns += [f"old_{key}", key]
            change_conditions.append(F.col(f"old_{key}") != F.col(key))
        results["service_request"] = requests.select(tables["service_request"].columns)
        results["repointed_request"] = requests.where(any_of(change_conditions)).select(
            log_columns
        )

        parts = store.write_all(results)
        written = {table: store.read_parts(part) for table, part in parts.items()}
        counts = run_concurrently(
            store.spark,
            {
                "before": partial(_count_references, tables),
                "after": partial(_count_references, written),
            },
        )
        if counts["before"] != counts["after"]:
            raise ReconciliationError(
                f"Merging changed the requests or their orphans: {counts}"
            )
        # Freed ids may be reused, so the streaming location index must be reset.
        index = {
            table: SCHEMAS[table] for table in ["location_member"] if store.has(table)
        }
        store.commit(create=index, replace=parts | dict.fromkeys(index, ()))
    return store.read("repointed_request")


def _count_references(tables: Mapping[str, DataFrame]) -> dict[str, tuple[int, int]]:
    """Count referencing requests and orphans per dimension. Every request has a category."""
    audit = union_by_name(
        audit_foreign_key(tables, dimension.id_column) for dimension in DIMENSIONS
    )
    return {row.column_name: (row.checked_rows, row.orphans) for row in audit.collect()}
