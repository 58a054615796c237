"""Normalize new typed requests into dimension and request rows. Shared by all loaders."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from kerbline.loading.agencies import get_accepted_agencies
from kerbline.operators.dimensions import resolve_members, with_member_id
from kerbline.raw.rules import failed_checks, with_parsed
from kerbline.raw.typed import checked_fields
from kerbline.runtime.parallel import run_concurrently
from kerbline.runtime.scratch import ScratchSpace
from kerbline.schema import DIMENSIONS, SCHEMAS, Dimension
from kerbline.sources.store import BATCH_NO, Part, TableStore


def validate_rows(
    raw: DataFrame, is_duplicate: Column, *extra_columns: Column | str
) -> DataFrame:
    """Return each raw row's typed fields, failed checks as ``reasons``, and ``extra_columns``."""
    fields = (value.alias(name) for name, value in checked_fields().items())
    validated = with_parsed(raw).withColumn("reasons", failed_checks(is_duplicate))
    return validated.select(*fields, "reasons", *extra_columns)


def is_valid_row() -> Column:
    """Return a predicate that is true for validated rows that passed every check."""
    return F.col("reasons") == ""


def conform_to_schema(rows: DataFrame, table: str) -> DataFrame:
    """Cast batch rows to the table's schema. A null in a non-nullable column fails the job."""

    def cast_field(field: StructField) -> Column:
        value = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            value = F.coalesce(
                value, F.raise_error(f"{table}.{field.name} must not be null")
            )
        return value.alias(field.name)

    return rows.select(*map(cast_field, SCHEMAS[table]), F.col(BATCH_NO).cast("long"))


def write_agencies(store: TableStore, roster: DataFrame) -> Part:
    """Rewrite the agency table from the merge plan. It is the only table whose rows are updated."""
    return store.write(
        "agency", conform_to_schema(get_accepted_agencies(roster), "agency")
    )


def write_requests(
    store: TableStore,
    rows: DataFrame,
    scratch: ScratchSpace,
    indexes: Mapping[Dimension, DataFrame] | None = None,
) -> dict[str, Part]:
    """Write new typed ``rows`` as requests, along with any new categories and locations.

    Ids are materialized before use so that a retried task cannot assign different ones. A new
    dimension row belongs to the first batch that needs it. Returns the uncommitted parts by table.
    ``indexes`` may supply a dimension's ids by ``member`` to avoid re-deriving its natural keys.
    """

    def resolve(dimension: Dimension) -> DataFrame:
        stored = (indexes or {}).get(dimension) or store.read(dimension.table)
        return scratch.save(resolve_members(rows, stored, dimension, BATCH_NO))

    members = run_concurrently(
        store.spark, {dim: partial(resolve, dim) for dim in DIMENSIONS}
    )
    inserts = {
        dimension.table: members[dimension].where("is_new") for dimension in DIMENSIONS
    }
    requests = rows
    for dimension in DIMENSIONS:
        requests = with_member_id(requests, members[dimension], dimension)
    inserts["service_request"] = requests
    return store.write_all(
        {table: conform_to_schema(df, table) for table, df in inserts.items()}
    )
