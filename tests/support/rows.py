"""Builders of small tables. All values are made up for the tests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from kerbline.runtime.literal import literal_table
from kerbline.schema import MODELLED_COLUMNS, SCHEMAS, STAGING_COLUMNS

SOURCE_TABLES = (
    *(
        "staging_request",
        "staging_repair",
        "export_record",
        "request_feed",
        "load_progress",
    ),
    *("agency", "problem_category", "incident_location", "service_request"),
)


def raw(key: object, **changes: str | None) -> dict:
    """Build a staging row from valid defaults, overridden by ``changes``."""
    return {
        **dict.fromkeys(STAGING_COLUMNS, ""),
        "unique_key": None if key is None else str(key),
        "created_date": "01/15/2024 09:30:00 AM",
        "closed_date": "01/16/2024 01:00:00 PM",
        "agency": "PARKS",
        "agency_name": "Parks Office",
        "problem": "Fallen Tree",
        "incident_address": "1 ELM STREET",
        "city": "Oakton",
        "borough": "QUEENS",
        "incident_zip": "00101",
        "latitude": "38.5",
        "longitude": "-41.5",
        "status": "Closed",
        "channel_type": "CALL",
        **changes,
    }


def make_arrival(
    arrival_id: int, arrived_at: str, key: object, **changes: str | None
) -> dict:
    """Build a ``request_feed`` row."""
    row = raw(key, **changes)
    fields = {column: row[column] for column in MODELLED_COLUMNS}
    return {
        "arrival_id": arrival_id,
        "arrived_at": datetime.fromisoformat(arrived_at),
        **fields,
    }


def make_request(
    request_id: int, created: str = "2020-01-01", closed: str | None = None, **changes
):
    """Build a ``service_request`` row."""
    return {
        "request_id": request_id,
        "agency_code": "PARKS",
        "category_id": 1,
        "location_id": 1,
        "created_date": datetime.fromisoformat(created),
        "closed_date": closed and datetime.fromisoformat(closed),
        **changes,
    }


def make_location(
    location_id: int, latitude="38.5", longitude="-41.5", **changes
) -> dict:
    """Build an ``incident_location`` row whose defaults match :func:`raw`."""
    return {
        "location_id": location_id,
        "incident_address": "1 ELM STREET",
        "city": "Oakton",
        "borough": "QUEENS",
        "incident_zip": "00101",
        "latitude": latitude and Decimal(latitude),
        "longitude": longitude and Decimal(longitude),
        **changes,
    }


def make_category(
    category_id: int, problem: str = "Fallen Tree", detail: str | None = None
) -> dict:
    """Build a ``problem_category`` row whose defaults match :func:`raw`."""
    return {"category_id": category_id, "problem": problem, "problem_detail": detail}


def make_agency(code: str = "PARKS", name: str = "Parks Office") -> dict:
    """Build an ``agency`` row whose defaults match :func:`raw`."""
    return {"agency_code": code, "agency_name": name}


def progress(key: str, processed: int = 0, inserted: int = 0, load_id: int = 1) -> dict:
    """Build a ``load_progress`` checkpoint row."""
    return dict(
        zip(SCHEMAS["load_progress"].names, (load_id, key, processed, inserted))
    )


def format_csv_record(values: Iterable[str | None], quote_all: bool = False) -> str:
    """Format values as one CSV record, without a trailing newline."""

    def format_field(value: str) -> str:
        if quote_all or any(char in value for char in ',"\n'):
            return '"' + value.replace('"', '""') + '"'
        return value

    return ",".join(format_field(value or "") for value in values)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling missing columns with null."""
    schema = SCHEMAS[name]
    return literal_table(spark, ([*map(row.get, schema.names)] for row in rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_TABLES:
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(SCHEMAS[name])
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table from a data directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect a DataFrame or Arrow table as a list of dicts."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def to_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and selecting only ``columns`` if given."""
    return [tuple(row[column] for column in columns or row) for row in to_dicts(result)]


def read_tables(data_dir: str) -> dict[str, list[dict]]:
    """Read all source tables from a data directory, keyed by table name."""
    return {name: read_rows(data_dir, name) for name in SOURCE_TABLES}
