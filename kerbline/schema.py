"""The data model: table schemas, keys, length limits and reference values."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = LongType()
TIMESTAMP_NTZ = TimestampNTZType()
COORDINATE = DecimalType(12, 9)

# The columns of an export, in file order.
STAGING_COLUMNS = tuple("""
    unique_key created_date closed_date agency agency_name problem problem_detail extra_note
    location_type incident_zip incident_address street_name side_street_1 side_street_2
    corner_street_1 corner_street_2 address_kind city nearby_sight facility_kind status
    target_date resolution_description last_action_date ward council_seat patrol_sector
    parcel_number borough grid_x grid_y channel_type green_name green_borough vehicle_kind
    fleet_base pickup_point bridge_name bridge_heading ramp_name road_stretch latitude longitude
    map_tile
    """.split())

# The trimmed key, stored alongside the raw columns on import to enable data skipping.
STAGED_KEY = "request_id_check"

# The raw columns that are loaded into the relational tables.
MODELLED_COLUMNS = tuple("""
    unique_key created_date closed_date agency agency_name problem problem_detail location_type
    incident_zip incident_address city status resolution_description borough channel_type
    latitude longitude
    """.split())

REQUIRED_COLUMNS = ("unique_key", "agency", "agency_name", "problem", "created_date")

# Maps target columns to their raw column names, where the two differ.
RAW_NAMES = {"agency_code": "agency", "submission_channel": "channel_type"}

# The maximum length of the target column for each raw text column.
CHARACTER_LIMITS = {
    "agency": 20,
    "agency_name": 255,
    "problem": 255,
    "problem_detail": 255,
    "incident_address": 255,
    "city": 100,
    "borough": 100,
    "incident_zip": 20,
    "status": 100,
    "channel_type": 100,
    "location_type": 255,
}
BYTE_LIMITS = {"resolution_description": 65_535}
LENGTH_LIMITS = CHARACTER_LIMITS | BYTE_LIMITS

# The maximum absolute value of each coordinate, in degrees.
COORDINATE_BOUNDS = {"latitude": 90, "longitude": 180}

# Canonical agency names by code. These override the names in an export.
STANDARD_AGENCY_NAMES = {"DHS": "Department of Homeless Services"}

# The boroughs that per-borough reports cover.
BOROUGHS = ("BROOKLYN", "QUEENS", "BRONX", "MANHATTAN", "STATEN ISLAND")


def required_field(name: str, data_type: DataType) -> StructField:
    """Return a non-nullable field."""
    return StructField(name, data_type, nullable=False)


def text_fields(names: Iterable[str]) -> list[StructField]:
    """Return nullable string fields with the given names."""
    return [StructField(name, TEXT) for name in names]


_FEED_FIELDS = (
    required_field("arrival_id", NUMBER),
    required_field("arrived_at", TIMESTAMP_NTZ),
    *text_fields(MODELLED_COLUMNS),
)

SCHEMAS = {
    "staging_request": StructType(text_fields(STAGING_COLUMNS)),
    "staging_repair": StructType(text_fields(STAGING_COLUMNS)),
    "export_record": StructType(
        [
            required_field("record_id", NUMBER),
            required_field("file_name", TEXT),
            required_field("record_no", NUMBER),
            required_field("record_text", TEXT),
        ]
    ),
    "request_feed": StructType([*_FEED_FIELDS]),
    "agency": StructType(
        [required_field("agency_code", TEXT), required_field("agency_name", TEXT)]
    ),
    "problem_category": StructType(
        [
            required_field("category_id", NUMBER),
            required_field("problem", TEXT),
            StructField("problem_detail", TEXT),
        ]
    ),
    "incident_location": StructType(
        [
            required_field("location_id", NUMBER),
            *text_fields(["incident_address", "city", "borough", "incident_zip"]),
            StructField("latitude", COORDINATE),
            StructField("longitude", COORDINATE),
        ]
    ),
    "service_request": StructType(
        [
            required_field("request_id", NUMBER),
            required_field("agency_code", TEXT),
            required_field("category_id", NUMBER),
            StructField("location_id", NUMBER),
            required_field("created_date", TIMESTAMP_NTZ),
            StructField("closed_date", TIMESTAMP_NTZ),
            *text_fields(
                [
                    "status",
                    "submission_channel",
                    "location_type",
                    "resolution_description",
                ]
            ),
        ]
    ),
    "quarantine": StructType(text_fields([*STAGING_COLUMNS, "reasons"])),
    "held_agency_name": StructType(text_fields(["agency_code", "agency_name"])),
    "feed_quarantine": StructType([*_FEED_FIELDS, StructField("reasons", TEXT)]),
    "request_arrival": StructType(
        [required_field("request_id", NUMBER), required_field("arrival_id", NUMBER)]
    ),
    "location_member": StructType(
        [required_field("member", TEXT), required_field("location_id", NUMBER)]
    ),
    "load_progress": StructType(
        [
            required_field("load_id", NUMBER),
            required_field("last_source_key", TEXT),
            required_field("source_rows_processed", NUMBER),
            required_field("requests_inserted", NUMBER),
        ]
    ),
}

PRIMARY_KEYS = {
    "agency": "agency_code",
    "problem_category": "category_id",
    "incident_location": "location_id",
    "service_request": "request_id",
}
RELATIONAL_TABLES = tuple(PRIMARY_KEYS)

# Maps each foreign key of the request table to the table it references.
FOREIGN_KEYS = {
    "agency_code": "agency",
    "category_id": "problem_category",
    "location_id": "incident_location",
}

# The non-key columns of the request table.
REQUEST_DETAILS = tuple(
    name
    for name in SCHEMAS["service_request"].names
    if name not in ("request_id", *FOREIGN_KEYS)
)


@dataclass(frozen=True)
class Dimension:
    """A dimension table that assigns a surrogate key to each distinct natural key.

    ``text_fields`` are compared ignoring case, accents and trailing spaces; ``exact_fields`` must
    match exactly. Both use null-safe equality.
    """

    table: str
    id_column: str
    text_fields: tuple[str, ...]
    exact_fields: tuple[str, ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        """All natural key fields, in column order."""
        return self.text_fields + self.exact_fields


CATEGORY = Dimension("problem_category", "category_id", ("problem", "problem_detail"))
LOCATION = Dimension(
    "incident_location",
    "location_id",
    ("incident_address", "city", "borough", "incident_zip"),
    ("latitude", "longitude"),
)
DIMENSIONS = (CATEGORY, LOCATION)
