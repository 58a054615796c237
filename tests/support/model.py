"""Row-by-row Python reference implementation of the load rules, used to verify the Spark jobs."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter

from kerbline.schema import CATEGORY, CHARACTER_LIMITS, DIMENSIONS, LOCATION, Dimension

DHS_AGENCY_NAME = "Department of Homeless Services"


def clean(text: str | None) -> str | None:
    return (text or "").strip(" ") or None


def fold(value):
    if not isinstance(value, str):
        return value
    decomposed = unicodedata.normalize("NFD", value.upper())
    return "".join(
        char for char in decomposed if not unicodedata.combining(char)
    ).rstrip(" ")


def natural_key(row: dict, dimension: Dimension) -> tuple:
    return tuple(fold(row[field]) for field in dimension.fields)


def minutes(row: dict) -> int | None:
    if row["closed_date"] is None or row["closed_date"] < row["created_date"]:
        return None
    return int((row["closed_date"] - row["created_date"]).total_seconds() // 60)


def _parse_id(text: str) -> int | None:
    is_canonical = text.isascii() and text.isdigit() and str(int(text)) == text
    return int(text) if is_canonical and int(text) < 2**63 else None


def _parse_timestamp(text: str) -> datetime | None:
    fmt = "%m/%d/%Y %I:%M:%S %p"
    try:
        value = datetime.strptime(text, fmt)
    except ValueError:
        return None
    return value if value.year >= 1000 and value.strftime(fmt) == text.upper() else None


def _parse_coordinate(text: str, bound: int) -> Decimal | None:
    if (
        not re.fullmatch(r"[+-]?\d{1,3}(\.\d{1,20})?", text, re.ASCII)
        or abs(Decimal(text)) > bound
    ):
        return None
    return Decimal(text).quantize(Decimal("1e-9"), ROUND_HALF_UP)


def convert(raw: dict) -> dict:
    """Parse a raw row, adding its ``key``, invalid columns (``bad``) and validity flag (``ok``)."""
    cleaned = {
        name: clean(value) if isinstance(value, str) else value
        for name, value in raw.items()
    }
    parsed = {
        "unique_key": _parse_id(cleaned["unique_key"] or ""),
        "created_date": _parse_timestamp(cleaned["created_date"] or ""),
        "closed_date": _parse_timestamp(cleaned["closed_date"] or ""),
        "latitude": _parse_coordinate(cleaned["latitude"] or "", 90),
        "longitude": _parse_coordinate(cleaned["longitude"] or "", 180),
    }
    invalid_columns = {
        name for name, value in parsed.items() if cleaned[name] and value is None
    }
    invalid_columns |= {
        name
        for name, limit in CHARACTER_LIMITS.items()
        if len(cleaned[name] or "") > limit
    }
    if len((cleaned["resolution_description"] or "").encode()) > 65_535:
        invalid_columns.add("resolution_description")
    required = ("unique_key", "agency", "agency_name", "problem", "created_date")
    return {
        **cleaned,
        **parsed,
        "raw": raw,
        "key": cleaned["unique_key"] or "",
        "bad": invalid_columns,
        "ok": not invalid_columns and all(cleaned[name] for name in required),
        "request_id": parsed["unique_key"],
        "agency_code": cleaned["agency"],
        "agency_name": (
            DHS_AGENCY_NAME
            if fold(cleaned["agency"]) == "DHS"
            else cleaned["agency_name"]
        ),
        "submission_channel": cleaned["channel_type"],
    }


def stored_agency_names(agencies: list[dict]) -> dict[str, str]:
    names = {fold(row["agency_code"]): fold(row["agency_name"]) for row in agencies}
    return {**names, "DHS": fold(DHS_AGENCY_NAME)}


def accepted_rows(pending: list[dict], agencies: list[dict]) -> list[dict]:
    """Return the converted rows that a lenient load does not quarantine."""
    key_counts = Counter(row["key"] for row in pending)
    valid_rows = [row for row in pending if row["ok"] and key_counts[row["key"]] == 1]
    names = defaultdict(set)
    for row in valid_rows:
        names[fold(row["agency_code"])].add(fold(row["agency_name"]))
    names.update({code: {name} for code, name in stored_agency_names(agencies).items()})
    return [
        row
        for row in valid_rows
        if names[fold(row["agency_code"])] == {fold(row["agency_name"])}
    ]


def saved_checkpoint(tables: dict) -> tuple[str, int, int]:
    checkpoints = [
        tuple(row.values())[1:]
        for row in tables["load_progress"]
        if row["load_id"] == 1
    ]
    return checkpoints[0] if checkpoints else ("", 0, 0)


def simulate_strict_load(tables: dict, keys_per_batch: int) -> tuple:
    """Return (last key, rows processed, rows inserted, batches committed, failed batch size)."""
    last_key, processed, inserted = saved_checkpoint(tables)
    rows = list(map(convert, tables["staging_request"]))
    existing_ids = {row["request_id"] for row in tables["service_request"]}
    names = stored_agency_names(tables["agency"])
    key_counts = {
        dim: Counter(natural_key(row, dim) for row in tables[dim.table])
        for dim in DIMENSIONS
    }
    committed = 0
    while keys := sorted({row["key"] for row in rows if row["key"] > last_key})[
        :keys_per_batch
    ]:
        batch = [row for row in rows if last_key < row["key"] <= keys[-1]]
        new_rows = [row for row in batch if row["request_id"] not in existing_ids]
        agency_pairs = [
            (fold(row["agency_code"]), fold(row["agency_name"])) for row in batch
        ]
        if (
            len(batch) > len(keys)
            or not all(row["ok"] for row in batch)
            or any(names.setdefault(code, name) != name for code, name in agency_pairs)
            or any(
                key_counts[dim][natural_key(row, dim)] > 1
                for row in new_rows
                for dim in DIMENSIONS
            )
        ):
            return last_key, processed, inserted, committed, len(batch)
        last_key, processed, inserted = (
            keys[-1],
            processed + len(batch),
            inserted + len(new_rows),
        )
        committed += 1
    return last_key, processed, inserted, committed, 0


def get_expected_stream_rows(tables: dict) -> list[dict]:
    """Return the converted feed rows that the stream should insert as requests."""
    names = stored_agency_names(tables["agency"])
    seen_ids = {row["request_id"] for row in tables["service_request"]}
    sorted_feed = sorted(
        tables["request_feed"], key=itemgetter("arrived_at", "arrival_id")
    )
    inserted = []
    for row in map(convert, sorted_feed):
        code = fold(row["agency_code"])
        name = fold(row["agency_name"])
        if (
            row["ok"]
            and names.setdefault(code, name) == name
            and row["request_id"] not in seen_ids
        ):
            seen_ids.add(row["request_id"])
            inserted.append(row)
    return inserted


def assert_requests_match(
    actual: list[dict], expected: list[dict], tables: dict
) -> None:
    """Assert that values match and each surrogate key is the lowest existing match, or else new."""
    expected_by_id = {row["request_id"]: row for row in expected}
    assert sorted(row["request_id"] for row in actual) == sorted(expected_by_id)
    for row in actual:
        expected_row = expected_by_id[row["request_id"]]
        for column in row.keys() - {"category_id", "location_id"}:
            if column in ("agency_name", *CATEGORY.fields, *LOCATION.fields):
                assert fold(row[column]) == fold(expected_row[column])
            else:
                assert row[column] == expected_row[column]
    for dim in DIMENSIONS:
        id_column = dim.id_column
        existing_rows = sorted(
            tables.get(dim.table, []), key=lambda row: -row[id_column]
        )
        min_id_by_key = {natural_key(row, dim): row[id_column] for row in existing_rows}
        key_id_pairs = {
            (natural_key(expected_by_id[row["request_id"]], dim), row[id_column])
            for row in actual
        }
        assert (
            len(key_id_pairs)
            == len(dict(key_id_pairs))
            == len(set(dict(key_id_pairs).values()))
        )
        for key, assigned_id in key_id_pairs:
            if key in min_id_by_key:
                assert assigned_id == min_id_by_key[key]
            else:
                assert assigned_id > (
                    existing_rows[0][id_column] if existing_rows else 0
                )
