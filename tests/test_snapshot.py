"""Refreshing staging from a newer export. The broken records are made up for the tests."""

from collections import Counter

import pytest

from kerbline.errors import ReconciliationError
from kerbline.loading import snapshot
from kerbline.loading.snapshot import (
    HELD_RECORDS,
    NEXT_SNAPSHOT,
    REPLACED_ROWS,
    refresh_snapshot,
)
from tests.support.rows import format_csv_record, raw, table, to_tuples

RETAINED_ROWS = [
    raw(1, ward=None),
    raw(" 1", city="Oakton "),
    raw(4),
    raw(9),
    raw(9),
    raw(None),
    raw(" "),
]
REPLACED = [
    *(raw(2), raw(2), raw(2, status="closed"), raw(2, map_tile="7", created_date="")),
    raw(3, city="a,", nearby_sight="b"),
    raw("X9", city="Cafe"),
]
INCOMING_ROWS = [
    raw(" 2 "),
    raw(3, city="a", nearby_sight=",b"),
    raw("X9", city="Café"),
    raw("02"),
]
REJECTED_RECORDS = {
    "5,short": "too_few_fields",
    format_csv_record([*raw(1).values(), "long"]): "too_many_fields",
    format_csv_record(raw(" ").values()): "missing_key",
    format_csv_record(raw(4).values()): "conflicting_versions",
    format_csv_record(raw(4, status="Open").values()): "conflicting_versions",
}


def to_multiset(rows):
    return Counter(tuple(row.values()) for row in rows)


@pytest.fixture
def records(spark):
    valid_records = [
        format_csv_record(row.values()) for row in (*INCOMING_ROWS, raw(1), raw(2))
    ]
    rows = [
        {
            "record_id": index,
            "file_name": "a.csv",
            "record_no": index,
            "record_text": text,
        }
        for index, text in enumerate(
            [format_csv_record(raw(0)), *valid_records, *REJECTED_RECORDS]
        )
    ]
    return table(spark, "export_record", rows)


@pytest.fixture
def staging(spark, store):
    return store.publish(
        "staging_request", table(spark, "staging_request", RETAINED_ROWS + REPLACED)
    )


def test_refresh_upserts_changes_and_is_idempotent(records, staging, store):
    assert sorted(to_tuples(refresh_snapshot(records, staging, store))) == [
        ("02", "new", 1, 0, None),
        ("1", "unchanged", 1, 1, None),
        ("2", "changed", 1, 3, "created_date,status,map_tile"),
        ("3", "changed", 1, 1, "city,nearby_sight"),
        ("4", "conflict", 2, 1, None),
        ("X9", "changed", 1, 1, "city"),
    ]
    assert Counter(to_tuples(store.read(NEXT_SNAPSHOT))) == to_multiset(
        RETAINED_ROWS + INCOMING_ROWS
    )
    assert Counter(to_tuples(store.read(REPLACED_ROWS))) == to_multiset(REPLACED)
    assert Counter(to_tuples(store.read("staging_request"))) == to_multiset(
        RETAINED_ROWS + REPLACED
    )
    assert sorted(
        to_tuples(store.read(HELD_RECORDS), "record_text", "reason")
    ) == sorted(REJECTED_RECORDS.items())

    rerun_df = refresh_snapshot(records, store.read(NEXT_SNAPSHOT), store)
    assert set(to_tuples(rerun_df, "outcome")) == {("unchanged",), ("conflict",)}
    assert Counter(to_tuples(store.read(NEXT_SNAPSHOT))) == to_multiset(
        RETAINED_ROWS + INCOMING_ROWS
    )


def test_snapshot_with_missing_rows_is_not_published(
    records, staging, store, monkeypatch
):
    original_write = snapshot._write_staged
    monkeypatch.setattr(
        snapshot, "_write_staged", lambda df, *args: original_write(df.dropna(), *args)
    )
    with pytest.raises(ReconciliationError):
        refresh_snapshot(records, staging, store)
    assert store.tables() == ["staging_request"]
