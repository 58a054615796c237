"""Tests for restarts, replayed batches and late-arriving rows in the streaming jobs."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from kerbline.loading.warehouse import read_relational_tables
from kerbline.plans import streams
from kerbline.quality.audits import require_integrity
from kerbline.schema import STAGING_COLUMNS
from kerbline.sources.store import TableStore, open_target
from kerbline.streaming import monitors, sinks
from kerbline.streaming.csv_staging import start_csv_staging
from kerbline.streaming.feed import read_feed
from kerbline.streaming.relational import start_relational_load
from tests.support import rows
from tests.support.rows import make_arrival, to_tuples

ARRIVAL_BATCHES = [
    [
        make_arrival(1, "2026-01-05", 7, status="Closed"),
        make_arrival(2, "2026-01-05", 8, status="Open"),
    ],
    [
        make_arrival(3, "2020-01-01", " 7", status="Late"),
        make_arrival(4, "2026-01-05", "bad key"),
    ],
    [
        make_arrival(5, "2026-01-05", 8, status="", closed_date=""),
        make_arrival(6, "2026-01-06", 9),
    ],
]


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    return folder


def append_arrivals(spark, inbox, arrivals):
    rows.table(spark, "request_feed", arrivals).write.mode("append").parquet(str(inbox))


def run(start_query, inbox, store):
    """Resume a streaming job using only the target's persisted state and process pending input."""
    start_query(
        read_feed(store.spark, str(inbox)), reopen_store(store)
    ).awaitTermination()
    store.refresh()


def reopen_store(store):
    return TableStore(store.spark, str(store.folder))


def crash_before_checkpoint(store):
    """Simulate a crash after the last store commit but before Spark's checkpoint commit."""
    folder = Path(str(store.folder).removeprefix("file:"))
    latest_commit = max(folder.glob("_streams/*/commits/[0-9]"))
    for file in latest_commit.parent.glob(f"*{latest_commit.name}*"):
        file.unlink()


@pytest.mark.parametrize("table", monitors.LIVE_TABLES, ids=lambda table: table.name)
def test_live_table_is_unaffected_by_batching_and_replays(spark, inbox, store, table):
    table = replace(table, max_parts=2)
    for arrivals in ARRIVAL_BATCHES:
        append_arrivals(spark, inbox, arrivals)
        run(table.start, inbox, store)
        crash_before_checkpoint(store)

    single_run_store = open_target(spark)
    run(table.start, inbox, single_run_store)
    assert Counter(to_tuples(table.read(store))) == Counter(
        to_tuples(table.read(single_run_store))
    )
    assert len(store.parts(table.name)) == 1


def test_latest_status_keeps_entire_latest_record_when_read_out_of_order(
    spark, inbox, store
):
    for arrivals in reversed(ARRIVAL_BATCHES):
        append_arrivals(spark, inbox, arrivals)
        run(monitors.LATEST_STATUS.start, inbox, store)
    statuses = to_tuples(
        monitors.LATEST_STATUS.read(store), "request_id", "status", "arrival_id"
    )
    assert sorted(statuses) == [(7, "Closed", 1), (8, None, 5), (9, "Closed", 6)]


def test_concurrent_streams_can_write_to_same_target(spark, inbox, store):
    append_arrivals(spark, inbox, ARRIVAL_BATCHES[0])
    queries = [
        table.start(read_feed(spark, str(inbox)), reopen_store(store))
        for table in monitors.LIVE_TABLES
    ]
    for query in queries:
        query.awaitTermination()
    assert [
        table.read(reopen_store(store)).count() for table in monitors.LIVE_TABLES
    ] == [1, 0, 1, 2]


def test_relational_stream_inserts_exactly_once_with_stable_ids(spark, inbox, store):
    append_arrivals(
        spark,
        inbox,
        [
            make_arrival(2, "2026-01-01", 7),
            make_arrival(1, "2026-01-01", 7, status="Open"),
        ],
    )
    run(start_relational_load, inbox, store)
    initial_locations = to_tuples(store.read("incident_location"))
    crash_before_checkpoint(store)

    second_batch = [
        make_arrival(3, "2026-01-02", 7, status="Changed"),
        make_arrival(4, "2026-01-02", 5, agency_name="Gardens Office"),
        make_arrival(5, "2026-01-03", 5, city="Elsewhere"),
        make_arrival(6, "2026-01-03", 6, latitude="91"),
    ]
    append_arrivals(spark, inbox, second_batch)
    run(start_relational_load, inbox, store)

    statuses = to_tuples(store.read("service_request"), "request_id", "status")
    assert sorted(statuses) == [(5, "Closed"), (7, "Open")]
    assert sorted(to_tuples(store.read("request_arrival"))) == [(5, 5), (7, 1)]
    assert sorted(
        to_tuples(store.read("feed_quarantine"), "arrival_id", "reasons")
    ) == [
        (4, "agency_name_conflict"),
        (6, "invalid_latitude"),
    ]
    assert set(initial_locations) < set(to_tuples(store.read("incident_location")))
    assert to_tuples(store.read("location_member"), "location_id") == [
        initial_locations[0][:1]
    ]
    require_integrity(read_relational_tables(store))


def test_csv_files_are_staged_once_across_restarts(inbox, store, monkeypatch):
    monkeypatch.setattr(sinks, "BATCHES_PER_MERGE", 2)
    for key in (1, 2):
        records = [STAGING_COLUMNS, rows.raw(key).values(), ["end of export"]]
        (inbox / f"{key}.csv").write_text(
            "".join(f"{rows.format_csv_record(r)}\n" for r in records)
        )
        start_csv_staging(str(inbox), reopen_store(store)).awaitTermination()
        crash_before_checkpoint(store)

    store.refresh()
    staged_rows = to_tuples(store.read("staging_request"), "file_name", "unique_key")
    assert sorted(staged_rows) == [("1.csv", "1"), ("2.csv", "2")]
    assert (
        to_tuples(store.read("rejected_record"), "raw_record")
        == [("end of export",)] * 2
    )
    assert len(store.parts("staging_request")) == 1


@pytest.mark.parametrize(
    "plan", [streams.stream_csv_staging, streams.stream_quality_monitor]
)
def test_replay_into_same_target_is_idempotent(spark, awkward, tmp_path, plan):
    first_run_rows = Counter(to_tuples(plan(spark, awkward, str(tmp_path))))
    assert Counter(to_tuples(plan(spark, awkward, str(tmp_path)))) == first_run_rows
