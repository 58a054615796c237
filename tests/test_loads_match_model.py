"""Compare load queries with a row-by-row Python reference model, allowing generated IDs to vary."""

import csv
import io
from collections import Counter, defaultdict

import pyarrow.compute as pc
import pytest

from kerbline.loading.loader import load_until_error
from kerbline.loading.warehouse import Progress, open_seeded_target
from kerbline.schema import CATEGORY, DIMENSIONS, LOCATION, STAGING_COLUMNS
from kerbline.sources.tables import read_table
from tests.support import model
from tests.support.rows import to_dicts, read_tables, to_tuples
from tests.support.runs import query


@pytest.fixture
def tables(data_dir):
    return read_tables(data_dir)


def get_pending_and_new_rows(tables):
    checkpoint_key, _, _ = model.saved_checkpoint(tables)
    converted_rows = map(model.convert, tables["staging_request"])
    pending_rows = [row for row in converted_rows if row["key"] > checkpoint_key]
    existing_ids = {row["request_id"] for row in tables["service_request"]}
    accepted_rows = model.accepted_rows(pending_rows, tables["agency"])
    return pending_rows, [
        row for row in accepted_rows if row["request_id"] not in existing_ids
    ]


def assert_quarantined_once(store, pending_rows, agencies):
    def count_raw_rows(rows):
        return Counter(tuple(row["raw"].values()) for row in rows)

    quarantine_df = store.read("quarantine")
    rejected = count_raw_rows(pending_rows) - count_raw_rows(
        model.accepted_rows(pending_rows, agencies)
    )
    assert Counter(to_tuples(quarantine_df, *STAGING_COLUMNS)) == rejected
    assert all(reasons for (reasons,) in to_tuples(quarantine_df, "reasons"))


@query("relational_initial_load")
def test_initial_load(run, tables):
    staging_rows = list(map(model.convert, tables["staging_request"]))
    accepted_rows = model.accepted_rows(staging_rows, [])

    actual = to_dicts(run.result)

    model.assert_requests_match(actual, accepted_rows, {})
    assert_quarantined_once(run.store, staging_rows, [])
    assert run.store.read("agency").count() == len(
        {model.fold(row["agency"]) for row in accepted_rows}
    )
    for dimension in DIMENSIONS:
        natural_keys = {model.natural_key(row, dimension) for row in accepted_rows}
        assert run.store.read(dimension.table).count() == len(natural_keys)


@query("relational_incremental_load")
def test_incremental_load(run, tables):
    _, new_rows = get_pending_and_new_rows(tables)
    actual = to_dicts(run.result)
    model.assert_requests_match(actual, new_rows, tables)


@query("catch_up_load")
def test_catch_up_load(run, tables):
    checkpoint_key, _, _ = model.saved_checkpoint(tables)
    converted_rows = map(model.convert, tables["staging_request"])
    rows_up_to_checkpoint = [
        row for row in converted_rows if row["key"] <= checkpoint_key
    ]
    existing_ids = {row["request_id"] for row in tables["service_request"]}
    missed_rows = [
        row for row in rows_up_to_checkpoint if row["request_id"] not in existing_ids
    ]

    actual = to_dicts(run.result)

    model.assert_requests_match(
        actual, model.accepted_rows(missed_rows, tables["agency"]), tables
    )


@query("load_restart_after_stop")
def test_restarted_load_matches_uninterrupted_load(run, tables):
    checkpoint_key, processed_count, inserted_count = model.saved_checkpoint(tables)
    pending_rows, new_rows = get_pending_and_new_rows(tables)
    keys = [row["key"] for row in pending_rows if row["request_id"] is not None]
    request_count = len(tables["service_request"]) + len(new_rows)

    [actual] = to_tuples(run.result)

    counters = (processed_count + len(keys), inserted_count + len(new_rows))
    assert actual == (
        1,
        max(keys, default=checkpoint_key),
        *counters,
        request_count,
        request_count,
    )
    model.assert_requests_match(
        to_dicts(run.store.read("service_request", since=1)), new_rows, tables
    )
    assert_quarantined_once(run.store, pending_rows, tables["agency"])
    for dimension in DIMENSIONS:
        existing_keys = {
            model.natural_key(row, dimension) for row in tables[dimension.table]
        }
        new_keys = {
            model.natural_key(row, dimension) for row in new_rows
        } - existing_keys
        assert run.store.read(dimension.table, since=1).count() == len(new_keys)


@query("batch_load_until_error")
def test_strict_load(run, tables):
    actual = to_tuples(run.result)
    assert actual == [(1, *model.simulate_strict_load(tables, 50_000))]


def test_strict_load_in_many_small_batches(spark, sample):
    tables = read_tables(sample)
    store = open_seeded_target(spark, sample)
    staging_df = read_table(spark, sample, "staging_request")

    outcome = load_until_error(staging_df, store, batch_keys=300, pass_keys=3000)

    *checkpoint, batches_committed, failed_rows = model.simulate_strict_load(
        tables, 300
    )
    assert outcome.progress == Progress(1, *checkpoint)
    assert (outcome.batches_committed, outcome.failed_batch_rows) == (
        batches_committed,
        failed_rows,
    )
    assert batches_committed > 10 and failed_rows
    inserted_count = checkpoint[-1] - model.saved_checkpoint(tables)[-1]
    assert store.read("service_request", since=1).count() == inserted_count


@query("stream_relational_load")
def test_streaming_load(run, tables):
    actual = to_dicts(run.result)
    model.assert_requests_match(actual, model.get_expected_stream_rows(tables), tables)


@pytest.mark.parametrize(
    ("dimension", "name", "is_usable"),
    [
        (CATEGORY, "category_dimension_merge", lambda row: row["problem"]),
        (
            LOCATION,
            "location_dimension_merge",
            lambda row: not row["bad"] & {*LOCATION.fields},
        ),
    ],
    ids=["category", "location"],
)
def test_dimension_merge(run, tables, dimension, is_usable):
    existing_rows = tables[dimension.table]
    id_col = dimension.id_column
    variants_by_key = defaultdict(set)
    for row in filter(is_usable, map(model.convert, tables["staging_request"])):
        variants_by_key[model.natural_key(row, dimension)].add(
            tuple(row[name] for name in dimension.fields)
        )
    for row in existing_rows:
        variants_by_key.pop(model.natural_key(row, dimension), None)

    unchanged = run.result.filter(~pc.field("is_new")).drop_columns("is_new")
    inserted = run.result.filter(pc.field("is_new"))
    assert Counter(to_tuples(unchanged)) == Counter(
        tuple(row.values()) for row in existing_rows
    )
    assert Counter(to_tuples(inserted, *dimension.fields)) == Counter(
        map(min, variants_by_key.values())
    )
    max_id = max((row[id_col] for row in existing_rows), default=0)
    assert len(
        {row[id_col] for row in to_dicts(inserted) if row[id_col] > max_id}
    ) == len(variants_by_key)


@query("csv_to_report_end_to_end")
def test_csv_to_report_end_to_end(run, tables):
    texts = [row["record_text"] for row in tables["export_record"] if row["record_no"]]
    # csv.reader treats a bare carriage return as a record terminator; the export dialect does not.
    records = [
        next(csv.reader(io.StringIO(text.replace("\r", "?"))), []) for text in texts
    ]
    staging_rows = [
        dict(zip(STAGING_COLUMNS, fields)) for fields in records if len(fields) == 44
    ]
    groups = defaultdict(list)
    for row in model.accepted_rows(list(map(model.convert, staging_rows)), []):
        groups[
            model.fold(row["agency_code"]), model.fold(row["borough"] or "UNKNOWN")
        ].append(row)

    report = to_tuples(run.result)

    assert sorted(report_row[:2] for report_row in report) == sorted(groups)
    for agency_code, borough, *metrics in report:
        rows = groups[agency_code, borough]
        close_times = [
            minutes for minutes in map(model.minutes, rows) if minutes is not None
        ]
        avg_hours = (
            pytest.approx(sum(close_times) / len(close_times) / 60)
            if close_times
            else None
        )
        categories = {model.natural_key(row, CATEGORY) for row in rows}
        assert metrics == [len(rows), len(categories), len(close_times), avg_hours]
