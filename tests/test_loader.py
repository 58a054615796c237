"""Tests for batching, commits, restarts and validation guards in both loaders."""

import re
from collections import Counter

import pytest
from pyarrow.dataset import dataset
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from kerbline.errors import TargetBusyError
from kerbline.loading import batches, passes, quarantine
from kerbline.loading.loader import load_late_rows, load_staging, load_until_error
from kerbline.loading.passes import Batches
from kerbline.loading.warehouse import (
    Progress,
    open_seeded_target,
    read_relational_tables,
)
from kerbline.operators import dimensions
from kerbline.plans import reports
from kerbline.quality.audits import require_integrity
from kerbline.runtime.scratch import ScratchSpace
from kerbline.schema import STAGING_COLUMNS, STANDARD_AGENCY_NAMES
from kerbline.sources.store import TableStore, open_target
from kerbline.sources.tables import read_table
from tests.support import model, rows
from tests.support.rows import raw, to_tuples


class SimulatedCrash(Exception):
    pass


def make_crash_hook(crash_batch_no):
    def before_commit(batch_no, batch_count):
        if batch_no == crash_batch_no:
            raise SimulatedCrash

    return before_commit


def make_staging_df(spark, *staging_rows):
    return rows.table(spark, "staging_request", staging_rows)


def reopen_store(store):
    return TableStore(store.spark, str(store.folder))


def read_sorted_column(store, table_name, column):
    return sorted(
        value for (value,) in to_tuples(reopen_store(store).read(table_name), column)
    )


@pytest.fixture
def loaded(spark, tmp_path):
    """Return a target seeded with request 1, an outdated agency name and a duplicate location."""
    data_dir = rows.write_tables(
        tmp_path / "data",
        agency=[rows.make_agency(), rows.make_agency("DHS", "Old Name")],
        problem_category=[
            rows.make_category(1),
            rows.make_category(5, "Rats"),
            rows.make_category(6, "RATS "),
        ],
        incident_location=[
            rows.make_location(1),
            rows.make_location(8, incident_address="2 PRÉ"),
            rows.make_location(7, incident_address="2 Pre"),
        ],
        service_request=[rows.make_request(1, status="Open")],
    )
    return open_seeded_target(spark, data_dir, str(tmp_path / "target"))


def test_batches_load_in_lexicographic_order_and_resume(spark, store):
    staging_df = make_staging_df(spark, raw(9), raw(10), raw(100))

    first_run = load_until_error(staging_df, store, max_batches=1, batch_keys=2)
    assert (first_run.progress, first_run.batches_committed) == (
        Progress(1, "100", 2, 2),
        1,
    )
    assert read_sorted_column(store, "service_request", "request_id") == [10, 100]

    second_run = load_until_error(
        staging_df, reopen_store(store), max_batches=5, batch_keys=2
    )
    assert (second_run.progress, second_run.batches_committed) == (
        Progress(1, "9", 3, 3),
        1,
    )
    assert len(read_sorted_column(store, "incident_location", "location_id")) == 1


@pytest.mark.parametrize(
    "arguments", [{"max_batches": 0}, {"max_batches": -1}, {"batch_keys": 0}]
)
def test_non_positive_batch_limits_are_rejected(spark, store, arguments):
    with pytest.raises(ValueError, match="at least 1"):
        load_until_error(make_staging_df(spark), store, **arguments)
    assert reopen_store(store).version == 0


@pytest.mark.parametrize("load", [load_staging, load_until_error])
def test_concurrent_loader_is_rejected(spark, store, load):
    with store.writing(), pytest.raises(TargetBusyError):
        load(make_staging_df(spark, raw(1)), reopen_store(store))


@pytest.mark.parametrize(
    ("spoilers", "guard"),
    [
        ([raw(4), raw(" 4")], "repeated_key"),
        ([raw("4.0")], "invalid_key"),
        ([raw(4, agency_name=" ")], "missing_required"),
        ([raw(4, incident_zip="9" * 21)], "too_long"),
        ([raw(4, agency_name="Gardens Office")], "agency_name_conflict"),
        ([raw(4, agency="new", agency_name="Other Name")], "agency_name_conflict"),
        ([raw(4, problem="rats")], "ambiguous_problem_category"),
        ([raw(4, incident_address="2 pre")], "ambiguous_incident_location"),
    ],
)
def test_failed_batch_leaves_no_partial_writes(spark, loaded, spoilers, guard):
    batch_1 = [raw(1, problem="rats"), raw(2, agency="NEW", agency_name="New Office")]
    batch_2 = [raw(3, agency="LATER", problem="Leak", city="Elsewhere"), *spoilers]
    batch_3 = [raw(5, latitude="91")]

    outcome = load_until_error(
        make_staging_df(spark, *batch_1, *batch_2, *batch_3), loaded, batch_keys=2
    )

    assert outcome.failed_guards == (guard,)
    assert (outcome.batches_committed, outcome.failed_batch_rows) == (1, len(batch_2))
    assert (
        outcome.progress
        == Progress.from_store(reopen_store(loaded))
        == Progress(1, "2", 2, 1)
    )
    assert read_sorted_column(loaded, "service_request", "request_id") == [1, 2]
    assert read_sorted_column(loaded, "agency", "agency_code") == [
        "DHS",
        "NEW",
        "PARKS",
    ]
    assert read_sorted_column(loaded, "problem_category", "category_id") == [1, 5, 6]
    assert read_sorted_column(loaded, "incident_location", "location_id") == [1, 7, 8]


def test_existing_request_is_processed_but_not_overwritten(spark, loaded):
    staging_df = make_staging_df(
        spark, raw(1, status="Closed"), raw(2, incident_address="2 pré")
    )

    assert load_staging(staging_df, loaded) == Progress(1, "2", 2, 1)

    requests = to_tuples(
        loaded.read("service_request"), "request_id", "status", "location_id"
    )
    assert sorted(requests) == [(1, "Open", 1), (2, "Closed", 7)]
    assert read_sorted_column(loaded, "agency", "agency_name") == [
        model.DHS_AGENCY_NAME,
        "Parks Office",
    ]


@pytest.mark.parametrize("pass_keys", [2, 1000], ids=["a pass per batch", "one pass"])
def test_uncommitted_batch_is_not_visible_until_restart_commits_it(
    spark, store, pass_keys
):
    staging_df = make_staging_df(
        spark,
        *(raw(1), raw(2, agency="TWO", agency_name="First Name")),
        *(
            raw(3, agency="NEW", problem="Leak", city="Elsewhere"),
            raw(4, latitude="north"),
        ),
        *(raw(5, agency="TWO", agency_name="Second Name"), raw("X9")),
    )
    with pytest.raises(SimulatedCrash):
        load_staging(
            staging_df, store, 2, pass_keys=pass_keys, before_commit=make_crash_hook(2)
        )

    reopened_store = reopen_store(store)
    assert Progress.from_store(reopened_store) == Progress(1, "2", 2, 1)
    assert [df.count() for df in read_relational_tables(reopened_store).values()] == [
        1,
        1,
        1,
        1,
    ]
    assert read_sorted_column(reopened_store, "quarantine", "unique_key") == ["2"]

    assert load_staging(staging_df, reopened_store, 2, pass_keys=pass_keys) == Progress(
        1, "5", 5, 2
    )
    assert read_sorted_column(store, "service_request", "request_id") == [1, 3]
    assert sorted(
        to_tuples(reopened_store.read("quarantine"), "unique_key", "reasons")
    ) == [
        ("2", "agency_name_conflict"),
        ("4", "invalid_latitude"),
        ("5", "agency_name_conflict"),
        ("X9", "invalid_key"),
    ]
    assert read_sorted_column(store, "held_agency_name", "agency_name") == [
        "First Name",
        "Second Name",
    ]
    require_integrity(read_relational_tables(reopened_store))

    load_staging(staging_df, reopen_store(store))
    assert reopen_store(store).version == reopened_store.version


def test_load_resumes_when_batches_are_committed_in_groups(spark, store, monkeypatch):
    monkeypatch.setattr(passes, "_PASS_COMMITS", 3)
    staging_df = make_staging_df(
        spark, *map(raw, range(10, 29)), raw(29, created_date="soon")
    )

    with pytest.raises(SimulatedCrash):
        load_staging(staging_df, store, 1, before_commit=make_crash_hook(10))
    assert Progress.from_store(reopen_store(store)) == Progress(1, "16", 7, 7)
    assert read_sorted_column(store, "service_request", "request_id") == [
        *range(10, 17)
    ]

    assert load_staging(staging_df, reopen_store(store), 1) == Progress(1, "29", 20, 19)
    assert read_sorted_column(store, "service_request", "request_id") == [
        *range(10, 29)
    ]
    assert read_sorted_column(store, "quarantine", "unique_key") == ["29"]
    assert reopen_store(store).version == store.version + 3


def test_task_retries_do_not_change_results(spark, awkward, as_if_large):
    @F.udf("string")
    def fail_on_first_attempt(key):
        if key == "200" and TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")
        return key

    def load_and_collect_tables(df):
        store = open_target(spark)
        load_staging(df, store, batch_keys=100)
        return {
            table: Counter(to_tuples(store.read(table))) for table in store.tables()
        }

    staging_df = read_table(spark, awkward, "staging_request")
    flaky_df = staging_df.withColumn("unique_key", fail_on_first_attempt("unique_key"))
    assert load_and_collect_tables(flaky_df) == load_and_collect_tables(staging_df)


def test_catch_up_loads_late_rows_and_resolved_conflicts_once(
    spark, store, monkeypatch
):
    conflicting_rows = [
        raw(2, agency="TWO", agency_name="A"),
        raw(3, agency="TWO", agency_name="B"),
    ]
    initial_rows = [*conflicting_rows, raw(4, latitude="north"), raw(9)]
    assert load_staging(make_staging_df(spark, *initial_rows), store) == Progress(
        1, "9", 4, 1
    )

    monkeypatch.setitem(STANDARD_AGENCY_NAMES, "TWO", "Settled Name")
    staging_df = make_staging_df(spark, *initial_rows, raw(1), raw(5, problem=""))
    progress = load_late_rows(staging_df, store)

    assert progress == Progress(1, "9", 6, 4)
    assert read_sorted_column(store, "service_request", "request_id") == [1, 2, 3, 9]
    assert read_sorted_column(store, "agency", "agency_name") == [
        "Parks Office",
        "Settled Name",
    ]
    assert read_sorted_column(store, "quarantine", "unique_key") == ["2", "3", "4", "5"]
    assert store.read("held_agency_name").isEmpty()
    version = store.version
    assert (load_late_rows(staging_df, store), store.version) == (progress, version)


def test_new_row_with_quarantined_key_is_also_quarantined(spark, store):
    initial_rows = [raw(1), raw("X9")]
    load_staging(make_staging_df(spark, *initial_rows), store)
    staging_df = make_staging_df(
        spark, *initial_rows, raw("X9"), raw("X9", status="Open"), raw(2)
    )
    for _ in range(2):
        assert load_staging(staging_df, store) == Progress(1, "2", 2, 2)
        assert read_sorted_column(store, "quarantine", "status") == [
            "Closed",
            "Closed",
            "Open",
        ]


def test_existing_agency_name_is_corrected_when_staging_is_empty(spark, loaded):
    assert load_staging(make_staging_df(spark), loaded) == Progress()
    assert read_sorted_column(loaded, "agency", "agency_name") == [
        model.DHS_AGENCY_NAME,
        "Parks Office",
    ]


@pytest.fixture
def saved_rows(monkeypatch):
    """Record the row count of each scratch table saved during a test."""
    row_counts, original_save = [], ScratchSpace.save

    def save_spy(*args):
        saved_df = original_save(*args)
        row_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(ScratchSpace, "save", save_spy)
    return row_counts


def test_scratch_tables_scale_with_batch_size_not_backlog(spark, store, saved_rows):
    columns = {name: F.lit(value).cast("string") for name, value in raw(0).items()}
    key = F.when(F.col("id") == 100_150, "100150 and a half").otherwise(
        F.col("id").cast("string")
    )
    backlog_df = (
        spark.range(100_000, 150_000)
        .withColumns({**columns, "unique_key": key})
        .drop("id")
    )

    batch = to_tuples(
        batches.get_next_batch(backlog_df, "", 100), "source_key", "key_position"
    )
    assert sorted(batch) == [(str(100_000 + index), index + 1) for index in range(100)]
    assert load_until_error(backlog_df, store, 1, 100).progress == Progress(
        1, "100099", 100, 100
    )
    assert load_until_error(backlog_df, store, None, 100).failed_guards == (
        "invalid_key",
    )
    assert max(saved_rows) < 1000


@pytest.fixture
def scans(spark, monkeypatch):
    """Return a function that counts the Parquet scans so far that read all the given columns.

    A scan counts only if it reads none of the columns in ``without`` and its source table
    contains every column in ``table_has``.
    """
    recorded_scans = []

    def patch_action(cls, method_name):
        original_action = getattr(cls, method_name)

        def action_spy(self, *args, **kwargs):
            execution = (
                self._df if cls is DataFrameWriter else self
            )._jdf.queryExecution()
            plan = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
            for path, schema in re.findall(
                r"(?s)\[file:([^],]+).*?ReadSchema: (\S+)", plan
            ):
                recorded_scans.append(
                    (
                        set(dataset(path).schema.names),
                        set(re.findall(r"(\w+):", schema)),
                    )
                )
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, action_spy)

    patch_action(DataFrameWriter, "parquet")
    for method_name in ("collect", "count", "isEmpty"):
        patch_action(type(spark.range(0)), method_name)
    return lambda *cols, without=(), table_has=(): sum(
        read_cols >= set(cols)
        and read_cols.isdisjoint(without)
        and table_cols >= set(table_has)
        for table_cols, read_cols in recorded_scans
    )


def write_and_read_staging(spark, data_dir, *staging_rows):
    return read_table(
        spark,
        rows.write_tables(data_dir, staging_request=staging_rows),
        "staging_request",
    )


def test_load_scans_staging_columns_once(spark, loaded, tmp_path, as_if_large, scans):
    conflicting_rows = [
        raw(3, agency_name="Gardens Office"),
        raw(4, agency="TWO", agency_name="A"),
    ]
    other_rows = [
        raw(2),
        raw(5, agency="TWO", agency_name="B"),
        raw(6, latitude="north"),
    ]
    staging_df = write_and_read_staging(
        spark, tmp_path / "raw", *conflicting_rows, *other_rows
    )

    assert load_staging(staging_df, loaded, 2) == Progress(1, "6", 5, 1)

    assert scans("unique_key", "agency_name", without=["raw"]) == 1
    # Numbered keys are scanned once for range sizes and once for boundaries and special-case keys.
    assert scans("_serial") == 2
    # A single aggregation of the validated rows provides both the agency names and the totals.
    assert scans("source_key", "reasons", "is_quarantined", without=["row_count"]) == 1


@pytest.mark.parametrize("listed", [1000, 1], ids=["kept at screening", "read again"])
def test_invalid_and_conflicting_rows_are_quarantined_once_unchanged(
    spark, loaded, monkeypatch, listed
):
    monkeypatch.setattr(quarantine, "_LISTED_AGENCIES", listed)
    valid_rows = [
        raw(1),
        raw(10, agency=" párks", agency_name="PARKS OFFICE "),
        raw(100, agency="dhs", agency_name="Any Name"),
        raw(80, agency="NEW", agency_name="New Office"),
        raw(9, agency="NEW", agency_name="New Office"),
    ]
    rejected = [
        *[(raw(None), "missing_required")] * 2,
        (raw(" "), "missing_required"),
        *[(raw(2), "repeated_key")] * 2,
        (raw(" 20", agency_name=" Gardens Office", ward="7"), "agency_name_conflict"),
        (raw(21, agency="TWO", agency_name="A"), "agency_name_conflict"),
        (raw(7, agency="two", agency_name="B"), "agency_name_conflict"),
        (raw(70, agency=None, agency_name=None), "missing_required"),
        (raw("X9"), "invalid_key"),
    ]
    staging_df = make_staging_df(spark, *valid_rows, *(row for row, _ in rejected))
    with pytest.raises(SimulatedCrash):
        load_staging(staging_df, loaded, 7, before_commit=make_crash_hook(2))
    assert Progress.from_store(reopen_store(loaded)) == Progress(1, "21", 7, 2)

    assert load_staging(staging_df, reopen_store(loaded)) == Progress(1, "9", 11, 4)
    assert read_sorted_column(loaded, "service_request", "request_id") == [
        1,
        9,
        10,
        80,
        100,
    ]
    actual = to_tuples(
        reopen_store(loaded).read("quarantine"), *STAGING_COLUMNS, "reasons"
    )
    assert Counter(actual) == Counter(
        (*map(row.get, STAGING_COLUMNS), reason) for row, reason in rejected
    )


def test_strict_load_avoids_redundant_scans_across_passes(
    spark, loaded, tmp_path, scans
):
    ambiguous_row = raw(5, problem="rats", incident_address="2 pre")
    staging_df = write_and_read_staging(
        spark, tmp_path / "raw", *map(raw, range(1, 5)), ambiguous_row
    )

    outcome = load_until_error(staging_df, loaded, batch_keys=1)

    assert (outcome.progress, outcome.failed_batch_rows) == (Progress(1, "4", 4, 3), 1)
    assert outcome.failed_guards == (
        "ambiguous_incident_location",
        "ambiguous_problem_category",
    )
    # Both passes share a single duplicate check on the existing locations.
    assert (
        scans("city", "latitude", without=["location_id", "reasons", "unique_key"]) == 1
    )
    # Each pass reads the agency names of its validated rows once.
    assert scans("agency_name", table_has=["request_id", "reasons"]) == 2


def test_batches_after_duplicate_key_are_not_validated(spark, loaded, monkeypatch):
    validated_keys = []
    original_screen = Batches.screen

    def screen_spy(*args):
        result = original_screen(*args)
        validated_keys.extend(key for (key,) in to_tuples(result.rows, "source_key"))
        return result

    monkeypatch.setattr(Batches, "screen", screen_spy)
    missing_key_rows = [raw(None), raw(None), raw(" ")]
    invalid_rows = [raw(3), raw(3), raw(" 3"), raw(4, agency=None, agency_name=None)]
    staging_df = make_staging_df(
        spark,
        *missing_key_rows,
        raw(1),
        raw(2),
        *invalid_rows,
        raw(5, latitude="91"),
        raw(6),
    )

    outcome = load_until_error(staging_df, loaded, batch_keys=2)

    assert (outcome.progress, outcome.failed_batch_rows) == (
        Progress(1, "2", 2, 1),
        len(invalid_rows),
    )
    assert outcome.failed_guards == ("missing_required", "repeated_key")
    assert max(validated_keys) == "4"


def test_batch_assignment_does_not_shuffle_raw_rows(
    spark, store, tmp_path, configure, monkeypatch
):
    columns = {name: F.lit(value).cast("string") for name, value in raw(0).items()}
    columns["unique_key"] = F.greatest("id", F.lit(100_001)).cast("string")
    spark.range(100_000, 150_000).withColumns(columns).drop("id").write.parquet(
        f"{tmp_path}/raw"
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "32k"})
    plans, original_screen = [], Batches.screen

    def screen_spy(self, *args, **kwargs):
        plans.append(self.rows._jdf.queryExecution().executedPlan().toString())
        return original_screen(self, *args, **kwargs)

    monkeypatch.setattr(Batches, "screen", screen_spy)
    progress = load_staging(spark.read.parquet(f"{tmp_path}/raw"), store, 12_000)
    assert progress == Progress(1, "149999", 50_000, 49_998)
    (plan,) = plans
    assert not re.search("SortMergeJoin|ShuffledHashJoin|hashpartitioning", plan)


@pytest.mark.parametrize(
    ("batch_keys", "searched"),
    [(1, 100), (2, 100), (3, 100), (5, 100), (30, 100), (2, 3)],
)
def test_rows_are_assigned_to_batches_by_key(
    spark, as_if_large, monkeypatch, batch_keys, searched
):
    monkeypatch.setattr(passes, "_SEARCHED_BATCHES", searched)
    key_counts = Counter(["", "", "7", "7", "X9", "é", "ü", "ü", *map(str, range(14))])
    leading_keys = sorted(key_counts)[:-1]
    pending_df = batches.get_rows_after_key(
        make_staging_df(spark, *map(raw, key_counts.elements())), None
    )
    key_sets = {
        "is_stored": pending_df.where("source_key = '3'"),
        "is_quarantined": pending_df.limit(0),
    }
    with ScratchSpace(spark) as scratch:
        keys_df = batches.select_leading_keys(
            pending_df, len(leading_keys), scratch, **key_sets
        ).keys
        numbered_batches = Batches.numbered(
            pending_df, keys_df, len(leading_keys), batch_keys, 1000, scratch
        )
        actual = Counter(
            to_tuples(
                numbered_batches.rows, "source_key", "batch_no", "copies", "is_stored"
            )
        )
    assert actual == {
        (key, index // batch_keys + 1, key_counts[key], key == "3"): key_counts[key]
        for index, key in enumerate(leading_keys)
    }


def test_locations_with_colliding_hashes_get_distinct_ids(
    spark, store, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        dimensions, "_hashed", lambda df: df.withColumn("member", F.lit(0))
    )
    load_staging(
        make_staging_df(spark, raw(1, city="Here"), raw(2, city="Elsewhere")), store
    )
    joined_df = store.read("service_request").join(
        store.read("incident_location"), "location_id"
    )
    assert sorted(joined_df.select("request_id", "city").collect()) == [
        (1, "Here"),
        (2, "Elsewhere"),
    ]


def test_batch_upper_bound_is_increased_when_too_low(spark, monkeypatch):
    bounds = iter(["1", "2", "4"])
    monkeypatch.setattr(batches, "_key_beyond", lambda pending, count: next(bounds))
    batch_df = batches.get_next_batch(
        make_staging_df(spark, *map(raw, range(1, 9))), "", 3
    )
    assert sorted(to_tuples(batch_df, "source_key")) == [("1",), ("2",), ("3",)]


def test_only_rejected_rows_retain_raw_fields(spark):
    pending_df = batches.get_rows_after_key(
        make_staging_df(spark, raw(1), raw(2, latitude="north")), None
    )
    keys_df = batches.compute_key_stats(
        pending_df, is_stored=pending_df.limit(0), is_quarantined=pending_df.limit(0)
    )
    with ScratchSpace(spark) as scratch:
        validated_df = (
            Batches.single(pending_df, keys_df, scratch)
            .screen(scratch, keep_rejected=True)
            .rows
        )
        raw_latitudes = validated_df.select("request_id", "raw.latitude").collect()
    assert dict(raw_latitudes) == {1: None, 2: "north"}


def test_blank_locations_share_one_id_across_loads(spark, store):
    blank_location = dict.fromkeys(
        ["incident_address", "city", "borough", "incident_zip"], " "
    )
    blank_location |= {"latitude": "", "longitude": None}
    load_staging(
        make_staging_df(
            spark, raw(1, **blank_location), raw(2, latitude="38.1234567891")
        ),
        store,
    )
    load_staging(
        make_staging_df(
            spark, raw(3, **blank_location), raw(4, latitude="38.1234567894")
        ),
        store,
    )

    location_ids = dict(
        to_tuples(store.read("service_request"), "request_id", "location_id")
    )
    assert location_ids[1] == location_ids[3] != location_ids[2] == location_ids[4]
    assert None not in location_ids.values()


def test_reports_run_on_loaded_target(spark, store):
    load_staging(make_staging_df(spark, raw(1), raw(2), raw(3, borough="BRONX")), store)
    by_borough_df = reports.requests_by_borough(spark, str(store.folder))
    assert to_tuples(by_borough_df) == [("QUEENS", 2), ("BRONX", 1)]


@pytest.mark.parametrize("batch_keys", [2, 10**8])
def test_next_batch_never_splits_rows_with_same_key(spark, as_if_large, batch_keys):
    staging_df = make_staging_df(spark, *map(raw, [9, 10, " 100", 100, 1, "", None]))
    batch = to_tuples(
        batches.get_next_batch(staging_df, "1", batch_keys),
        "source_key",
        "key_position",
    )
    expected = [("10", 1), ("100", 2), ("100", 2), ("9", 3)]
    assert sorted(batch) == [row for row in expected if row[1] <= batch_keys]


def test_batch_checkpoints_accumulate_row_counts(spark):
    staging_df = make_staging_df(spark, *map(raw, [1, 10, 10, 100, "1X", 2, 9, 90]))
    existing_df = rows.table(
        spark, "service_request", [rows.make_request(100), rows.make_request(7)]
    )
    checkpoints_df = batches.compute_batch_checkpoints(
        staging_df, existing_df, Progress(1, "1", 40, 30), batch_keys=2
    )
    assert sorted(to_tuples(checkpoints_df)) == [
        (1, "10", "100", 3, 1, 43, 31),
        (2, "2", "9", 2, 2, 45, 33),
        (3, "90", "90", 1, 1, 46, 34),
    ]
