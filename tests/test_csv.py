"""Tests for CSV round trips at several block sizes, file tracking and import reconciliation.

The malformed records are synthetic test data.
"""

import os
import random
from collections import Counter

import pytest

from kerbline.errors import ReconciliationError
from kerbline.loading.csv_import import import_exports
from kerbline.loading.end_to_end import build_warehouse
from kerbline.loading.warehouse import Progress
from kerbline.plans import ingest, streams
from kerbline.schema import STAGING_COLUMNS
from kerbline.sources import csv_blocks
from kerbline.sources.export_archive import unpack_exports
from kerbline.sources.store import TableStore
from kerbline.streaming.csv_staging import start_csv_staging
from tests.support import rows
from tests.support.rows import format_csv_record, to_tuples

COLUMNS = ("key", "note", "place")
HEADER = format_csv_record(COLUMNS)
FIELD_FRAGMENTS = [
    "a",
    "é",
    " ",
    ",",
    '"',
    "\n",
    "\\",
    "\r",
    "\t",
    "#",
    "🙉",
    "NULL",
    "x,y,z",
    "\0",
    "'",
]


def generate_random_records(seed, count=400):
    rng = random.Random(seed)

    def generate_field():
        return "".join(rng.choices(FIELD_FRAGMENTS, k=rng.choice([0, 1, 2, 6, 40])))

    records = [
        tuple(generate_field() for _ in range(rng.choice([3, 3, 3, 2, 4])))
        for _ in range(count)
    ]
    return records, [
        format_csv_record(record, quote_all=rng.random() < 0.3) for record in records
    ]


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir


@pytest.fixture(params=["150", "128m"])
def any_blocks(request, configure):
    """Run with tiny blocks that split records and even single lines, and with the default size."""
    configure(
        {
            "spark.sql.files.maxPartitionBytes": request.param,
            "spark.sql.files.openCostInBytes": "0",
        }
    )


def write_file(path, *records, end="\n"):
    path.write_bytes(("\n".join(records) + end).encode())


def assert_round_trip(store, records, csv_records):
    assert Counter(to_tuples(store.read("staging_request"), *COLUMNS)) == Counter(
        record for record in records if len(record) == 3
    )
    assert Counter(
        to_tuples(store.read("rejected_record"), "reason", "raw_record")
    ) == Counter(
        ("too_few_fields" if len(record) < 3 else "too_many_fields", text)
        for record, text in zip(records, csv_records)
        if len(record) != 3
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_random_records_round_trip(inbox, store, seed):
    records, csv_records = generate_random_records(seed, 6000)
    write_file(inbox / "a.csv", HEADER, *csv_records)
    import_exports(str(inbox), store, COLUMNS)
    assert_round_trip(store, records, csv_records)


def test_split_files_round_trip(inbox, store, any_blocks):
    records, csv_records = generate_random_records(3)
    write_file(inbox / "a.csv", HEADER, *csv_records[:300])
    write_file(inbox / "b.csv", HEADER, *csv_records[300:], end="")
    import_exports(str(inbox), store, COLUMNS)
    assert_round_trip(store, records, csv_records)


def test_values_resembling_records_and_headers_round_trip(inbox, store, any_blocks):
    records = [
        ("1", "x,y,z\n" * 100 + f"{HEADER}\n" + 'x,",z\n\n' * 30, "c"),
        *[COLUMNS, ("",), ("3", '"', "d"), ("",) * 21_001, ("",)],
    ]
    csv_records = [
        ",".join(record) if len(record) != 3 else format_csv_record(record)
        for record in records
    ]
    headers = {
        "a.csv": HEADER,
        "b.csv": "id,remark,site",
        "c.csv": '"a\nb,c,d\n"',
        "d.csv": "",
    }
    for name, header in headers.items():
        write_file(inbox / name, header, *csv_records[: 6 if header == HEADER else 4])

    import_exports(str(inbox), store, COLUMNS)

    assert_round_trip(
        store, records + 3 * records[:4], csv_records + 3 * csv_records[:4]
    )
    assert sorted(to_tuples(store.read("import_report"))) == [
        ("a.csv", True, 6, 3, 3),
        *((name, False, 4, 3, 1) for name in ("b.csv", "c.csv", "d.csv")),
    ]


@pytest.mark.parametrize(
    ("first", "last", "fault"),
    [
        ('1,a 5" pipe,b', "2,c,d", "a quote inside"),
        ('1,a 5" pipe,b', '2,a 3" nail,d', "a quote inside"),
        ('1,5" by 3",b', "2,c,d", "a quote inside"),
        ('1,"never closed,b', "2,c,d", "never closed"),
        ('1,"opened,b', 'closed",d', "more than 300 bytes"),
    ],
)
def test_rejects_file_with_malformed_quotes(
    inbox, store, any_blocks, monkeypatch, first, last, fault
):
    monkeypatch.setattr(csv_blocks, "MAX_RECORD_BYTES", 300)
    write_file(inbox / "a.csv", HEADER, first, *["7,x,y"] * 100, last)
    with pytest.raises(ReconciliationError, match=f"a.csv has .*{fault}"):
        import_exports(str(inbox), store, COLUMNS)
    assert store.read("staging_request").isEmpty()


def test_rerun_imports_only_new_files(inbox, store):
    write_file(inbox / "a [1]+%20.csv", HEADER, " 1 ,a,b", "trailer")
    import_exports(str(inbox), store, COLUMNS)
    version = store.version
    import_exports(str(inbox), store, COLUMNS)
    assert store.version == version

    write_file(inbox / "b.csv", "key,remark,place", "2,c,d", "")
    import_exports(str(inbox), store, COLUMNS)

    assert sorted(to_tuples(store.read("staging_request"), "request_id_check")) == [
        ("1",),
        ("2",),
    ]
    assert sorted(to_tuples(store.read("import_report"))) == [
        ("a [1]+%20.csv", True, 2, 1, 1),
        ("b.csv", False, 2, 1, 1),
    ]


def test_imports_files_with_same_name_in_different_directories(inbox, store):
    for year in ("2024", "2025"):
        (inbox / year).mkdir()
        write_file(inbox / year / "a.csv", HEADER, f"{year},a,b")
        import_exports(str(inbox), store, COLUMNS)
    for name in ("b", "c", "b"):
        write_file(inbox / f"{name}.csv", HEADER, f"{name},a,b")
        import_exports(str(inbox / f"{name}.csv"), store, COLUMNS)
    import_exports(str(inbox), store, COLUMNS)

    keys = [key for (key,) in to_tuples(store.read("staging_request"), "key")]
    assert sorted(keys) == ["2024", "2025", "b", "c"]


def test_imports_new_file_with_older_mtime_without_reimporting_others(inbox, store):
    for key in ("1", "2"):
        write_file(inbox / f"{key}.csv", HEADER, f"{key},a,b")
        os.utime(inbox / f"{key}.csv", (0, 1000 - int(key)))
        import_exports(str(inbox), store, COLUMNS)
    assert sorted(to_tuples(store.read("staging_request"), "key")) == [("1",), ("2",)]


def make_export_records(file_name, csv_records):
    return [
        {
            "record_id": -record_no,
            "file_name": file_name,
            "record_no": record_no,
            "record_text": text,
        }
        for record_no, text in enumerate(csv_records)
    ]


def test_archive_record_count_mismatch_aborts_import(spark, tmp_path, store):
    export_records = make_export_records(
        "a.csv", [HEADER, '1,"two records', 'read as one",b']
    )
    unpack_exports(
        rows.table(spark, "export_record", export_records), str(tmp_path / "files")
    )
    with pytest.raises(
        ReconciliationError, match="a.csv holds 2 records, but 1 were staged"
    ):
        import_exports(str(tmp_path / "files"), store, COLUMNS)
    assert store.read("staging_request").isEmpty()


def test_large_archived_export_is_unpacked_into_part_files(spark, tmp_path, store):
    records, csv_records = generate_random_records(4)
    export_records = make_export_records("big.csv", [HEADER, *csv_records])
    export_dir = tmp_path / "files"
    unpack_exports(
        rows.table(spark, "export_record", reversed(export_records)),
        str(export_dir),
        100,
    )

    assert len(list(export_dir.glob("archived=[0-9a-f]*/part-*"))) == 5
    import_exports(str(export_dir), store, COLUMNS)
    assert_round_trip(store, records, csv_records)
    report = to_tuples(
        store.read("import_report"), "file_name", "header_ok", "source_rows"
    )
    assert report == [("big.csv", True, 400)]


def test_build_warehouse_is_idempotent(spark, inbox, tmp_path):
    staged = [rows.raw(1), rows.raw(2, closed_date=""), rows.raw("X"), rows.raw("")]
    csv_records = [format_csv_record(row.values()) for row in staged]
    write_file(
        inbox / "a.csv",
        format_csv_record(STAGING_COLUMNS),
        *csv_records,
        "end of export",
    )
    for _ in range(2):
        report_df = build_warehouse(spark, str(inbox), str(tmp_path / "target"))
        assert to_tuples(report_df) == [("PARKS", "QUEENS", 2, 1, 1, 27.5)]


def write_export(path, staged):
    write_file(
        path,
        format_csv_record(STAGING_COLUMNS),
        *(format_csv_record(row.values()) for row in staged),
    )


def test_incremental_export_is_processed_regardless_of_key_order(
    spark, inbox, tmp_path
):
    target, raw = str(tmp_path / "target"), rows.raw
    write_export(
        inbox / "a.csv", [raw(98), raw(99), raw("X9"), raw(""), raw(97, problem="")]
    )
    build_warehouse(spark, str(inbox), target)
    redelivered = [
        raw("X9"),
        raw("X9", status="Open"),
        raw(""),
        raw(99, status="Reopened"),
        raw(97),
    ]
    write_export(inbox / "b.csv", [raw(100), raw(101), *redelivered])

    for _ in range(2):
        build_warehouse(spark, str(inbox), target)
        store = TableStore(spark, target)
        assert Progress.from_store(store) == Progress(1, "99", 7, 4)
        assert to_tuples(store.read("workload_report"), "total_requests") == [(4,)]
        assert sorted(to_tuples(store.read("quarantine"), "unique_key", "status")) == [
            *[("", "Closed"), ("", "Closed"), ("97", "Closed"), ("97", "Closed")],
            *[("99", "Reopened"), ("X9", "Closed"), ("X9", "Closed"), ("X9", "Open")],
        ]


def test_streaming_and_batch_imports_share_file_tracking(inbox, store):
    write_export(inbox / "a.csv", [rows.raw(1)])
    import_exports(str(inbox), store)
    write_export(inbox / "b.csv", [rows.raw(2)])
    start_csv_staging(str(inbox), store).awaitTermination()
    import_exports(str(inbox), store)
    assert sorted(to_tuples(store.read("staging_request"), "unique_key")) == [
        ("1",),
        ("2",),
    ]


def test_all_ingestion_paths_handle_long_file_name_and_empty_record(spark, tmp_path):
    name = "выгрузка/обращений " * 10 + "январь.csv"
    csv_records = [
        format_csv_record(STAGING_COLUMNS),
        "",
        format_csv_record(rows.raw(1).values()),
        "trailer\r",
    ]
    data_dir = rows.write_tables(
        tmp_path / "data", export_record=make_export_records(name, csv_records)
    )

    for query in (ingest.csv_staging_import, streams.stream_csv_staging):
        target = str(tmp_path / query.__name__)
        assert to_tuples(query(spark, data_dir, target), "unique_key") == [("1",)]
        rejected_df = TableStore(spark, target).read("rejected_record")
        assert sorted(to_tuples(rejected_df, "file_name", "raw_record")) == [
            (name, ""),
            (name, csv_records[3]),
        ]
    assert to_tuples(ingest.csv_import_reconciliation(spark, data_dir, target)) == [
        (name, True, 3, 1, 2)
    ]
    assert to_tuples(
        ingest.csv_to_report_end_to_end(spark, data_dir), "total_requests"
    ) == [(1,)]
