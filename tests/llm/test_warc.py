"""Tests for lossless WARC round trips and for reading deliberately corrupted archives."""

import gzip
import random
from collections import Counter

import pytest
from pyspark import TaskContext

from kerbline.llm.warc import writer
from kerbline.llm.warc.reader import read_archives, with_revisited
from kerbline.llm.warc.records import format_record, parse_archive, parse_response
from kerbline.llm.warc.writer import ArchiveLayout, write_archives
from tests.llm.support import to_multiset, table

PAGE_SCHEMA = "page_id long, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 404 Not Found\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS + b"5;note=1\r\nhello\r\nA\r\n, archive!\r\n0\r\nTrailer: x\r\n\r\n"
)


def round_trip(spark, output_dir, rows, layout=ArchiveLayout()):
    write_archives(table(spark, rows, PAGE_SCHEMA), str(output_dir), layout)
    return with_revisited(
        read_archives(spark, str(output_dir)), ["url", "payload"]
    ).collect()


def make_segment_record(origin_id, segment_number, block, total_length=None):
    fields = {
        "WARC-Type": "response" if segment_number == 1 else "continuation",
        "WARC-Record-ID": (
            origin_id if segment_number == 1 else f"{origin_id}-{segment_number}"
        ),
        "WARC-Segment-Origin-ID": None if segment_number == 1 else origin_id,
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
        "Content-Type": (
            "application/http; msgtype=response" if segment_number == 1 else None
        ),
    }
    return format_record(fields, block)


def test_round_trips_payloads_segmented_across_files(spark, as_if_large, tmp_path):
    rng = random.Random(1)
    fragments = [
        "<p>",
        "é🙉",
        "\r\n\r\n",
        "WARC/1.1\r\n",
        "0\r\n\r\n",
        "\0",
        "Content-Length: 9",
    ]
    texts = [
        f"{n}" + "".join(rng.choices(fragments, k=rng.choice([0, 9, 300])))
        for n in range(60)
    ]
    rows = [(n, f"https://example.org/{n}", text) for n, text in enumerate(texts)]
    layout = ArchiveLayout(chunk_bytes=37, segment_bytes=150, records_per_file=11)

    records = round_trip(spark, tmp_path / "out", rows, layout)

    assert (
        sorted((int(r.fields["page-id"]), r.url, r.payload.decode()) for r in records)
        == rows
    )
    assert {record.fault for record in records} == {None}
    segment_counts = [record.segments for record in records]
    assert min(segment_counts) == 1 and max(segment_counts) > layout.records_per_file
    for path in (tmp_path / "out").glob("part-*"):
        content = gzip.decompress(path.read_bytes())
        assert content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")


def test_handles_edge_case_rows_and_revisits(spark, tmp_path):
    large_payload = "x" * 2**24
    rows = [
        (3, "c", None),
        (2, "b\r\nX: y", ""),
        (None, None, None),
        *[(5, "e", "same")] * 3,
    ]
    layout = ArchiveLayout(segment_bytes=2**25)

    records = round_trip(
        spark, tmp_path / "out", [*rows, (6, "f", large_payload)], layout
    )

    def summarize(record):
        original = record.revisited or record
        return (
            record.fields.get("page-id"),
            record.record_type,
            original.url,
            original.payload.decode(),
        )

    assert Counter(map(summarize, records)) == Counter(
        [
            ("2", "response", "b%0D%0AX: y", ""),
            *[(page_id, "revisit", "b%0D%0AX: y", "") for page_id in ("3", None)],
            *[
                ("5", record_type, "e", "same")
                for record_type in ("response", "revisit", "revisit")
            ],
            ("6", "response", "f", large_payload),
        ]
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "a", "abc"), (2, "b", "abc"), (3, "c", "abcd"), (4, "d", "abcd")]
    records = round_trip(
        spark, tmp_path / "out", rows, ArchiveLayout(min_revisit_bytes=4)
    )
    assert [record.url for record in records if record.record_type == "revisit"] == [
        "d"
    ]


def test_task_retries_do_not_duplicate_records(spark, tmp_path, monkeypatch):
    def fail_on_first_attempt(record):
        if b"page 7" in record and TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")
        return gzip.compress(record)

    monkeypatch.setattr(writer, "gzip_member", fail_on_first_attempt)
    records = round_trip(
        spark, tmp_path / "out", [(n, str(n), f"page {n}") for n in range(10)]
    )
    assert sorted(record.url for record in records) == [*"0123456789"]


def test_handles_empty_input(spark, tmp_path):
    assert round_trip(spark, tmp_path / "out", []) == []


def test_reports_corruption_without_affecting_valid_records(spark, tmp_path):
    head = CHUNKED_RESPONSE[:60]
    middle = CHUNKED_RESPONSE[60:70]
    tail = CHUNKED_RESPONSE[70:]
    total_length = len(CHUNKED_RESPONSE)
    bad_digest_fields = {
        "WARC-Type": "response",
        "WARC-Payload-Digest": "sha1:" + "A" * 32,
    }
    raw_records = [
        *(
            make_segment_record("sound", 3, tail, total_length),
            make_segment_record("sound", 1, head),
            make_segment_record("sound", 2, middle),
        ),
        *(
            make_segment_record("gap", 1, head),
            make_segment_record("gap", 3, tail, total_length),
        ),
        *(
            make_segment_record("endless", 1, head),
            make_segment_record("headless", 2, tail, total_length),
        ),
        *(
            make_segment_record("short", 1, head),
            make_segment_record("short", 2, tail, total_length),
        ),
        *(
            make_segment_record("torn", 1, head),
            make_segment_record("torn", 2, middle, 70),
        ),
        *(
            make_segment_record("twice", 1, head),
            make_segment_record("twice", 1, middle),
            make_segment_record("twice", 2, tail, total_length),
        ),
        format_record({**bad_digest_fields, "WARC-Record-ID": "forged"}, b"text"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(raw_records))
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(raw_records[2] + raw_records[0][:-20])
    )

    records = read_archives(spark, str(tmp_path))

    assert to_multiset(records, "record_id", "fault") == Counter(
        [
            *(
                (record_id, "missing segment")
                for record_id in ("gap", "endless", "headless")
            ),
            *[("short", "wrong total length"), ("torn", "broken chunked framing")],
            *[("twice", "conflicting segments"), ("forged", "wrong payload digest")],
            *[("sound", None), (None, "damaged archive: the last record is cut short")],
        ]
    )
    [valid_record] = records.where("payload IS NOT NULL").collect()
    assert (valid_record.status, valid_record.payload, valid_record.segments) == (
        404,
        b"hello, archive!",
        3,
    )


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nabc", b"2\r\nabc\r\n0\r\n\r\n", b"-1\r\n", b"F" * 99 + b"\n"]
)
def test_rejects_invalid_chunked_framing(body):
    with pytest.raises(ValueError, match="framing"):
        parse_response(CHUNKED_HEADERS + body)


def test_parses_folded_headers_and_bare_line_feeds():
    [(fields, block)] = parse_archive(
        b"WARC/1.0\nNote: one\n  two\nCONTENT-LENGTH: 2\n\nok\n\n"
    )
    assert (fields["note"], block) == ("one two", b"ok")
