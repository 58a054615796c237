"""Write pages as gzipped WARC files, deduplicating payloads with revisit records."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.warc.records import (
    digest,
    format_record,
    format_response,
    gzip_member,
)
from kerbline.operators.joins import lookup_join
from kerbline.runtime.scratch import ScratchSpace, freeing_shuffle_files

PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ROW_SEPARATOR = b"\0"


@dataclass(frozen=True)
class ArchiveLayout:
    """Size limits for HTTP chunks, record segments and files.

    A block larger than ``segment_bytes`` is split across continuation records, which may land in
    the next file. Payloads smaller than ``min_revisit_bytes`` are not deduplicated.
    """

    chunk_bytes: int = 4096
    segment_bytes: int = 16384
    records_per_file: int = 8192
    min_revisit_bytes: int = 0

    def __post_init__(self) -> None:
        if min(self.chunk_bytes, self.segment_bytes, self.records_per_file) < 1:
            raise ValueError(f"Invalid {self}")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new directory.

    Among pages with identical payloads, the one with the smallest ID is written as a response and
    the rest as revisits. Records are dated ``captured_at``, which defaults to now. Spark commits
    the files, so task retries leave no duplicates; it also names them, so the file extension does
    not reflect the format.

    Null ``html`` becomes an empty payload. A null ID or URL is omitted from the header, and null
    IDs sort last. Among tied IDs and duplicate rows, exactly one becomes the response. Empty input
    produces a directory with no records.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _to_text_row(gzip_member(record))
                for page in batch.to_pylist()
                for copy_idx in range(page["copies"])
                for record in _build_page_records(page, copy_idx, warc_date, layout)
            ]
            yield pa.record_batch({"value": pa.array(rows, pa.binary())})

    with ScratchSpace(pages.sparkSession) as scratch, freeing_shuffle_files(
        pages.sparkSession
    ):
        gzip_members = _with_original_key(pages, scratch).mapInArrow(
            serialize, "value binary"
        )
        writer = gzip_members.select(F.col("value").cast("string")).write
        writer.option("maxRecordsPerFile", layout.records_per_file)
        writer.text(output_dir, compression="none", lineSep=_ROW_SEPARATOR.decode())


def _with_original_key(pages: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Deduplicate pages, adding ``copies`` and the key of the first page with the same payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    content_hash = F.unhex(F.sha2(payload, 256))
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), content_hash.alias("content")
    )
    keyed = hashed.withColumn(
        "key", F.md5(F.to_json(F.struct("page_id", "url", "content")))
    )
    sort_key = F.struct(F.col("page_id").isNull(), "page_id", "key")
    duplicate_hashes = scratch.save(
        keyed.groupBy("content")
        .agg(F.min(sort_key).key.alias("original"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
    )
    # A common payload is a hot key only in this narrow, salted join; payloads shuffle by page key.
    duplicate_pages = lookup_join(
        keyed.select("key", "content"),
        duplicate_hashes,
        "content",
        "inner",
        key_rows="pages",
    )
    original_keys = duplicate_pages.select("key", "original").distinct().hint("merge")
    first_values = [F.first(name).alias(name) for name in ("page_id", "url", "payload")]
    distinct_pages = keyed.groupBy("key").agg(
        *first_values, F.count("*").alias("copies")
    )
    joined = distinct_pages.join(original_keys, "key", "left")
    return joined.withColumn("original", F.coalesce("original", "key"))


def _build_page_records(
    page: dict, copy_idx: int, warc_date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    payload = page["payload"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["key"], copy_idx),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        PAGE_ID_FIELD: page["page_id"],
    }
    if (page["key"], copy_idx) == (page["original"], 0) or len(
        payload
    ) < layout.min_revisit_bytes:
        fields["Content-Type"] = "application/http;msgtype=response"
        block = format_response(payload, layout.chunk_bytes)
        yield from _split_into_segments(fields, block, layout.segment_bytes)
    else:
        fields["WARC-Type"] = "revisit"
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["original"], 0)
        yield format_record(fields, b"")


def _split_into_segments(fields: dict, block: bytes, size: int) -> Iterator[bytes]:
    """Yield one record, or a first segment and continuations if the block exceeds ``size``."""
    first_segment_number = 1 if len(block) > size else None
    yield format_record(
        {**fields, "WARC-Segment-Number": first_segment_number}, block[:size]
    )
    origin_id = fields["WARC-Record-ID"]
    for number, start in enumerate(range(size, len(block), size), 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(origin_id, number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if start + size >= len(block) else None
            ),
        }
        yield format_record(continuation_fields, block[start : start + size])


def _record_id(name: str, number: int) -> str:
    """Return a deterministic, name-based UUID, so any task can derive another task's record IDs."""
    name_hash = hashlib.sha1(
        f"{name}/{number}".encode(), usedforsecurity=False
    ).digest()
    return f"<{uuid.UUID(bytes=name_hash[:16], version=5).urn}>"


def _to_text_row(member: bytes) -> bytes:
    """Strip a gzip member's last byte, which Spark's text writer restores as the row separator.

    A member ends with the most significant byte of its uncompressed size, which is zero below
    16 MiB. For larger members, an empty member is appended to supply the zero byte.
    """
    return (member if member.endswith(_ROW_SEPARATOR) else member + gzip_member(b""))[
        :-1
    ]
