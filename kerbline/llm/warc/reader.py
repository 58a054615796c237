"""Read WARC files into reassembled, validated records."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbline.llm.warc.records import digest, parse_archive, parse_response
from kerbline.operators.joins import lookup_join
from kerbline.runtime.scratch import materialize_result

_BATCH_BYTES = 2**22
_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "file": pa.string(),
        "fields": _FIELDS_TYPE,
        "block": pa.binary(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "fields": _FIELDS_TYPE,
        "segments": pa.int32(),
        "status": pa.int32(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "fault": pa.string(),
    }
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files under ``path`` into one row per logical record.

    Columns are ``file``, ``record_id``, ``record_type``, ``url``, ``refers_to``, all header
    ``fields`` keyed by lowercase name, the number of ``segments``, the HTTP ``status``, the
    dechunked ``payload``, its computed ``payload_digest`` and ``fault``. A revisit record has no
    payload of its own; see :func:`with_revisited`.

    Segments may be spread across files, out of order or duplicated. Only segments are shuffled, at
    the cost of a second scan. Corrupt data is never silently dropped: missing segments, a total
    length or digest mismatch and invalid framing each produce a row with a ``fault`` and no
    payload, as does the unreadable remainder of a file. Each file is read by a single task and is
    limited to 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def read_unsegmented_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            _decode_record(file, fields, block, 1, fault)
            for file, fields, block, fault in _iter_physical_records(batches)
            if not _get_segment_origin_id(fields)
        )
        return _to_record_batches(rows, _RECORD_SCHEMA, "payload")

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {"origin": origin_id, "file": file, "fields": fields, "block": block}
            for file, fields, block, _ in _iter_physical_records(batches)
            if (origin_id := _get_segment_origin_id(fields))
        )
        return _to_record_batches(rows, _SEGMENT_SCHEMA, "block")

    def reassemble_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in batch.to_pylist(maps_as_pydicts="strict")
        )
        records = (
            _reassemble_segments(list(group))
            for _, group in groupby(rows, itemgetter("origin"))
        )
        return _to_record_batches(records, _RECORD_SCHEMA, "payload")

    sorted_segments = (
        files.mapInArrow(read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
        .repartition("origin")
        .sortWithinPartitions("origin", "file")
    )
    schema = from_arrow_schema(_RECORD_SCHEMA)
    return files.mapInArrow(read_unsegmented_records, schema).union(
        sorted_segments.mapInArrow(reassemble_records, schema)
    )


def with_revisited(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``revisited`` struct with ``columns`` from the response each revisit refers to.

    The struct is null for other record types and for revisits whose response is not in ``records``.
    The input is scanned several times, so materialize it first.
    """
    responses = materialize_result(
        records.where(F.col("record_type") == "response")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.max(F.struct(*columns)).alias("revisited"))
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = lookup_join(records.where(is_revisit), responses, "refers_to")
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _iter_physical_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield ``(file, fields, block, fault)`` for each stored record, without reassembly."""
    for batch in batches:
        for file, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                for fields, block in parse_archive(content.as_py()):
                    yield file, fields, block, None
            except ValueError as error:
                yield file, {}, b"", f"damaged archive: {error}"


def _get_segment_origin_id(fields: dict[str, str]) -> str | None:
    """Return the ID of the logical record a segment belongs to, or None if unsegmented."""
    if "warc-segment-number" not in fields:
        return None
    return fields.get("warc-segment-origin-id") or fields.get("warc-record-id")


def _reassemble_segments(segments: list[dict]) -> dict:
    """Validate the segments and reassemble them into one logical record."""
    by_number = {
        row["fields"]["warc-segment-number"].lstrip("0"): row for row in segments
    }
    ordered = [by_number.get(str(number)) for number in range(1, len(by_number) + 1)]
    first_segment = ordered[0] or segments[0]
    block = b""
    fault = None
    if not all(ordered) or "warc-segment-total-length" not in ordered[-1]["fields"]:
        fault = "missing segment"
    elif {row["block"] for row in segments} != {row["block"] for row in ordered}:
        fault = "conflicting segments"
    else:
        block = b"".join(row["block"] for row in ordered)
        expected_length = ordered[-1]["fields"]["warc-segment-total-length"]
        if expected_length.lstrip("0") != str(len(block)).lstrip("0"):
            fault = "wrong total length"
    return _decode_record(
        first_segment["file"], first_segment["fields"], block, len(by_number), fault
    )


def _decode_record(
    file: str,
    fields: dict[str, str],
    block: bytes,
    num_segments: int,
    fault: str | None,
) -> dict:
    record = {
        "file": file,
        "record_id": _get_segment_origin_id(fields) or fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "fields": fields,
        "segments": num_segments,
        "fault": fault,
    }
    if fault or record["record_type"] == "revisit":
        return record
    try:
        return record | _extract_payload(fields, block)
    except ValueError as error:
        return record | {"fault": str(error)}


def _extract_payload(fields: dict[str, str], block: bytes) -> dict:
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    is_response = fields.get("warc-type") == "response"
    status, payload = (
        parse_response(block) if is_http and is_response else (None, block)
    )
    actual_digest = digest(payload)
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    can_verify = (
        is_response
        and algorithm == "SHA1"
        and len(expected_digest) == len(actual_digest)
    )
    # Some crawlers compute the digest over the raw body, including chunk framing.
    if (
        can_verify
        and expected_digest != actual_digest
        and expected_digest != digest(block.partition(b"\r\n\r\n")[2])
    ):
        raise ValueError("wrong payload digest")
    return {"status": status, "payload": payload, "payload_digest": actual_digest}


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, binary_col: str
) -> Iterator[pa.RecordBatch]:
    """Yield batches of a few megabytes, estimating row size as ``binary_col`` plus a header."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get(binary_col) or b"") + 1024
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
