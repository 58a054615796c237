"""Parallel record boundary detection for CSV files of any size.

Spark cannot split a multiline CSV file, because a task that starts mid-file does not know whether
it is inside quotes. The file can be split as plain text, though. Nearly every line is *regular*:
a complete record with the expected field count. Only irregular lines are shuffled, and a running
count of their quotes identifies record boundaries. It also detects the rare regular line that is
embedded in a quoted field.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.errors import ReconciliationError
from kerbline.operators.joins import lookup_join
from kerbline.operators.shaping import union_by_name
from kerbline.runtime.scratch import ScratchSpace
from kerbline.sources.csv_export import has_field_count, is_header, is_properly_quoted

# A multiline record is reassembled in a single task. Anything larger is treated as a quoting error.
MAX_RECORD_BYTES = 2**26

_BLOCK_KEY = ["url", "block_start"]
_LINE_KEY = [*_BLOCK_KEY, "line_id"]


@dataclass(frozen=True)
class SplitFiles:
    """The result of splitting files into records.

    ``files`` has each file's ``url``, ``header_ok`` and count of ``records`` excluding the header.
    ``records`` has each record's ``url`` and its text, in ``record_text`` if it has the expected
    field count or in ``raw_record`` otherwise.
    """

    files: DataFrame
    records: DataFrame


def split_files(
    text: DataFrame, columns: Sequence[str], scratch: ScratchSpace
) -> SplitFiles:
    """Split a scan of ``url``, ``block_start``, ``line_id`` and ``line`` into records.

    Raises :class:`ReconciliationError` for a file with a stray or unclosed quote, since its record
    boundaries cannot be determined.
    """
    line = F.col("line")
    is_regular = has_field_count(line, len(columns)) & ~is_header(line, columns)
    markers = scratch.save(
        _build_line_markers(text.withColumn("regular", is_regular), scratch)
    )

    # Exclude regular lines that are not records: mismatched headers and lines inside quoted fields.
    bad_headers = markers.where("is_header AND line IS NULL").withColumn(
        "line_id", F.col("line_id") + 1
    )
    embedded_ids = markers.where("ends_inside AND next_id > line_id + 1").withColumn(
        "line_id", F.explode(F.sequence(F.col("line_id") + 1, F.col("next_id") - 1))
    )
    non_records = union_by_name([bad_headers, embedded_ids]).select(
        *_LINE_KEY, "record", "ends_inside"
    )
    exclusions = scratch.save_if_large(non_records)
    irregular_lines = markers.where(line.isNotNull())
    fragments = irregular_lines.where(F.col("record").isNotNull())
    if not exclusions.where("ends_inside").isEmpty():
        embedded = lookup_join(
            text, exclusions.where("ends_inside"), _LINE_KEY, "inner"
        )
        fragments = scratch.save(
            union_by_name(
                [fragments, embedded.withColumn("starts_inside", F.lit(True))]
            )
        )
    single_line_records = irregular_lines.where(F.col("record").isNull())
    _require_valid_quoting(union_by_name([single_line_records, fragments]))

    sorted_lines = F.sort_array(
        F.collect_list(F.struct("block_start", "line_id", "line"))
    )
    multiline_records = fragments.groupBy("url", "record").agg(
        F.array_join(sorted_lines["line"], "\n").alias("line"),
        F.max("is_header").alias("is_header"),
    )
    is_valid = has_field_count(line, len(columns))
    irregular_records = union_by_name([single_line_records, multiline_records]).where(
        "NOT is_header"
    )
    regular_records = lookup_join(
        text.where(is_regular), exclusions, _LINE_KEY, "left_anti"
    )
    record_dfs = [
        regular_records.select("url", line.alias("record_text")),
        irregular_records.select(
            "url",
            F.when(is_valid, line).alias("record_text"),
            F.when(~is_valid, line).alias("raw_record"),
        ),
    ]
    return SplitFiles(_count_records(markers, columns), union_by_name(record_dfs))


def _build_line_markers(lines: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Build a marker for each irregular line, plus one with a null ``line`` before each block.

    A marker stores whether it starts and ends inside quotes, its ``record`` number if it is part
    of a multiline record, and the id of the next irregular line or of the block's end.
    ``is_header`` is set on the file's first line or, if that is regular, on the preceding marker.
    """
    line = F.col("line")
    is_irregular = ~F.col("regular")
    # Partial aggregation collapses a block's regular lines into one row before the shuffle.
    aggregated = scratch.save(
        lines.groupBy(
            *_BLOCK_KEY, F.when(is_irregular, F.struct("line_id", "line")).alias("mark")
        ).agg(F.min("line_id").alias("first_id"), F.max("line_id").alias("last_id"))
    ).select("*", "mark.*")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    with_parity = aggregated.withColumn("flips", F.coalesce(quote_count % 2, F.lit(0)))

    # A block's marker holds the total quote state flips of all preceding blocks.
    blocks = with_parity.groupBy(*_BLOCK_KEY).agg(
        (F.min("first_id") - 1).alias("line_id"),
        (F.max("last_id") + 1).alias("end_id"),
        F.sum("flips").alias("flips"),
    )
    prior_flips = F.sum("flips").over(
        Window.partitionBy("url").orderBy("block_start")
    ) - F.col("flips")
    markers = union_by_name(
        [blocks.withColumn("flips", prior_flips), with_parity.where(line.isNotNull())]
    )

    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line_id")
    running_flips = F.sum("flips").over(block_window)
    starts_inside = (running_flips - F.col("flips")) % 2 == 1
    ends_inside = running_flips % 2 == 1
    next_id = F.coalesce(
        F.lead("line_id").over(block_window), F.first("end_id").over(block_window)
    )
    first_id = F.first("line_id").over(block_window) + 1
    has_first_line = (F.col("line_id") <= first_id) & (first_id < next_id)
    return markers.select(
        *_LINE_KEY,
        "line",
        starts_inside.alias("starts_inside"),
        ends_inside.alias("ends_inside"),
        F.when(starts_inside | ends_inside, F.ceil(running_flips / 2)).alias("record"),
        next_id.alias("next_id"),
        ((F.col("block_start") == 0) & has_first_line).alias("is_header"),
    )


def _require_valid_quoting(lines: DataFrame) -> None:
    """Raise on a stray quote, an unclosed quoted field or an oversized multiline record."""
    has_stray_quote = ~is_properly_quoted(F.col("line"), F.col("starts_inside"))
    is_multiline = F.col("record").isNotNull()
    reason = (
        F.when(
            F.bool_or(has_stray_quote),
            "a quote inside an unquoted field or after a closing quote",
        )
        .when(F.bool_and("ends_inside"), "a quoted field that is never closed")
        .when(
            is_multiline & (F.sum(F.octet_length("line") + 1) > MAX_RECORD_BYTES),
            f"a record of more than {MAX_RECORD_BYTES} bytes",
        )
    )
    errors = (
        lines.groupBy("url", "record").agg(reason.alias("fault")).dropna(subset="fault")
    )
    if first_error := errors.orderBy("url", "fault").first():
        raise ReconciliationError(f"{first_error.url} has {first_error.fault}")


def _count_records(markers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each file's records and check its header.

    Every line that ends outside quotes terminates a record.
    """
    line_count = (
        F.col("next_id") - F.col("line_id") - F.col("line").isNull().cast("long")
    )
    is_valid_header = F.col("is_header") & is_header(F.col("line"), columns)
    return markers.groupBy("url").agg(
        (F.count_if(is_valid_header) > 0).alias("header_ok"),
        (F.sum(F.when(~F.col("ends_inside"), line_count)) - 1).alias("records"),
    )
