"""The CSV export dialect and positional parsing of records.

Exports are UTF-8 and comma-delimited, with optional double quotes, ``""`` as an escaped quote, no
backslash escapes and LF line endings. Quoted fields may span lines. The first record of a file is
its header.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.schema import STAGING_COLUMNS, text_fields

_DIALECT = {
    "sep": ",",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    # Without this option, the parser drops NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}

_OPEN_FIELD = '"(?:[^"]++|"")*+'
_FIELD = f'(?:{_OPEN_FIELD}"|[^,"]*+)'


def has_field_count(record: Column, expected_count: int) -> Column:
    """Check that the text is one properly quoted record with exactly ``expected_count`` fields."""
    return record.rlike(rf"\A(?:{_FIELD},){{{expected_count - 1}}}+{_FIELD}\z")


def is_properly_quoted(line: Column, starts_inside: Column) -> Column:
    """Check that every quote encloses a field or is escaped. The line may end inside a field."""
    from_field_start = F.when(starts_inside, F.concat(F.lit('"'), line)).otherwise(line)
    return from_field_start.rlike(rf"\A(?:{_FIELD},)*+(?:{_FIELD}|{_OPEN_FIELD})\z")


def is_header(line: Column, columns: Sequence[str] = STAGING_COLUMNS) -> Column:
    """Check that a line's fields, quoted or not, exactly match the column names."""
    patterns = (f'(?:{name}|"{name}")' for name in map(re.escape, columns))
    return line.rlike(rf"\A{','.join(patterns)}\z")


def field_count(record: Column | str) -> Column:
    """Count the fields in a record's text."""
    return F.length(F.regexp_replace(record, '"[^"]*"?|[^,"]+', "")) + 1


def first_field(record: Column) -> Column:
    """Extract a record's first field, which is much cheaper than parsing the whole record."""
    unescaped = F.replace(
        F.regexp_extract(record, '^"((?:[^"]++|"")*+)', 1), F.lit('""'), F.lit('"')
    )
    return F.when(record.startswith('"'), unescaped).otherwise(
        F.substring_index(record, ",", 1)
    )


def parse_records(
    records: DataFrame, columns: Sequence[str] = STAGING_COLUMNS
) -> DataFrame:
    """Replace ``record_text`` with its parsed fields. It must be null or match the column count."""
    other_columns = [column for column in records.columns if column != "record_text"]
    fields = F.from_csv(
        "record_text", StructType(text_fields(columns)).toDDL(), _DIALECT
    )
    # Spark parses an empty field as null, but staging preserves the source text.
    raw_values = (
        F.coalesce(F.col("fields")[name], F.lit("")).alias(name) for name in columns
    )
    return records.select(*other_columns, fields.alias("fields")).select(
        *other_columns, *raw_values
    )


def field_count_error(actual_count: Column, expected_count: int) -> Column:
    """Return the rejection reason for a field count mismatch, or null if the counts match."""
    return F.when(actual_count < expected_count, "too_few_fields").when(
        actual_count > expected_count, "too_many_fields"
    )


def find_field_count_mismatches(
    records: DataFrame, expected_count: int = len(STAGING_COLUMNS)
) -> DataFrame:
    """Return the non-header records an import rejects, with their field count and the reason."""
    actual_count = F.col("field_count")
    return (
        records.where(F.col("record_no") != 0)
        .withColumn("field_count", field_count("record_text"))
        .where(actual_count != expected_count)
        .withColumns(
            {
                "reason": field_count_error(actual_count, expected_count),
                "raw_record": F.col("record_text"),
            }
        )
        .drop("record_text")
    )
