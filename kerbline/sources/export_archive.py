"""Restore CSV files from an archive table that holds one row per record.

Exports are split into parts so that large ones can be written in parallel. An export's name may
be too long or unsafe for a path, so each part's directory is named by a digest. The
``archived=labels`` partition maps each part to its export and its archived record count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.measures import integer_divide
from kerbline.operators.shaping import union_by_name
from kerbline.runtime.sizing import shuffle_partitions

PART_RECORDS = 100_000
LABEL_SCHEMA = "part string, file_name string, archived_records long"


def archived_part_digest(url: Column) -> Column:
    """Extract the part digest from ``url``, or return null if the file is not an archived part."""
    return F.nullif(
        F.regexp_extract(url, "/archived=([0-9a-f]{64})/[^/]*$", 1), F.lit("")
    )


def is_label_file(url: Column) -> Column:
    """Check whether ``url`` points to a label file (JSON Lines with :data:`LABEL_SCHEMA`)."""
    return url.contains("/archived=labels/")


def unpack_exports(
    records: DataFrame, folder: str, part_records: int = PART_RECORDS
) -> None:
    """Write each archived export to a new ``folder``, in parts of at most ``part_records`` records.

    Each part starts with the export's header, or a single empty field if there is none, so that a
    data record is never mistaken for a header.
    """
    record_no = F.col("record_no")
    record_text = F.col("record_text")
    digest = F.sha2(
        F.concat_ws("/", integer_divide(record_no, part_records), "file_name"), 256
    )
    with_part = records.withColumn("part", digest)
    parts = with_part.groupBy("part", "file_name").agg(
        F.count_if(record_no != 0).alias("archived_records")
    )
    headers = (
        records.where((record_no == 0) & (record_text != ""))
        .groupBy("file_name")
        .agg(F.min_by(record_text, "record_id").alias("record_text"))
    )
    part_headers = parts.join(headers, "file_name", "left").fillna(
        {"record_text": '""'}
    )
    lines = union_by_name([with_part.where(record_no != 0), part_headers]).withColumn(
        "archived", F.col("part")
    )
    label_json = F.to_json(F.struct("*"))
    labels = parts.withColumns({"record_text": label_json, "archived": F.lit("labels")})
    (
        union_by_name([lines, labels])
        .repartition(shuffle_partitions(records.sparkSession), "part")
        .sortWithinPartitions("archived", record_no.asc_nulls_first())
        .select("archived", record_text)
        .write.partitionBy("archived")
        .option("maxRecordsPerFile", 0)
        .text(folder, lineSep="\n")
    )
