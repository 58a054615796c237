"""Read an export directory as DataFrames, without ever collecting the file listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from kerbline.operators.joins import lookup_join
from kerbline.runtime.files import HadoopPath
from kerbline.sources.export_archive import (
    LABEL_SCHEMA,
    archived_part_digest,
    is_label_file,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def list_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """List each non-empty export's ``url``, ``path`` and ``modified`` time without opening it."""
    files = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(folder, recursiveFileLookup=True)
    )
    listing = files.select(
        _url().alias("url"), "path", _modified_millis().alias("modified")
    )
    return listing.where(~is_label_file(F.col("url")))


class ExportFolder:
    """A snapshot of an export directory's file listing, taken at construction."""

    def __init__(self, spark: SparkSession, folder: str):
        self._text = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
        relative_path = F.substr(
            "path", F.lit(len(HadoopPath(spark, folder).qualified()) + 1)
        )
        # If ``folder`` is itself a file, the relative path is empty, so use the file name.
        fallback_path = F.when(
            relative_path == "", F.concat(F.lit("/"), _file_name(F.col("url")))
        )
        export_path = F.coalesce(
            archived_part_digest(F.col("url")), fallback_path, relative_path
        )
        self.files = list_files(spark.read, folder).withColumn(
            "export_path", export_path
        )

    def lines(self, min_modified_ms: int) -> DataFrame:
        """Read the lines of files modified at or after ``min_modified_ms``.

        Each line includes its block offset and an id that preserves its order.
        """
        file_filter = (_modified_millis() >= min_modified_ms) & ~is_label_file(_url())
        return self._text.where(file_filter).select(
            _url().alias("url"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("line_id"),
            F.col("value").alias("line"),
        )

    def labels(self) -> DataFrame:
        """Read the labels of the parts unpacked from an archive."""
        lines = self._text.where(is_label_file(_url()))
        return (
            lines.select(F.from_json("value", LABEL_SCHEMA).alias("label"))
            .select("label.*")
            .distinct()
        )


def with_file_name(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``file_name`` for each row's ``url``, and ``archived_records`` from its label."""
    labelled = lookup_join(
        df.withColumn("part", archived_part_digest(F.col("url"))), labels, "part"
    )
    file_name = F.coalesce("file_name", _file_name(F.col("url")))
    return labelled.withColumn("file_name", file_name).drop("part")


def _url() -> Column:
    return F.col("_metadata.file_path")


def _modified_millis() -> Column:
    return F.unix_millis(F.col("_metadata.file_modification_time"))


def _file_name(url: Column) -> Column:
    return F.url_decode(
        F.replace(F.substring_index(url, "/", -1), F.lit("+"), F.lit("%2B"))
    )
