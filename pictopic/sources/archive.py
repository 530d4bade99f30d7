"""The archive table of curated posts, with CSV import and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pictopic import schemas
from pictopic.operators.csv_files import (
    fail_on_invalid_files,
    parse_files,
    to_typed_records,
)
from pictopic.operators.relational import null_non_finite
from pictopic.sources.csv_blocks import read_csv_blocks
from pictopic.sources.filesystem import replace_folder
from pictopic.sources.indexed import IndexedTable

# Quotes are escaped by doubling, so a backslash is a literal character.
_CSV_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
}
_CSV_NO_TRIM_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# monotonically_increasing_id stores the row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1
_MAX_TASKS = 1 << 22


def assign_row_numbers(posts: DataFrame, start: int = 0) -> DataFrame:
    """Add a unique ``row_no`` of at least ``start``, interleaved across partitions to avoid a counting pass."""
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return posts.withColumn(
        "row_no", row_index * _MAX_TASKS + F.spark_partition_id() + start
    )


class Archive(IndexedTable):
    """A table of posts with the 14 archive columns and an increasing ``row_no``.

    Each row also records its lineage: ``feed_seq`` for a feed record or ``source_file`` for an import.
    """

    SCHEMA = schemas.struct(
        schemas.NUMBERED_ARCHIVE, feed_seq=schemas.LONG, source_file=schemas.STRING
    )

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        super().__init__(spark, path, self.SCHEMA, base)

    def add(self, posts: DataFrame, key: str | None = None) -> DataFrame:
        """Append posts after all existing rows, aligning columns by name, and return the stored rows."""
        max_row_no = self.highest("row_no")
        return self.append(
            assign_row_numbers(posts, 0 if max_row_no is None else max_row_no + 1), key
        )


def write_csv(archive: DataFrame, path: str) -> None:
    """Export the archive columns as plain CSV files, overwriting any previous export at ``path``."""
    export_df = null_non_finite(archive.select(*schemas.ARCHIVE.names))
    replace_folder(
        archive.sparkSession,
        path,
        export_df.write.options(**_CSV_DIALECT, **_CSV_NO_TRIM_OPTIONS).csv,
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export, or any CSV file or directory that matches the archive schema.

    Any input rejected by ``parse_files`` fails the job. For files that may be malformed or have a
    different layout, see ``pictopic.plans.archive``.
    """
    return to_typed_records(
        fail_on_invalid_files(parse_files(read_csv_blocks(spark, path)))
    ).drop("file_name")
