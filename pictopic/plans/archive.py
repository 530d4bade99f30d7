"""Batch jobs that import, merge, split and compact archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictopic.learning.features import with_split
from pictopic.operators.archive import deduplicate_posts
from pictopic.operators.csv_files import (
    propagate_file_status,
    parse_files,
    get_rejected_files,
    to_typed_records,
)
from pictopic.operators.relational import cached, salted_join
from pictopic.sources.archive import Archive
from pictopic.sources.tables import Table


def import_csv_files(
    files_df: DataFrame, target: Table, quarantine: Table, strict: bool = False
) -> DataFrame:
    """Overwrite ``target`` with typed records from the CSV files that exactly match the archive schema.

    Any other file is rejected in full and written to ``quarantine``. In ``strict`` mode a rejected
    file also fails the import, leaving ``target`` unchanged.
    """
    with cached(parse_files(files_df)) as blocks_df:
        parsed_df = propagate_file_status(blocks_df)
        rejected_df = quarantine.replace(get_rejected_files(parsed_df))
        if strict and (
            first_rejected := rejected_df.select("file_name", "status").first()
        ):
            raise ValueError(
                f"{first_rejected.file_name} is refused as {first_rejected.status}; see {quarantine.path} for all."
            )
        return target.replace(to_typed_records(parsed_df))


def merge_csv_files(
    files_df: DataFrame, archive: Archive, quarantine: Table
) -> DataFrame:
    """Append the CSV records whose id is not yet in the archive, aligning schemas by column name.

    Returns the appended rows. Unreadable files are reported in ``quarantine``.
    """
    with cached(parse_files(files_df, any_layout=True)) as blocks_df:
        parsed_df = propagate_file_status(blocks_df)
        quarantine.replace(get_rejected_files(parsed_df))
        records_df = to_typed_records(parsed_df, numbered=True).withColumnRenamed(
            "file_name", "source_file"
        )
        existing_ids_df = archive.read().select("id").distinct()
        position_cols = ["source_file", "block_no", "record_no"]
        return archive.add(
            salted_join(
                records_df.filter(F.isnotnull("id")),
                existing_ids_df,
                "id",
                position_cols,
                "left_anti",
            )
        )


def compact_archive(archive_df: DataFrame, target: Table) -> DataFrame:
    """Write the first occurrence of each post to ``target``, partitioned by ``created_day``."""
    # Rebalancing writes one file per small partition and splits large ones (high-volume days, null dates) across tasks.
    return target.replace(
        deduplicate_posts(archive_df).hint("rebalance", "created_day"),
        partition_by=["created_day"],
    )


def split_archive(archive_df: DataFrame, target: Table) -> DataFrame:
    """Write the train/test split to ``target``, partitioned by ``subset``."""
    return target.replace(with_split(archive_df), partition_by=["subset"])
