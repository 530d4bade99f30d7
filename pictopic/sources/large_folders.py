"""Listing and reading of directories with too many files to track in driver memory.

Spark's file sources keep an entry for every file on the driver. Here the listing is a DataFrame:
one task streams the file names, Spark repartitions them, and downstream tasks read the files.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pictopic import schemas
from pictopic.session import register_pickle_by_value
from pictopic.sources import filesystem
from pictopic.sources.files import to_arrow_path, file_name_from_uri

FILES_PER_GROUP = 20_000
# Matches paths that Spark's file sources treat as hidden or cannot open.
BEYOND_FILE_SOURCES = r"(?:\A|/)[._][^/]*\z|:"

_FILE = schemas.struct(
    entry=schemas.STRING,
    origin=schemas.STRING,
    modified_at=schemas.TIMESTAMP,
    content=schemas.BINARY,
)
# Temporary file names that ``write_files`` and Hadoop use for in-progress writes.
_UNFINISHED = re.compile(r"\.[0-9a-f]{32}|.*\._COPYING_")
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 << 20


@dataclass(frozen=True)
class LargeFolder:
    """A directory listed and read on the executors with Arrow. A file's ``entry`` is its relative path."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> LargeFolder | None:
        """Open the directory, or return None if the path needs Spark's file sources (e.g. a glob or non-Arrow URI)."""
        if filesystem.exists(spark, folder):
            path = filesystem.resolve_path(spark, folder)
            with suppress(pa.ArrowException, OSError):
                fs, root = pyarrow.fs.FileSystem.from_uri(to_arrow_path(path))
                if fs.get_file_info(root).type == pyarrow.fs.FileType.Directory:
                    return cls(spark, path)
        return None

    def entries(self) -> DataFrame:
        """List each file's ``entry``, including hidden files. Recurses only into partitions such as ``day=1``."""
        return self._listed(self.spark.range(1, numPartitions=1))

    def new_entries(self) -> DataFrame:
        """Return a streaming DataFrame that emits each entry once, when it first appears.

        Every trigger lists the directory again. Previously seen entries are kept as deduplication
        state, which is distributed across the executors and saved in the stream's checkpoint.
        """
        ticks_df = (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return self._listed(ticks_df).dropDuplicates(["entry"])

    def dealt_out(self, entries_df: DataFrame) -> DataFrame:
        """Repartition materialized entries into one partition per core, or more for large listings."""
        n_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            entries_df.count() // FILES_PER_GROUP,
        )
        return entries_df.repartition(n_partitions, "entry")

    def read(self, entries_df: DataFrame) -> DataFrame:
        """Add ``file_name``, ``origin``, ``modified_at`` and ``content`` to each entry, skipping deleted files."""
        register_pickle_by_value()
        files_df = entries_df.mapInArrow(
            partial(_read, self.path, to_arrow_schema(_FILE)), _FILE
        )
        return files_df.withColumn("file_name", file_name_from_uri(F.col("origin")))

    def path_groups(self, entries_df: DataFrame) -> Iterator[list[str]]:
        """Yield glob-escaped paths for Spark's file sources, in batches to limit driver memory use."""
        for rows in batched(
            self.dealt_out(entries_df).toLocalIterator(), FILES_PER_GROUP
        ):
            yield [
                _GLOB_CHARACTER.sub(r"\\\g<0>", f"{self.path}/{row.entry}")
                for row in rows
            ]

    def _listed(self, requests: DataFrame) -> DataFrame:
        """List the directory once per row of ``requests``."""
        register_pickle_by_value()
        return requests.mapInArrow(
            partial(_list_entry_batches, self.path), "entry string"
        )


def _list_entry_batches(
    path: str, requests: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = pyarrow.fs.FileSystem.from_uri(to_arrow_path(path))
    for _ in range(sum(map(len, requests))):
        for entries in batched(_entries(fs, root), _NAMES_PER_BATCH):
            yield pa.record_batch({"entry": pa.array(entries, pa.string())})


def _entries(fs: pyarrow.fs.FileSystem, folder: str) -> Iterator[str]:
    for name, is_file, is_dir in _iter_children(fs, folder):
        if is_file and not _UNFINISHED.fullmatch(name):
            yield name
        elif is_dir and "=" in name and not name.startswith("."):
            yield from (f"{name}/{entry}" for entry in _entries(fs, f"{folder}/{name}"))


def _iter_children(
    fs: pyarrow.fs.FileSystem, folder: str
) -> Iterator[tuple[str, bool, bool]]:
    """Yield ``(name, is_file, is_dir)`` for each child.

    Arrow loads the entire listing at once, so local and mounted directories use ``os.scandir``,
    which runs in constant memory.
    """
    if fs.type_name == "local":
        with os.scandir(folder) as children:
            yield from (
                (child.name, child.is_file(), child.is_dir()) for child in children
            )
    else:
        for child in fs.get_file_info(pyarrow.fs.FileSelector(folder)):
            yield child.base_name, child.is_file, child.type == pyarrow.fs.FileType.Directory


def _read(
    path: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = pyarrow.fs.FileSystem.from_uri(to_arrow_path(path))
    base_uri = quote(re.sub(r"\Afile:/+", "file:///", path), safe="/:@=")
    for batch in batches:
        records, n_bytes = [], 0
        for entry in batch["entry"].to_pylist():
            try:
                with fs.open_input_file(f"{root}/{entry}") as file:
                    content = file.read()
            except FileNotFoundError:
                continue
            origin = f"{base_uri}/{quote(entry, safe='/@=')}"
            modified_at = fs.get_file_info(f"{root}/{entry}").mtime
            records.append(
                {
                    "entry": entry,
                    "origin": origin,
                    "modified_at": modified_at,
                    "content": content,
                }
            )
            n_bytes += len(content)
            if n_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, n_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records, schema)
