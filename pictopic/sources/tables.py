"""Parquet tables with atomic, idempotent append, replace and upsert operations."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pictopic import schemas
from pictopic.operators import relational
from pictopic.operators.relational import (
    earliest,
    estimate_broadcast_bytes,
    build_key_filter,
    latest_per_key,
    find_new_rows,
)
from pictopic.sources.segments import Segment, SegmentLog

MAX_SELECTED_FILES = 10_000
_FILE_NAME_COLUMN = "_metadata.file_name"


class Table(SegmentLog):
    """A table stored as Parquet segments. If a schema is declared, an unwritten table reads as empty."""

    READ_OPTIONS: ClassVar[Mapping[str, bool]] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        base: str | None = None,
    ):
        super().__init__(spark, path, base)
        self.schema = schema

    def read(self) -> DataFrame:
        """Read the table's current state. Later writes are not visible in the returned DataFrame."""
        return self._merged(self.current() if self.schema else self.require())

    def read_existing(self) -> DataFrame:
        """Read the table, raising ``FileNotFoundError`` if it was never written, e.g. because the path is wrong."""
        self.require()
        return self.read()

    def read_segments(
        self, segments: Sequence[Segment], schema: StructType | None = None
    ) -> DataFrame:
        """Read the rows stored in the given segments."""
        schema = schema or self.schema
        if not segments:
            return schemas.empty(self.spark, schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.options(**self.READ_OPTIONS).parquet(
            *(segment.folder for segment in segments)
        )

    def lookup(
        self, batch_df: DataFrame, keys: Sequence[str], **projections: Column
    ) -> DataFrame:
        """Return the stored rows whose keys occur in ``batch_df``.

        The key columns are scanned first to find the files with a match. The remaining columns,
        which may contain images, are read only from those files and filtered without a shuffle:
        files are grouped so that each group's matching keys are small enough to broadcast.
        ``projections`` replace the named columns in the same scan task.
        """
        stored_df = self.read_segments(segments := self.current())
        result_df = stored_df.withColumns(projections).limit(0)
        if segments:
            filter_by_keys = build_key_filter(batch_df, keys)
            matches_df = filter_by_keys(
                stored_df.select(*keys, F.col(_FILE_NAME_COLUMN).alias("found_in"))
            )
            for files in _group_files_for_broadcast(
                matches_df.groupBy("found_in").agg(estimate_broadcast_bytes(keys))
            ):
                group_df = stored_df.filter(F.col(_FILE_NAME_COLUMN).isin(files))
                keys_df = F.broadcast(filter_by_keys(group_df.select(*keys)))
                result_df = result_df.unionByName(
                    group_df.withColumns(projections).join(
                        keys_df, list(keys), "left_semi"
                    )
                )
        return result_df

    def unseen(
        self, batch_df: DataFrame, identity: Sequence[str], order: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate the batch on ``identity``, keeping the first row by ``order``, and drop keys already stored."""
        segments = self.current()
        order = order or identity
        if not segments:
            return earliest(batch_df, identity, order)
        return find_new_rows(
            batch_df,
            self.read_segments(segments, batch_df.select(*identity).schema),
            identity,
            order,
        )

    def highest(self, monotonic_column: str) -> int | None:
        """Return the maximum of a column that increases with each write, checking the latest segment first."""
        current_segments = self.current()
        for segments in filter(None, (current_segments[-1:], current_segments[:-1])):
            max_value = (
                self.read_segments(segments).agg(F.max(monotonic_column)).first()[0]
            )
            if max_value is not None:
                return max_value
        return None

    def append(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Append rows, at most once per idempotency ``key``, and return them as stored."""
        return self._store(df, False, key, ())

    def append_unseen(
        self, batch_df: DataFrame, identity: Sequence[str], key: str | None = None
    ) -> DataFrame:
        """Deduplicate the batch on ``identity`` and append the rows that are not already stored."""
        return self.append(self.unseen(batch_df, identity), key)

    def replace(
        self, df: DataFrame, key: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Atomically overwrite the table, at most once per idempotency ``key``, and return the rows as stored."""
        return self._store(df, True, key, partition_by)

    def compact(self, order: Sequence[str], **partition_cols: Column) -> None:
        """Merge the segments into one snapshot, sorted so that lookups by ``order`` skip most files.

        ``partition_cols`` are derived columns to partition by. The snapshot reuses the sequence
        number of the last merged segment, so a stream can keep writing during compaction.
        """
        segments = self.current()
        if len(segments) > 1:
            df = self._merged(segments).withColumns(partition_cols)
            sort_cols = [*partition_cols, *order]
            sorted_df = df.repartitionByRange(
                *sort_cols, F.xxhash64(*df.columns)
            ).sortWithinPartitions(*sort_cols)
            writer = sorted_df.write.partitionBy(*partition_cols)
            self.write(
                lambda segment: writer.parquet(segment.folder),
                whole=True,
                number=segments[-1].number,
            )

    def _merged(self, segments: Sequence[Segment]) -> DataFrame:
        return self.read_segments(segments)

    def _as_stored(self, df: DataFrame, segment_number: int) -> DataFrame:
        return schemas.conform_to_schema(df, self.schema) if self.schema else df

    def _store(
        self,
        df: DataFrame,
        is_snapshot: bool,
        key: str | None,
        partition_by: Sequence[str],
    ) -> DataFrame:
        def write_segment(segment: Segment) -> None:
            self._as_stored(df, segment.number).write.partitionBy(
                *partition_by
            ).parquet(segment.folder)

        schema = self.schema or df.schema
        return self.read_segments(
            [self.write(write_segment, is_snapshot, key)], schema
        ).selectExpr(*schema.names)


def _group_files_for_broadcast(key_bytes_by_file_df: DataFrame) -> Iterator[list[str]]:
    """Yield groups of files whose keys fit within the broadcast limit. A single file's keys are never split."""
    files, group_bytes = [], 0
    for file, n_bytes in key_bytes_by_file_df.toLocalIterator():
        if files and (
            group_bytes + n_bytes > relational.MAX_BROADCAST_BYTES
            or len(files) == MAX_SELECTED_FILES
        ):
            yield files
            files, group_bytes = [], 0
        files.append(file)
        group_bytes += n_bytes
    if files:
        yield files


class _MergeOnReadTable(Table, ABC):
    """A table with one row per key. Writes store only the changed rows, so their cost is independent of table size."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        base: str | None = None,
    ):
        super().__init__(spark, path, schema, base)
        self.keys = list(keys)

    @abstractmethod
    def _changed(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Apply subsequent changes to the latest snapshot, which is not shuffled as long as the changes are small."""

    def _merged(self, segments: Sequence[Segment]) -> DataFrame:
        snapshot_df = self.read_segments(
            [segment for segment in segments if segment.whole]
        )
        deltas = [segment for segment in segments if not segment.whole]
        return (
            self._changed(snapshot_df, self.read_segments(deltas))
            if deltas
            else snapshot_df
        )


class KeyedTable(_MergeOnReadTable):
    """An upsert table that keeps the highest version of each key, regardless of duplicates or arrival order."""

    # Versions are compared by source log priority, sequence number, tie-breaker and then segment number.
    VERSION = ("version_log", "version_seq", "version_tie", "version_segment")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        base: str | None = None,
    ):
        super().__init__(
            spark,
            path,
            schemas.struct(schema, **dict.fromkeys(self.VERSION, schemas.LONG)),
            keys,
            base,
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.read_versioned().drop(*self.VERSION)

    def read_versioned(self) -> DataFrame:
        """Return the latest rows with their version columns. Upserting an edited row overwrites that same version."""
        return super().read()

    def reset(self) -> None:
        """Truncate the table, keeping its declared schema."""
        self.replace(schemas.empty(self.spark, self.schema))

    def upsert(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Upsert one row per key, with ``version_seq`` and an optional ``version_tie``, and return the stored rows."""
        return self.append(df, key)

    def held_for(self, df: DataFrame) -> DataFrame:
        """Return the latest stored row for each key in ``df``."""
        return latest_per_key(self.lookup(df, self.keys), self.keys, self.VERSION)

    def effect_of(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows that upserting ``df`` would retract and those it would add. Stale rows have no effect."""
        next_number = max((segment.number for segment in self.current()), default=0) + 1
        existing_df = self.held_for(df)
        # Each key has at most two rows here: the existing row and the incoming row.
        winning_segment = F.max_by("version_segment", F.struct(*self.VERSION)).over(
            Window.partitionBy(*self.keys)
        )
        candidates_df = existing_df.unionByName(
            self._as_stored(df, next_number)
        ).withColumn("winner", winning_segment)
        affected_df = candidates_df.filter(F.col("winner") == next_number).drop(
            "winner"
        )
        is_incoming = F.col("version_segment").eqNullSafe(next_number)
        return affected_df.filter(~is_incoming), affected_df.filter(is_incoming)

    def _as_stored(self, df: DataFrame, segment_number: int) -> DataFrame:
        return super()._as_stored(
            df.withColumn("version_segment", F.lit(segment_number)), segment_number
        )

    def _changed(
        self,
        snapshot_df: DataFrame,
        changes_df: DataFrame,
        pruned_df: DataFrame | None = None,
    ) -> DataFrame:
        """Merge changes into the snapshot, keeping the highest version of each key.

        If ``pruned_df`` is given, only that subset of the snapshot is returned, but any row of the
        full snapshot can still supersede a change.
        """
        matched_df = snapshot_df.join(
            changes_df.select(*self.keys), self.keys, "left_semi"
        )
        latest_changes_df = latest_per_key(changes_df, self.keys, self.VERSION)
        unchanged_df = self._unbeaten(
            snapshot_df if pruned_df is None else pruned_df, changes_df
        )
        return unchanged_df.unionByName(self._unbeaten(latest_changes_df, matched_df))

    def _unbeaten(self, df: DataFrame, other_df: DataFrame) -> DataFrame:
        """Drop rows superseded by a higher version in ``other_df``, reading only its key and version columns."""
        other_keys = [F.col(key).alias(f"rival_{key}") for key in self.keys]
        versions_df = other_df.select(
            *other_keys, F.struct(*self.VERSION).alias("rival_version")
        )
        key_conditions = [F.col(key) == F.col(f"rival_{key}") for key in self.keys]
        return df.join(
            versions_df,
            [*key_conditions, F.col("rival_version") > F.struct(*self.VERSION)],
            "left_anti",
        )


class CounterTable(_MergeOnReadTable):
    """Counts per key, updated by appending deltas. Keys whose counts all reach 0 are dropped."""

    def _changed(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        keys_df = changes_df.select(*self.keys)
        affected_df = snapshot_df.join(keys_df, self.keys, "left_semi").unionByName(
            changes_df
        )
        return snapshot_df.join(keys_df, self.keys, "left_anti").unionByName(
            sum_counts(affected_df, self.keys)
        )


def sum_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns by key, dropping keys whose sums are all 0."""
    measure_cols = [name for name in counts_df.columns if name not in keys]
    totals_df = counts_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )
    return totals_df.filter(" OR ".join(f"`{name}` != 0" for name in measure_cols))
