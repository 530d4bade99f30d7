"""A table with a bucketed key index, for deduplicating batches without shuffling the table's full history."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pictopic.operators.relational import (
    earliest,
    find_new_rows,
    get_shuffle_partitions,
)
from pictopic.sources import filesystem
from pictopic.sources.tables import Table

# Each index update writes one file per bucket, so let this many segments accumulate before updating.
MAX_UNINDEXED_SEGMENTS = 16
# The marker's suffix is the number of current segments, oldest first, that are fully indexed.
_INDEX_MARKER_PREFIX = "_COVERS_"


@dataclass(frozen=True)
class BucketedKeys:
    """A set of keys stored in Spark's bucketed layout. Duplicate keys do not affect membership checks."""

    spark: SparkSession
    folder: str
    schema: StructType
    n_buckets: int

    def add(self, df: DataFrame) -> None:
        """Append the distinct keys of ``df``."""
        with self._in_catalog() as table_name:
            self._by_bucket(df).write.insertInto(table_name)

    def among(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored keys that occur in the batch, using a per-bucket hash join built on the batch's keys."""
        with self._in_catalog() as table_name:
            stored_df = self.spark.table(table_name)
        return stored_df.join(
            self._by_bucket(batch_df).hint("shuffle_hash"),
            self.schema.names,
            "left_semi",
        )

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        return (
            df.select(*self.schema.names)
            .distinct()
            .repartition(self.n_buckets, *self.schema.names)
        )

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        """Temporarily register a catalog table, which bucketing requires. It is external, so DROP keeps the files."""
        table_name = f"pictopic_keys_{uuid.uuid4().hex}"
        location = (
            filesystem.make_folder(self.spark, self.folder)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(self.schema.names)}) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


class IndexedTable(Table):
    """A table with an index for non-monotonic keys, such as post ids, where range filters cannot skip data.

    The index is stored in a hidden subdirectory with one bucket per shuffle partition. Only
    committed segments are indexed, so an index left partially written by a crash is incomplete but
    still valid. The index is rebuilt after the table is replaced or compacted.
    """

    def unseen(
        self, batch_df: DataFrame, identity: Sequence[str], order: Sequence[str] = ()
    ) -> DataFrame:
        """Return new rows like ``Table.unseen``, shuffling only the batch and the keys of unindexed segments."""
        segments = self.current()
        order = order or identity
        key_schema = batch_df.select(*identity).schema
        if not segments or segments[0].folder == self.path:
            return super().unseen(batch_df, identity, order)
        n_buckets = get_shuffle_partitions(batch_df)
        index_dir = f"{self.path}/_index/{'-'.join(identity)}-{n_buckets}-from-{segments[0].key or 'base'}"
        index = BucketedKeys(self.spark, index_dir, key_schema, n_buckets)
        n_indexed = filesystem.get_max_marker(
            self.spark, index_dir, _INDEX_MARKER_PREFIX
        )
        unindexed_segments = segments[n_indexed:]
        if unindexed_segments and (
            unindexed_segments[0].whole
            or len(unindexed_segments) > MAX_UNINDEXED_SEGMENTS
        ):
            index.add(self.read_segments(unindexed_segments, key_schema))
            n_indexed, unindexed_segments = len(segments), []
            filesystem.touch(
                self.spark, f"{index_dir}/{_INDEX_MARKER_PREFIX}{n_indexed}"
            )
        if unindexed_segments:
            deduped_df = find_new_rows(
                batch_df,
                self.read_segments(unindexed_segments, key_schema),
                identity,
                order,
            )
        else:
            deduped_df = earliest(batch_df, identity, order)
        return (
            deduped_df.join(index.among(batch_df), list(identity), "left_anti")
            if n_indexed
            else deduped_df
        )
