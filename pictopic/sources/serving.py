"""The dashboard's serving table and its export to a search index."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from pictopic import schemas
from pictopic.functions.times import format_timestamp, utc_day
from pictopic.operators.relational import null_non_finite
from pictopic.operators.serving import TimeRange, filter_time_range
from pictopic.sources.tables import KeyedTable

MAX_PENDING_UPSERTS = 32
_DAY = "created_day"


class ServingTable(KeyedTable):
    """The latest row per post id, with the 15 serving columns. Auto-compacts into partitions by creation day.

    Corrections from the write log take precedence over all messages from the topic. After each
    upsert, the optional ``mirror`` callback (e.g. a search index writer) receives the current rows
    for the upserted ids.
    """

    READ_OPTIONS = {"recursiveFileLookup": True}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        base: str | None = None,
        mirror: Callable[[DataFrame], None] | None = None,
    ):
        super().__init__(spark, path, schemas.SERVING, ["id"], base)
        self.mirror = mirror

    def upsert(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Upsert rows, update the mirror and compact if needed. Stale rows are never sent to the mirror."""
        stored_df = super().upsert(df, key)
        if self.mirror:
            self.mirror(self.held_for(stored_df))
        if len(self.current()) > MAX_PENDING_UPSERTS:
            self.compact(self.keys)
        return stored_df

    def compact(self, order: Sequence[str], **partition_cols: Column) -> None:
        """Merge all segments into one snapshot partitioned by creation day."""
        super().compact(
            order, **{_DAY: utc_day(F.col("created_timestamp"))}, **partition_cols
        )

    def read_period(self, period: TimeRange) -> DataFrame:
        """Return the posts created in ``period``. Only ids and versions are read from partitions outside it."""
        snapshot, *deltas = segments = self.require()
        if not snapshot.whole:
            return filter_time_range(self._merged(segments), period).drop(*self.VERSION)
        pruned_df = self.spark.read.schema(
            schemas.struct(self.schema, **{_DAY: DateType()})
        ).parquet(snapshot.folder)
        day = F.col(_DAY)
        if period.start:
            pruned_df = pruned_df.filter(
                day.isNull() | (day >= utc_day(F.lit(period.start)))
            )
        if period.end:
            pruned_df = pruned_df.filter(
                day.isNull() | (day <= utc_day(F.lit(period.end)))
            )
        merged_df = self._changed(
            self.read_segments([snapshot]),
            self.read_segments(deltas),
            pruned_df.drop(_DAY),
        )
        return filter_time_range(merged_df, period).drop(*self.VERSION)


def search_documents(posts: DataFrame) -> DataFrame:
    """Convert posts to JSON-compatible documents, nulling non-finite numbers and formatting the creation time."""
    documents_df = null_non_finite(posts.select(*schemas.SERVING.names))
    return documents_df.withColumn(
        "created_timestamp", format_timestamp(F.col("created_timestamp"))
    )


def export_to_search_index(
    posts: DataFrame,
    index: str,
    options: Mapping[str, str] | None = None,
    connector: str = "es",
) -> None:
    """Upsert posts into a search index by id. The connector must be on the classpath."""
    write_options = {"es.mapping.id": "id", **(options or {})}
    search_documents(posts).write.format(connector).options(**write_options).mode(
        "append"
    ).save(index)
