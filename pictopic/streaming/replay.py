"""Replay stored logs through a streaming job to backfill history with the live code.

Each log is range-partitioned into consecutive slices in a single pass, which bounds the size of batches,
caches and streaming state. Slice boundaries depend only on the data, not on file layout or cluster size.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pictopic.operators.relational import MAX_SETTING_ROWS, collect_small_table
from pictopic.session import clone_session
from pictopic.sources import filesystem

MIN_BATCHES = 2
ROWS_PER_BATCH = 100_000_000


def create_backfill_session(spark: SparkSession) -> SparkSession:
    """Clone the session with no-data micro-batches disabled, for stateful jobs that emit results immediately.

    Expired state is evicted by the next batch with data instead of by an extra empty batch.
    """
    return clone_session(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    )


@dataclass(frozen=True)
class ParquetReplaySource:
    """A Parquet log whose arrival order is given by ``order``, a non-null numeric or timestamp column."""

    spark: SparkSession
    path: str
    schema: StructType
    order: str

    def read(self) -> DataFrame:
        """Read the log as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def even_cuts(self, min_slices: int) -> list[int]:
        """Return boundaries that split the log into similarly sized slices of at most about ``ROWS_PER_BATCH`` rows.

        Boundaries are computed from an exact histogram. For timestamps, they are in epoch seconds.
        """
        min_value, max_value, n_rows = (
            self.read()
            .agg(F.min(self._place()), F.max(self._place()), F.count("*"))
            .first()
        )
        n_slices = max(min_slices, math.ceil(n_rows / ROWS_PER_BATCH))
        if min_value is None or n_slices == 1:
            return []
        bin_width = (max_value - min_value) // MAX_SETTING_ROWS + 1
        bin_start = self._place() - (self._place() - min_value) % bin_width
        histogram = self.read().groupBy(bin_start.alias("start")).count().dropna()
        bin_starts, bin_counts = zip(*sorted(collect_small_table(histogram)))
        cumulative_counts = list(accumulate(bin_counts))
        return [
            bin_starts[bisect_left(cumulative_counts, i * n_rows / n_slices)]
            + bin_width
            for i in range(1, n_slices)
        ]

    def arrivals(self, boundaries: Sequence[int], folder: str) -> Iterator[DataFrame]:
        """Move one slice into the source directory per iteration and yield the stream.

        Each boundary is the inclusive lower bound of a slice.
        """
        slice_index = F.size(
            F.filter(
                F.lit(list(boundaries)).cast("array<long>"),
                lambda boundary: boundary <= self._place(),
            )
        )
        sliced = self.read().withColumn("slice", slice_index)
        # Rebalance so that each slice is written as well-sized files instead of one small file per task.
        sliced.hint("rebalance", "slice").write.partitionBy("slice").parquet(
            f"{folder}/waiting"
        )
        source_dir = filesystem.make_folder(self.spark, f"{folder}/inbox")
        stream = (
            self.spark.readStream.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(source_dir)
        )
        for i in range(len(boundaries) + 1):
            if filesystem.exists(
                self.spark, staged_path := f"{folder}/waiting/slice={i}"
            ):
                filesystem.move(self.spark, staged_path, f"{source_dir}/{i}")
            yield filesystem.repartition_if_few_files(stream, self.read())

    def _place(self) -> Column:
        return F.col(self.order).cast("long")


def replay(
    start: Callable[..., StreamingQuery],
    sources: Sequence[ParquetReplaySource],
    folder: str,
    min_batches: int = MIN_BATCHES,
) -> None:
    """Replay the sources through ``start(*streams, checkpoint)``, restarting the query between batches.

    All sources are split at the same boundaries, so their ``order`` columns must be comparable.
    """
    boundaries = sources[0].even_cuts(min_batches)
    for streams in zip(
        *(
            source.arrivals(boundaries, f"{folder}/log-{i}")
            for i, source in enumerate(sources)
        )
    ):
        start(*streams, f"{folder}/checkpoint").awaitTermination()
