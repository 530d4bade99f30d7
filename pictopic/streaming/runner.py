"""Helpers for starting checkpointed streaming queries.

Given a trigger ``interval`` such as '1 minute', a job runs until it is stopped. Without one, it
processes the available data and terminates, and the next run resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def _configure_writer(
    stream: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", str(checkpoint))
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch, key)`` for each micro-batch.

    ``key`` is an idempotency key: it is stable across retries and differs between checkpoints, which
    lets tables write each batch exactly once.
    """
    query_id: Future[str] = Future()

    def process_with_key(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, f"{query_id.result()}-{batch_id}")

    query = (
        _configure_writer(stream, checkpoint, interval)
        .outputMode(output_mode)
        .foreachBatch(process_with_key)
        .start()
    )
    query_id.set_result(query.id)
    return query


def start_parquet_sink(
    stream: DataFrame, output_path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append the stream to a Parquet directory using Spark's built-in exactly-once file sink."""
    return (
        _configure_writer(stream, checkpoint, interval)
        .format("parquet")
        .start(str(output_path))
    )


def start_console_sink(
    stream: DataFrame, checkpoint: str, interval: str | None = None, n_rows: int = 20
) -> StreamingQuery:
    """Print the first ``n_rows`` rows of each micro-batch."""
    return start_foreach_batch(
        stream, lambda batch, _key: batch.show(n_rows), checkpoint, interval
    )
