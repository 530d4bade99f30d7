"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pictopic.operators import relational
from pictopic.session import get_checkpoint_dir

# Writes a DataFrame to shared storage and reads it back; see ``scratch_tables``.
Materializer = Callable[[DataFrame], DataFrame]

_BYTES_PER_HASHED_ROW = 48
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{name}"
    return unique_column_name(rows, name) if name.lower() in existing_names else name


def limit_arrow_batches(spark: SparkSession, max_bytes: int = 3_000_000) -> None:
    """Lower the session's Arrow batch size from Spark's 64 MB default, unless it is already configured.

    Several copies of each batch are held outside the executor's heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, max_bytes)


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action and zstd Parquet compression to reduce disk usage.

    Otherwise, the shuffle files of a multi-step job accumulate until the driver runs garbage
    collection. Settings already configured on the session are left unchanged.
    """
    unset_keys = [key for key in _LOW_DISK_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _LOW_DISK_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def durable(rows: DataFrame) -> DataFrame:
    """Compute rows once and keep them in ``spark.checkpoint.dir``, where no lost executor takes them along."""
    spark = rows.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Null-safe join ``rows``, whose keys may be skewed, to a lookup table with one row per key.

    The null-safe comparison also forces a separate shuffle even if the lookup table was just
    aggregated on the same keys, which adaptive query execution needs in order to split skewed partitions.
    Non-key columns of ``lookup_df`` replace columns of the same name in ``rows``.
    """
    aliases = {key: unique_column_name(rows, key) for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    value_cols = [name for name in lookup_df.columns if name not in join_keys]
    return (
        rows.drop(*value_cols)
        .join(lookup_df.withColumnsRenamed(aliases), join_conditions, how)
        .drop(*aliases.values())
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is within ``MAX_BROADCAST_BYTES``. Scans ``df``, so it should be cheap to read."""
    estimated_bytes = df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))) + _BYTES_PER_HASHED_ROW)
    ).first()[0]
    return (
        F.broadcast(df)
        if (estimated_bytes or 0) <= relational.MAX_BROADCAST_BYTES
        else df
    )
