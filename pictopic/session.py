"""Spark session setup and access to the shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

import pictopic

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A micro-batch compiles more classes than the default codegen cache holds, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, which prevents time filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A row may contain a 1 MB image, so the default batch size of 4,096 rows would exhaust task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Let AQE coalesce a small cached batch, so it is cached and written in a few parts, not one per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
BATCH_BYTES_PER_CORE = 128 << 20


def build_session(
    app_name: str = "pictopic", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a Spark session. ``spark-submit`` sets the master and resources, and may override the SQL defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Clone the session with the given SQL config overrides, leaving the original unchanged."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    changed_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if inherited_conf.get(key) != value
    }
    for key, value in {**changed_conf, **overrides}.items():
        if new_session.conf.isModifiable(key) or not key.startswith("spark."):
            new_session.conf.set(key, value)
    return new_session


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, sized so that its cached data fits the cluster."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def bounded_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that processes a backlog oldest first, in size-limited micro-batches.

    ``maxFileAge`` is raised because by default Spark ignores a moved-in file last modified over a week ago.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=get_max_batch_bytes(spark), maxFileAge="36500d"
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to use the idle time between stages.

    Waits for all actions to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate data that must outlive any executor: ``spark.checkpoint.dir``.

    Only a local session, whose tasks all see one disk, may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pictopic-"))
    return sc.getCheckpointDir()


def register_pickle_by_value() -> None:
    """Serialize this package's task functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(pictopic)


@contextmanager
def lent_to_tasks(spark: SparkSession, function: Callable) -> Iterator[Callable]:
    """Broadcast a task function that captures large arrays, and yield a wrapper that calls it.

    Spark keeps a copy of such a function on disk on the driver and every executor. Destroying the
    broadcast on exit removes those copies, so actions using the wrapper must finish within the block.
    """
    broadcast_function = spark.sparkContext.broadcast(cloudpickle.dumps(function))
    try:
        yield lambda rows: cloudpickle.loads(broadcast_function.value)(rows)
    finally:
        broadcast_function.destroy()
