"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from pictopic.session import get_checkpoint_dir

_VERSION_MARK = "_VERSION_"
_MIN_BYTES_PER_TASK = 256 << 10
_MAX_BYTES_PER_TASK = 128 << 20


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an existing path, resolving any mount points."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.resolvePath(hadoop_path).toString()


def _names(spark: SparkSession, statuses) -> list[str]:
    """Extract the names from a ``FileStatus`` array without a JVM round trip per entry."""
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names. A file returns its own name, and a missing path an empty list."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        sorted(_names(spark, fs.listStatus(hadoop_path)))
        if fs.exists(hadoop_path)
        else []
    )


def visible_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names, excluding those Spark treats as hidden."""
    return [
        name
        for name in list_entry_names(spark, path)
        if not name.startswith(("_", "."))
    ]


def file_sizes(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Return the name and size in bytes of each file in a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path)
    return (
        (name, status.getLen())
        for name, status in zip(_names(spark, statuses), statuses)
        if status.isFile()
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a directory, in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the directory if it does not exist and return its fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"{path} could not be moved to {target}.")


def get_max_marker(spark: SparkSession, path: str, prefix: str) -> int:
    """Return the highest number among a directory's ``<prefix><number>`` marker files, or 0 if there are none."""
    markers = (
        name for name in list_entry_names(spark, path) if name.startswith(prefix)
    )
    return max((int(marker.removeprefix(prefix)) for marker in markers), default=0)


def get_folder_version(spark: SparkSession, path: str) -> int:
    """Return the directory's version: the number of times ``replace_folder`` has written it."""
    return get_max_marker(spark, path, _VERSION_MARK)


def replace_folder(spark: SparkSession, path: str, save: Callable[[str], None]) -> None:
    """Call ``save`` on a staging directory, then rename it to ``path`` so any reader sees only the new files.

    The previous version is kept as ``<path>.v<number>``. Raises ``ValueError`` if ``path`` contains
    externally written files.
    """
    path = path.rstrip("/")
    version = get_folder_version(spark, path)
    staging_path = f"{path}.incoming-{uuid.uuid4().hex}"
    if not version and list_entry_names(spark, path):
        raise ValueError(
            f"{path} holds files from other software; write to a new folder instead."
        )
    save(staging_path)
    touch(spark, f"{staging_path}/{_VERSION_MARK}{version + 1}")
    if exists(spark, path):
        move(spark, path, f"{path}.v{version}")
    move(spark, staging_path, path)


def repartition_if_few_files(
    df: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Repartition ahead of expensive per-row work if the source has too few files to use all cores.

    ``source`` defaults to ``df``. No shuffle is added if the source has at least one file, or one
    full partition of data, per core.
    """
    spark = df.sparkSession
    input_files = (df if source is None else source)._jdf.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    # Check the length first so that long file lists are never transferred from the JVM.
    if len(input_files) >= n_cores:
        return df
    n_bytes = sum(total_bytes(spark, unquote(file)) for file in input_files)
    n_tasks = min(n_cores, n_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_tasks)
        if len(input_files) < n_tasks and n_bytes < n_cores * _MAX_BYTES_PER_TASK
        else df
    )


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named directory under the shared checkpoint directory and return its URI."""
    return make_folder(
        spark, f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame to shared storage and reads it back.

    Materialized data survives executor loss, so non-deterministic upstream steps such as downloads
    and model calls are never recomputed. The scratch directory is deleted on exit, so the returned
    DataFrames are only valid inside the ``with`` block.
    """
    scratch_dir = new_workspace(spark, "scratch")

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)
