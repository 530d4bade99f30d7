"""Read and write individual files, such as images or CSV archives, as rows of ``file_name`` and ``content``."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.ml.image import ImageSchema
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pictopic import schemas
from pictopic.functions.files import path_basename, percent_decode
from pictopic.session import bounded_stream_reader, clone_session
from pictopic.sources import filesystem

_BINARY_FILE_SCHEMA = schemas.struct(
    path=schemas.STRING,
    modificationTime=schemas.TIMESTAMP,
    length=schemas.LONG,
    content=schemas.BINARY,
)

# Names that Spark would treat as hidden, or misread as a path or glob, are stored percent-encoded with this prefix.
_ESCAPE_PREFIX = "escaped@"
_UNSAFE_NAME_PATTERN = (
    rf"\A(?:[._]|{_ESCAPE_PREFIX}|\z)|[/:\\*?\[\]{{}}\x00-\x1F]|\._COPYING_\z"
)
# Non-data files written by Spark and this library: markers, checksums and in-progress temporary files.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|_VERSION_\d+|\..*\.crc|\.[0-9a-f]{32}")
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def session_for_small_files(spark: SparkSession) -> SparkSession:
    """Create a session tuned for directories with many small files.

    By default, a stream launches one listing task per new file and reads 32 files per task.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": 64 << 10,
    }
    return clone_session(spark, settings)


def _escape_file_name(name: Column) -> Column:
    encoded = F.replace(F.url_encode(name), F.lit("*"), F.lit("%2A"))
    return F.when(
        name.rlike(_UNSAFE_NAME_PATTERN),
        F.concat(F.lit(_ESCAPE_PREFIX), encoded, F.lit("@")),
    ).otherwise(name)


def _unescape_file_name(stored_name: Column) -> Column:
    unescaped = F.try_url_decode(F.split_part(stored_name, F.lit("@"), F.lit(2)))
    return F.coalesce(
        F.when(stored_name.startswith(_ESCAPE_PREFIX), unescaped), stored_name
    )


def _select_file_columns(files: DataFrame) -> DataFrame:
    name = _unescape_file_name(path_basename(F.col("path")))
    return files.select(
        name.alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files as rows of ``file_name``, ``modified_at`` and ``content``. See also ``read_skipped_files``."""
    return _select_file_columns(spark.read.format("binaryFile").load(folder))


def read_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that Spark's readers skip, in the ``read_files`` schema, so that a job can account for them.

    These are empty files and hidden files (names starting with ``_`` or ``.``). Non-empty ones have null ``content``.
    """
    data_files = (
        (name, size)
        for name, size in filesystem.file_sizes(spark, folder)
        if not _METADATA_FILE_PATTERN.fullmatch(name)
    )
    rows = [
        (name, None, None if size else b"")
        for name, size in data_files
        if not size or name.startswith(("_", "."))
    ]
    skipped_files = schemas.create_small_dataframe(spark, rows, schemas.IMAGE_FILE)
    return skipped_files.withColumn(
        "file_name", _unescape_file_name(F.col("file_name"))
    )


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files as they arrive, with the same schema as ``read_files``.

    Spark repeats a whole batch for each name that looks like a glob, so writers must escape such
    names as ``write_files`` does.
    """
    return _select_file_columns(
        bounded_stream_reader(spark)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(folder)
    )


def file_name_from_uri(uri: Column) -> Column:
    """Extract the unescaped ``file_name`` from a file URI."""
    return _unescape_file_name(percent_decode(path_basename(uri)))


def _select_image_columns(images: DataFrame) -> DataFrame:
    return images.select(
        file_name_from_uri(F.col("image.origin")).alias("file_name"), "image"
    )


def read_images(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """Read images from a directory or list of paths into Spark's image schema, dropping non-image files.

    Decoding runs in the JVM, so JPEG, GIF and BMP are also supported without a Python codec. Pixels are in BGR order.
    The driver keeps an entry per file; see ``large_folders`` for listings that exceed driver memory.
    """
    return _select_image_columns(
        spark.read.format("image").option("dropInvalid", True).load(folder)
    )


def stream_images(spark: SparkSession, folder: str) -> DataFrame:
    """Stream images as they arrive, with the same schema as ``read_images``."""
    reader = (
        bounded_stream_reader(spark)
        .format("image")
        .schema(ImageSchema.imageSchema)
        .option("dropInvalid", True)
    )
    return _select_image_columns(reader.load(folder))


def to_arrow_path(path: str) -> str:
    """Convert a Hadoop URI to the form that Arrow file systems expect."""
    scheme, _, rest = path.partition(":")
    return rest if scheme == "file" else f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row to a file named by ``file_name`` from the executors, and return the row count.

    Existing files are never overwritten. New files are written to a temporary path and renamed once complete,
    so a stream on the directory never sees a partial file and a retried task writes only the missing files.
    """
    output_uri = to_arrow_path(filesystem.make_folder(files.sparkSession, folder))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(output_uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        for batch in batches:
            targets = fs.get_file_info(
                [f"{root}/{name}" for name in batch.column("name").to_pylist()]
            )
            for target, content in zip(targets, batch.column("content")):
                if target.type == pyarrow.fs.FileType.NotFound:
                    with fs.open_output_stream(temp_path, compression=None) as stream:
                        stream.write(content.as_buffer())
                    fs.move(temp_path, target.path)
            yield pa.record_batch({"n_files": [batch.num_rows]})

    escaped_files = files.select(
        _escape_file_name(F.col("file_name")).alias("name"),
        F.col("content").cast("binary"),
    )
    return (
        escaped_files.mapInArrow(write_partition, "n_files long")
        .agg(F.sum("n_files"))
        .first()[0]
        or 0
    )
