"""Image storage and fetchers for retrieving missing images."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Protocol
from urllib.parse import quote, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pictopic import schemas
from pictopic.operators.relational import get_shuffle_partitions
from pictopic.session import register_pickle_by_value
from pictopic.sources.filesystem import repartition_if_few_files
from pictopic.sources.tables import Table

RESPONSE_SCHEMA = schemas.struct(
    url=schemas.STRING, content=schemas.BINARY, error_text=schemas.STRING
)
NO_RESPONSE = "no response"


def _content_column(head: int | None) -> Column:
    return F.col("content") if head is None else F.substring("content", 1, head)


class ImageStore(Table):
    """Image bytes keyed by unique file name, stored in Parquet to avoid billions of small files.

    ``source_url`` is set for fetched images and null for images imported from a directory.
    """

    SCHEMA = schemas.struct(schemas.IMAGE_FILE, source_url=schemas.STRING)

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        super().__init__(spark, path, self.SCHEMA, base)

    def pictures_of(self, posts_df: DataFrame, head: int | None = None) -> DataFrame:
        """Look up stored images by the posts' ``img_filename``, optionally truncated to the first ``head`` bytes."""
        file_names_df = posts_df.select(F.col("img_filename").alias("file_name"))
        images_df = self.lookup(
            file_names_df, ["file_name"], content=_content_column(head)
        )
        return repartition_if_few_files(images_df, self.read()).withColumnRenamed(
            "file_name", "img_filename"
        )

    def take_over(self, files_df: DataFrame) -> DataFrame:
        """Import files returned by ``read_files``, skipping file names that are already stored."""
        return self.append(
            files_df.join(self.read().select("file_name"), "file_name", "left_anti")
        )

    def add(self, images_df: DataFrame) -> DataFrame:
        """Append ``content`` fetched from ``url``. Each ``img_filename`` must not already be stored."""
        renamed_df = images_df.withColumnsRenamed(
            {"img_filename": "file_name", "url": "source_url"}
        )
        return self.append(renamed_df.withColumn("modified_at", F.current_timestamp()))

    def location(self, file_name: Column) -> Column:
        """Build the ``<store path>/<file name>`` reference that the archive uses for a stored image."""
        return F.concat(F.lit(f"{self.path}/"), file_name)


class Fetcher(Protocol):
    """Interface for fetching image bytes by URL."""

    def fetch(self, df: DataFrame, head: int | None = None) -> DataFrame:
        """Return at most one ``RESPONSE_SCHEMA`` row per distinct ``url``, with ``content`` or ``error_text`` set.

        If ``head`` is set, only the first ``head`` bytes of each response body are needed.
        """


class RecordedFetcher:
    """Replays recorded responses from a table of ``url`` (unique), ``http_status`` and ``content``."""

    def __init__(self, spark: SparkSession, path: str):
        self.responses = Table(spark, path, schemas.RECORDED_RESPONSE)

    def fetch(self, df: DataFrame, head: int | None = None) -> DataFrame:
        """Look up recorded responses. Success requires HTTP 200 and a body, since error pages also have bodies."""
        status = F.col("http_status")
        body = F.col("content")
        error = (
            F.when(status.isNull(), "timed out")
            .when(status != 200, F.format_string("HTTP status %d", status))
            .when(body.isNull(), "no body")
        )
        matched_df = self.responses.lookup(df, ["url"], content=_content_column(head))
        responses_df = repartition_if_few_files(
            matched_df, self.responses.read_existing()
        )
        return responses_df.select(
            "url",
            F.when(error.isNull(), body).alias("content"),
            error.alias("error_text"),
        )


@dataclass(frozen=True)
class UrlFetcher:
    """Downloads URLs on the executors, with up to ``connections`` concurrent requests per task.

    URLs are untrusted input, so only the listed ``schemes`` are allowed. Response size is unlimited
    unless ``max_bytes`` is set, in which case a larger response fails the job.
    """

    timeout_seconds: float = 30
    connections: int = 16
    max_bytes: int | None = None
    schemes: tuple[str, ...] = ("http", "https")

    def fetch(self, df: DataFrame, head: int | None = None) -> DataFrame:
        """Download each distinct URL once."""
        register_pickle_by_value()
        # URL rows are small but slow to fetch, so set the partition count to stop AQE from coalescing by size.
        urls_df = (
            df.select("url")
            .dropna()
            .distinct()
            .repartition(get_shuffle_partitions(df), F.xxhash64("url"))
        )
        download = partial(
            _download, self.schemes, self.timeout_seconds, self.max_bytes, head
        )
        return urls_df.mapInArrow(
            partial(_download_all, download, self.connections), RESPONSE_SCHEMA
        )


def _download_all(
    download: Callable[[str], dict], connections: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with ThreadPoolExecutor(connections) as pool:
        for batch in batches:
            for urls in batched(batch.column("url").to_pylist(), connections):
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(download, urls)), to_arrow_schema(RESPONSE_SCHEMA)
                )


def _download(
    schemes: Sequence[str],
    timeout: float,
    max_bytes: int | None,
    head: int | None,
    url: str,
) -> dict:
    try:
        if urlsplit(url).scheme not in schemes:
            raise ValueError("this kind of link is not followed")
        with urlopen(quote(url, safe=string.punctuation), timeout=timeout) as response:
            content = response.read(head or (max_bytes and max_bytes + 1))
    except MemoryError:
        raise
    except Exception as error:
        return {"url": url, "error_text": f"{type(error).__name__}: {error}"}
    if max_bytes and len(content) > max_bytes:
        raise ValueError(f"The body of {url} exceeds {max_bytes} bytes.")
    return {"url": url, "content": content}
