"""Image enrichment: fetch each post's image, then extract OCR text and a caption from it."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pictopic.functions.files import (
    SIGNATURE_BYTES,
    image_format,
    is_truncated_image,
    needs_jvm_codec,
)
from pictopic.operators.assets import missing_assets
from pictopic.operators.feed import KEEP, get_image_posts, mark_archived
from pictopic.operators.pictures import (
    ImageStep,
    get_image_sizes,
    process_images,
    to_image_schema,
    validate_images,
)
from pictopic.operators.relational import cached, earliest, find_hot_keys, salted_join
from pictopic.session import clone_session
from pictopic.sources.files import read_files, read_images, session_for_small_files
from pictopic.sources.filesystem import scratch_tables
from pictopic.sources.images import NO_RESPONSE, Fetcher, ImageStore
from pictopic.sources.large_folders import BEYOND_FILE_SOURCES, LargeFolder
from pictopic.sources.tables import Table

ENRICHED = "enriched"
FETCH_FAILED = "fetch_failed"
NOT_IMAGE = "not_image"

# A row may hold many megabytes. By default Parquet buffers at least 100 rows before checking the page size.
_IMAGE_SQL_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20,
    "spark.sql.parquet.columnarReaderBatchSize": 16,
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}


def _with_signature_outcome(files: DataFrame) -> DataFrame:
    """Add an ``outcome`` based on the file signature, and set ``content`` to null for non-images."""
    content = F.col("content")
    outcome = (
        F.when(content.isNull(), FETCH_FAILED)
        .when(image_format(content).isNull(), NOT_IMAGE)
        .otherwise(ENRICHED)
    )
    return files.withColumn("outcome", outcome).withColumn(
        "content", F.when(F.col("outcome") == ENRICHED, content)
    )


def _mark_missing_responses_failed(posts: DataFrame) -> DataFrame:
    error = F.when(F.col("outcome").isNull(), NO_RESPONSE).otherwise(
        F.col("error_text")
    )
    return posts.withColumn("error_text", error).fillna({"outcome": FETCH_FAILED})


def _build_salted_url_join(posts: DataFrame) -> Callable[..., DataFrame]:
    """Return a function that joins any subset of ``posts`` on ``url``, salting the hot keys."""
    return partial(
        salted_join, key="url", identity=["feed_seq"], hot=find_hot_keys(posts, "url")
    )


@dataclass(frozen=True)
class Enricher:
    """Loads each post's image from ``store``, falling back to ``fetcher``, and runs ``steps`` on it.

    Each file or URL is read once, however many posts share it, and the posts are joined with the
    results rather than with the image bytes. Stored images that no post references are never shuffled.
    Fetched images are added to the store, if there is one, unless ``read_only`` is set.
    ``set_aside`` is applied to the per-image results before that join, and may offload large values.
    """

    fetcher: Fetcher
    steps: Sequence[ImageStep] = ()
    store: ImageStore | None = None
    read_only: bool = False
    set_aside: Callable[[DataFrame], DataFrame] | None = None

    @contextmanager
    def enrich(self, posts: DataFrame) -> Iterator[DataFrame]:
        """Add the steps' columns, ``error_text`` and an ``outcome``: 'fetch_failed', 'not_image' or 'enriched'.

        ``posts`` must have a unique ``feed_seq``, a ``url`` and an ``img_filename``, and should be cached,
        since their keys are read several times. Write the result exactly once, before the context exits.
        """
        if self.store is None:
            responses = _with_signature_outcome(self.fetcher.fetch(posts, self._head))
            yield _mark_missing_responses_failed(
                _build_salted_url_join(posts)(posts, self._read(responses), how="left")
            )
            return
        posts = posts.withColumn("img_url", self.store.location(F.col("img_filename")))
        with scratch_tables(posts.sparkSession) as materialize:
            store_lookup = materialize(self._from_store(posts))
            store_misses = store_lookup.filter(~F.col("from_store")).select(
                *posts.columns
            )
            join_on_url = _build_salted_url_join(store_misses)
            responses = _with_signature_outcome(
                self.fetcher.fetch(store_misses, self._head)
            )
            if not self.read_only:
                responses = materialize(responses)
                self._store_new(
                    store_lookup.filter(F.col("outcome").isNull()),
                    responses,
                    join_on_url,
                )
            fetched = _mark_missing_responses_failed(
                join_on_url(store_misses, self._read(responses), how="left")
            )
            yield fetched.unionByName(
                store_lookup.filter("from_store").drop("from_store")
            )

    @property
    def _head(self) -> int | None:
        """The byte limit per image: None if images are processed or stored, otherwise just the file signature."""
        writes_to_store = self.store is not None and not self.read_only
        return None if self.steps or writes_to_store else SIGNATURE_BYTES

    def _from_store(self, posts: DataFrame) -> DataFrame:
        """Join each post with the results for its stored file, and flag store hits in ``from_store``.

        A file fetched from a URL other than the post's current one counts as a miss. Otherwise the text
        of an edited post would depend on the batch boundaries.
        """
        files = self.store.pictures_of(posts, self._head).select(
            "img_filename", "source_url", "content"
        )
        results = self._read(
            _with_signature_outcome(
                files.withColumn("error_text", F.lit(None).cast("string"))
            )
        )
        url_matches = F.col("source_url").isNull() | F.col("source_url").eqNullSafe(
            F.col("url")
        )
        joined = salted_join(posts, results, "img_filename", ["feed_seq"], "left")
        return joined.withColumn(
            "from_store", F.col("outcome").isNotNull() & url_matches
        ).drop("source_url")

    def _store_new(
        self,
        posts: DataFrame,
        responses: DataFrame,
        join_on_url: Callable[..., DataFrame],
    ) -> None:
        """For each new file name, store the image of the earliest delivery whose URL returned one."""
        images = responses.filter(F.col("outcome") == ENRICHED).select("url", "content")
        candidates = join_on_url(
            posts.select("feed_seq", "img_filename", "url"),
            images.select("url"),
            how="left_semi",
        )
        self.store.add(
            join_on_url(
                earliest(candidates, ["img_filename"], ["feed_seq"]),
                images,
                how="inner",
            )
        )

    def _read(self, files: DataFrame) -> DataFrame:
        """Run the steps and replace ``content`` with their output columns, which are null for non-images."""
        if not self.steps:
            return files.drop("content")
        results = process_images(files, *self.steps).withColumn(
            "error_text", F.coalesce("error_text", "picture_error")
        )
        results = results.drop("picture_error", "width", "height", "n_channels")
        step_columns = [name for name in results.columns if name not in files.columns]
        results = results.withColumns(
            {
                name: F.when(F.col("outcome") == ENRICHED, F.col(name))
                for name in step_columns
            }
        )
        return self.set_aside(results) if self.set_aside else results


def enrich_posts(
    screened_posts: DataFrame, enricher: Enricher, target: Table
) -> DataFrame:
    """Enrich the posts that passed screening and write them, without pixels, to ``target`` partitioned by outcome."""
    with (
        cached(get_image_posts(screened_posts)) as posts,
        enricher.enrich(posts) as results,
    ):
        return target.replace(results, partition_by=["outcome"])


def fetch_assets(
    screened_posts: DataFrame, fetcher: Fetcher, store: ImageStore, attempts: Table
) -> DataFrame:
    """Fetch and store the image posts' missing files, without validating them, and log each attempt in ``attempts``.

    Stored files are neither fetched nor overwritten, so a rerun retries only the failures.
    """
    missing = missing_assets(get_image_posts(screened_posts), store.read()).select(
        "id", "url", "img_filename"
    )
    with cached(missing), scratch_tables(screened_posts.sparkSession) as materialize:
        responses = materialize(
            salted_join(missing, fetcher.fetch(missing), "url", ["id"], "left")
        )
        content = F.col("content")
        store.add(responses.filter(content.isNotNull()))
        return attempts.append(
            responses.select(
                "id",
                "img_filename",
                content.isNotNull().alias("fetched"),
                F.length(content).cast("long").alias("n_bytes"),
                F.md5(content).alias("content_md5"),
                F.when(
                    content.isNull(), F.coalesce("error_text", F.lit(NO_RESPONSE))
                ).alias("error_text"),
            )
        )


def process_image_files(
    files: DataFrame, steps: Sequence[ImageStep], target: Table, rejects: Table
) -> None:
    """Run the steps once per file. Failed files are written to ``rejects`` with their ``picture_error``."""
    with scratch_tables(files.sparkSession) as materialize:
        results = materialize(
            process_images(files.select("file_name", "content"), *steps)
        )
        rejects.replace(
            results.select("file_name", "picture_error").filter(
                F.isnotnull("picture_error")
            )
        )
        target.replace(results.filter(F.isnull("picture_error")).drop("picture_error"))


def catalogue_folder(folder: str, target: Table) -> DataFrame:
    """Write each image in a folder with its dimensions, ``origin``, ``pixels`` (BGR order) and their MD5 hash.

    Non-images are dropped, as are truncated images, some of which Spark's image source would accept.
    """
    spark = clone_session(session_for_small_files(target.spark), _IMAGE_SQL_SETTINGS)
    with scratch_tables(spark) as materialize:
        if large_folder := LargeFolder.at(spark, folder):
            images = _load_folder_images(large_folder, materialize)
        else:
            truncated = read_files(spark, folder).filter(
                is_truncated_image(F.col("content"))
            )
            images = read_images(spark, folder).join(
                truncated.select("file_name"), "file_name", "left_anti"
            )
        pixels = F.col("image.data")
        mode = F.col("image.mode").alias("pixel_mode")
        extra_columns = (
            F.md5(pixels).alias("pixel_md5"),
            F.col("image.origin"),
            mode,
            pixels.alias("pixels"),
        )
        return target.replace(get_image_sizes(images, *extra_columns))


def _load_folder_images(
    folder: LargeFolder, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Decode plain PNGs in Python tasks, and other formats in batches with Spark's image source."""
    entries = folder.dealt_out(materialize(folder.entries()))
    content = F.col("content")
    use_jvm_codec = (
        needs_jvm_codec(content)
        & ~is_truncated_image(content)
        & ~F.col("entry").rlike(BEYOND_FILE_SOURCES)
    )
    # Materialize so that the folder is read in one pass and no task needs two Python workers, to read and to decode.
    files = materialize(folder.read(entries).withColumn("for_jvm", use_jvm_codec))
    images = to_image_schema(
        files.filter("NOT for_jvm").select("file_name", "origin", "content"), "origin"
    )
    for paths in folder.path_groups(files.filter("for_jvm").select("entry")):
        images = images.unionByName(materialize(read_images(folder.spark, paths)))
    return images


def quarantine_non_images(files: DataFrame, target: Table) -> DataFrame:
    """Write validation results in one pass, partitioned by ``recognised``. Only unrecognised files keep their bytes."""
    validated = validate_images(files).withColumn(
        "content", F.when(~F.col("recognised"), F.col("content"))
    )
    return target.replace(validated, partition_by=["recognised"])


def ingest_funnel(
    screened_posts: DataFrame,
    archive: DataFrame,
    fetcher: Fetcher,
    store: ImageStore,
    target: Table,
) -> DataFrame:
    """Write, per community, how many posts end at each ``stage`` between the feed and the archive.

    The last stages are determined from file signatures, so no image is fully downloaded, decoded or stored.
    """
    marked_posts = mark_archived(
        screened_posts, archive.select("id").distinct()
    ).fillna({"subreddit": ""})
    with (
        cached(
            marked_posts.select("id", "feed_seq", "subreddit", "url", "verdict")
        ) as posts,
        Enricher(fetcher, store=store, read_only=True).enrich(
            get_image_posts(posts)
        ) as results,
    ):
        filtered_out = posts.filter(F.col("verdict") != KEEP).select(
            "subreddit", F.col("verdict").alias("stage")
        )
        final_stages = filtered_out.union(results.select("subreddit", "outcome"))
        counts = final_stages.groupBy("subreddit", "stage").agg(
            F.count("*").alias("n_posts")
        )
        share = F.col("n_posts") / F.sum("n_posts").over(
            Window.partitionBy("subreddit")
        )
        return target.replace(counts.withColumn("share", share))
