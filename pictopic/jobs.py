"""Job entry points. Each job is a function that takes a SparkSession, paths and simple options.

A scheduler can call them directly, and ``python -m pictopic`` exposes each as a subcommand.
``PARAMETERS`` holds the help text for their arguments.
"""

from __future__ import annotations

import importlib
import logging
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from pictopic import schemas
from pictopic.functions.numbers import DEFAULT_SEED
from pictopic.functions.unicode_words import unicode_words
from pictopic.operators.feed import normalize_submissions
from pictopic.operators.messages import parse_messages, get_valid_posts
from pictopic.operators.pictures import (
    ImageStep,
    caption,
    encode_inline,
    recognise_text,
)
from pictopic.operators.serving import TimeRange
from pictopic.operators.terms import Analyzer
from pictopic.plans import archive as archive_plans
from pictopic.plans import dashboard, publishing, training, training_set
from pictopic.plans import serving as serving_plans
from pictopic.plans.enrichment import Enricher, catalogue_folder, process_image_files
from pictopic.session import bounded_stream_reader
from pictopic.sources.archive import Archive, write_csv
from pictopic.sources.csv_blocks import read_csv_blocks
from pictopic.sources.feed import read_submissions, stream_submissions
from pictopic.sources.files import (
    read_files,
    session_for_small_files,
    read_skipped_files,
    write_files,
)
from pictopic.sources.images import ImageStore, RecordedFetcher, UrlFetcher
from pictopic.sources.models import ModelStore
from pictopic.sources.serving import ServingTable, export_to_search_index
from pictopic.sources.tables import Table
from pictopic.sources.topics import open_topic
from pictopic.streaming.consumers import Classifier, InlineCaptioner
from pictopic.streaming.ingest import Ingest
from pictopic.streaming.live_reports import (
    SHARES,
    TIMELINE,
    LiveDashboard,
    build_word_cloud_panel,
)
from pictopic.streaming.runner import start_console_sink
from pictopic.streaming.system import StreamingPipeline
from pictopic.taxonomy import DEFAULT_TAXONOMY, Taxonomy

log = logging.getLogger(__name__)

PRETRAINED = "pictopic.imaging.pretrained"

PARAMETERS = {
    "archive": "folder of the archive",
    "captioned": "folder for the captioned posts",
    "communities": "Parquet table of the followed communities; without it, the built-in list",
    "count": "how many posts to take",
    "do_not_save": "keep neither archive rows nor pictures",
    "end": "leave out posts created from this time on, such as 2024-09-01T00:00Z",
    "feed": "folder in which raw submissions land as JSON lines",
    "figures": "folder for the dashboard's figures",
    "folder": "folder of loose files",
    "from_csv": "read the archive as CSV, failing on any malformed record",
    "images": "folder of the image store",
    "inline_images": "send each shrunken picture inside its message, in place of a caption",
    "interval": "keep running with a batch this often, such as '1 minute'; without it, stop when caught up",
    "model": "folder of the classifier",
    "quarantine": "folder for what is refused, with the reason",
    "rebuild": "drop what the serving table holds first",
    "recorded_responses": "Parquet table that answers in place of the network",
    "report": "folder for the job's account of what it did",
    "screen_first": "fill the quota from unarchived image posts only",
    "search_index": "keep this search index equal to the serving table",
    "seed": "decides which posts are drawn",
    "serving": "folder of the serving table",
    "start": "leave out posts created before this time, such as 2024-08-01T00:00Z",
    "state": "folder for the stream's checkpoint, journal and quarantine; reuse it to resume",
    "strict": "fail if any file is refused",
    "target": "folder for the resulting table",
    "topic": "a folder, or kafka://host:port/name with connector options as its query",
    "unicode_rules": "find words by the full Unicode rules, emoji and East Asian scripts included",
    "vision": "module with a recogniser, a captioner and an encoder",
    "writes": "folder of serving writes in Parquet",
}


def _load_taxonomy(spark: SparkSession, communities: str | None) -> Taxonomy:
    return (
        Taxonomy.from_table(spark.read.parquet(communities))
        if communities
        else DEFAULT_TAXONOMY
    )


def _build_image_steps(vision: str, inline_images: bool = False) -> list[ImageStep]:
    vision_module = importlib.import_module(vision)
    encode_or_caption_step = (
        encode_inline(vision_module.encoder)
        if inline_images
        else caption(vision_module.captioner)
    )
    return [recognise_text(vision_module.recogniser), encode_or_caption_step]


def _build_enricher(
    spark: SparkSession,
    steps: list[ImageStep],
    images: str | None,
    recorded_responses: str | None,
) -> Enricher:
    fetcher = (
        RecordedFetcher(spark, recorded_responses)
        if recorded_responses
        else UrlFetcher()
    )
    return Enricher(fetcher, steps, ImageStore(spark, images) if images else None)


def _build_serving_table(
    spark: SparkSession, serving: str, search_index: str | None
) -> ServingTable:
    mirror = (
        partial(export_to_search_index, index=search_index) if search_index else None
    )
    return ServingTable(spark, serving, mirror=mirror)


def _build_classifier(
    spark: SparkSession,
    model: str,
    serving: str,
    state: str,
    taxonomy: Taxonomy,
    search_index: str | None,
) -> Classifier:
    current_model, _ = ModelStore(spark, model).load()
    quarantine = Table(spark, f"{state}/quarantine")
    return Classifier(
        quarantine,
        current_model,
        taxonomy,
        _build_serving_table(spark, serving, search_index),
    )


def ingest(
    spark: SparkSession,
    feed: str,
    topic: str,
    state: str,
    archive: str | None = None,
    images: str | None = None,
    do_not_save: bool = False,
    inline_images: bool = False,
    interval: str | None = None,
    communities: str | None = None,
    recorded_responses: str | None = None,
    vision: str = PRETRAINED,
) -> None:
    """Stream image posts from the feed, enrich them from their images, archive new posts and publish all of them."""
    if (archive or images) if do_not_save else not (archive and images):
        raise ValueError("Give either an archive and an image store, or do_not_save.")
    job = Ingest(
        _load_taxonomy(spark, communities),
        _build_enricher(
            spark, _build_image_steps(vision, inline_images), images, recorded_responses
        ),
        open_topic(spark, topic),
        Table(spark, f"{state}/journal"),
        Archive(spark, archive) if archive else None,
        inline_images,
    )
    job.start(
        stream_submissions(spark, feed), f"{state}/checkpoint", interval
    ).awaitTermination()


def build_dataset(
    spark: SparkSession,
    feed: str,
    archive: str,
    images: str,
    report: str,
    count: int = training_set.DEFAULT_DATASET_SIZE,
    screen_first: bool = False,
    communities: str | None = None,
    recorded_responses: str | None = None,
    vision: str = PRETRAINED,
) -> None:
    """Append the feed's latest posts to the archive, with an equal quota per topic."""
    training_set.build_dataset(
        normalize_submissions(read_submissions(spark, feed)),
        count,
        _load_taxonomy(spark, communities),
        _build_enricher(spark, _build_image_steps(vision), images, recorded_responses),
        Archive(spark, archive),
        Table(spark, report),
        screen_first,
    )


def publish(spark: SparkSession, archive: str, topic: str) -> None:
    """Publish all archived posts to the topic."""
    publishing.publish_archive(Archive(spark, archive), open_topic(spark, topic))


def backfill(
    spark: SparkSession,
    archive: str,
    topic: str,
    count: int = publishing.DEFAULT_BACKFILL_SIZE,
    seed: int = DEFAULT_SEED,
) -> None:
    """Publish a reproducible random sample of the archive to the topic."""
    publishing.backfill_posts(
        Archive(spark, archive), open_topic(spark, topic), count, seed
    )


def backfill_inline(
    spark: SparkSession,
    archive: str,
    images: str,
    topic: str,
    report: str,
    count: int = publishing.DEFAULT_BACKFILL_SIZE,
    seed: int = DEFAULT_SEED,
    vision: str = PRETRAINED,
) -> None:
    """Publish a reproducible random sample of the archive to the topic, with the stored images inline."""
    inputs = (
        Archive(spark, archive),
        ImageStore(spark, images),
        importlib.import_module(vision).encoder,
    )
    publishing.backfill_inline_posts(
        *inputs, open_topic(spark, topic), Table(spark, report), count, seed
    )


def train(
    spark: SparkSession,
    archive: str,
    model: str,
    report: str,
    from_csv: bool = False,
    communities: str | None = None,
) -> None:
    """Train the topic classifier on the archive, save it, and report its error on held-out posts."""
    outputs = ModelStore(spark, model), training.TrainingReport(spark, report)
    training.train_classifier(
        archive, _load_taxonomy(spark, communities), *outputs, from_csv
    )


def classify(
    spark: SparkSession,
    topic: str,
    model: str,
    serving: str,
    state: str,
    interval: str | None = None,
    communities: str | None = None,
    search_index: str | None = None,
) -> None:
    """Consume the topic, classify each post and upsert it into the serving table."""
    job = _build_classifier(
        spark, model, serving, state, _load_taxonomy(spark, communities), search_index
    )
    job.start(
        open_topic(spark, topic).stream(), f"{state}/checkpoint", interval
    ).awaitTermination()


def caption_inline(
    spark: SparkSession,
    topic: str,
    captioned: str,
    state: str,
    interval: str | None = None,
    vision: str = PRETRAINED,
) -> None:
    """Consume a topic of messages with inline images, and write each post with a caption in place of its image."""
    captioner = importlib.import_module(vision).captioner
    job = InlineCaptioner(
        Table(spark, f"{state}/quarantine"), captioner, Table(spark, captioned)
    )
    job.start(
        open_topic(spark, topic).stream(), f"{state}/checkpoint", interval
    ).awaitTermination()


def preview(
    spark: SparkSession, topic: str, state: str, interval: str | None = None
) -> None:
    """Print the first posts of each micro-batch from a topic."""
    posts_df = get_valid_posts(parse_messages(open_topic(spark, topic).stream()))
    start_console_sink(posts_df, f"{state}/checkpoint", interval).awaitTermination()


def feed_to_dashboard(
    spark: SparkSession,
    feed: str,
    topic: str,
    model: str,
    serving: str,
    state: str,
    archive: str | None = None,
    images: str | None = None,
    interval: str | None = None,
    communities: str | None = None,
    recorded_responses: str | None = None,
    vision: str = PRETRAINED,
    search_index: str | None = None,
) -> None:
    """Run ingestion and classification end to end, from the raw feed to the serving table."""
    taxonomy = _load_taxonomy(spark, communities)
    enricher = _build_enricher(
        spark, _build_image_steps(vision), images, recorded_responses
    )
    outputs = (
        open_topic(spark, topic),
        Table(spark, f"{state}/journal"),
        Archive(spark, archive) if archive else None,
    )
    classifier = _build_classifier(spark, model, serving, state, taxonomy, search_index)
    pipeline = StreamingPipeline(Ingest(taxonomy, enricher, *outputs), classifier)
    pipeline.run(stream_submissions(spark, feed), f"{state}/checkpoint", interval)


def reset_serving(spark: SparkSession, serving: str) -> None:
    """Drop the serving table and recreate it empty with its 15-column schema."""
    ServingTable(spark, serving).reset()


def load_writes(
    spark: SparkSession,
    writes: str,
    serving: str,
    quarantine: str,
    rebuild: bool = False,
    search_index: str | None = None,
) -> None:
    """Upsert a changelog of new and updated posts into the serving table by id."""
    load_fn = (
        serving_plans.rebuild_serving_table if rebuild else serving_plans.apply_writes
    )
    load_fn(
        spark.read.parquet(writes),
        _build_serving_table(spark, serving, search_index),
        Table(spark, quarantine),
    )


def rescore(
    spark: SparkSession, serving: str, model: str, search_index: str | None = None
) -> None:
    """Reclassify the posts in the serving table and update those whose topic changes."""
    current_model, _ = ModelStore(spark, model).load()
    serving_plans.rescore_served_posts(
        _build_serving_table(spark, serving, search_index), current_model
    )


def refresh_dashboard(
    spark: SparkSession,
    serving: str,
    figures: str,
    start: datetime | None = None,
    end: datetime | None = None,
    unicode_rules: bool = False,
) -> None:
    """Compute the four word clouds, the topic shares and the timeline, overwriting the previous results."""
    time_range = TimeRange(start, end)
    serving_df = ServingTable(spark, serving).read_period(time_range)
    analyzer = Analyzer(words=unicode_words) if unicode_rules else Analyzer()
    dashboard.refresh_dashboard(serving_df, analyzer, Table(spark, figures), time_range)


def follow_writes(
    spark: SparkSession,
    writes: str,
    serving: str,
    figures: str,
    state: str,
    interval: str | None = None,
    search_index: str | None = None,
) -> None:
    """Stream writes into the serving table, keeping the word clouds, topic shares and timeline up to date."""
    panels = [build_word_cloud_panel(Analyzer()), SHARES, TIMELINE]
    job = LiveDashboard(
        _build_serving_table(spark, serving, search_index), panels, figures
    )
    stream = bounded_stream_reader(spark).schema(schemas.SERVING_WRITE).parquet(writes)
    job.start(stream, f"{state}/checkpoint", interval).awaitTermination()


def import_csv(
    spark: SparkSession, folder: str, target: str, quarantine: str, strict: bool = False
) -> None:
    """Load CSV files that exactly match the archive schema into a typed table."""
    files_df = read_csv_blocks(spark, folder)
    archive_plans.import_csv_files(
        files_df, Table(spark, target), Table(spark, quarantine), strict
    )


def merge_csv(spark: SparkSession, folder: str, archive: str, quarantine: str) -> None:
    """Append new posts from other collectors' CSV files to the archive, regardless of column order."""
    archive_plans.merge_csv_files(
        read_csv_blocks(spark, folder),
        Archive(spark, archive),
        Table(spark, quarantine),
    )


def export_csv(spark: SparkSession, archive: str, target: str) -> None:
    """Export the archive as CSV files, overwriting any previous export."""
    write_csv(Archive(spark, archive).read_existing(), target)


def import_images(spark: SparkSession, folder: str, images: str) -> None:
    """Import a directory's files into the image store without overwriting existing ones."""
    spark = session_for_small_files(spark)
    skipped_df = read_skipped_files(spark, folder)
    if hidden_file := skipped_df.filter("content IS NULL").first():
        raise ValueError(
            f"Spark cannot read files whose name begins with '_' or '.', such as {hidden_file.file_name}."
        )
    ImageStore(spark, images).take_over(read_files(spark, folder).union(skipped_df))


def catalogue_images(spark: SparkSession, folder: str, target: str) -> None:
    """Store the size, origin, pixels and pixel digest of each complete PNG, JPEG, GIF or BMP file in a directory."""
    catalogue_folder(folder, Table(spark, target))


def export_images(spark: SparkSession, images: str, folder: str) -> None:
    """Export each stored image as a separate file."""
    log.info(
        "The folder has all %d files",
        write_files(ImageStore(spark, images).read_existing(), folder),
    )


def describe_images(
    spark: SparkSession,
    images: str,
    target: str,
    quarantine: str,
    vision: str = PRETRAINED,
) -> None:
    """Run OCR and captioning on every stored image, quarantining the files that fail."""
    files_df = ImageStore(spark, images).read_existing()
    process_image_files(
        files_df,
        _build_image_steps(vision),
        Table(spark, target),
        Table(spark, quarantine),
    )


def compact(
    spark: SparkSession,
    archive: str | None = None,
    images: str | None = None,
    serving: str | None = None,
    state: str | None = None,
) -> None:
    """Compact small streaming writes into sorted files, and log the superseded directories that can be expired."""
    tables: list[tuple[Table, list[str]]] = []
    if archive:
        tables.append((Archive(spark, archive), ["id"]))
    if images:
        tables.append((ImageStore(spark, images), ["file_name"]))
    if serving:
        tables.append((ServingTable(spark, serving), ["id"]))
    if state:
        tables.append((Table(spark, f"{state}/journal"), ["feed_seq"]))
        tables.append(
            (Table(spark, f"{state}/quarantine"), list(schemas.MESSAGE_POSITION))
        )
    for table, sort_columns in tables:
        table.compact(sort_columns)
        for folder in table.superseded():
            log.info("Superseded: %s", folder)


JOBS = (
    ingest,
    build_dataset,
    publish,
    backfill,
    backfill_inline,
    train,
    classify,
    caption_inline,
    preview,
    feed_to_dashboard,
    reset_serving,
    load_writes,
    rescore,
    refresh_dashboard,
    follow_writes,
    import_csv,
    merge_csv,
    export_csv,
    import_images,
    catalogue_images,
    export_images,
    describe_images,
    compact,
)
