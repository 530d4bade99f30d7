"""Queries that ingest the raw feed into the archive and the message topic.

Recorded responses in ``remote_assets`` replace network calls, and stub models process the images.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pictopic import schemas
from pictopic.functions.numbers import finite_or_null
from pictopic.imaging import stand_ins
from pictopic.operators import assets, feed
from pictopic.operators.categories import daily_topic_counts
from pictopic.operators.messages import decode_messages, parse_messages, get_valid_posts
from pictopic.operators.pictures import (
    ImageStep,
    caption,
    encode_inline,
    recognise_text,
)
from pictopic.plans import enrichment, training_set
from pictopic.plans.enrichment import Enricher
from pictopic.queries import common_sql as sql
from pictopic.queries.dataset import Dataset
from pictopic.sources.archive import Archive
from pictopic.sources.filesystem import new_workspace
from pictopic.sources.images import ImageStore, RecordedFetcher
from pictopic.sources.indexed import IndexedTable
from pictopic.sources.serving import ServingTable
from pictopic.sources.tables import Table
from pictopic.sources.topics import FolderTopic
from pictopic.streaming.consumers import Classifier
from pictopic.streaming.ingest import FirstDeliveryWriter, Ingest
from pictopic.streaming.replay import MIN_BATCHES, replay
from pictopic.streaming.system import StreamingPipeline

CLASS_QUOTA = 125

_READ_AND_CAPTION = (recognise_text(stand_ins.recogniser), caption(stand_ins.captioner))
_READ_AND_PACK = (
    recognise_text(stand_ins.recogniser),
    encode_inline(stand_ins.encoder),
)


def _load_screened_posts(data: Dataset) -> DataFrame:
    return feed.screen_deliveries(
        feed.get_latest_deliveries(data.deliveries()), data.taxonomy()
    )


def _create_fetcher(data: Dataset) -> RecordedFetcher:
    return RecordedFetcher(data.spark, data.path("remote_assets"))


def _create_workspace_store(data: Dataset, workspace: str) -> ImageStore:
    return ImageStore(data.spark, f"{workspace}/images", base=data.path("image_files"))


def _create_workspace_archive(data: Dataset, workspace: str) -> Archive:
    return Archive(data.spark, f"{workspace}/archive", base=data.path("archive_posts"))


def _create_enricher_with_store(
    data: Dataset, workspace: str, steps: Sequence[ImageStep] = _READ_AND_CAPTION
) -> Enricher:
    return Enricher(
        _create_fetcher(data), steps, _create_workspace_store(data, workspace)
    )


def _create_ingest(
    data: Dataset, workspace: str, enricher: Enricher, **options
) -> Ingest:
    topic = FolderTopic(data.spark, f"{workspace}/topic")
    journal = Table(data.spark, f"{workspace}/journal")
    return Ingest(data.taxonomy(), enricher, topic, journal, **options)


def _replay_feed(
    data: Dataset,
    start: Callable[..., StreamingQuery],
    workspace: str,
    min_batches: int,
) -> None:
    replay(start, [data.log("submissions", "feed_seq")], workspace, min_batches)


def _read_published(ingest: Ingest) -> DataFrame:
    """Return the published deliveries, with an ``archived`` flag marking the one archived for each post."""
    archived_df = ingest.archive.read().select(
        "feed_seq", F.lit(True).alias("archived")
    )
    published_df = ingest.journal.read().filter(F.col("outcome") == enrichment.ENRICHED)
    return published_df.join(archived_df, "feed_seq", "left").fillna(
        {"archived": False}
    )


def screen_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's screening verdict: kept as an image post, or the reason it is skipped."""
    data = Dataset(spark, data_dir)
    return (
        feed.screen_deliveries(data.deliveries(), data.taxonomy())
        .select("feed_seq", "id", "verdict")
        .distinct()
    )


SCREEN_SUBMISSIONS_SQL = (
    f"WITH {sql.DELIVERIES} SELECT feed_seq, id, verdict FROM deliveries"
)


def newest_per_class(
    spark: SparkSession, data_dir: str, quota: int = CLASS_QUOTA
) -> DataFrame:
    """Return the newest ``quota`` posts per class label as candidates for the training set."""
    data = Dataset(spark, data_dir)
    newest_df = feed.newest_per_class(
        feed.get_latest_deliveries(data.deliveries()), data.taxonomy(), quota
    )
    return newest_df.select(
        "label",
        "rank_no",
        "id",
        "subreddit",
        finite_or_null(F.col("created_utc")).alias("created_utc"),
    )


NEWEST_PER_CLASS_SQL = f"""
WITH {sql.DELIVERIES}
SELECT label, CAST(row_number() OVER (
           PARTITION BY label ORDER BY {sql.finite('created_utc')} DESC NULLS LAST, id) AS INTEGER) AS rank_no,
       id, subreddit, {sql.finite('created_utc')} AS created_utc
FROM feed_posts WHERE label IS NOT NULL QUALIFY rank_no <= {CLASS_QUOTA}
"""


def new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed posts that are not yet archived."""
    data = Dataset(spark, data_dir)
    unarchived_df = feed.new_posts(data.deliveries(), data.table("archive_posts"))
    return unarchived_df.select(
        "id", "feed_seq", "title", "url", "score", "n_deliveries"
    )


NEW_POSTS_SQL = f"""
WITH {sql.DELIVERIES}
SELECT id, feed_seq, title, url, score, n_deliveries
FROM feed_posts JOIN (SELECT id, count(*) AS n_deliveries FROM deliveries GROUP BY id) USING (id)
WHERE id NOT IN (SELECT id FROM archive_posts)
"""


def subscription_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscription string and distinct post count for each class label."""
    data = Dataset(spark, data_dir)
    return feed.subscription_lists(data.table("communities"), data.deliveries())


SUBSCRIPTION_LISTS_SQL = f"""
WITH {sql.DELIVERIES}
SELECT label, string_agg(subreddit, '+' ORDER BY list_pos, subreddit) AS subscription, count(*) AS n_communities,
       (SELECT count(DISTINCT id) FROM deliveries d WHERE d.label = c.label) AS n_posts
FROM communities c GROUP BY label
"""


def reconcile_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's image posts that are missing from the archive or the topic and need to be resent."""
    data = Dataset(spark, data_dir)
    published_df = decode_messages(
        data.spread_table("post_messages"), schemas.struct(id=schemas.STRING)
    )
    return feed.reconcile_posts(
        feed.screen_deliveries(data.deliveries(), data.taxonomy()),
        data.table("archive_posts"),
        published_df,
    )


RECONCILE_POSTS_SQL = f"""
WITH {sql.DELIVERIES}, {sql.MESSAGES}
SELECT * FROM (
    SELECT id, count(*) AS n_deliveries, (SELECT count(*) FROM archive_posts a WHERE a.id = d.id) AS n_archived,
           (SELECT count(*) FROM decoded m WHERE m.id = d.id) AS n_published
    FROM deliveries d WHERE verdict = 'keep' GROUP BY id)
WHERE n_archived = 0 OR n_published = 0
"""


def missing_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image posts whose file is missing from the image store."""
    data = Dataset(spark, data_dir)
    missing_df = assets.missing_assets(
        feed.get_image_posts(_load_screened_posts(data)), data.table("image_files")
    )
    return missing_df.select("id", "url", "img_filename")


MISSING_ASSETS_SQL = f"""
WITH {sql.DELIVERIES}
SELECT id, url, img_filename FROM feed_posts
WHERE verdict = 'keep' AND url IS NOT NULL AND img_filename NOT IN (SELECT file_name FROM image_files)
"""


def fetch_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch missing files into the image store and return the outcome of each attempt."""
    data = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "fetch")
    attempts_table = Table(spark, f"{workspace}/attempts")
    return enrichment.fetch_assets(
        _load_screened_posts(data),
        _create_fetcher(data),
        _create_workspace_store(data, workspace),
        attempts_table,
    )


def enrich_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image post's OCR text and caption, or the reason enrichment failed."""
    data = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "enrich")
    enricher = Enricher(
        _create_fetcher(data),
        _READ_AND_CAPTION,
        _create_workspace_store(data, workspace),
        read_only=True,
    )
    enriched_df = enrichment.enrich_posts(
        _load_screened_posts(data), enricher, Table(spark, f"{workspace}/posts")
    )
    return enriched_df.select(
        "id", "img_filename", "outcome", "ocr_text", "caption_text"
    )


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each community's posts by final ingestion stage to show where they drop out."""
    data = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "funnel")
    store = _create_workspace_store(data, workspace)
    funnel_table = Table(spark, f"{workspace}/funnel")
    return enrichment.ingest_funnel(
        _load_screened_posts(data),
        data.table("archive_posts"),
        _create_fetcher(data),
        store,
        funnel_table,
    )


INGEST_FUNNEL_SQL = f"""
WITH {sql.DELIVERIES},
sourced AS (
    SELECT p.*, coalesce(f.content, r.content) AS bytes FROM feed_posts p
    LEFT JOIN image_files f ON f.file_name = p.img_filename
    LEFT JOIN remote_assets r ON r.url = p.url AND r.http_status = 200)
SELECT *, count(*) AS n_posts, count(*) / sum(count(*)) OVER (PARTITION BY subreddit) AS share
FROM (SELECT coalesce(subreddit, '') AS subreddit,
             CASE WHEN verdict <> 'keep' THEN verdict WHEN id IN (SELECT id FROM archive_posts) THEN 'already_archived'
                  WHEN bytes IS NULL THEN 'fetch_failed' WHEN {sql.image_format('bytes')} IS NULL THEN 'not_image'
                  ELSE 'enriched' END AS stage
      FROM sourced)
GROUP BY subreddit, stage
"""


def build_dataset(
    spark: SparkSession, data_dir: str, count: int = training_set.DEFAULT_DATASET_SIZE
) -> DataFrame:
    """Collect ``count`` new posts into a copy of the archive and return the appended rows."""
    data = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "dataset")
    appended_df = training_set.build_dataset(
        data.deliveries(),
        count,
        data.taxonomy(),
        _create_enricher_with_store(data, workspace),
        _create_workspace_archive(data, workspace),
        Table(spark, f"{workspace}/skipped"),
    )
    return appended_df.select(*schemas.ARCHIVE.names)


def ingest_stream(
    spark: SparkSession, data_dir: str, min_batches: int = MIN_BATCHES
) -> DataFrame:
    """Stream the feed and return the published deliveries, flagging those appended to a copy of the archive."""
    data = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "ingest")
    ingest = _create_ingest(
        data,
        workspace,
        _create_enricher_with_store(data, workspace),
        archive=_create_workspace_archive(data, workspace),
    )
    _replay_feed(data, ingest.start, workspace, min_batches)
    return _read_published(ingest).select(
        "feed_seq",
        "id",
        "score",
        F.col("url").alias("img_url"),
        "img_filename",
        "ocr_text",
        "caption_text",
        "archived",
    )


def ingest_inline_stream(
    spark: SparkSession, data_dir: str, min_batches: int = MIN_BATCHES
) -> DataFrame:
    """Stream the feed and return the deliveries published with an inline image payload."""
    data = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "ingest-inline")
    enricher = _create_enricher_with_store(data, workspace, _READ_AND_PACK)
    ingest = _create_ingest(
        data,
        workspace,
        enricher,
        archive=_create_workspace_archive(data, workspace),
        inline=True,
    )
    _replay_feed(data, ingest.start, workspace, min_batches)
    size_columns = "new_width", "new_height", "payload_chars"
    return _read_published(ingest).select(
        "feed_seq", "id", "ocr_text", *size_columns, "archived"
    )


def relay_stream(
    spark: SparkSession, data_dir: str, min_batches: int = MIN_BATCHES
) -> DataFrame:
    """Stream the feed without archiving posts or storing images, and return the published messages."""
    data = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "relay")
    ingest = _create_ingest(
        data, workspace, Enricher(_create_fetcher(data), _READ_AND_CAPTION)
    )
    _replay_feed(data, ingest.start, workspace, min_batches)
    published_df = get_valid_posts(parse_messages(ingest.topic.read()))
    return published_df.select(
        F.col("source_seq").alias("feed_seq"), *schemas.MESSAGE.names
    )


def stream_first_sightings(
    spark: SparkSession, data_dir: str, min_batches: int = MIN_BATCHES
) -> DataFrame:
    """Deduplicate the feed stream, returning the first delivery of each unarchived post."""
    data = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "sightings")
    job = FirstDeliveryWriter(
        _create_workspace_archive(data, workspace),
        IndexedTable(spark, f"{workspace}/sightings"),
    )
    _replay_feed(data, job.start, workspace, min_batches)
    return job.sightings.read().select("id", "feed_seq", "fetched_at", "title", "score")


STREAM_FIRST_SIGHTINGS_SQL = f"""
SELECT id, feed_seq, {sql.to_utc('fetched_at')} AS fetched_at, title, score FROM submissions
WHERE id NOT IN (SELECT id FROM archive_posts) QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_seq) = 1
"""


def feed_to_dashboard(
    spark: SparkSession, data_dir: str, min_batches: int = MIN_BATCHES
) -> DataFrame:
    """Ingest, publish and classify the feed end to end, and return daily post counts per category."""
    data = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "system")
    ingest = _create_ingest(
        data, workspace, _create_enricher_with_store(data, workspace)
    )
    serving_table = ServingTable(spark, f"{workspace}/serving")
    classifier = Classifier(
        Table(spark, f"{workspace}/quarantine"),
        data.model(),
        ingest.taxonomy,
        serving_table,
    )
    _replay_feed(
        data, StreamingPipeline(ingest, classifier).catch_up, workspace, min_batches
    )
    return daily_topic_counts(serving_table.read())
