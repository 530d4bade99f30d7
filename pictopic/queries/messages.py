"""Queries that publish the archive as messages and consume the message logs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pictopic import schemas
from pictopic.imaging import stand_ins
from pictopic.operators import messages
from pictopic.operators.archive import with_weak_labels
from pictopic.operators.pictures import process_inline_images
from pictopic.plans import publishing
from pictopic.plans.training import export_model_weights
from pictopic.queries import common_sql as sql
from pictopic.queries.dataset import Dataset
from pictopic.sources.archive import Archive
from pictopic.sources.filesystem import new_workspace
from pictopic.sources.images import ImageStore
from pictopic.sources.models import ModelStore
from pictopic.sources.serving import ServingTable
from pictopic.sources.tables import Table
from pictopic.sources.topics import FolderTopic
from pictopic.streaming.consumers import (
    SCORING_LOG_SCHEMA,
    Classifier,
    InlineCaptioner,
    ScoringLog,
)
from pictopic.streaming.replay import MIN_BATCHES, replay

RETRAINED_AT = datetime(2024, 8, 15, tzinfo=timezone.utc)

_ONLY_ID = schemas.struct(id=schemas.STRING)


def publish_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each archive row and return its message, along with the fields transformed during publishing."""
    topic = FolderTopic(spark, new_workspace(spark, "topic"))
    publishing.publish_archive(
        Archive(spark, Dataset(spark, data_dir).path("archive_posts")), topic
    )
    transformed_schema = schemas.struct(
        img_url=schemas.STRING, created_utc=schemas.DOUBLE, upvote_ratio=schemas.DOUBLE
    )
    published_df = messages.parse_messages(
        topic.read(), schemas.struct(_ONLY_ID, transformed_schema)
    )
    key_value_columns = [
        F.col(name).cast("string") for name in ("msg_key", "msg_value")
    ]
    return published_df.select(
        F.col("source_seq").alias("row_no"),
        *key_value_columns,
        *transformed_schema.names,
    )


def backfill_posts(
    spark: SparkSession, data_dir: str, count: int = publishing.DEFAULT_BACKFILL_SIZE
) -> DataFrame:
    """Republish a random sample of the archive and return the decoded messages."""
    topic = FolderTopic(spark, new_workspace(spark, "topic"))
    publishing.backfill_posts(
        Archive(spark, Dataset(spark, data_dir).path("archive_posts")), topic, count
    )
    return messages.parse_messages(topic.read()).select(
        F.col("source_seq").alias("row_no"),
        F.col("msg_key").cast("string"),
        *schemas.MESSAGE.names,
    )


BACKFILL_POSTS_SQL = f"""
SELECT row_no, id AS msg_key, id, title, selftext, ocr_text, caption_text, subreddit, author, url AS img_url,
       img_filename, score, num_comments, {sql.finite('created_utc')} AS created_utc,
       {sql.finite('upvote_ratio')} AS upvote_ratio
FROM archive_posts ORDER BY md5('42:' || row_no), row_no LIMIT {publishing.DEFAULT_BACKFILL_SIZE}
"""


def backfill_inline_posts(
    spark: SparkSession, data_dir: str, count: int = publishing.DEFAULT_BACKFILL_SIZE
) -> DataFrame:
    """Republish a random archive sample with stored images inline, and report each row's outcome and size."""
    data = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "backfill-inline")
    return publishing.backfill_inline_posts(
        Archive(spark, data.path("archive_posts")),
        ImageStore(spark, data.path("image_files")),
        stand_ins.encoder,
        FolderTopic(spark, f"{workspace}/topic"),
        Table(spark, f"{workspace}/report"),
        count,
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid message into a typed post record."""
    return messages.decode_messages(
        Dataset(spark, data_dir).spread_table("post_messages")
    )


DECODE_MESSAGES_SQL = f"WITH {sql.MESSAGES} SELECT * FROM decoded"


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with their raw payloads and return the rejection reason for each."""
    parsed_df = messages.parse_messages(
        Dataset(spark, data_dir).spread_table("post_messages"), _ONLY_ID
    )
    quarantine_table = Table(spark, new_workspace(spark, "quarantine"))
    quarantined_df = quarantine_table.append(
        messages.deduplicate_by_offset(messages.get_invalid_messages(parsed_df))
    )
    return quarantined_df.select(
        *schemas.MESSAGE_POSITION, "broker_ts", "reason", "n_bytes"
    )


QUARANTINE_MESSAGES_SQL = f"""
WITH {sql.MESSAGES}
SELECT partition_no, offset_no, {sql.to_utc('broker_ts')} AS broker_ts, reason, n_bytes
FROM frames WHERE reason IS NOT NULL
"""


def decode_inline_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each message's inline image, or the reason it cannot be decoded."""
    payload_schema = schemas.struct(_ONLY_ID, image_base64=schemas.STRING)
    parsed_df = messages.parse_messages(
        Dataset(spark, data_dir).spread_table("inline_messages"), payload_schema
    )
    decoded_df = process_inline_images(
        messages.get_valid_posts(parsed_df).select(
            *schemas.MESSAGE_POSITION, *payload_schema.names
        )
    )
    return decoded_df.select(
        *schemas.MESSAGE_POSITION,
        "id",
        "status",
        "n_bytes",
        "width",
        "height",
        "n_channels",
    ).distinct()


def caption_inline_stream(
    spark: SparkSession, data_dir: str, min_batches: int = MIN_BATCHES
) -> DataFrame:
    """Stream the inline-image topic and return its posts, captioned by the stub model."""
    workspace = new_workspace(spark, "inline-captions")
    captioned_table = Table(spark, f"{workspace}/posts")
    job = InlineCaptioner(
        Table(spark, f"{workspace}/quarantine"), stand_ins.captioner, captioned_table
    )
    replay(
        job.start,
        [Dataset(spark, data_dir).log("inline_messages", "offset_no")],
        workspace,
        min_batches,
    )
    return captioned_table.read().select(
        *schemas.MESSAGE_POSITION, "id", "title", "ocr_text", "caption_text"
    )


def classify_stream(
    spark: SparkSession, data_dir: str, min_batches: int = MIN_BATCHES
) -> DataFrame:
    """Classify the message stream and return the resulting serving table."""
    data = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "classify")
    serving_table = ServingTable(spark, f"{workspace}/serving")
    job = Classifier(
        Table(spark, f"{workspace}/quarantine"),
        data.model(),
        data.taxonomy(),
        serving_table,
    )
    replay(job.start, [data.log("post_messages", "offset_no")], workspace, min_batches)
    return serving_table.read()


CLASSIFY_STREAM_SQL = f"""
WITH {sql.MESSAGES},
texts AS (
    SELECT *, {sql.ALL_TEXT} AS text FROM decoded
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY offset_no DESC, partition_no DESC) = 1),
{sql.SCORES}
SELECT id, {sql.from_epoch('created_utc')} AS created_timestamp, title, selftext, caption_text, ocr_text, score,
       CAST(upvote_ratio AS FLOAT) AS upvote_ratio, subreddit, img_url, num_comments, img_filename, predicted_category,
       coalesce(category, 'oth') AS ground_truth_category, text AS all_text
FROM texts JOIN scores USING (text) LEFT JOIN communities USING (subreddit)
"""


def checkpointed_scoring_stream(
    spark: SparkSession, data_dir: str, min_batches: int = MIN_BATCHES
) -> DataFrame:
    """Score the message stream across a checkpoint restart and return each message's logged prediction."""
    data = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "scoring-log")
    quarantine_table = Table(spark, f"{workspace}/quarantine")
    log_table = Table(spark, f"{workspace}/log", SCORING_LOG_SCHEMA)
    job = ScoringLog(quarantine_table, data.model(), model_version=1, log=log_table)
    replay(job.start, [data.log("post_messages", "offset_no")], workspace, min_batches)
    return log_table.read().select(
        *schemas.MESSAGE_POSITION, "id", "created_text", "predicted_category"
    )


CHECKPOINTED_SCORING_STREAM_SQL = f"""
WITH {sql.MESSAGES}, texts AS (SELECT *, {sql.ALL_TEXT} AS text FROM decoded), {sql.SCORES}
SELECT partition_no, offset_no, id, {sql.format_serving_time(sql.from_epoch('created_utc'))} AS created_text,
       predicted_category
FROM texts JOIN scores USING (text)
"""


def swap_model_stream(
    spark: SparkSession, data_dir: str, retrained_at: datetime = RETRAINED_AT
) -> DataFrame:
    """Stop the stream at ``retrained_at``, resume it with a retrained model and return the scoring log."""
    data = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "model-swap")
    taxonomy = data.taxonomy()
    model_store = ModelStore(spark, f"{workspace}/models")
    quarantine_table = Table(spark, f"{workspace}/quarantine")
    log_table = Table(spark, f"{workspace}/log", SCORING_LOG_SCHEMA)
    replay_source = data.log("post_messages", "broker_ts")
    swap_time = int(retrained_at.timestamp())
    boundaries = sorted({swap_time, *replay_source.even_cuts(1)})
    model_store.save_weights(data.model())
    for start_time, messages_df in zip(
        [None, *boundaries], replay_source.arrivals(boundaries, workspace)
    ):
        if start_time == swap_time:
            export_model_weights(
                with_weak_labels(data.spread_table("archive_posts"), taxonomy),
                model_store,
            )
        job = ScoringLog(quarantine_table, *model_store.load(), log_table, taxonomy)
        job.start(messages_df, f"{workspace}/checkpoint").awaitTermination()
    return log_table.read().select(
        *schemas.MESSAGE_POSITION,
        "id",
        "model_version",
        "ground_truth_category",
        "predicted_category",
    )
