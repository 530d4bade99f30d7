"""Image streams: decode incoming image files and join them with their posts."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pictopic import schemas
from pictopic.functions.times import to_event_time
from pictopic.operators.messages import parse_messages, get_valid_posts
from pictopic.operators.pictures import ModelLoader, caption_images, to_image_schema
from pictopic.sources.files import session_for_small_files, stream_files
from pictopic.sources.large_folders import LargeFolder

_JOIN_FIELDS = schemas.struct(id=schemas.STRING, img_filename=schemas.STRING)
JOINED_SCHEMA = schemas.struct(
    schemas.struct(partition_no=schemas.INT, offset_no=schemas.LONG),
    _JOIN_FIELDS,
    caption_text=schemas.STRING,
)


def watch_image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``file_name`` and ``image`` for each new image in ``folder``, dropping non-image files."""
    if large_folder := LargeFolder.at(spark, folder):
        return to_image_schema(
            large_folder.read(large_folder.new_entries()).select("file_name", "content")
        )
    return to_image_schema(stream_files(session_for_small_files(spark), folder))


def join_posts_with_images(
    frames: DataFrame,
    files: DataFrame,
    captioner: ModelLoader,
    tolerance: timedelta = timedelta(hours=1),
    lateness: str = "1 hour",
    salts: int | None = None,
) -> DataFrame:
    """Join each message to its image's caption if the file was modified within ``tolerance`` of the message.

    Either side may arrive first. ``lateness`` is the watermark delay for both streams, and state is
    evicted once it can no longer match. Images are captioned before the join to keep image data out
    of the state store.

    The join key is salted because adaptive query execution cannot split a skewed key in streaming
    state: each file's messages are spread over ``salts`` keys, each with a copy of the caption. The
    default is one salt per three cores, enough for a file referenced by a third of the messages.
    The number of salts must not change for an existing checkpoint.
    """
    salts = salts or math.ceil(frames.sparkSession.sparkContext.defaultParallelism / 3)
    posts = (
        get_valid_posts(parse_messages(frames, _JOIN_FIELDS))
        .select(
            *schemas.MESSAGE_POSITION,
            *_JOIN_FIELDS.names,
            to_event_time(F.col("broker_ts")).alias("sent"),
        )
        .withWatermark("sent", lateness)
        .dropDuplicates([*schemas.MESSAGE_POSITION, "sent"])
        .withColumn("salt", F.pmod(F.hash(*schemas.MESSAGE_POSITION), F.lit(salts)))
    )
    captions = (
        caption_images(files.select("file_name", "modified_at", "content"), captioner)
        .select(
            "file_name",
            "caption_text",
            to_event_time(F.col("modified_at")).alias("stored"),
        )
        .withColumn("copy_no", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        .withWatermark("stored", lateness)
    )
    keys_match = (F.col("img_filename") == F.col("file_name")) & (
        F.col("salt") == F.col("copy_no")
    )
    in_time_range = (F.col("stored") >= F.col("sent") - tolerance) & (
        F.col("stored") <= F.col("sent") + tolerance
    )
    return posts.join(captions, keys_match & in_time_range).select(*JOINED_SCHEMA.names)
