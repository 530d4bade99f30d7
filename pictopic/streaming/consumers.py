"""Topic consumers that classify posts, log predictions and caption inline images."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pictopic import schemas
from pictopic.functions.text import all_text
from pictopic.learning.scoring import TopicModel
from pictopic.operators.archive import with_creation_time
from pictopic.operators.messages import (
    get_invalid_messages,
    parse_messages,
    get_valid_posts,
)
from pictopic.operators.pictures import ModelLoader, caption, process_inline_images
from pictopic.operators.relational import cached, latest_per_key
from pictopic.session import run_concurrently
from pictopic.sources.segments import listed_once
from pictopic.sources.serving import ServingTable
from pictopic.sources.tables import Table
from pictopic.streaming.runner import start_foreach_batch
from pictopic.taxonomy import Taxonomy

SCORING_LOG_SCHEMA = schemas.struct(
    partition_no=schemas.INT,
    offset_no=schemas.LONG,
    id=schemas.STRING,
    created_text=schemas.STRING,
    model_version=schemas.INT,
    ground_truth_category=schemas.STRING,
    predicted_category=schemas.STRING,
)


def classify_posts(
    posts: DataFrame, model: TopicModel, taxonomy: Taxonomy | None
) -> DataFrame:
    """Add ``all_text``, the creation time, and the predicted and ground-truth categories.

    The ground truth is derived from the subreddit, and is null if no taxonomy is given.
    """
    prepared = with_creation_time(posts).withColumn("all_text", all_text())
    ground_truth = (
        taxonomy.category(F.col("subreddit"))
        if taxonomy
        else F.lit(None).cast("string")
    )
    return model.score_posts(prepared).withColumn("ground_truth_category", ground_truth)


@dataclass(frozen=True)
class Consumer(ABC):
    """Base consumer that parses each batch once, quarantines invalid messages and passes the rest to ``consume``."""

    FIELDS: ClassVar[StructType] = schemas.MESSAGE

    quarantine: Table

    def start(
        self, frames: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming a stream of message frames."""
        return start_foreach_batch(frames, self.process, checkpoint, interval)

    def process(self, frames: DataFrame, key: str) -> None:
        """Process one micro-batch idempotently. A retry with the same key only completes unfinished writes."""
        rejected_bytes = F.when(F.col("reason").isNotNull(), F.col("msg_value"))
        messages = parse_messages(frames, self.FIELDS).withColumn(
            "msg_value", rejected_bytes
        )
        with listed_once(self.quarantine), cached(messages) as parsed:
            run_concurrently(
                frames.sparkSession,
                lambda: self.quarantine.append_unseen(
                    get_invalid_messages(parsed), schemas.MESSAGE_POSITION, key
                ),
                lambda: self.consume(get_valid_posts(parsed), key),
            )

    @abstractmethod
    def consume(self, posts: DataFrame, key: str) -> None:
        """Write the output for a batch's valid posts, which may include duplicates from redelivery."""


@dataclass(frozen=True)
class Classifier(Consumer):
    """Upserts one classified row per post into the serving table. Late messages are never dropped."""

    model: TopicModel
    taxonomy: Taxonomy
    serving: ServingTable

    def consume(self, posts: DataFrame, key: str) -> None:
        """Score and upsert only the latest message per post, since it fully replaces earlier ones."""
        versioned = posts.withColumnsRenamed(
            {"offset_no": "version_seq", "partition_no": "version_tie"}
        )
        latest_posts = latest_per_key(versioned, ["id"], ["version_seq", "version_tie"])
        with listed_once(self.serving):
            self.serving.upsert(
                classify_posts(latest_posts, self.model, self.taxonomy), key
            )


@dataclass(frozen=True)
class ScoringLog(Consumer):
    """Appends each message's predicted category and the model version to ``log`` exactly once."""

    model: TopicModel
    model_version: int
    log: Table
    taxonomy: Taxonomy | None = None

    def consume(self, posts: DataFrame, key: str) -> None:
        """Score and log messages. Scoring before deduplication avoids shuffling the post text."""
        scored = classify_posts(posts, self.model, self.taxonomy).withColumn(
            "model_version", F.lit(self.model_version)
        )
        self.log.append_unseen(
            scored.select(*SCORING_LOG_SCHEMA.names), schemas.MESSAGE_POSITION, key
        )


@dataclass(frozen=True)
class InlineCaptioner(Consumer):
    """Appends each message's post to ``captioned``, replacing its inline image with a caption."""

    FIELDS: ClassVar[StructType] = schemas.INLINE_MESSAGE

    captioner: ModelLoader
    captioned: Table

    def consume(self, posts: DataFrame, key: str) -> None:
        """Caption new posts. Those with an unreadable image are kept, with a null caption and their ``status``."""
        new_posts = self.captioned.unseen(posts, schemas.MESSAGE_POSITION)
        self.captioned.append(
            process_inline_images(new_posts, caption(self.captioner)), key
        )
