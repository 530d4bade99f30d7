"""Live feed ingestion: filter and enrich deliveries, archive new posts and publish all enriched deliveries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pictopic import schemas
from pictopic.operators.feed import (
    KEEP,
    get_image_posts,
    normalize_submissions,
    screen_deliveries,
)
from pictopic.operators.relational import cached, deduplicate_wide_rows, salted_join
from pictopic.plans.enrichment import ENRICHED, Enricher
from pictopic.plans.publishing import publish_posts
from pictopic.session import run_concurrently
from pictopic.sources.archive import Archive
from pictopic.sources.filesystem import scratch_tables
from pictopic.sources.indexed import IndexedTable
from pictopic.sources.segments import listed_once
from pictopic.sources.tables import Table
from pictopic.sources.topics import Topic
from pictopic.streaming.runner import start_foreach_batch
from pictopic.taxonomy import Taxonomy

_PAYLOAD_COLUMN = "image_base64"
_PAYLOAD_DIGEST_COLUMN = "payload_digest"


class _PayloadStore:
    """Stages base64 image payloads in scratch storage so that deliveries sharing an image carry only its digest."""

    def __init__(self, materialize: Callable[[DataFrame], DataFrame]):
        self._settle = materialize
        self._waiting: list[DataFrame] = []

    def set_aside(self, images: DataFrame) -> DataFrame:
        """Stage the payloads and return the rows with a digest and ``payload_chars`` in their place."""
        metadata_columns = {
            _PAYLOAD_DIGEST_COLUMN: F.sha2(_PAYLOAD_COLUMN, 256),
            "payload_chars": F.length(_PAYLOAD_COLUMN).cast("long"),
        }
        staged = self._settle(images.withColumns(metadata_columns))
        self._waiting.append(staged.select(_PAYLOAD_DIGEST_COLUMN, _PAYLOAD_COLUMN))
        return staged.drop(_PAYLOAD_COLUMN)

    def attach(self, deliveries: DataFrame) -> DataFrame:
        """Join payloads back onto deliveries. A hot key's payload is replicated per salt, not per delivery."""
        payloads = deduplicate_wide_rows(
            reduce(DataFrame.union, self._waiting), [_PAYLOAD_DIGEST_COLUMN]
        )
        return salted_join(
            deliveries, payloads, _PAYLOAD_DIGEST_COLUMN, ["feed_seq"], "left"
        )


@dataclass(frozen=True)
class Ingest:
    """Enriches feed deliveries and publishes them as messages.

    Each batch is first written to ``journal``, a write-ahead log with one row per delivery and its
    ``outcome`` (the skip reason, if it was skipped). The archive and the topic are written from the
    journal, so after a crash they receive the same rows without downloading or reading anything again.

    With no ``archive`` and an enricher without a store, only the journal is persisted. With ``inline``,
    messages embed the image produced by the enricher's ``encode_inline`` step. They are then published
    before the journal write, so the journal only needs to store ``payload_chars``.
    """

    taxonomy: Taxonomy
    enricher: Enricher
    topic: Topic
    journal: Table
    archive: Archive | None = None
    inline: bool = False

    def start(
        self, submissions: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming a stream of raw submissions."""
        return start_foreach_batch(submissions, self.process, checkpoint, interval)

    def process(self, submissions: DataFrame, key: str) -> None:
        """Process one micro-batch idempotently. A retry with the same key only completes unfinished writes."""
        with listed_once(self.journal, self.archive, self.topic, self.enricher.store):
            committed_segment = self.journal.written(key)
            deliveries = (
                self.journal.read_segments([committed_segment])
                if committed_segment
                else self._decide(submissions, key)
            )
            write_tasks = [partial(self._archive, deliveries, key)]
            if not self.inline:
                write_tasks.append(
                    partial(self._publish, deliveries, schemas.MESSAGE, key)
                )
            run_concurrently(self.journal.spark, *write_tasks)

    def _publish(
        self, deliveries: DataFrame, message_schema: StructType, key: str
    ) -> None:
        publish_posts(
            deliveries.filter(F.col("outcome") == ENRICHED),
            "feed_seq",
            self.topic,
            message_schema,
            key,
        )

    def _archive(self, deliveries: DataFrame, key: str) -> None:
        if self.archive is not None:
            enriched = deliveries.filter(F.col("outcome") == ENRICHED)
            self.archive.add(self.archive.unseen(enriched, ["id"], ["feed_seq"]), key)

    def _decide(self, submissions: DataFrame, key: str) -> DataFrame:
        if self.inline:
            return self._send_inline(submissions, key)
        with self._entries(submissions, self.enricher) as entries:
            return self.journal.append(entries, key)

    @contextmanager
    def _entries(
        self, submissions: DataFrame, enricher: Enricher
    ) -> Iterator[DataFrame]:
        """Yield journal entries for deliveries not yet in the journal. Write them before the context exits."""
        new_deliveries = self.journal.unseen(
            normalize_submissions(submissions), ["feed_seq"]
        )
        with (
            cached(screen_deliveries(new_deliveries, self.taxonomy)) as screened,
            enricher.enrich(get_image_posts(screened)) as results,
        ):
            skipped = screened.filter(F.col("verdict") != KEEP).select(
                "feed_seq", "fetched_at", "id", F.col("verdict").alias("outcome")
            )
            # Rebalance to even out file sizes: stored, fetched and skipped deliveries come from very uneven partitions.
            yield results.unionByName(skipped, allowMissingColumns=True).hint(
                "rebalance", "feed_seq"
            )

    def _send_inline(self, submissions: DataFrame, key: str) -> DataFrame:
        is_enriched = F.col("outcome") == ENRICHED
        outcome = F.when(
            is_enriched & F.isnull(_PAYLOAD_DIGEST_COLUMN), "bad_image"
        ).otherwise(F.col("outcome"))
        with scratch_tables(self.journal.spark) as materialize:
            payload_store = _PayloadStore(materialize)
            with self._entries(
                submissions, replace(self.enricher, set_aside=payload_store.set_aside)
            ) as entries:
                staged_entries = materialize(entries.withColumn("outcome", outcome))
            self._publish(
                payload_store.attach(staged_entries.filter(is_enriched)),
                schemas.INLINE_MESSAGE,
                key,
            )
            return self.journal.append(staged_entries.drop(_PAYLOAD_DIGEST_COLUMN), key)


@dataclass(frozen=True)
class FirstDeliveryWriter:
    """Appends the first delivery of each unarchived post to ``sightings``.

    That table also serves as the deduplication state. Unlike streaming state, it never expires
    and does not have to fit on the executors.
    """

    archive: Archive
    sightings: IndexedTable

    def start(
        self, submissions: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming a stream of raw submissions, which must arrive in ``feed_seq`` order."""
        return start_foreach_batch(submissions, self.process, checkpoint, interval)

    def process(self, submissions: DataFrame, key: str) -> None:
        """Process one micro-batch, writing at most once per batch key."""
        with (
            listed_once(self.archive, self.sightings),
            cached(
                self.archive.unseen(
                    normalize_submissions(submissions), ["id"], ["feed_seq"]
                )
            ) as unarchived,
        ):
            self.sightings.append_unseen(unarchived, ["id"], key)
