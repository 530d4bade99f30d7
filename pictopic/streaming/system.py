"""End-to-end streaming pipeline: ingest the feed, enrich, publish, classify and upsert into the serving table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pictopic.streaming.consumers import Classifier
from pictopic.streaming.ingest import Ingest

_POLL_INTERVAL_SECONDS = 1


@dataclass(frozen=True)
class StreamingPipeline:
    """Two streaming queries connected by the ingest topic. Each resumes independently from its own checkpoint."""

    ingest: Ingest
    classifier: Classifier

    def catch_up(self, submissions: DataFrame, checkpoint: str) -> StreamingQuery:
        """Ingest all available submissions, then start the classifier.

        The serving table is up to date once the returned query terminates.
        """
        self._start_ingest(submissions, checkpoint, None).awaitTermination()
        return self._start_classifier(checkpoint, None)

    def run(
        self, submissions: DataFrame, checkpoint: str, interval: str | None = None
    ) -> None:
        """Process the backlog or, given an ``interval``, run both queries concurrently until either stops or fails."""
        if interval is None:
            self.catch_up(submissions, checkpoint).awaitTermination()
            return
        queries = [self._start_ingest(submissions, checkpoint, interval)]
        try:
            queries.append(self._start_classifier(checkpoint, interval))
            while not any(
                query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries
            ):
                pass
        finally:
            for query in queries:
                query.stop()

    def _start_ingest(
        self, submissions: DataFrame, checkpoint: str, interval: str | None
    ) -> StreamingQuery:
        return self.ingest.start(submissions, f"{checkpoint}/ingest", interval)

    def _start_classifier(
        self, checkpoint: str, interval: str | None
    ) -> StreamingQuery:
        if not self.classifier.serving.current():
            self.classifier.serving.reset()
        return self.classifier.start(
            self.ingest.topic.stream(), f"{checkpoint}/classify", interval
        )
