"""Dashboard metrics updated incrementally from a stream of serving writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pictopic import schemas
from pictopic.functions.times import from_event_time, to_event_time
from pictopic.operators.categories import category_counts, with_shares
from pictopic.operators.relational import cached
from pictopic.operators.serving import (
    ACCEPTED,
    validate_writes,
    filter_topic_posts,
    get_latest_writes,
)
from pictopic.operators.terms import Analyzer, rank_terms, term_doc_counts
from pictopic.operators.timelines import as_chart, bucket_counts
from pictopic.plans.serving import quarantine_writes
from pictopic.session import run_concurrently
from pictopic.sources.segments import listed_once
from pictopic.sources.serving import ServingTable
from pictopic.sources.tables import CounterTable, Table, sum_counts
from pictopic.streaming.runner import start_foreach_batch

MAX_PENDING_DIFFERENCES = 32
_TERM_KEYS = ["category", "term"]


@dataclass(frozen=True)
class Panel:
    """A report defined by additive post counts grouped by ``keys`` and the metrics derived from them.

    ``needed`` selects the counts required to recompute the metrics, given the latest delta and the previous metrics.
    """

    name: str
    keys: Sequence[str]
    count: Callable[[DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame]
    needed: Callable[[DataFrame, DataFrame, Table], DataFrame] = (
        lambda counts, difference, figures: counts
    )

    def difference(self, removed: DataFrame, added: DataFrame) -> DataFrame:
        """Return the count delta for the given removed and added posts."""
        removed_counts = self.count(removed)
        negated_counts = removed_counts.withColumns(
            {
                name: -F.col(name)
                for name in removed_counts.columns
                if name not in self.keys
            }
        )
        return sum_counts(negated_counts.unionByName(self.count(added)), self.keys)


SHARES = Panel("shares", ["category"], category_counts, with_shares)
TIMELINE = Panel("timeline", ["bucket_start"], bucket_counts, as_chart)


def build_word_cloud_panel(analyzer: Analyzer) -> Panel:
    """Build the panel that ranks the most frequent terms per category."""
    return Panel(
        "terms",
        _TERM_KEYS,
        lambda posts: term_doc_counts(posts, analyzer),
        rank_terms,
        _select_candidate_terms,
    )


def _select_candidate_terms(
    counts: DataFrame, difference: DataFrame, figures: Table
) -> DataFrame:
    """Return counts for the current top terms and the changed terms, or all counts if a top term decreased."""
    top_terms = figures.read().select(*_TERM_KEYS)
    if (
        difference.filter("n_posts < 0")
        .join(top_terms, _TERM_KEYS, "left_semi")
        .count()
    ):
        return counts
    return counts.join(
        top_terms.union(difference.select(*_TERM_KEYS)), _TERM_KEYS, "left_semi"
    )


@dataclass(frozen=True)
class LiveDashboard:
    """Upserts writes into the serving table and incrementally updates the panel metrics under ``folder``.

    The full table is aggregated once. Each batch then subtracts the rows it replaces and adds its
    own, so only changed posts are analysed, only count deltas are written, and late writes are never
    dropped. This job must be the table's only writer.
    """

    serving: ServingTable
    panels: Sequence[Panel]
    folder: str

    def figures(self, panel: Panel) -> Table:
        """Return the table that stores a panel's current metrics."""
        return self._table(f"{panel.name}/figures")

    def counts(self, panel: Panel) -> CounterTable:
        """Return the table that stores a panel's underlying counts."""
        spark = self.serving.spark
        schema = panel.count(schemas.empty(spark, schemas.SERVING)).schema
        return CounterTable(
            spark,
            f"{self.folder}/{panel.name}/counts",
            schemas.struct(schema),
            panel.keys,
        )

    def start(
        self, writes: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Backfill any new panels from the serving table, then start consuming a stream of serving writes."""
        for panel in self.panels:
            if not self.figures(panel).current():
                self.figures(panel).replace(
                    panel.present(
                        self.counts(panel).replace(panel.count(self.serving.read()))
                    )
                )
        return start_foreach_batch(writes, self.process, checkpoint, interval)

    def process(self, writes: DataFrame, key: str) -> None:
        """Process one micro-batch idempotently. A retry with the same key only completes unfinished writes."""
        quarantine_task = partial(
            quarantine_writes, writes, self._table("quarantine"), key
        )
        run_concurrently(
            self.serving.spark, quarantine_task, partial(self._apply, writes, key)
        )

    def _apply(self, writes: DataFrame, key: str) -> None:
        """Update the panels before the serving table, so that a retry can still read the rows to subtract."""
        with listed_once(self.serving), cached(
            get_latest_writes(writes)
        ) as latest_writes:
            removed, added = self.serving.effect_of(latest_writes)
            with cached(removed), cached(added):
                for panel in self.panels:
                    self._update(panel, panel.difference(removed, added), key)
            self.serving.upsert(latest_writes, key)

    def _update(self, panel: Panel, difference: DataFrame, key: str) -> None:
        counts = self.counts(panel)
        figures = self.figures(panel)
        with listed_once(counts, figures):
            stored_delta = counts.append(difference, key)
            if len(counts.current()) > MAX_PENDING_DIFFERENCES:
                counts.compact(panel.keys)
            figures.replace(
                panel.present(panel.needed(counts.read(), stored_delta, figures)), key
            )

    def _table(self, name: str) -> Table:
        return Table(self.serving.spark, f"{self.folder}/{name}")


HOURLY_COUNT = schemas.struct(
    bucket_start=schemas.TIMESTAMP, category=schemas.STRING, n_posts=schemas.LONG
)
HOURLY_KEYS = ("bucket_start", "category")


@dataclass(frozen=True)
class WatermarkedTimeline:
    """Writes distinct post counts per hour and category to ``counts``, using a watermark to bound state.

    A window closes once event time is ``lateness`` past its end, and later writes for it are dropped.
    Updates to a post do not retract earlier counts. ``LiveDashboard`` has neither limitation, but
    requires a serving table.
    """

    counts: CounterTable
    lateness: str = "24 hours"

    def start(
        self, writes: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming a stream of serving writes. Counts are also written for windows that are still open."""
        created_at = F.col("parsed_timestamp")
        valid_posts = filter_topic_posts(validate_writes(writes)).filter(
            (F.col("verdict") == ACCEPTED) & created_at.isNotNull()
        )
        timestamped_posts = valid_posts.withColumns(
            {"moment": to_event_time(created_at), "batch_time": F.current_timestamp()}
        )
        # Unlike streaming dropDuplicates, an aggregation combines a hot key's rows before the shuffle. It emits
        # every post in the current batch; a post is new if it appeared in no earlier batch.
        new_posts = (
            timestamped_posts.withWatermark("moment", self.lateness)
            .groupBy(F.window("moment", "1 hour").alias("hour"), "category", "id")
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
        )
        return start_foreach_batch(
            new_posts, self._count, checkpoint, interval, output_mode="update"
        )

    def _count(self, new_posts: DataFrame, key: str) -> None:
        """Append the hourly counts of new posts.

        Caching forces the batch to run even if a retry finds it already written, which Spark needs to commit its state.
        """
        grouped = new_posts.groupBy(
            from_event_time(F.col("hour.start")).alias("bucket_start"), "category"
        )
        with cached(grouped.agg(F.count("*").alias("n_posts"))) as increments:
            self.counts.append(increments, key)
