"""Building a training set with an equal quota of recent posts per topic."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictopic.operators.feed import (
    KEEP,
    get_image_posts,
    get_latest_deliveries,
    mark_archived,
    newest_per_class,
    screen_deliveries,
)
from pictopic.operators.relational import build_key_filter, deduplicate_wide_rows
from pictopic.plans.enrichment import ENRICHED, Enricher
from pictopic.sources.archive import Archive
from pictopic.sources.filesystem import scratch_tables
from pictopic.sources.tables import Table
from pictopic.taxonomy import CATEGORIES, Taxonomy

DEFAULT_DATASET_SIZE = 500


def build_dataset(
    deliveries: DataFrame,
    count: int,
    taxonomy: Taxonomy,
    enricher: Enricher,
    archive: Archive,
    skipped: Table,
    screen_first: bool = False,
) -> DataFrame:
    """Archive the new image posts among the ``count`` most recent posts, and return the appended rows.

    The count is split equally among the topics before screening. Posts that are filtered out afterwards
    are not replaced; they are written to ``skipped`` with their ``reason``. With ``screen_first`` only
    unarchived image posts are ranked, which keeps the classes more balanced.
    """
    if count < len(CATEGORIES):
        raise ValueError(
            f"Ask for at least {len(CATEGORIES)} posts, one for each topic, not {count}."
        )
    quota = math.ceil(count / len(CATEGORIES))
    candidates = get_latest_deliveries(deliveries)
    archived_ids = archive.read().select("id").distinct()
    if screen_first:
        candidates = get_image_posts(
            mark_archived(screen_deliveries(candidates, taxonomy), archived_ids)
        )
    with scratch_tables(deliveries.sparkSession) as materialize:
        # Ranking needs only four narrow columns; the text columns are read afterwards, for the selected rows only.
        selected_keys = materialize(
            newest_per_class(candidates, taxonomy, quota).select("id", "feed_seq")
        )
        screened = screen_deliveries(
            deduplicate_wide_rows(
                build_key_filter(selected_keys, ["feed_seq"])(deliveries), ["feed_seq"]
            ),
            taxonomy,
        )
        posts = materialize(
            mark_archived(
                screened, build_key_filter(selected_keys, ["id"])(archived_ids)
            )
        )
        with enricher.enrich(get_image_posts(posts)) as lazy_results:
            results = materialize(lazy_results)
        filtered_out = posts.filter(F.col("verdict") != KEEP).select(
            "id", "feed_seq", F.col("verdict").alias("reason")
        )
        skipped.append(
            filtered_out.union(
                results.filter(F.col("outcome") != ENRICHED).select(
                    "id", "feed_seq", "outcome"
                )
            )
        )
        return archive.add(results.filter(F.col("outcome") == ENRICHED))
