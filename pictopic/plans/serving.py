"""Loading, updating and rescoring the serving table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictopic.learning.scoring import TopicModel
from pictopic.operators.relational import with_expensive_column
from pictopic.operators.serving import get_rejected_writes, get_latest_writes
from pictopic.operators.terms import Analyzer, index_terms
from pictopic.session import run_concurrently
from pictopic.sources.filesystem import repartition_if_few_files
from pictopic.sources.serving import ServingTable
from pictopic.sources.tables import Table


def quarantine_writes(
    writes: DataFrame, quarantine: Table, key: str | None = None
) -> None:
    """Append rejected writes and their reasons to ``quarantine``, skipping those already recorded."""
    quarantine.append_unseen(get_rejected_writes(writes), ["write_seq"], key)


def apply_writes(
    writes: DataFrame, serving: ServingTable, quarantine: Table
) -> DataFrame:
    """Upsert a log of writes by id. This is idempotent, and the log can be applied in batches in any order.

    Returns the table with each post's ``merge_action``: 'inserted', 'replaced' or, if the log has
    no accepted write for it or only a stale one, 'kept'.
    """
    prior_segments = serving.current()
    run_concurrently(
        serving.spark,
        partial(quarantine_writes, writes, quarantine),
        partial(serving.upsert, get_latest_writes(writes)),
    )
    existing_ids = serving.read_segments(prior_segments).select("id")
    inserted = (
        get_latest_writes(writes)
        .select("id")
        .join(existing_ids, "id", "left_anti")
        .withColumn("is_new", F.lit(True))
    )
    in_new_segment = F.col("version_segment") > max(
        (segment.number for segment in prior_segments), default=0
    )
    action = (
        F.when(F.col("is_new"), "inserted")
        .when(in_new_segment, "replaced")
        .otherwise("kept")
    )
    merged = serving.read_versioned().join(inserted, "id", "left")
    return merged.withColumn("merge_action", action).drop("is_new", *serving.VERSION)


def rebuild_serving_table(
    writes: DataFrame, serving: ServingTable, quarantine: Table
) -> DataFrame:
    """Truncate the serving table, reload it from the write log, and return its contents.

    A mirror receives the new rows, but must be truncated separately.
    """
    quarantine_writes(writes, quarantine)
    serving.reset()
    stored = serving.replace(get_latest_writes(writes))
    if serving.mirror:
        serving.mirror(stored)
    return serving.read()


def rescore_served_posts(serving: ServingTable, model: TopicModel) -> DataFrame:
    """Reclassify every served post, and upsert only those whose topic ``changed``.

    An updated row keeps its version, so any later message still replaces it. Returns each post's
    previous and new category.
    """
    posts = serving.read_versioned().withColumnRenamed(
        "predicted_category", "previous_category"
    )
    previous = F.col("previous_category")
    predicted = F.col("predicted_category")
    scored = with_expensive_column(
        model.score_posts(repartition_if_few_files(posts)),
        "predicted_category",
        predicted,
    )
    updated = serving.upsert(scored.filter(~predicted.eqNullSafe(previous)))
    comparison = posts.select("id", previous).join(
        updated.select("id", predicted), "id", "left"
    )
    category = F.coalesce(predicted, previous).alias("predicted_category")
    return comparison.select(
        "id", previous, category, predicted.isNotNull().alias("changed")
    )


def build_term_index(posts: DataFrame, analyzer: Analyzer, index: Table) -> DataFrame:
    """Write the term index with each file sorted by term, so that lookups can skip most Parquet pages."""
    return index.replace(index_terms(posts, analyzer).sortWithinPartitions("term"))
