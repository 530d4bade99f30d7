"""Queries that maintain the serving table, index its text, and stream its write log."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pictopic.functions.unicode_words import unicode_words
from pictopic.operators import terms
from pictopic.operators.serving import validate_writes
from pictopic.plans import serving
from pictopic.queries import common_sql as sql
from pictopic.queries.dataset import Dataset
from pictopic.sources.filesystem import new_workspace
from pictopic.sources.serving import (
    ServingTable,
    export_to_search_index,
    search_documents,
)
from pictopic.sources.tables import CounterTable, Table
from pictopic.streaming import live_reports
from pictopic.streaming.replay import MIN_BATCHES, replay, create_backfill_session

_FIELD_VALUES = """
UNPIVOT served_posts ON title, selftext, ocr_text, caption_text, all_text INTO NAME text_field VALUE value"""
_SERVED_AFTER_WRITES = f"""{sql.LATEST_WRITES},
served AS (
    SELECT * FROM last_writes UNION ALL BY NAME
    SELECT * REPLACE ({sql.to_utc('created_timestamp')} AS created_timestamp) FROM served_posts
    WHERE id NOT IN (SELECT id FROM last_writes))"""


def _create_workspace_serving_table(data: Dataset, workspace: str) -> ServingTable:
    return ServingTable(
        data.spark, f"{workspace}/serving", base=data.path("served_posts")
    )


def parse_serving_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed creation timestamp and validation result of each serving table write."""
    validated_writes = validate_writes(Dataset(spark, data_dir).table("serving_writes"))
    return validated_writes.select(
        "write_seq", "id", "parsed_timestamp", "verdict"
    ).distinct()


PARSE_SERVING_TIMESTAMPS_SQL = f"""
WITH {sql.VALIDATED_WRITES} SELECT write_seq, id, parsed_timestamp, verdict FROM checked_writes
"""


def rebuild_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the serving table from the write log."""
    workspace = new_workspace(spark, "rebuild")
    table = ServingTable(spark, f"{workspace}/serving")
    writes = Dataset(spark, data_dir).table("serving_writes")
    return serving.rebuild_serving_table(
        writes, table, Table(spark, f"{workspace}/quarantine")
    )


REBUILD_SERVING_TABLE_SQL = f"WITH {sql.LATEST_WRITES} SELECT * FROM last_writes"


def upsert_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the write log into a copy of the serving table and return each post with its merge action."""
    data = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "upsert")
    table = _create_workspace_serving_table(data, workspace)
    return serving.apply_writes(
        data.table("serving_writes"), table, Table(spark, f"{workspace}/quarantine")
    )


UPSERT_SERVING_TABLE_SQL = f"""
WITH {_SERVED_AFTER_WRITES}
SELECT *, CASE WHEN id NOT IN (SELECT id FROM served_posts) THEN 'inserted'
               WHEN id IN (SELECT id FROM last_writes) THEN 'replaced' ELSE 'kept' END AS merge_action
FROM served
"""


def rescore_served_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore a copy of the serving table with the saved model and return each post's old and new category."""
    data = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "rescore")
    return serving.rescore_served_posts(
        _create_workspace_serving_table(data, workspace), data.model()
    )


RESCORE_SERVED_POSTS_SQL = f"""
WITH texts AS (SELECT id, predicted_category AS previous_category, coalesce(all_text, '') AS text FROM served_posts),
{sql.SCORES}
SELECT id, previous_category, predicted_category, predicted_category IS DISTINCT FROM previous_category AS changed
FROM texts JOIN scores USING (text)
"""


def export_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the served posts as search index documents in JSON files and read them back."""
    posts = Dataset(spark, data_dir).spread_table("served_posts")
    export_dir = new_workspace(spark, "search-documents")
    export_to_search_index(posts, export_dir, connector="json")
    return spark.read.schema(search_documents(posts).schema).json(export_dir)


EXPORT_SEARCH_DOCUMENTS_SQL = f"""
WITH {sql.SERVED}
SELECT * REPLACE (strftime(created_timestamp, '%Y-%m-%dT%H:%M:%S.%g+0000') AS created_timestamp,
                  {sql.finite('upvote_ratio')} AS upvote_ratio)
FROM served
"""


def index_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the term index for the five text fields of the served posts."""
    data = Dataset(spark, data_dir)
    index_table = Table(spark, new_workspace(spark, "index"))
    return serving.build_term_index(
        data.spread_table("served_posts"), data.analyzer(), index_table
    )


INDEX_TERMS_SQL = f"""
SELECT id, text_field, term, CAST(count(*) AS INTEGER) AS n_occurrences
FROM (SELECT id, text_field, unnest({sql.words('value')}) AS term FROM ({_FIELD_VALUES}))
WHERE text_field = 'title' OR term NOT IN (SELECT word FROM stop_words) GROUP BY 1, 2, 3
"""


def segment_unicode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the term index using full Unicode word segmentation, which includes emoji and East Asian terms."""
    data = Dataset(spark, data_dir)
    return terms.index_terms(
        data.spread_table("served_posts"), replace(data.analyzer(), words=unicode_words)
    )


def keyword_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per exact field value, to identify boilerplate titles and duplicate captions."""
    return terms.keyword_value_counts(Dataset(spark, data_dir).table("served_posts"))


KEYWORD_VALUE_COUNTS_SQL = f"""
SELECT text_field, value AS keyword, count(*) AS n_posts FROM ({_FIELD_VALUES}) WHERE length(value) <= 256 GROUP BY 1, 2
"""


def _run_live_panel(
    data: Dataset, panel: live_reports.Panel, min_batches: int
) -> DataFrame:
    workspace = new_workspace(data.spark, f"live-{panel.name}")
    dashboard = live_reports.LiveDashboard(
        _create_workspace_serving_table(data, workspace),
        [panel],
        f"{workspace}/dashboard",
    )
    replay(
        dashboard.start,
        [data.log("serving_writes", "write_seq")],
        workspace,
        min_batches,
    )
    return dashboard.figures(panel).read()


def stream_category_shares(
    spark: SparkSession, data_dir: str, min_batches: int = MIN_BATCHES
) -> DataFrame:
    """Replay the write log as a stream and return the updated category shares."""
    return _run_live_panel(Dataset(spark, data_dir), live_reports.SHARES, min_batches)


STREAM_CATEGORY_SHARES_SQL = f"""
WITH {_SERVED_AFTER_WRITES}
SELECT predicted_category AS category, count(*) AS n_posts, n_posts / sum(n_posts) OVER () AS share
FROM served WHERE category IS NOT NULL GROUP BY category
"""


def stream_top_terms(
    spark: SparkSession, data_dir: str, min_batches: int = MIN_BATCHES
) -> DataFrame:
    """Replay the write log as a stream and return the updated top terms."""
    data = Dataset(spark, data_dir)
    return _run_live_panel(
        data, live_reports.build_word_cloud_panel(data.analyzer()), min_batches
    )


STREAM_TOP_TERMS_SQL = (
    f"WITH {_SERVED_AFTER_WRITES}, {sql.WORD_CLOUDS} SELECT * FROM clouds"
)


def stream_category_timeline(
    spark: SparkSession, data_dir: str, min_batches: int = MIN_BATCHES
) -> DataFrame:
    """Replay the write log as a stream and return the updated hourly timeline."""
    return _run_live_panel(Dataset(spark, data_dir), live_reports.TIMELINE, min_batches)


STREAM_CATEGORY_TIMELINE_SQL = f"""
WITH {_SERVED_AFTER_WRITES}
SELECT date_trunc('hour', created_timestamp) AS bucket_start, {sql.SERIES_COUNTS}
FROM served WHERE created_timestamp IS NOT NULL GROUP BY 1
"""


def watermarked_timeline(
    spark: SparkSession, data_dir: str, min_batches: int = MIN_BATCHES
) -> DataFrame:
    """Compute hourly post counts from the write stream, using a one-day watermark."""
    workspace = new_workspace(spark, "hourly")
    counts_table = CounterTable(
        spark,
        f"{workspace}/counts",
        live_reports.HOURLY_COUNT,
        live_reports.HOURLY_KEYS,
    )
    writes = Dataset(create_backfill_session(spark), data_dir).log(
        "serving_writes", "write_seq"
    )
    replay(
        live_reports.WatermarkedTimeline(counts_table).start,
        [writes],
        workspace,
        min_batches,
    )
    return counts_table.read()
