"""Dashboard panel queries and other reports on ``served_posts``."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from pictopic.functions.unicode_words import unicode_words
from pictopic.operators import categories, sketches, terms, timelines
from pictopic.operators.serving import TimeRange, filter_category, filter_time_range
from pictopic.plans import dashboard
from pictopic.queries import common_sql as sql
from pictopic.queries.dataset import Dataset
from pictopic.sources.filesystem import new_workspace
from pictopic.sources.tables import Table

LISTED_PERIOD = TimeRange(
    datetime(2024, 7, 22, tzinfo=timezone.utc),
    datetime(2024, 8, 19, tzinfo=timezone.utc),
)
CHARTED_PERIOD = TimeRange(
    datetime(2024, 8, 5, 9, 30, tzinfo=timezone.utc),
    datetime(2024, 8, 19, 17, 45, tzinfo=timezone.utc),
)


def _load_served_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("served_posts")


def filter_served_posts(
    spark: SparkSession,
    data_dir: str,
    category: str = "pol",
    period: TimeRange = LISTED_PERIOD,
) -> DataFrame:
    """Return the posts matching the dashboard's category and time range filters."""
    posts = filter_time_range(
        filter_category(_load_served_posts(spark, data_dir), category), period
    )
    return posts.select(
        "id", "created_timestamp", "title", "subreddit", "score", "img_url"
    )


FILTER_SERVED_POSTS_SQL = f"""
WITH {sql.SERVED}
SELECT id, created_timestamp, title, subreddit, score, img_url FROM served
WHERE predicted_category = 'pol' AND created_timestamp >= '2024-07-22' AND created_timestamp < '2024-08-19'
"""


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of the top five predicted categories, grouping any others into one row."""
    return categories.category_shares(_load_served_posts(spark, data_dir))


CATEGORY_SHARES_SQL = """
SELECT CAST(least(place, 6) AS INTEGER) AS rank_no, CASE WHEN place <= 5 THEN value END AS category,
       CAST(sum(n) AS BIGINT) AS n_posts, sum(n) / any_value(total) AS share
FROM (SELECT predicted_category AS value, count(*) AS n, sum(n) OVER () AS total,
             row_number() OVER (ORDER BY n DESC, value) AS place
      FROM served_posts WHERE value IS NOT NULL GROUP BY value)
GROUP BY 1, 2
"""


def category_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement metrics by predicted category."""
    return categories.category_engagement(_load_served_posts(spark, data_dir))


CATEGORY_ENGAGEMENT_SQL = f"""
SELECT predicted_category AS category, count(*) AS n_posts,
       CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score,
       CAST(coalesce(sum(num_comments), 0) AS BIGINT) AS total_comments,
       avg(score) AS mean_score, max(score) AS max_score, avg({sql.finite('upvote_ratio')}) AS mean_upvote_ratio
FROM served_posts WHERE category IS NOT NULL GROUP BY category
"""


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score percentiles per category using a quantile sketch."""
    return sketches.approx_score_percentiles(_load_served_posts(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of ground-truth versus predicted categories."""
    return categories.confusion_matrix(_load_served_posts(spark, data_dir))


CONFUSION_MATRIX_SQL = """
WITH pairs AS (
    SELECT ground_truth_category, unnest(topics) AS predicted_category
    FROM (SELECT ['sport', 'ent', 'pol', 'oth'] AS topics, unnest(topics) AS ground_truth_category))
SELECT ground_truth_category, predicted_category, count(id) AS n_posts,
       n_posts / nullif(sum(n_posts) OVER (PARTITION BY ground_truth_category), 0) AS row_share
FROM pairs LEFT JOIN served_posts USING (ground_truth_category, predicted_category) GROUP BY 1, 2
"""


def category_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the served predictions against the weak labels."""
    return categories.category_precision_recall(_load_served_posts(spark, data_dir))


CATEGORY_PRECISION_RECALL_SQL = """
WITH judged AS (
    SELECT ground_truth_category AS truth, predicted_category AS guess FROM served_posts
    WHERE truth IS NOT NULL AND guess IS NOT NULL),
counts AS (
    SELECT category, (SELECT count(*) FROM judged WHERE truth = category) AS n_actual,
           (SELECT count(*) FROM judged WHERE guess = category) AS n_predicted,
           (SELECT count(*) FROM judged WHERE truth = category AND guess = category) AS n_correct
    FROM (SELECT unnest(['sport', 'ent', 'pol', 'oth']) AS category))
SELECT *, n_correct / nullif(n_predicted, 0) AS precision_score, n_correct / nullif(n_actual, 0) AS recall_score,
       2 * n_correct / nullif(n_actual + n_predicted, 0) AS f1_score
FROM counts
"""


def weekly_community_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy against the weak labels by subreddit and week. A drop signals the need to retrain."""
    return categories.weekly_community_accuracy(_load_served_posts(spark, data_dir))


WEEKLY_COMMUNITY_ACCURACY_SQL = f"""
WITH {sql.SERVED}
SELECT coalesce(subreddit, '') AS subreddit, CAST(date_trunc('week', created_timestamp) AS DATE) AS week_start,
       count(*) AS n_posts, count(*) FILTER (predicted_category = ground_truth_category) AS n_correct,
       n_correct / n_posts AS accuracy
FROM served
WHERE created_timestamp IS NOT NULL AND predicted_category IS NOT NULL AND ground_truth_category IS NOT NULL
GROUP BY 1, 2
"""


def category_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per category and hour, omitting empty hours."""
    return timelines.category_timeline(_load_served_posts(spark, data_dir))


CATEGORY_TIMELINE_SQL = f"""
WITH {sql.SERVED}
SELECT date_trunc('hour', created_timestamp) AS bucket_start, {sql.SERIES_COUNTS}
FROM served WHERE created_timestamp IS NOT NULL GROUP BY 1
"""


def filled_timeline(
    spark: SparkSession, data_dir: str, period: TimeRange = CHARTED_PERIOD
) -> DataFrame:
    """Count posts per category and hour within a period, including empty hours so that outages are visible."""
    return timelines.filled_timeline(_load_served_posts(spark, data_dir), period)


FILLED_TIMELINE_SQL = f"""
WITH {sql.SERVED}
SELECT bucket_start, {sql.SERIES_COUNTS}
FROM range(TIMESTAMP '2024-08-05 09:00', TIMESTAMP '2024-08-19 17:45', INTERVAL 1 HOUR) AS hours(bucket_start)
LEFT JOIN (SELECT * FROM served
           WHERE created_timestamp >= '2024-08-05 09:30' AND created_timestamp < '2024-08-19 17:45')
    ON bucket_start = date_trunc('hour', created_timestamp)
GROUP BY 1
"""


def auto_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the timeline panel for all posts, choosing the bucket width from their time span."""
    return timelines.auto_timeline(_load_served_posts(spark, data_dir))


AUTO_TIMELINE_SQL = f"""
WITH dated AS (SELECT epoch_us(created_timestamp) / 1e6 AS moment, predicted_category FROM served_posts),
span AS (
    SELECT min(moment) AS low, max(moment) AS high, CAST(coalesce([width FOR width IN
        [1, 5, 10, 30, 60, 300, 600, 1800, 3600, 10800, 43200, 86400, 604800, 2592000]
        IF max(moment) - min(moment) <= 100 * width][1], 31536000) AS BIGINT) AS width_seconds
    FROM dated),
slots AS (
    SELECT width_seconds, unnest(generate_series(
        CAST(floor(low / width_seconds) AS BIGINT), CAST(floor(high / width_seconds) AS BIGINT))) AS slot
    FROM span)
SELECT make_timestamp(slot * width_seconds * 1000000) AS bucket_start, {sql.SERIES_COUNTS}, width_seconds
FROM slots LEFT JOIN (SELECT *, floor(moment / (SELECT width_seconds FROM span)) AS at_slot FROM dated)
    ON slot = at_slot
GROUP BY slot, width_seconds
"""


def term_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency of each term per category."""
    data = Dataset(spark, data_dir)
    return terms.term_doc_counts(data.spread_table("served_posts"), data.analyzer())


TERM_DOC_COUNTS_SQL = f"""
WITH {sql.SERVED}, {sql.POST_TERMS}
SELECT category, term, count(*) AS n_posts FROM post_terms GROUP BY 1, 2
"""


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top 25 terms by document frequency, for the four word clouds."""
    data = Dataset(spark, data_dir)
    return terms.top_terms(data.spread_table("served_posts"), data.analyzer())


TOP_TERMS_SQL = f"WITH {sql.SERVED}, {sql.WORD_CLOUDS} SELECT * FROM clouds"


def top_unicode_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top terms using full Unicode word segmentation, which includes emoji and East Asian terms."""
    data = Dataset(spark, data_dir)
    return terms.top_terms(
        data.spread_table("served_posts"), replace(data.analyzer(), words=unicode_words)
    )


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top terms using fixed-size sketches, with count error within 1% of the category's post count."""
    data = Dataset(spark, data_dir)
    return sketches.approx_top_terms(data.spread_table("served_posts"), data.analyzer())


def other_terms_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts in each category that contain none of its top terms."""
    data = Dataset(spark, data_dir)
    posts = data.spread_table("served_posts")
    analyzer = data.analyzer()
    return terms.other_terms_bucket(posts, terms.top_terms(posts, analyzer), analyzer)


OTHER_TERMS_BUCKET_SQL = f"""
WITH {sql.SERVED}, {sql.WORD_CLOUDS}
SELECT category, count(*) AS n_posts,
       count(*) FILTER (id NOT IN (SELECT id FROM post_terms JOIN clouds USING (category, term))) AS n_other
FROM posts GROUP BY category
"""


def top_terms_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top terms separately for titles, bodies, OCR text and captions."""
    data = Dataset(spark, data_dir)
    return terms.top_terms_by_field(data.spread_table("served_posts"), data.analyzer())


TOP_TERMS_BY_FIELD_SQL = f"""
WITH found AS (
    SELECT id, predicted_category AS category, text_field, unnest({sql.words('value')}) AS term
    FROM (UNPIVOT served_posts ON title, selftext, ocr_text, caption_text INTO NAME text_field VALUE value))
SELECT category, text_field, CAST(row_number() OVER (
           PARTITION BY category, text_field ORDER BY count(DISTINCT id) DESC, term) AS INTEGER) AS rank_no,
       term, count(DISTINCT id) AS n_posts
FROM found WHERE category IN {sql.TOPICS} AND (text_field = 'title' OR term NOT IN (SELECT word FROM stop_words))
GROUP BY category, text_field, term QUALIFY rank_no <= 25
"""


def weekly_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top terms with the previous week's counts, to identify trending terms."""
    data = Dataset(spark, data_dir)
    return terms.weekly_top_terms(data.spread_table("served_posts"), data.analyzer())


WEEKLY_TOP_TERMS_SQL = f"""
WITH {sql.SERVED}, {sql.POST_TERMS},
weekly AS (
    SELECT CAST(date_trunc('week', created_timestamp) AS DATE) AS week_start, category, term, count(*) AS n_posts
    FROM post_terms WHERE created_timestamp IS NOT NULL GROUP BY 1, 2, 3)
SELECT w.week_start, w.category, CAST(row_number() OVER (
           PARTITION BY w.week_start, w.category ORDER BY w.n_posts DESC, w.term) AS INTEGER) AS rank_no,
       w.term, w.n_posts, coalesce(b.n_posts, 0) AS n_posts_before
FROM weekly w LEFT JOIN weekly b ON (b.week_start + 7, b.category, b.term) = (w.week_start, w.category, w.term)
QUALIFY rank_no <= 25
"""


def term_drilldown(spark: SparkSession, data_dir: str, term: str = "vote") -> DataFrame:
    """Count the posts containing ``term`` by day and category, for the word cloud drill-down."""
    data = Dataset(spark, data_dir)
    return terms.term_drilldown(data.table("served_posts"), data.analyzer(), term)


TERM_DRILLDOWN_SQL = f"""
WITH {sql.SERVED}, {sql.POST_TERMS}
SELECT CAST(created_timestamp AS DATE) AS created_day, category,
       count(*) FILTER (id IN (SELECT id FROM post_terms WHERE term = 'vote')) AS n_matching, count(*) AS n_posts,
       count(*) FILTER (id IN (SELECT id FROM post_terms WHERE term = 'vote')) / count(*) AS share
FROM posts WHERE created_timestamp IS NOT NULL GROUP BY 1, 2 HAVING n_matching > 0
"""


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct terms per category, by week and in total, for sizing the term index."""
    data = Dataset(spark, data_dir)
    return sketches.approx_vocabulary_growth(
        data.spread_table("served_posts"), data.analyzer()
    )


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metrics for all six dashboard panels and return them."""
    data = Dataset(spark, data_dir)
    metrics_table = Table(spark, new_workspace(spark, "dashboard"))
    return dashboard.refresh_dashboard(
        data.spread_table("served_posts"), data.analyzer(), metrics_table
    )


REFRESH_DASHBOARD_SQL = f"""
SELECT 'terms' AS panel, category, term AS item, n_posts, CAST(NULL AS DOUBLE) AS share FROM ({TOP_TERMS_SQL})
UNION ALL SELECT 'other_terms', category, '', n_other, NULL FROM ({OTHER_TERMS_BUCKET_SQL})
UNION ALL SELECT if(rank_no = 6, 'other_share', 'share'), coalesce(category, ''), '', n_posts, share
    FROM ({CATEGORY_SHARES_SQL})
UNION ALL SELECT 'timeline', unnest(['pol', 'ent', 'oth', 'sport']), strftime(bucket_start, '%Y-%m-%dT%H:%M:%SZ'),
    unnest([n_pol, n_ent, n_oth, n_sport]), NULL FROM ({AUTO_TIMELINE_SQL})
"""
