"""Flattening and filtering raw feed deliveries, and reconciling them with archived and published posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictopic import schemas
from pictopic.functions.files import asset_filename
from pictopic.functions.numbers import finite_or_null
from pictopic.operators.relational import latest_per_key, top_k
from pictopic.taxonomy import Taxonomy

KEEP = "keep"


def normalize_submissions(submissions: DataFrame) -> DataFrame:
    """Flatten the subreddit and author structs to their names, and fill missing fields with typed nulls."""
    return schemas.conform_to_schema(submissions, schemas.SUBMISSION).withColumns(
        {"subreddit": F.col("subreddit.display_name"), "author": F.col("author.name")}
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each post id."""
    return latest_per_key(deliveries, ["id"], ["feed_seq"])


def filter_communities(deliveries: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Keep only deliveries from subreddits listed in the taxonomy."""
    return deliveries.filter(taxonomy.is_listed(F.col("subreddit")))


def screen_deliveries(deliveries: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Add a ``verdict``: 'keep' for an image post from a listed subreddit, otherwise the skip reason.

    Posts with a null ``post_hint`` are kept, since only the file content can confirm that they are images.
    """
    verdict = (
        F.when(F.col("id").isNull() | F.col("feed_seq").isNull(), "unidentified")
        .when(~taxonomy.is_listed(F.col("subreddit")), "unlisted")
        .when(F.col("is_self"), "self")
        .when(F.col("is_video"), "video")
        .when(F.col("post_hint") != "image", "other_hint")
        .otherwise(KEEP)
    )
    return deliveries.withColumn("verdict", verdict)


def mark_archived(screened_df: DataFrame, archived_ids: DataFrame) -> DataFrame:
    """Change the 'keep' verdict to 'already_archived' for archived posts. Both inputs must have one row per id."""
    archived_df = archived_ids.select("id", F.lit("already_archived").alias("known_as"))
    verdict = F.coalesce(F.when(F.col("verdict") == KEEP, F.col("known_as")), "verdict")
    return (
        screened_df.join(archived_df, "id", "left")
        .withColumn("verdict", verdict)
        .drop("known_as")
    )


def get_image_posts(screened_df: DataFrame) -> DataFrame:
    """Return the 'keep' rows from ``screen_deliveries``, adding the ``img_filename`` their image is stored under."""
    image_posts = screened_df.filter(F.col("verdict") == KEEP).drop(
        "verdict", "is_self", "is_video", "post_hint"
    )
    return image_posts.withColumn(
        "img_filename", asset_filename(F.col("id"), F.col("url"))
    )


def newest_per_class(posts: DataFrame, taxonomy: Taxonomy, quota: int) -> DataFrame:
    """Return the ``quota`` newest posts per label, with ``rank_no``. Null or non-finite timestamps sort last."""
    labelled_posts = filter_communities(posts, taxonomy).withColumn(
        "label", taxonomy.label(F.col("subreddit"))
    )
    return top_k(
        labelled_posts,
        ["label"],
        [finite_or_null(F.col("created_utc")).desc_nulls_last(), F.asc("id")],
        quota,
    )


def new_posts(deliveries: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the latest delivery of each post not yet in the archive, with its ``n_deliveries``.

    All three join inputs are first reduced to one row per id, so the joins reuse that partitioning.
    """
    counts = deliveries.groupBy("id").agg(
        F.count_distinct("feed_seq").alias("n_deliveries")
    )
    return get_latest_deliveries(deliveries).join(
        counts.join(archive.select("id").distinct(), "id", "left_anti"), "id"
    )


def subscription_lists(communities: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each label's subreddits as a '+'-joined subscription string, with its distinct post count."""
    taxonomy = Taxonomy.from_table(communities)
    sorted_communities = F.sort_array(F.collect_list(F.struct("list_pos", "subreddit")))
    subscriptions = communities.groupBy("label").agg(
        F.array_join(sorted_communities["subreddit"], "+").alias("subscription"),
        F.count("*").alias("n_communities"),
    )
    post_counts = (
        filter_communities(deliveries, taxonomy)
        .groupBy(taxonomy.label(F.col("subreddit")).alias("label"))
        .agg(F.count_distinct("id").alias("n_posts"))
    )
    return subscriptions.join(post_counts, "label", "left").fillna({"n_posts": 0})


def reconcile_posts(
    screened_df: DataFrame, archive: DataFrame, published_df: DataFrame
) -> DataFrame:
    """Return 'keep' posts that are missing from the archive or the decoded messages, with a count per source.

    The three sources are unioned and counted in a single aggregation, which avoids joining on skewed ids.
    """

    def tag_source(df: DataFrame, source: str) -> DataFrame:
        return df.select("id", F.lit(source).alias("source"))

    def count_source(source: str) -> Column:
        return F.count_if(F.col("source") == source).alias(f"n_{source}")

    image_deliveries = get_image_posts(screened_df).select("id", "feed_seq").distinct()
    combined_df = (
        tag_source(image_deliveries, "deliveries")
        .union(tag_source(archive, "archived"))
        .union(tag_source(published_df, "published"))
    )
    counts = combined_df.groupBy("id").agg(
        count_source("deliveries"), count_source("archived"), count_source("published")
    )
    return counts.filter(
        (F.col("n_deliveries") > 0) & (F.least("n_archived", "n_published") == 0)
    )
