"""Per-category reports: shares, engagement, and prediction quality against the weak labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictopic.functions.numbers import finite_or_null
from pictopic.functions.times import utc_day, utc_week
from pictopic.taxonomy import CATEGORIES

TOP_CATEGORIES = 5


def _filter_predicted_posts(posts: DataFrame) -> DataFrame:
    return posts.withColumnRenamed("predicted_category", "category").filter(
        F.col("category").isNotNull()
    )


def _filter_evaluable_posts(posts: DataFrame) -> DataFrame:
    return posts.filter(
        F.col("predicted_category").isNotNull()
        & F.col("ground_truth_category").isNotNull()
    )


def category_counts(posts: DataFrame) -> DataFrame:
    """Count posts per predicted category, including values outside ``CATEGORIES``."""
    return (
        _filter_predicted_posts(posts)
        .groupBy("category")
        .agg(F.count("*").alias("n_posts"))
    )


def with_shares(counts: DataFrame) -> DataFrame:
    """Add ``share``, each row's fraction of the total ``n_posts``."""
    return counts.withColumn(
        "share", F.col("n_posts") / counts.agg(F.sum("n_posts")).scalar()
    )


def category_shares(posts: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """Return the shares of the top ``k`` predicted categories, plus a null-category row for any remainder."""
    return top_category_shares(category_counts(posts), k)


def top_category_shares(counts: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """Compute ``category_shares`` from the output of ``category_counts``."""
    sort_key = F.struct((-F.col("n_posts")).alias("most_first"), "category", "n_posts")
    top_k_df = (
        counts.orderBy(sort_key)
        .limit(k)
        .agg(
            F.sort_array(F.collect_list(sort_key)).alias("slices"),
            F.sum("n_posts").alias("n_listed"),
        )
        .withColumn("n_all", counts.agg(F.sum("n_posts")).scalar())
    )
    ranked_df = top_k_df.select(
        "*", F.posexplode(F.array_append("slices", None)).alias("place", "slice")
    )
    n_posts = F.coalesce("slice.n_posts", F.col("n_all") - F.col("n_listed"))
    return ranked_df.filter(n_posts > 0).select(
        (F.col("place") + 1).alias("rank_no"),
        "slice.category",
        n_posts.alias("n_posts"),
        (n_posts / F.col("n_all")).alias("share"),
    )


def category_engagement(posts: DataFrame) -> DataFrame:
    """Aggregate scores, comment counts and upvote ratios per predicted category."""
    return (
        _filter_predicted_posts(posts)
        .groupBy("category")
        .agg(
            F.count("*").alias("n_posts"),
            F.zeroifnull(F.sum("score")).alias("total_score"),
            F.zeroifnull(F.sum("num_comments")).alias("total_comments"),
            F.avg("score").alias("mean_score"),
            F.max("score").alias("max_score"),
            F.avg(finite_or_null(F.col("upvote_ratio"))).alias("mean_upvote_ratio"),
        )
    )


def daily_topic_counts(posts: DataFrame) -> DataFrame:
    """Aggregate post count, weak-label matches and total score per creation day and predicted category."""
    dated_posts = _filter_predicted_posts(posts).filter(
        F.col("created_timestamp").isNotNull()
    )
    return dated_posts.groupBy(
        utc_day(F.col("created_timestamp")).alias("created_day"), "category"
    ).agg(
        F.count("*").alias("n_posts"),
        F.count_if(F.col("ground_truth_category") == F.col("category")).alias(
            "n_agreeing"
        ),
        F.zeroifnull(F.sum("score")).alias("total_score"),
    )


def confusion_matrix(posts: DataFrame) -> DataFrame:
    """Count posts for each (weak label, prediction) pair of the four categories, including zero counts."""
    actual = F.col("ground_truth_category")
    predicted = F.col("predicted_category")
    cells = []
    for actual_category in CATEGORIES:
        n_actual = F.count_if(actual == actual_category)
        for predicted_category in CATEGORIES:
            n_posts = F.count_if(
                (actual == actual_category) & (predicted == predicted_category)
            )
            cells.append(
                F.struct(
                    F.lit(actual_category),
                    F.lit(predicted_category),
                    n_posts,
                    F.try_divide(n_posts, n_actual),
                )
            )
    matrix = posts.filter(predicted.isin(*CATEGORIES)).agg(
        F.array(*cells).alias("cells")
    )
    return matrix.select(F.inline("cells")).toDF(
        "ground_truth_category", "predicted_category", "n_posts", "row_share"
    )


def category_precision_recall(posts: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per category. A prediction outside ``CATEGORIES`` is a false negative."""
    count_exprs = []
    for category in CATEGORIES:
        is_actual = F.col("ground_truth_category") == category
        is_predicted = F.col("predicted_category") == category
        count_exprs.append(
            F.struct(
                F.lit(category),
                F.count_if(is_actual),
                F.count_if(is_predicted),
                F.count_if(is_actual & is_predicted),
            )
        )
    totals = _filter_evaluable_posts(posts).agg(F.array(*count_exprs).alias("topics"))
    counts = totals.select(F.inline("topics")).toDF(
        "category", "n_actual", "n_predicted", "n_correct"
    )
    return counts.withColumns(
        {
            "precision_score": F.try_divide("n_correct", "n_predicted"),
            "recall_score": F.try_divide("n_correct", "n_actual"),
            "f1_score": F.try_divide(
                2 * F.col("n_correct"), F.col("n_actual") + F.col("n_predicted")
            ),
        }
    )


def weekly_community_accuracy(posts: DataFrame) -> DataFrame:
    """Compute prediction accuracy against the weak labels per subreddit and week."""
    created_at = F.col("created_timestamp")
    return (
        _filter_evaluable_posts(posts)
        .filter(created_at.isNotNull())
        .groupBy(
            F.coalesce("subreddit", F.lit("")).alias("subreddit"),
            utc_week(created_at).alias("week_start"),
        )
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if(
                F.col("predicted_category") == F.col("ground_truth_category")
            ).alias("n_correct"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n_posts"))
    )
