"""Evaluation metrics and feature importance for the topic classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictopic.functions.text import all_text
from pictopic.learning.features import (
    MODEL_TEXT,
    TOKEN_COUNTS,
    TOKENS,
    build_hashing_tf,
    build_tokenizer,
)
from pictopic.learning.scoring import WEIGHT_COLUMNS, TopicModel
from pictopic.operators.archive import fill_missing_text
from pictopic.operators.relational import top_k, with_expensive_column
from pictopic.taxonomy import CATEGORIES

TOP_TOKENS = 25


def accuracy(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the accuracy and error rate of ``prediction`` against ``label``, overall or per group."""
    counts = predictions.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
    )
    accuracy_col = F.try_divide("n_correct", "n_rows")
    return counts.withColumns(
        {"accuracy": accuracy_col, "error_rate": 1 - accuracy_col}
    )


def train_serve_skew(posts: DataFrame, model: TopicModel) -> DataFrame:
    """Return posts whose predicted topic differs between training and serving preprocessing.

    Serving skips a null body, while training fills it with an empty string, which adds an empty token.
    """

    def with_predicted_topic(df: DataFrame, output_col: str) -> DataFrame:
        return with_expensive_column(
            model.score(df, all_text()), output_col, F.col("predicted_category")
        )

    serving_df = with_predicted_topic(
        posts.filter(F.col("selftext").isNull()), "serving_category"
    )
    comparison_df = with_predicted_topic(
        fill_missing_text(serving_df), "training_category"
    )
    return comparison_df.filter(F.col("serving_category") != F.col("training_category"))


def top_model_tokens(
    posts: DataFrame, model: TopicModel, k: int = TOP_TOKENS
) -> DataFrame:
    """Return the ``k`` tokens that contribute most to each topic's margin across all posts.

    Feature hashing is not invertible, so the posts' tokens are counted and hashed to map weights back to tokens.
    """
    tokens = (
        build_tokenizer()
        .transform(posts.select(all_text().alias(MODEL_TEXT)))
        .select(F.explode(TOKENS).alias("token"))
    )
    counts = (
        tokens.filter(F.col("token") != "")
        .groupBy("token")
        .agg(F.count("*").alias("n_occurrences"))
    )
    hashed = build_hashing_tf().transform(counts.withColumn(TOKENS, F.array("token")))
    bucket_no = F.explode(F.unwrap_udt(TOKEN_COUNTS)["indices"]).alias("bucket_no")
    # Safe to broadcast: a model has at most one row per bucket, regardless of the training set size.
    weights = F.broadcast(model.to_table(posts.sparkSession))
    weighted = hashed.select("token", "n_occurrences", bucket_no).join(
        weights, "bucket_no"
    )
    tfidf = F.col("n_occurrences") * F.col("idf")
    topic_structs = [
        F.struct(
            F.lit(category).alias("category"),
            (tfidf * F.col(weight_col)).alias("contribution"),
        )
        for category, weight_col in zip(CATEGORIES, WEIGHT_COLUMNS)
    ]
    contributions = weighted.select(
        "token", "bucket_no", "n_occurrences", F.inline(F.array(*topic_structs))
    )
    ranked = top_k(
        contributions.filter(F.col("contribution") > 0),
        ["category"],
        [F.desc("contribution"), F.asc("token")],
        k,
    )
    return ranked.select(
        "category", "rank_no", "token", "bucket_no", "n_occurrences", "contribution"
    )
