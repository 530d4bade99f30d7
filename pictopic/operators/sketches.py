"""Approximate reports based on mergeable sketches, for tables whose vocabulary is too large to shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pictopic.operators.relational import get_shuffle_partitions
from pictopic.operators.serving import filter_topic_posts
from pictopic.operators.terms import (
    WORD_CLOUD_SIZE,
    Analyzer,
    rank_terms,
    get_weekly_topic_posts,
)

# Each topic's terms are hash-partitioned across this many frequent-items sketches.
_N_SHARDS = 64
# 2**15 HyperLogLog registers give a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15
_MAX_SALTS = 1024


def _group_salted_terms(
    posts_df: DataFrame, analyzer: Analyzer, *group_cols: str, **derived_cols: Column
) -> GroupedData:
    """Explode posts to one row per distinct term, then group by the given columns and a salt (``lane``).

    A post without terms yields one row with a null term; ``opens_post`` flags the first row of each post.
    There are few groups and many tasks, so partial sketches are merged per salt first to keep a
    single reducer from receiving a sketch from every task.
    """
    terms = F.posexplode_outer(analyzer.distinct_terms(F.col("all_text"))).alias(
        "place", "term"
    )
    salt = F.spark_partition_id() % min(_MAX_SALTS, get_shuffle_partitions(posts_df))
    terms_df = posts_df.select(*group_cols, terms).withColumns(
        {"opens_post": F.coalesce("place", F.lit(0)) == 0, "lane": salt}
    )
    return terms_df.withColumns(derived_cols).groupBy(
        *group_cols, *derived_cols, "lane"
    )


def approx_top_terms(
    posts_df: DataFrame,
    analyzer: Analyzer,
    k: int = WORD_CLOUD_SIZE,
    counters: int = 196_608,
) -> DataFrame:
    """Compute top terms per topic in bounded memory: sketches select candidates, and a second scan counts them.

    The counts are exact. Each topic uses ``counters`` entries per task regardless of vocabulary size. A term
    can be missed only if its document frequency is below 7 / ``counters`` times the topic's total term count.
    """
    topic_posts_df = filter_topic_posts(posts_df)
    sketch_size = max(k + 1, counters // _N_SHARDS)
    partial_sketches_df = _group_salted_terms(
        topic_posts_df,
        analyzer,
        "category",
        shelf=F.pmod(F.xxhash64("term"), F.lit(_N_SHARDS)),
    ).agg(
        F.expr(f"approx_top_k_accumulate(term, {sketch_size})").alias("sketch"),
        F.max("term").alias("any_term"),
    )
    # Request k + 1 items because the sketch also counts the null from posts without terms.
    frequent_terms = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {k + 1})"
    )["item"]
    # A sketch of equally rare terms may return no items, so add an arbitrary term per shard as a fallback.
    shards_df = partial_sketches_df.groupBy("category", "shelf").agg(
        F.array_append(frequent_terms, F.max("any_term")).alias("terms")
    )
    # Safe to broadcast: at most k + 2 rows per topic and shard.
    candidates_df = F.broadcast(
        shards_df.select("category", F.explode("terms").alias("term"))
    )
    terms_df = topic_posts_df.select(
        "category", F.explode(analyzer.distinct_terms(F.col("all_text"))).alias("term")
    )
    grouped_terms = terms_df.join(
        candidates_df, ["category", "term"], "left_semi"
    ).groupBy("category", "term")
    return rank_terms(grouped_terms.agg(F.count("*").alias("n_posts")), k=k)


def approx_vocabulary_growth(posts_df: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Estimate weekly and cumulative distinct term counts per topic in a single scan."""
    weekly_df = (
        _group_salted_terms(
            get_weekly_topic_posts(posts_df), analyzer, "category", "week_start"
        )
        .agg(
            F.count_if("opens_post").alias("n_posts"),
            F.hll_sketch_agg("term", _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .groupBy("category", "week_start")
        .agg(
            F.sum("n_posts").alias("n_posts"), F.hll_union_agg("sketch").alias("sketch")
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("category").orderBy("week_start")
    )
    return weekly_df.select(
        "category",
        "week_start",
        "n_posts",
        F.hll_sketch_estimate("sketch").alias("n_terms"),
        F.hll_sketch_estimate(cumulative_sketch).alias("n_terms_so_far"),
    )


def approx_score_percentiles(posts_df: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate each topic's median, 90th and 99th percentile score, with a relative rank error of ``1 / accuracy``."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx("score", list(quantiles.values()), accuracy)
    scored_df = filter_topic_posts(posts_df).filter(F.col("score").isNotNull())
    return scored_df.groupBy("category").agg(
        F.count("*").alias("n_posts"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )
