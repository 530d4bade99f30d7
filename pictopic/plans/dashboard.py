"""Compute the metrics for the dashboard's six panels: four word clouds, topic shares and a timeline."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictopic import schemas
from pictopic.functions.times import format_timestamp
from pictopic.operators.categories import top_category_shares
from pictopic.operators.relational import cached, collect_small_table
from pictopic.operators.serving import ALL_TIME, TimeRange, filter_time_range
from pictopic.operators.terms import Analyzer, other_terms_bucket, top_terms
from pictopic.operators.timelines import SERIES, auto_timeline
from pictopic.session import run_concurrently
from pictopic.sources.tables import Table

FIGURE_SCHEMA = schemas.struct(
    panel=schemas.STRING,
    category=schemas.STRING,
    item=schemas.STRING,
    n_posts=schemas.LONG,
    share=schemas.DOUBLE,
)
_BUCKET_LABEL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _materialize_small_table(df: DataFrame) -> DataFrame:
    return schemas.create_small_dataframe(
        df.sparkSession, collect_small_table(df), df.schema
    )


def _compute_shares_and_time_bounds(posts_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the topic shares and the min and max creation time in a single scan."""
    micros = F.unix_micros("created_timestamp")
    by_category = posts_df.groupBy(F.col("predicted_category").alias("category"))
    summary_df = by_category.agg(
        F.count("*").alias("n_posts"),
        F.min(micros).alias("first"),
        F.max(micros).alias("last"),
    )
    with cached(summary_df):
        shares_df = _materialize_small_table(
            top_category_shares(summary_df.filter(F.isnotnull("category")))
        )
        time_bounds_df = _materialize_small_table(
            summary_df.agg(F.array(F.min("first"), F.max("last")).alias("ends"))
        )
    return shares_df, time_bounds_df.select(
        F.explode(F.transform("ends", F.timestamp_micros)).alias("created_timestamp")
    )


def build_dashboard_figures(
    serving_df: DataFrame, analyzer: Analyzer, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Return one row per dashboard metric. ``category`` and ``item`` are '' where they do not apply."""
    posts_df = filter_time_range(serving_df, time_range)
    # The top terms are bounded in size and used by two panels, so materialize them once.
    top_terms_df, (shares_df, time_bounds_df) = run_concurrently(
        serving_df.sparkSession,
        lambda: _materialize_small_table(top_terms(posts_df, analyzer)),
        lambda: _compute_shares_and_time_bounds(posts_df),
    )
    timeline_df = auto_timeline(serving_df, time_range, time_bounds_df).select(
        format_timestamp(F.col("bucket_start"), _BUCKET_LABEL_FORMAT).alias("item"),
        *(F.col(f"n_{name}").alias(name) for name in SERIES),
    )
    panels = [
        (F.lit("terms"), top_terms_df.withColumnRenamed("term", "item")),
        (
            F.lit("other_terms"),
            other_terms_bucket(posts_df, top_terms_df, analyzer).withColumn(
                "n_posts", F.col("n_other")
            ),
        ),
        (
            F.when(F.col("category").isNull(), "other_share").otherwise("share"),
            shares_df,
        ),
        (
            F.lit("timeline"),
            timeline_df.unpivot("item", list(SERIES), "category", "n_posts"),
        ),
    ]
    panel_dfs = [
        schemas.conform_to_schema(df.withColumn("panel", panel), FIGURE_SCHEMA)
        for panel, df in panels
    ]
    return reduce(DataFrame.union, panel_dfs).fillna("", ["category", "item"])


def refresh_dashboard(
    serving_df: DataFrame,
    analyzer: Analyzer,
    target: Table,
    time_range: TimeRange = ALL_TIME,
) -> DataFrame:
    """Atomically overwrite the dashboard metrics so that the panels stay consistent with each other."""
    return target.replace(build_dashboard_figures(serving_df, analyzer, time_range))
