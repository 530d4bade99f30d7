"""Labelling, cleaning, sampling and profiling archived posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from pictopic import schemas
from pictopic.functions.numbers import DEFAULT_SEED, finite_or_null, seeded_hash
from pictopic.functions.times import epoch_to_timestamp, format_timestamp, utc_day
from pictopic.taxonomy import Taxonomy, category_name

SPARE_CANDIDATES = 100


def with_weak_labels(posts: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Add ``label``, ``category`` and ``is_listed`` by looking up the subreddit in the taxonomy."""
    subreddit = F.col("subreddit")
    label = taxonomy.label(subreddit)
    return posts.withColumns(
        {
            "label": label,
            "category": category_name(label),
            "is_listed": taxonomy.is_listed(subreddit),
        }
    )


def with_creation_time(posts: DataFrame) -> DataFrame:
    """Add ``created_timestamp`` and its formatted string ``created_text``, both derived from ``created_utc``."""
    created_at = epoch_to_timestamp(F.col("created_utc"))
    return posts.withColumns(
        {"created_timestamp": created_at, "created_text": format_timestamp(created_at)}
    )


def fill_missing_text(posts: DataFrame) -> DataFrame:
    """Replace null ``selftext`` with an empty string, since most image posts have no body."""
    return posts.fillna({"selftext": ""})


def drop_incomplete_posts(posts: DataFrame) -> DataFrame:
    """Drop posts with a null or NaN in any archive column other than ``selftext``."""
    return fill_missing_text(posts).dropna(subset=schemas.ARCHIVE.names)


def sample_posts(archive: DataFrame, count: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample ``count`` rows without replacement, deterministically for a given seed.

    Hashes are uniform, so two thresholds accept or reject all rows except a narrow band around the cutoff,
    and only that band is sorted in a single task. Falls back to sorting all rows if the cutoff is outside it.
    """
    digest = seeded_hash(F.col("row_no"), seed)
    n_rows = archive.count()
    if count >= n_rows:
        return archive

    def is_below_threshold(rank: float) -> Column:
        return (
            digest < f"{int(max(rank, 0) / n_rows * 16**16):016x}"
            if rank < n_rows
            else F.lit(True)
        )

    margin = 6 * count**0.5 + SPARE_CANDIDATES
    is_accepted = is_below_threshold(count - margin)
    is_candidate = is_below_threshold(count + margin)
    n_accepted, n_candidates = archive.agg(
        F.count_if(is_accepted), F.count_if(is_candidate)
    ).first()
    if not n_accepted <= count <= n_candidates:
        return archive.orderBy(digest, "row_no").limit(count)
    return archive.filter(is_accepted).union(
        archive.filter(is_candidate & ~is_accepted)
        .orderBy(digest, "row_no")
        .limit(count - n_accepted)
    )


def deduplicate_posts(archive: DataFrame) -> DataFrame:
    """Keep the earliest archived row for each post id, adding ``n_copies`` and ``created_day``."""
    first_row = F.min_by(F.struct(*archive.drop("id").columns), "row_no").alias("first")
    posts = (
        archive.groupBy("id")
        .agg(first_row, F.count("*").alias("n_copies"))
        .select("id", "first.*", "n_copies")
    )
    return posts.withColumn(
        "created_day", utc_day(epoch_to_timestamp(F.col("created_utc")))
    )


def profile_archive(archive: DataFrame) -> DataFrame:
    """Count null and unusable values per archive column, and flag whether the column is valid for training."""
    column_stats = archive.agg(
        F.array(*map(_profile_column, schemas.ARCHIVE)).alias("columns")
    )
    profile = column_stats.select(F.inline("columns"))
    return profile.withColumn("passes", ~F.col("is_required") | (F.col("n_null") == 0))


def _profile_column(field: StructField) -> Column:
    value = F.col(field.name)
    usable_value = (
        F.nullif(value, F.lit(""))
        if field.dataType == schemas.STRING
        else finite_or_null(value)
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("n_rows"),
        (F.count("*") - F.count(value)).alias("n_null"),
        (F.count(value) - F.count(usable_value)).alias("n_unusable"),
        F.lit(field.name not in schemas.OPTIONAL_ARCHIVE_COLUMNS).alias("is_required"),
    )
