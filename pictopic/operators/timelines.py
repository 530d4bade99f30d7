"""Time series of post counts per topic. Zero counts are returned as null so that charts show a gap."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictopic.functions.times import DAY, HOUR, MINUTE, bucket_start
from pictopic.operators.serving import ALL_TIME, TimeRange, filter_time_range

# The order of the chart's series.
SERIES = ("pol", "ent", "oth", "sport")

# Candidate bucket widths in seconds; auto_timeline picks the smallest that satisfies AUTO_MAX_BUCKETS.
AUTO_WIDTHS = (
    *(1, 5, 10, 30),
    *(minutes * MINUTE for minutes in (1, 5, 10, 30)),
    *(hours * HOUR for hours in (1, 3, 12)),
    *(days * DAY for days in (1, 7, 30, 365)),
)
AUTO_MAX_BUCKETS = 100

_MICROS_PER_SECOND = 1_000_000
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def bucket_counts(posts: DataFrame, width_seconds: int = HOUR) -> DataFrame:
    """Count timestamped posts per time bucket, in total (``n_posts``) and per topic. The counts are additive."""
    created_at = F.col("created_timestamp")
    topic_counts = [
        F.count_if(F.col("predicted_category") == name).alias(f"n_{name}")
        for name in SERIES
    ]
    buckets = posts.filter(created_at.isNotNull()).groupBy(
        bucket_start(created_at, width_seconds).alias("bucket_start")
    )
    return buckets.agg(F.count("*").alias("n_posts"), *topic_counts)


def as_chart(counts: DataFrame) -> DataFrame:
    """Select the four series from the output of ``bucket_counts``, replacing zero with null."""
    return counts.select(
        "bucket_start",
        *(F.nullifzero(f"n_{name}").alias(f"n_{name}") for name in SERIES),
    )


def category_timeline(posts: DataFrame, width_seconds: int = HOUR) -> DataFrame:
    """Return per-topic post counts, with one row per non-empty time bucket."""
    return as_chart(bucket_counts(posts, width_seconds))


def filled_timeline(
    posts: DataFrame, time_range: TimeRange = ALL_TIME, width_seconds: int = HOUR
) -> DataFrame:
    """Return one row for every bucket that overlaps the time range. Edge buckets count only posts within the range."""
    posts = filter_time_range(posts, time_range)
    return _build_gap_filled_timeline(
        posts, _resolve_time_span(posts, time_range), width_seconds
    )


def auto_timeline(
    posts: DataFrame,
    time_range: TimeRange = ALL_TIME,
    time_bounds_df: DataFrame | None = None,
) -> DataFrame:
    """Return a gap-filled timeline with ``width_seconds`` chosen from the time range or the span of the posts.

    To avoid a scan, pass ``time_bounds_df``, a small table with the min and max ``created_timestamp`` in the range.
    """
    posts = filter_time_range(posts, time_range)
    span = _resolve_time_span(
        posts if time_bounds_df is None else time_bounds_df, time_range
    )
    width = choose_bucket_width((span[1] - span[0]) / _MICROS_PER_SECOND if span else 0)
    return _build_gap_filled_timeline(posts, span, width).withColumn(
        "width_seconds", F.lit(width).cast("long")
    )


def choose_bucket_width(span_seconds: float) -> int:
    """Return the smallest width that covers the span in ``AUTO_MAX_BUCKETS`` buckets, or the largest if none does."""
    return next(
        (width for width in AUTO_WIDTHS if span_seconds <= width * AUTO_MAX_BUCKETS),
        AUTO_WIDTHS[-1],
    )


def _epoch_micros(timestamp: datetime) -> int:
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def _resolve_time_span(
    posts: DataFrame, time_range: TimeRange
) -> tuple[int, int] | None:
    """Return the chart's inclusive bounds in epoch microseconds, inferring any missing bound from the posts."""
    min_micros = max_micros = None
    if not (time_range.start and time_range.end):
        micros = F.unix_micros("created_timestamp")
        min_micros, max_micros = posts.agg(F.min(micros), F.max(micros)).first()
        if min_micros is None:
            return None
    return _epoch_micros(time_range.start) if time_range.start else min_micros, (
        _epoch_micros(time_range.end) - 1 if time_range.end else max_micros
    )


def _build_gap_filled_timeline(
    posts: DataFrame, span: tuple[int, int] | None, width_seconds: int
) -> DataFrame:
    timeline_df = category_timeline(posts, width_seconds)
    if span is None:
        return timeline_df
    first_bucket, last_bucket = (
        micros // (width_seconds * _MICROS_PER_SECOND) for micros in span
    )
    buckets_df = posts.sparkSession.range(first_bucket, last_bucket + 1)
    bucket_starts_df = buckets_df.select(
        F.timestamp_seconds(F.col("id") * width_seconds).alias("bucket_start")
    )
    return bucket_starts_df.join(timeline_df, "bucket_start", "left")
