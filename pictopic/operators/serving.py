"""Convert scored posts and unvalidated writes to serving rows, and filter served posts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictopic import schemas
from pictopic.functions.times import parse_timestamp
from pictopic.operators.relational import latest_per_key
from pictopic.taxonomy import CATEGORIES

ACCEPTED = "accepted"


@dataclass(frozen=True)
class TimeRange:
    """A half-open interval ``[start, end)`` of creation times. Either bound may be omitted."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        if any(bound and bound.utcoffset() is None for bound in (self.start, self.end)):
            raise ValueError("The ends of a time range need a time zone.")
        if self.start and self.end and self.start >= self.end:
            raise ValueError("A time range must start before it ends.")


ALL_TIME = TimeRange()


def filter_time_range(posts_df: DataFrame, time_range: TimeRange) -> DataFrame:
    """Keep the posts created in the time range. Null timestamps are kept only if neither bound is set."""
    if time_range.start:
        posts_df = posts_df.filter(F.col("created_timestamp") >= time_range.start)
    if time_range.end:
        posts_df = posts_df.filter(F.col("created_timestamp") < time_range.end)
    return posts_df


def filter_category(
    posts_df: DataFrame, category: str, category_col: str = "predicted_category"
) -> DataFrame:
    """Keep the posts whose ``category_col`` exactly matches ``category``."""
    return posts_df.filter(F.col(category_col) == category)


def filter_topic_posts(posts_df: DataFrame) -> DataFrame:
    """Keep the posts predicted as one of the four topics, and add the prediction as ``category``."""
    predicted = F.col("predicted_category")
    return posts_df.filter(predicted.isin(*CATEGORIES)).withColumn(
        "category", predicted
    )


def validate_writes(writes_df: DataFrame) -> DataFrame:
    """Add ``parsed_timestamp`` and a ``verdict``: 'no_id', 'bad_time' or 'accepted'.

    Raises ``TypeError`` if a column of the serving write schema is missing or has the wrong type.
    """
    actual_types = {field.name: field.dataType for field in writes_df.schema}
    mismatched_fields = [
        field.simpleString()
        for field in schemas.SERVING_WRITE
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatched_fields:
        raise TypeError(
            f"Serving writes lack the columns {', '.join(mismatched_fields)}."
        )
    has_invalid_timestamp = (
        F.col("created_timestamp").isNotNull() & F.col("parsed_timestamp").isNull()
    )
    status = (
        F.when(F.col("id").isNull(), "no_id")
        .when(has_invalid_timestamp, "bad_time")
        .otherwise(ACCEPTED)
    )
    return writes_df.withColumn(
        "parsed_timestamp", parse_timestamp(F.col("created_timestamp"))
    ).withColumn("verdict", status)


def get_rejected_writes(writes_df: DataFrame) -> DataFrame:
    """Return the writes that fail validation, with their original values and a ``reason``."""
    rejected_df = validate_writes(writes_df).filter(F.col("verdict") != ACCEPTED)
    return rejected_df.select(
        *schemas.SERVING_WRITE.names, F.col("verdict").alias("reason")
    )


def get_latest_writes(writes_df: DataFrame) -> DataFrame:
    """Return the latest accepted write per post as a serving row, with ``write_seq`` as ``version_seq``.

    ``version_log`` gives these rows precedence over rows without it, whose topic offsets are not comparable to ``write_seq``.
    """
    accepted_df = validate_writes(writes_df).filter(F.col("verdict") == ACCEPTED)
    typed_df = accepted_df.withColumns(
        {
            "created_timestamp": F.col("parsed_timestamp"),
            "version_seq": F.col("write_seq"),
        }
    )
    latest_df = latest_per_key(
        typed_df.select(*schemas.SERVING.names, "version_seq"), ["id"], ["version_seq"]
    )
    return latest_df.withColumn("version_log", F.lit(1))
