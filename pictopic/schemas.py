"""Schemas for each pipeline stage, from the raw feed to the dashboard."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Merge ``base_schemas`` and ``fields`` into a nullable schema; a repeated name overrides the type in place."""
    field_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return the schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns by name, filling any missing from ``df`` with typed nulls."""
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_to_schema(spark.range(0).select().limit(0), schema)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reading it needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    if not records:
        return empty(spark, schema)
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


# A post's text fields, in concatenation order.
TEXT_FIELDS = ("title", "selftext", "ocr_text", "caption_text")

# The ten post attributes provided by the feed.
POST = struct(
    id=STRING,
    url=STRING,
    title=STRING,
    selftext=STRING,
    subreddit=STRING,
    score=INT,
    num_comments=INT,
    created_utc=DOUBLE,
    author=STRING,
    upvote_ratio=DOUBLE,
)

# A raw feed record, representing one delivery of a post.
SUBMISSION = struct(
    struct(feed_seq=LONG, fetched_at=TIMESTAMP),
    POST,
    subreddit=struct(display_name=STRING),
    author=struct(name=STRING),
    is_self=BOOLEAN,
    is_video=BOOLEAN,
    post_hint=STRING,
)

# An archived post, in CSV column order. Here url is the remote URL and img_url points to the stored copy.
ARCHIVE = struct(
    id=STRING,
    title=STRING,
    subreddit=STRING,
    score=INT,
    num_comments=INT,
    created_utc=DOUBLE,
    author=STRING,
    upvote_ratio=DOUBLE,
    img_filename=STRING,
    ocr_text=STRING,
    url=STRING,
    selftext=STRING,
    img_url=STRING,
    caption_text=STRING,
)
OPTIONAL_ARCHIVE_COLUMNS = ("created_utc", "selftext", "img_url", "caption_text")

# The message payload. Here img_url is the remote URL.
MESSAGE = struct(
    id=STRING,
    title=STRING,
    selftext=STRING,
    ocr_text=STRING,
    caption_text=STRING,
    subreddit=STRING,
    author=STRING,
    img_url=STRING,
    img_filename=STRING,
    score=INT,
    num_comments=INT,
    created_utc=DOUBLE,
    upvote_ratio=DOUBLE,
)

# A payload with the image embedded, so that the consumer can generate the caption.
INLINE_MESSAGE = struct(drop_fields(MESSAGE, "caption_text"), image_base64=STRING)

# A raw message consumed from a topic. Frames with the same partition and offset are duplicates.
MESSAGE_FRAME = struct(
    partition_no=INT,
    offset_no=LONG,
    broker_ts=TIMESTAMP,
    msg_key=BINARY,
    msg_value=BINARY,
)
MESSAGE_POSITION = ("partition_no", "offset_no")

# A classified post in the serving table, which the dashboard reads.
SERVING = struct(
    id=STRING,
    created_timestamp=TIMESTAMP,
    title=STRING,
    selftext=STRING,
    caption_text=STRING,
    ocr_text=STRING,
    score=INT,
    upvote_ratio=FLOAT,
    subreddit=STRING,
    img_url=STRING,
    num_comments=INT,
    img_filename=STRING,
    predicted_category=STRING,
    ground_truth_category=STRING,
    all_text=STRING,
)

# An unvalidated write to the serving table, with created_timestamp still an unparsed string.
SERVING_WRITE = struct(
    struct(write_seq=LONG, written_at=TIMESTAMP), SERVING, created_timestamp=STRING
)

NUMBERED_ARCHIVE = struct(struct(row_no=LONG), ARCHIVE)
IMAGE_FILE = struct(file_name=STRING, modified_at=TIMESTAMP, content=BINARY)
RECORDED_RESPONSE = struct(url=STRING, http_status=INT, content=BINARY)
COMMUNITY = struct(subreddit=STRING, list_pos=INT, label=INT, category=STRING)
MODEL_WEIGHT = struct(
    bucket_no=LONG, idf=DOUBLE, w_sport=DOUBLE, w_ent=DOUBLE, w_pol=DOUBLE, w_oth=DOUBLE
)
