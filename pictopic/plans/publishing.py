"""Publishing posts to a topic: the whole archive, or a sample of it with or without inline images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pictopic import schemas
from pictopic.functions.numbers import DEFAULT_SEED
from pictopic.imaging.pixels import Encoder
from pictopic.operators.archive import sample_posts
from pictopic.operators.messages import encode_messages, to_wire_records
from pictopic.operators.pictures import encode_inline, process_images
from pictopic.operators.relational import salted_join
from pictopic.sources.archive import Archive
from pictopic.sources.filesystem import scratch_tables
from pictopic.sources.images import ImageStore
from pictopic.sources.tables import Table
from pictopic.sources.topics import Topic

DEFAULT_BACKFILL_SIZE = 500


def publish_posts(
    posts: DataFrame,
    order_column: str,
    topic: Topic,
    schema: StructType = schemas.MESSAGE,
    key: str | None = None,
) -> None:
    """Publish one message per row. Rows of the same post are sent in ascending order of the unique ``order_column``."""
    messages = encode_messages(to_wire_records(posts), schema)
    topic.publish(
        messages.select(
            "msg_key", "msg_value", F.col(order_column).alias("source_seq")
        ),
        key,
    )


def publish_archive(archive: Archive, topic: Topic) -> None:
    """Publish every row of an existing archive."""
    publish_posts(archive.read_existing(), "row_no", topic)


def backfill_posts(
    archive: Archive,
    topic: Topic,
    count: int = DEFAULT_BACKFILL_SIZE,
    seed: int = DEFAULT_SEED,
) -> None:
    """Publish a reproducible random sample of an existing archive."""
    publish_posts(sample_posts(archive.read_existing(), count, seed), "row_no", topic)


def backfill_inline_posts(
    archive: Archive,
    store: ImageStore,
    encoder: Encoder,
    topic: Topic,
    report: Table,
    count: int = DEFAULT_BACKFILL_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish a reproducible sample with its stored images inline, and log in ``report`` which rows were ``sent``.

    The messages keep their archived caption. Rows whose image is missing or corrupt are skipped,
    and no replacements are sampled.
    """
    with scratch_tables(archive.spark) as materialize:
        sample = materialize(sample_posts(archive.read_existing(), count, seed))
        images = process_images(
            store.pictures_of(sample).select("img_filename", "content"),
            encode_inline(encoder),
        )
        joined = materialize(
            salted_join(sample, images, "img_filename", ["row_no"], "left")
        )
        has_image = F.col("image_base64").isNotNull()
        publish_posts(
            joined.filter(has_image),
            "row_no",
            topic,
            schemas.struct(schemas.MESSAGE, schemas.INLINE_MESSAGE),
        )
        size_columns = [
            "new_width",
            "new_height",
            F.length("image_base64").cast("long").alias("payload_chars"),
        ]
        return report.append(
            joined.select("row_no", "id", has_image.alias("sent"), *size_columns)
        )
