"""Message topics between the ingest job and the classifier, backed by Kafka or a Parquet directory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pictopic import schemas
from pictopic.operators.relational import latest_per_key
from pictopic.session import bounded_stream_reader
from pictopic.sources import filesystem
from pictopic.sources.tables import Table

MESSAGES_PER_CORE = 100_000

_KAFKA_COLUMNS = {
    "partition": "partition_no",
    "offset": "offset_no",
    "timestamp": "broker_ts",
    "key": "msg_key",
    "value": "msg_value",
}


class Topic(Protocol):
    """A message log in which messages with the same key share a partition and have increasing offsets."""

    def publish(self, messages: DataFrame, key: str | None = None) -> None:
        """Publish ``msg_key`` and ``msg_value``.

        For each message key, the row with the highest ``source_seq`` is last. ``source_seq`` must be unique.
        """

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset, using the ``MESSAGE_FRAME`` schema."""


class FolderTopic(Table):
    """A topic stored as Parquet files. Each message retains the ``source_seq`` of its source row."""

    SCHEMA = schemas.struct(schemas.MESSAGE_FRAME, source_seq=schemas.LONG)

    def __init__(self, spark: SparkSession, path: str, num_partitions: int = 2):
        super().__init__(spark, path, self.SCHEMA)
        self.partitions = num_partitions

    def publish(self, messages: DataFrame, key: str | None = None) -> None:
        """Append messages after the highest existing offset, exactly once per batch ``key`` and without a shuffle."""
        last_offset = self.highest("offset_no")
        first_seq = (
            None
            if last_offset is None
            else messages.agg(F.min("source_seq")).first()[0]
        )
        offset_shift = 0 if first_seq is None else last_offset + 1 - first_seq
        metadata_columns = {
            "partition_no": F.pmod(F.xxhash64("msg_key"), F.lit(self.partitions)),
            "offset_no": F.col("source_seq") + offset_shift,
            "broker_ts": F.current_timestamp(),
        }
        self.append(messages.withColumns(metadata_columns), key)

    def stream(self) -> DataFrame:
        """Stream the topic's Parquet files.

        Rows left by an interrupted publish have the same partitions and offsets as those of its retry,
        so they appear as ordinary duplicates.
        """
        folder = filesystem.make_folder(self.spark, self.path)
        return (
            bounded_stream_reader(self.spark)
            .schema(schemas.MESSAGE_FRAME)
            .parquet(folder, recursiveFileLookup=True)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, key: str | None = None) -> None:
        """Publish with at-least-once delivery. Downstream upserts handle the duplicates from a retry."""
        for records in to_ordered_kafka_batches(messages):
            records.write.format("kafka").options(
                **self.connector_options(topic=self.name)
            ).save()

    def stream(self) -> DataFrame:
        """Subscribe from the earliest retained offset, with a batch size limit that scales with the cluster."""
        max_offsets = str(
            MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        options = self.connector_options(
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=max_offsets,
        )
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def connector_options(self, **defaults: str) -> dict[str, str]:
        """Return the Kafka connector options. The topic's own ``options`` override ``defaults``."""
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def to_ordered_kafka_batches(messages: DataFrame) -> list[DataFrame]:
    """Split messages into two batches of Kafka records so that each key's latest message is written last.

    Kafka assigns offsets on arrival, and the highest offset wins the upsert. Fully ordering each key
    would require a single producer per key, and a hot key may account for a third of all messages.
    """
    latest = latest_per_key(messages, ["msg_key"], ["source_seq"])
    earlier = messages.join(latest.select("source_seq"), "source_seq", "left_anti")
    return [
        batch.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        for batch in (earlier, latest)
    ]


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the ``MESSAGE_FRAME`` schema."""
    return schemas.conform_to_schema(
        records.withColumnsRenamed(_KAFKA_COLUMNS), schemas.MESSAGE_FRAME
    )


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open a topic from a ``kafka://host:port[,host:port]/name[?option=value]`` URI or a directory path."""
    parts = urlsplit(uri)
    if parts.scheme == "kafka":
        return KafkaTopic(
            spark, parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query))
        )
    return FolderTopic(spark, uri)
