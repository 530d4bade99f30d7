"""Read-only access to a directory of input tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pictopic import schemas
from pictopic.learning.scoring import TopicModel
from pictopic.operators.feed import normalize_submissions
from pictopic.operators.terms import Analyzer
from pictopic.sources.filesystem import repartition_if_few_files
from pictopic.streaming.replay import ParquetReplaySource
from pictopic.taxonomy import Taxonomy

TABLE_SCHEMAS = {
    "submissions": schemas.SUBMISSION,
    "remote_assets": schemas.RECORDED_RESPONSE,
    "image_files": schemas.IMAGE_FILE,
    "archive_posts": schemas.NUMBERED_ARCHIVE,
    "archive_files": schemas.struct(file_name=schemas.STRING, content=schemas.STRING),
    "post_messages": schemas.MESSAGE_FRAME,
    "inline_messages": schemas.MESSAGE_FRAME,
    "served_posts": schemas.SERVING,
    "serving_writes": schemas.SERVING_WRITE,
    "communities": schemas.COMMUNITY,
    "stop_words": schemas.struct(word=schemas.STRING),
    "model_weights": schemas.MODEL_WEIGHT,
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in one directory and the configuration stored in its lookup tables."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def spread_table(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if it has few files so expensive per-row work uses every core."""
        return repartition_if_few_files(self.table(name))

    def log(self, name: str, order_column: str) -> ParquetReplaySource:
        """Return a source that replays a table as a stream, ordered by ``order_column``."""
        return ParquetReplaySource(
            self.spark, self.path(name), TABLE_SCHEMAS[name], order_column
        )

    def deliveries(self) -> DataFrame:
        """Read and flatten the raw submissions feed."""
        return normalize_submissions(self.table("submissions"))

    def taxonomy(self) -> Taxonomy:
        """Load the taxonomy of subscribed communities."""
        return Taxonomy.from_table(self.table("communities"))

    def analyzer(self) -> Analyzer:
        """Build the text analyzer used by the reports, with this dataset's stop words."""
        return Analyzer.from_table(self.table("stop_words"))

    def model(self) -> TopicModel:
        """Load the saved topic classifier."""
        return TopicModel.from_table(self.table("model_weights"))
