"""Classifier persistence. Models are staged and then renamed into place, so jobs never read a partial model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from pictopic import schemas
from pictopic.learning.scoring import TopicModel
from pictopic.sources import filesystem


class ModelStore:
    """A directory containing a standard MLlib pipeline or a Parquet weights table, possibly written externally."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def save_pipeline(self, pipeline: PipelineModel) -> None:
        """Save a pipeline of text preprocessing and classifier stages as the current model."""
        self._save(pipeline.save)

    def save_weights(self, model: TopicModel) -> DataFrame:
        """Save the weights as the current model and return the stored weights table."""
        self._save(model.to_table(self.spark).write.parquet)
        return self._weights()

    def load_pipeline(self) -> PipelineModel:
        """Load the current model, which must have been saved as a pipeline."""
        return PipelineModel.load(self.path)

    def load(self) -> tuple[TopicModel, int]:
        """Load the current model for scoring and return it with its version. The first save is version 1."""
        if not filesystem.visible_names(self.spark, self.path):
            raise FileNotFoundError(f"No model has been saved to {self.path}.")
        version = filesystem.get_folder_version(self.spark, self.path)
        if filesystem.exists(self.spark, f"{self.path}/stages"):
            return TopicModel.from_pipeline(self.load_pipeline()), version
        return TopicModel.from_table(self._weights()), version

    def _save(self, save_fn: Callable[[str], None]) -> None:
        filesystem.replace_folder(self.spark, self.path, save_fn)

    def _weights(self) -> DataFrame:
        return self.spark.read.schema(schemas.MODEL_WEIGHT).parquet(self.path)
