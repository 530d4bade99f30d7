"""Read-only access to a corpus directory of documents, labels and embeddings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pictopic.sources.filesystem import repartition_if_few_files


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def is_label_holdout() -> Column:
    """Return whether a document is in the holdout set, the third whose labels are never used for training."""
    return in_fold(3, 1)


@dataclass(frozen=True)
class Corpus:
    """Reader for the tables in one directory, each stored as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table with all its columns."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def documents(self) -> DataFrame:
        """Read the documents (``doc_id``, ``text``, ``source``, etc.), repartitioned so one small file still uses all cores."""
        return repartition_if_few_files(self.table("documents"))

    def embeddings(self) -> DataFrame:
        """Read the embeddings (``vec_id``, ``embedding`` and ``label``)."""
        return self.table("embeddings")

    def training_labels(self, label_col: str) -> DataFrame:
        """Read ``doc_id`` and ``label_col`` (aliased to ``label``) from the labels, excluding the holdout set."""
        return (
            self.table("labels")
            .filter(~is_label_holdout())
            .select("doc_id", F.col(label_col).alias("label"))
        )
