"""Bounded sampling of labelled texts for fitting a classifier in a single task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pictopic.llm.frames import durable
from pictopic.operators.relational import earliest

_EXTRA_CANDIDATES = 100
_EXAMPLE_SCHEMA = pa.schema(
    {"place": pa.int32(), "label": pa.bool_(), "text": pa.string()}
)


@dataclass(frozen=True)
class SamplingConfig:
    """Size limits for a classifier's training sample, stratified by class so a rare class is not underrepresented.

    Texts are sampled without truncation, in a seeded order, until a class reaches ``rows_per_class``
    rows or ``bytes_per_class`` bytes.
    """

    rows_per_class: int = 2000
    bytes_per_class: int = 8 << 20
    seed: int = 0

    def train(
        self,
        docs: DataFrame,
        labels: DataFrame,
        fit_fn: Callable[[pa.Array, np.ndarray], tuple],
    ) -> tuple:
        """Run ``fit_fn`` on the sampled texts and labels on an executor, and collect only the fitted parameters."""

        def fit_batches(batches: Iterable[pa.RecordBatch]) -> tuple:
            sample = pa.Table.from_batches(
                (batch.cast(_EXAMPLE_SCHEMA) for batch in batches), _EXAMPLE_SCHEMA
            )
            sample = sample.sort_by([("place", "ascending"), ("label", "ascending")])
            return fit_fn(sample["text"].combine_chunks(), sample["label"].to_numpy())

        def fit_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch({"parameters": [pickle.dumps(fit_batches(batches))]})

        results = (
            self.draw(docs, labels)
            .repartition(1)
            .mapInArrow(fit_partition, "parameters binary")
            .collect()
        )
        return pickle.loads(results[0].parameters) if results else fit_batches([])

    def draw(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Sample examples joined on ``doc_id``, returning ``place`` (rank within class), boolean ``label`` and ``text``.

        Null ids and labels other than 0 and 1, including null, are ignored. Duplicate ids are reduced to one row
        with the lexicographically first text and the highest label. Null text is treated as empty.
        """
        valid_labels = labels.select("doc_id", F.col("label").cast("double")).filter(
            "label IN (0, 1)"
        )
        deduped_labels = valid_labels.groupBy("doc_id").agg(
            (F.max("label") == 1).alias("label")
        )
        matched_labels = deduped_labels.join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sampled_labels = self._first_of_each_class(durable(matched_labels))
        texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        text_bytes = F.octet_length("text")
        preceding_bytes = (
            F.sum(text_bytes).over(Window.partitionBy("label").orderBy("place"))
            - text_bytes
        )
        examples = earliest(texts, ["doc_id"], ["text"]).withColumn(
            "before", preceding_bytes
        )
        return examples.filter(F.col("before") < self.bytes_per_class).select(
            *_EXAMPLE_SCHEMA.names
        )

    def _first_of_each_class(self, labels: DataFrame) -> DataFrame:
        """Sample up to ``rows_per_class`` rows per class, pre-filtering on a uniform hash to rank only about twice that many."""
        n_positive, n_rows = labels.agg(F.count_if("label"), F.count("*")).first()
        uniform_hash = (
            F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), "doc_id"), 11) / 2.0**53
        )
        expected_rank = uniform_hash * F.when(F.col("label"), n_positive).otherwise(
            n_rows - n_positive
        )
        candidates = labels.filter(
            expected_rank < 2 * self.rows_per_class + _EXTRA_CANDIDATES
        )
        rank = F.row_number().over(
            Window.partitionBy("label").orderBy(uniform_hash, "doc_id")
        )
        return candidates.withColumn("place", rank).filter(
            F.col("place") <= self.rows_per_class
        )
