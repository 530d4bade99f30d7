"""Corpus pipeline from raw documents to training tokens: quality and toxicity filters, deduplication, mixing, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input schema. ``sf_dir`` is the corpus directory, whose
labelled documents are used to train both classifiers. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pictopic.llm import mixing, quality, toxicity
from pictopic.llm.corpus import Corpus
from pictopic.llm.frames import limit_arrow_batches
from pictopic.llm.minhash import MinHash
from pictopic.llm.near_duplicates import drop_near_duplicates
from pictopic.llm.piece_model import load_tokenizer
from pictopic.llm.queries import plan_production_mix
from pictopic.sources.filesystem import new_workspace, repartition_if_few_files


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier. Null text is scored as an empty string."""
    limit_arrow_batches(spark)
    corpus = Corpus(spark, sf_dir)
    model = quality.QualityModel.fit(
        corpus.table("documents"), corpus.training_labels("quality")
    )
    return docs.filter(model.score("text") >= quality.THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a toxic passage. Documents without text are kept."""
    limit_arrow_batches(spark)
    corpus = Corpus(spark, sf_dir)
    model = toxicity.ToxicityModel.fit(
        corpus.table("documents"), corpus.training_labels("toxic")
    )
    return docs.filter(model.score("text") < toxicity.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose 5-word shingles overlap by at least 80%. Documents without words are all kept."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each zero, one or two times."""
    return mixing.apply_mix(docs, plan_production_mix(mixing.measure_documents(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with SentencePiece token ids and flag whether they decode to the original text."""
    limit_arrow_batches(spark)
    return load_tokenizer().tokenize(repartition_if_few_files(docs)).drop("text")


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("mixing", mix),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared workspace."""
    docs = Corpus(spark, sf_dir).table("documents")
    workspace = new_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs
