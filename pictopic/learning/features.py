"""Hashed TF-IDF feature extraction and train/test splitting for posts.

The classifier's tokens are split on whitespace and keep their punctuation. They deliberately differ
from the terms used in reports, since saved weights are only valid for the tokenization they were trained with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictopic.functions.numbers import DEFAULT_SEED, percent_draw
from pictopic.schemas import TEXT_FIELDS

N_BUCKETS = 1 << 16
TRAINING_PERCENT = 80

MODEL_TEXT = "model_text"
TOKENS = "tokens"
TOKEN_COUNTS = "token_counts"


def with_split(
    posts: DataFrame, training_percent: int = TRAINING_PERCENT, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add an id-based ``draw`` and a ``subset`` of 'train' or 'test'; duplicate posts get the same subset."""
    posts_with_draw = posts.withColumn("draw", percent_draw(F.col("id"), seed))
    return posts_with_draw.withColumn(
        "subset", F.when(F.col("draw") < training_percent, "train").otherwise("test")
    )


def train_test_split(
    posts: DataFrame, training_percent: int = TRAINING_PERCENT
) -> tuple[DataFrame, DataFrame]:
    """Split posts into training and test sets."""
    split_df = with_split(posts, training_percent)
    return split_df.filter(F.col("subset") == "train"), split_df.filter(
        F.col("subset") == "test"
    )


def text_stage(
    fields: Sequence[str] = TEXT_FIELDS, null_as_empty: Sequence[str] = ("selftext",)
) -> SQLTransformer:
    """Build a stage that concatenates ``fields`` into ``model_text`` and is saved with the model.

    A null in a ``null_as_empty`` field keeps its separator, which adds an empty token; other
    nulls are skipped.
    """
    field_exprs = [
        f"coalesce(`{field}`, '')" if field in null_as_empty else f"`{field}`"
        for field in fields
    ]
    return SQLTransformer(
        statement=f"SELECT *, concat_ws(' ', {', '.join(field_exprs)}) AS {MODEL_TEXT} FROM __THIS__"
    )


def build_tokenizer() -> Tokenizer:
    """Build a tokenizer that lowercases ``model_text`` and splits it into ``tokens`` on each whitespace character."""
    return Tokenizer(inputCol=MODEL_TEXT, outputCol=TOKENS)


def build_hashing_tf() -> HashingTF:
    """Build a stage that counts ``tokens`` per hash bucket into the sparse vector ``token_counts``."""
    return HashingTF(inputCol=TOKENS, outputCol=TOKEN_COUNTS, numFeatures=N_BUCKETS)


def build_preprocessing_pipeline(fields: Sequence[str] = TEXT_FIELDS) -> PipelineModel:
    """Build the pipeline that computes a post's ``token_counts``. No stage needs fitting."""
    return PipelineModel([text_stage(fields), build_tokenizer(), build_hashing_tf()])


def explode_tokens(posts: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per ``token`` of each post's training text, with its 1-based position in ``token_no``."""
    tokens = (
        build_preprocessing_pipeline()
        .transform(posts)
        .select(*keep_cols, F.posexplode(TOKENS).alias("token_no", "token"))
    )
    return tokens.withColumn("token_no", F.col("token_no") + 1)


def compute_term_frequencies(posts: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per post and non-empty ``bucket_no``, with the term frequency in ``n_tokens``."""
    vectors = (
        build_preprocessing_pipeline()
        .transform(posts)
        .select(*keep_cols, F.unwrap_udt(TOKEN_COUNTS).alias("vector"))
    )
    entries = F.inline(F.arrays_zip("vector.indices", "vector.values")).alias(
        "bucket_no", "n_tokens"
    )
    return vectors.select(*keep_cols, entries).withColumn(
        "n_tokens", F.col("n_tokens").cast("int")
    )


def compute_idf(train_df: DataFrame) -> DataFrame:
    """Compute ``n_docs`` and the smoothed ``idf`` for every bucket, including empty ones, matching MLlib's IDF."""
    doc_freqs = (
        compute_term_frequencies(train_df)
        .groupBy("bucket_no")
        .agg(F.count("*").alias("n_docs"))
    )
    buckets = train_df.sparkSession.range(N_BUCKETS).select(
        F.col("id").cast("int").alias("bucket_no")
    )
    n_rows = train_df.agg(F.count("*")).scalar()
    all_doc_freqs = buckets.join(doc_freqs, "bucket_no", "left").fillna({"n_docs": 0})
    return all_doc_freqs.withColumn("idf", F.log((n_rows + 1) / (F.col("n_docs") + 1)))


def compute_tfidf(posts: DataFrame, train_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``compute_term_frequencies`` rows with a TF-IDF ``weight``, using the training set's IDF."""
    # Safe to broadcast: exactly one narrow row per bucket, regardless of the archive size.
    idf_df = F.broadcast(compute_idf(train_df).select("bucket_no", "idf"))
    joined_df = compute_term_frequencies(posts, *keep_cols).join(
        idf_df, "bucket_no", "left"
    )
    return joined_df.select(
        *keep_cols,
        "bucket_no",
        "n_tokens",
        (F.col("n_tokens") * F.col("idf")).alias("weight"),
    )
