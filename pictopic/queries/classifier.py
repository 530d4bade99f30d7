"""Feature extraction, training and evaluation of the topic classifier on the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pictopic.functions.text import all_text
from pictopic.imaging import stand_ins
from pictopic.learning import evaluation, features
from pictopic.learning.training import compute_loss_curves
from pictopic.operators.archive import with_weak_labels
from pictopic.plans import training
from pictopic.plans.training import TrainingReport
from pictopic.queries import common_sql as sql
from pictopic.queries.dataset import Dataset
from pictopic.sources.filesystem import new_workspace
from pictopic.sources.models import ModelStore

_TRAINING_TEXTS = f"texts AS (SELECT row_no, {sql.TRAINING_TEXT} AS text, {sql.SPLIT_BUCKET} < 80 AS trains FROM archive_posts)"
_SERVING_TEXTS = f"texts AS (SELECT *, {sql.ALL_TEXT} AS text FROM archive_posts)"
_FREQUENCIES = f"""{_TRAINING_TEXTS}, {sql.BUCKETS},
counts AS (
    SELECT row_no, trains, bucket_no, CAST(count(*) AS INTEGER) AS n_tokens
    FROM texts JOIN tokens USING (text) JOIN buckets USING (token) GROUP BY 1, 2, 3),
frequencies AS (
    SELECT bucket_no, count(*) FILTER (trains) AS n_docs,
           ln(((SELECT count(*) FROM texts WHERE trains) + 1) / (count(*) FILTER (trains) + 1)) AS idf
    FROM (SELECT CAST(range AS INTEGER) AS bucket_no FROM range(65536))
    LEFT JOIN counts USING (bucket_no) GROUP BY 1)"""


def _load_labelled_posts(data: Dataset) -> DataFrame:
    return with_weak_labels(data.spread_table("archive_posts"), data.taxonomy())


def _create_outputs(spark: SparkSession) -> tuple[ModelStore, TrainingReport]:
    workspace = new_workspace(spark, "training")
    return ModelStore(spark, f"{workspace}/models"), TrainingReport(
        spark, f"{workspace}/report"
    )


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's input tokens for each archive row, with their positions."""
    return features.explode_tokens(
        Dataset(spark, data_dir).spread_table("archive_posts"), "row_no"
    )


TOKENIZE_POSTS_SQL = f"""
WITH {_TRAINING_TEXTS}, {sql.TOKENS} SELECT row_no, token_no, token FROM texts JOIN tokens USING (text)
"""


def inverse_document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDF of each hash bucket, computed on the training split."""
    training_rows, _ = features.train_test_split(
        Dataset(spark, data_dir).spread_table("archive_posts")
    )
    return features.compute_idf(training_rows)


INVERSE_DOCUMENT_FREQUENCIES_SQL = f"WITH {_FREQUENCIES} SELECT * FROM frequencies"


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive row's TF-IDF vector, exploded to one row per entry."""
    posts = Dataset(spark, data_dir).spread_table("archive_posts")
    training_rows, _ = features.train_test_split(posts)
    return features.compute_tfidf(posts, training_rows, "row_no")


TFIDF_FEATURES_SQL = f"""
WITH {_FREQUENCIES}
SELECT row_no, bucket_no, n_tokens, n_tokens * idf AS weight FROM counts JOIN frequencies USING (bucket_no)
"""


def classify_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's margins and predicted topic for each archive row."""
    data = Dataset(spark, data_dir)
    scored = data.model().score(data.spread_table("archive_posts"), all_text())
    return scored.select(
        "row_no",
        "id",
        "margin_sport",
        "margin_ent",
        "margin_pol",
        "margin_oth",
        "predicted_category",
    )


CLASSIFY_ARCHIVE_SQL = f"""
WITH {_SERVING_TEXTS}, {sql.SCORES} SELECT row_no, id, scores.* EXCLUDE (text) FROM texts JOIN scores USING (text)
"""


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's accuracy against the weak labels on the train and test splits."""
    data = Dataset(spark, data_dir)
    posts = features.with_split(
        with_weak_labels(data.spread_table("archive_posts"), data.taxonomy())
    )
    return evaluation.accuracy(data.model().score(posts, all_text()), "subset")


EVALUATE_SAVED_MODEL_SQL = f"""
WITH {_SERVING_TEXTS}, {sql.SCORES}
SELECT CASE WHEN {sql.SPLIT_BUCKET} < 80 THEN 'train' ELSE 'test' END AS subset, count(*) AS n_rows,
       count(*) FILTER (predicted_category = ['sport', 'ent', 'pol', 'oth'][coalesce(label, 3) + 1]) AS n_correct,
       n_correct / n_rows AS accuracy, 1 - accuracy AS error_rate
FROM texts JOIN scores USING (text) LEFT JOIN communities USING (subreddit) GROUP BY 1
"""


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose predicted topic differs because training and serving handle a null body differently."""
    data = Dataset(spark, data_dir)
    mismatches = evaluation.train_serve_skew(
        data.spread_table("archive_posts"), data.model()
    )
    return mismatches.select("row_no", "id", "serving_category", "training_category")


TRAIN_SERVE_SKEW_SQL = f"""
WITH posts AS (SELECT row_no, id, {sql.ALL_TEXT} AS served, {sql.TRAINING_TEXT} AS trained FROM archive_posts),
texts AS (SELECT unnest([served, trained]) AS text FROM posts), {sql.SCORES}
SELECT row_no, id, s.predicted_category AS serving_category, t.predicted_category AS training_category
FROM posts JOIN scores s ON s.text = served JOIN scores t ON t.text = trained
WHERE serving_category <> training_category
"""


def top_model_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that contribute most to each topic's margin across the archive, using the saved model."""
    data = Dataset(spark, data_dir)
    return evaluation.top_model_tokens(data.spread_table("archive_posts"), data.model())


TOP_MODEL_TOKENS_SQL = f"""
WITH {_SERVING_TEXTS}, {sql.BUCKETS},
pushes AS (
    SELECT token, buckets.bucket_no, n_occurrences, unnest(['sport', 'ent', 'pol', 'oth']) AS category,
           n_occurrences * idf * unnest([w_sport, w_ent, w_pol, w_oth]) AS contribution
    FROM (SELECT token, count(*) AS n_occurrences FROM texts JOIN tokens USING (text) WHERE token <> '' GROUP BY 1)
    JOIN buckets USING (token) JOIN model_weights USING (bucket_no))
SELECT category,
       CAST(row_number() OVER (PARTITION BY category ORDER BY contribution DESC, token) AS INTEGER) AS rank_no,
       token, bucket_no, n_occurrences, contribution
FROM pushes WHERE contribution > 0 QUALIFY rank_no <= 25
"""


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a topic classifier, and return its held-out predictions."""
    data, (models, report) = Dataset(spark, data_dir), _create_outputs(spark)
    training.train_classifier(
        data.path("archive_posts"), data.taxonomy(), models, report
    )
    return report.predictions.read()


def train_on_fresh_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on captions regenerated by the stub captioner, and return its held-out predictions."""
    data, (models, report) = Dataset(spark, data_dir), _create_outputs(spark)
    files = data.spread_table("image_files")
    training.train_on_fresh_captions(
        _load_labelled_posts(data), files, stand_ins.captioner, models, report
    )
    return report.predictions.read()


def export_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier, then write and return the weights table that scoring jobs load."""
    models, _ = _create_outputs(spark)
    return training.export_model_weights(
        _load_labelled_posts(Dataset(spark, data_dir)), models
    )


def training_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss curve of each topic's binary classifier."""
    training_rows, _ = features.train_test_split(
        _load_labelled_posts(Dataset(spark, data_dir))
    )
    return compute_loss_curves(training_rows)


def fit_political_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a binary classifier for filtering political posts from a feed, and return its held-out predictions."""
    models, report = _create_outputs(spark)
    training.fit_topic_filter(
        _load_labelled_posts(Dataset(spark, data_dir)), "pol", models, report
    )
    is_political = (F.col("label") == 1).alias("is_political")
    flagged = (F.col("prediction") == 1).alias("flagged")
    return report.predictions.read().select(
        "row_no", is_political, "probability", flagged
    )


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation predictions for each regularisation strength, with the best candidate flagged."""
    models, report = _create_outputs(spark)
    best = training.tune_classifier(
        _load_labelled_posts(Dataset(spark, data_dir)), models, report
    )
    return report.predictions.read().withColumn("is_best", F.col("candidate") == best)


def compare_text_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out predictions of one model per text source, and of one trained on all sources."""
    _, report = _create_outputs(spark)
    training.compare_text_sources(
        _load_labelled_posts(Dataset(spark, data_dir)), report
    )
    return report.predictions.read()


def unseen_community_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each topic's last listed community from training, and return the predictions for those communities."""
    data, (_, report) = Dataset(spark, data_dir), _create_outputs(spark)
    training.evaluate_held_out_communities(
        _load_labelled_posts(data), data.taxonomy().last_listed(), report
    )
    return report.predictions.read()
