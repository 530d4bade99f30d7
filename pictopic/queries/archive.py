"""Queries that validate, import, export and prepare the archive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from pictopic import schemas
from pictopic.functions.text import all_text
from pictopic.learning.features import MODEL_TEXT, text_stage
from pictopic.operators import archive as operators
from pictopic.operators.csv_files import parse_files
from pictopic.plans import archive as plans
from pictopic.queries import common_sql as sql
from pictopic.queries.dataset import Dataset
from pictopic.sources.archive import Archive, read_csv, write_csv
from pictopic.sources.filesystem import new_workspace
from pictopic.sources.models import ModelStore
from pictopic.sources.tables import Table


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("archive_posts")


def check_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the training job can parse each collector's CSV file, and how many records it would read."""
    parsed = parse_files(Dataset(spark, data_dir).spread_table("archive_files"))
    return parsed.select("file_name", "status", "n_records")


def merge_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the archive with the collectors' new posts appended, each with its source file name."""
    data = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "merge")
    archive = Archive(spark, f"{workspace}/archive", base=data.path("archive_posts"))
    plans.merge_csv_files(
        data.spread_table("archive_files"),
        archive,
        Table(spark, f"{workspace}/unusable"),
    )
    return (
        archive.read()
        .withColumnRenamed("source_file", "file_name")
        .select("file_name", *schemas.ARCHIVE.names)
    )


def export_archive_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive to CSV and read it back as the training job would."""
    folder = f"{new_workspace(spark, 'export')}/files"
    write_csv(Dataset(spark, data_dir).spread_table("archive_posts"), folder)
    return read_csv(spark, folder)


_EXPORTED_COLUMNS = ", ".join(
    (
        f"nullif({field.name}, '')"
        if field.dataType == schemas.STRING
        else sql.finite(field.name)
    )
    + f" AS {field.name}"
    for field in schemas.ARCHIVE
)
EXPORT_ARCHIVE_CSV_SQL = f"SELECT {_EXPORTED_COLUMNS} FROM archive_posts"


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive to one row per post and rewrite it by creation day."""
    compacted = plans.compact_archive(
        _archive(spark, data_dir), Table(spark, new_workspace(spark, "compacted"))
    )
    return compacted.select(
        "id", "row_no", "created_day", "title", "score", "caption_text", "n_copies"
    )


COMPACT_ARCHIVE_SQL = f"""
SELECT id, row_no, CAST({sql.from_epoch('created_utc')} AS DATE) AS created_day, title, score, caption_text,
       count(*) OVER (PARTITION BY id) AS n_copies
FROM archive_posts QUALIFY row_no = min(row_no) OVER (PARTITION BY id)
"""


def profile_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's row count and the number of null and unusable values in each column."""
    return operators.profile_archive(_archive(spark, data_dir))


PROFILE_ARCHIVE_SQL = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, count(*) AS n_rows, count(*) FILTER ({field.name} IS NULL) AS n_null,
        count(*) FILTER ({f"{field.name} = ''" if field.dataType == schemas.STRING else f"NOT isfinite({field.name})"})
            AS n_unusable,
        column_name NOT IN ('created_utc', 'selftext', 'img_url', 'caption_text') AS is_required,
        NOT is_required OR n_null = 0 AS passes FROM archive_posts"""
    for field in schemas.ARCHIVE
)


def complete_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive rows with no missing values outside ``selftext``."""
    return operators.drop_incomplete_posts(_archive(spark, data_dir))


COMPLETE_POSTS_SQL = """
SELECT * FROM (SELECT * REPLACE (coalesce(selftext, '') AS selftext) FROM archive_posts)
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(created_utc) AND NOT isnan(upvote_ratio)
"""


def label_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive row's weak label and creation time."""
    data = Dataset(spark, data_dir)
    labelled = operators.with_creation_time(
        operators.with_weak_labels(data.table("archive_posts"), data.taxonomy())
    )
    return labelled.select(
        "row_no",
        "id",
        "label",
        "category",
        "is_listed",
        "created_timestamp",
        "created_text",
    )


LABEL_ARCHIVE_SQL = f"""
SELECT row_no, id, coalesce(c.label, 3) AS label,
       CASE c.label WHEN 0 THEN 'sport' WHEN 1 THEN 'ent' WHEN 2 THEN 'pol' ELSE 'oth' END AS category,
       c.label IS NOT NULL AS is_listed, {sql.from_epoch('created_utc')} AS created_timestamp,
       {sql.format_serving_time('created_timestamp')} AS created_text
FROM archive_posts LEFT JOIN communities c USING (subreddit)
"""


def assemble_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's serving text, and its model text from a saved and reloaded stage that treats nulls as empty."""
    models = ModelStore(spark, f"{new_workspace(spark, 'text-stage')}/model")
    models.save_pipeline(PipelineModel([text_stage(null_as_empty=schemas.TEXT_FIELDS)]))
    assembled = models.load_pipeline().transform(_archive(spark, data_dir))
    return assembled.select("row_no", all_text().alias("all_text"), MODEL_TEXT)


ASSEMBLE_TEXT_SQL = f"""
SELECT row_no, {sql.ALL_TEXT} AS all_text, concat(title, ' ', selftext, ' ', ocr_text, ' ', caption_text) AS model_text
FROM archive_posts
"""


def split_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 80/20 train/test split and return each archive row's subset."""
    split = plans.split_archive(
        _archive(spark, data_dir), Table(spark, new_workspace(spark, "split"))
    )
    return split.select("row_no", "id", "draw", "subset")


SPLIT_ARCHIVE_SQL = f"""
SELECT row_no, id, {sql.SPLIT_BUCKET} AS draw, CASE WHEN draw < 80 THEN 'train' ELSE 'test' END AS subset FROM archive_posts
"""
