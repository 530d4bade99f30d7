"""Joining posts to stored images by file name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictopic.operators.pictures import ModelLoader, caption_images, validate_images
from pictopic.operators.relational import salted_join


def missing_assets(posts: DataFrame, files: DataFrame) -> DataFrame:
    """Return the posts that have a URL but no stored file. Expects one row per id and reads no image bytes."""
    stored_filenames = files.select(F.col("file_name").alias("img_filename"))
    return posts.filter(F.col("url").isNotNull()).join(
        stored_filenames, "img_filename", "left_anti"
    )


def attach_captions(
    archive: DataFrame, files: DataFrame, captioner: ModelLoader
) -> DataFrame:
    """Regenerate ``caption_text`` for archive rows, keeping the old value as ``previous_caption``.

    Each image is captioned once, however many rows reference it. Rows without a matching image are dropped.
    """
    captions = caption_images(
        files.select(F.col("file_name").alias("img_filename"), "content"), captioner
    )
    posts = archive.withColumnRenamed("caption_text", "previous_caption")
    return salted_join(
        posts,
        captions.select("img_filename", "caption_text"),
        "img_filename",
        ["row_no"],
        "inner",
    )


def audit_image_store(archive: DataFrame, files: DataFrame) -> DataFrame:
    """Return file names with a ``problem``: 'missing' (not stored), 'orphan' (not referenced) or 'not_image'."""
    references = archive.select(F.col("img_filename").alias("file_name")).filter(
        F.col("file_name").isNotNull()
    )
    reference_counts = references.groupBy("file_name").agg(
        F.count("*").alias("n_archive_rows")
    )
    stored_files = validate_images(files).select("file_name", "recognised", "n_bytes")
    problem = (
        F.when(F.col("n_bytes").isNull(), "missing")
        .when(F.col("n_archive_rows").isNull(), "orphan")
        .when(~F.col("recognised"), "not_image")
    )
    return (
        reference_counts.join(stored_files, "file_name", "full")
        .select("file_name", problem.alias("problem"), "n_archive_rows", "n_bytes")
        .filter(F.col("problem").isNotNull())
        .fillna({"n_archive_rows": 0})
    )
