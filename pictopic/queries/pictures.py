"""Queries that process stored images using the stub models and encoder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pictopic.functions.files import encode_base64
from pictopic.imaging import stand_ins
from pictopic.operators import assets, pictures
from pictopic.plans.enrichment import quarantine_non_images
from pictopic.queries import common_sql as sql
from pictopic.queries.dataset import Dataset
from pictopic.sources.filesystem import make_folder, new_workspace
from pictopic.sources.tables import Table
from pictopic.streaming.pictures import JOINED_SCHEMA, join_posts_with_images
from pictopic.streaming.replay import MIN_BATCHES, replay, create_backfill_session
from pictopic.streaming.runner import start_parquet_sink


def _load_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Dataset(spark, data_dir)
        .spread_table("image_files")
        .select("file_name", "content")
    )


def validate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each stored file's format from its magic bytes and quarantine non-image files."""
    files_df = Dataset(spark, data_dir).table("image_files")
    validated_df = quarantine_non_images(
        files_df, Table(spark, new_workspace(spark, "validation"))
    )
    return validated_df.select("file_name", "image_format", "recognised", "n_bytes")


VALIDATE_IMAGES_SQL = f"""
SELECT file_name, {sql.image_format('content')} AS image_format, image_format IS NOT NULL AS recognised,
       octet_length(content) AS n_bytes
FROM image_files
"""


def audit_image_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the image store with the archive and return missing, orphaned and non-image files."""
    data = Dataset(spark, data_dir)
    return assets.audit_image_store(
        data.table("archive_posts"), data.table("image_files")
    )


AUDIT_IMAGE_STORE_SQL = f"""
SELECT file_name, CASE WHEN n_bytes IS NULL THEN 'missing' WHEN n IS NULL THEN 'orphan'
                       WHEN NOT recognised THEN 'not_image' END AS problem,
       coalesce(n, 0) AS n_archive_rows, n_bytes
FROM ({VALIDATE_IMAGES_SQL})
FULL JOIN (SELECT img_filename AS file_name, count(*) AS n FROM archive_posts WHERE img_filename IS NOT NULL GROUP BY 1)
    USING (file_name)
WHERE problem IS NOT NULL
"""


def encode_images_base64(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base64-encode each stored file so it can be embedded in a JSON message."""
    files_df = Dataset(spark, data_dir).table("image_files")
    content = F.col("content")
    n_bytes = F.length(content).cast("long").alias("n_bytes")
    return files_df.select(
        "file_name", n_bytes, encode_base64(content).alias("image_base64")
    )


ENCODE_IMAGES_BASE64_SQL = """
SELECT file_name, octet_length(content) AS n_bytes, to_base64(content) AS image_base64 FROM image_files
"""


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions, channel count, pixel mode and RGB pixel hash of each decodable image."""
    decoded_df = pictures.decoded_images(
        _load_image_files(spark, data_dir), pictures.hash_pixels()
    )
    return decoded_df.select(
        "file_name", "width", "height", "n_channels", "pixel_mode", "rgb_md5"
    )


def extract_ocr_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run OCR on each image and return the extracted text."""
    ocr_df = pictures.extract_ocr_text(
        _load_image_files(spark, data_dir), stand_ins.recogniser
    )
    return ocr_df.select("file_name", "ocr_text", "n_paragraphs")


def caption_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a caption for each decodable image."""
    return pictures.caption_images(
        _load_image_files(spark, data_dir), stand_ins.captioner
    ).select("file_name", "caption_text")


def attach_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive rows whose image was recaptioned, with both the new and previous captions."""
    archive_df = Dataset(spark, data_dir).table("archive_posts")
    captioned_df = assets.attach_captions(
        archive_df, _load_image_files(spark, data_dir), stand_ins.captioner
    )
    return captioned_df.select(
        "row_no", "id", "img_filename", "caption_text", "previous_caption"
    )


def resize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downscale and write each image, returning its old and new dimensions and two red-channel spot checks."""
    resized_df = pictures.decoded_images(
        _load_image_files(spark, data_dir), pictures.resize()
    )
    written_df = Table(spark, new_workspace(spark, "resized")).replace(resized_df)
    return written_df.select(
        "file_name",
        "width",
        "height",
        "new_width",
        "new_height",
        "corner_red",
        "mean_red",
    )


def compress_to_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest compression quality at which each image fits within the message size limit."""
    compressed_df = pictures.decoded_images(
        _load_image_files(spark, data_dir), pictures.compress(stand_ins.encoder)
    )
    n_bytes = F.length("encoded").cast("long").alias("n_bytes")
    return compressed_df.select(
        "file_name", "quality", n_bytes, F.md5("encoded").alias("content_md5"), "fits"
    )


def stream_join_posts_images(
    spark: SparkSession,
    data_dir: str,
    min_batches: int = MIN_BATCHES,
    salts: int | None = None,
) -> DataFrame:
    """Join the message and image streams and recaption messages whose image arrives within an hour of them."""
    data = Dataset(create_backfill_session(spark), data_dir)
    workspace = new_workspace(spark, "pairing")
    output_path = make_folder(spark, f"{workspace}/paired")

    def start_query(
        messages_df: DataFrame, files_df: DataFrame, checkpoint: str
    ) -> StreamingQuery:
        joined_df = join_posts_with_images(
            messages_df, files_df, stand_ins.captioner, salts=salts
        )
        return start_parquet_sink(joined_df, output_path, checkpoint)

    replay_sources = [
        data.log("post_messages", "broker_ts"),
        data.log("image_files", "modified_at"),
    ]
    replay(start_query, replay_sources, workspace, min_batches)
    return spark.read.schema(JOINED_SCHEMA).parquet(output_path)
