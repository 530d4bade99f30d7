"""Readers for the raw feed files that a collector writes to a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pictopic import schemas
from pictopic.session import bounded_stream_reader


def read_submissions(
    spark: SparkSession, landing_dir: str, file_format: str = "json"
) -> DataFrame:
    """Read raw submissions with an explicit schema, so a field missing from every file is null."""
    return spark.read.schema(schemas.SUBMISSION).format(file_format).load(landing_dir)


def stream_submissions(
    spark: SparkSession, landing_dir: str, file_format: str = "json"
) -> DataFrame:
    """Stream raw submissions as new files arrive."""
    return (
        bounded_stream_reader(spark)
        .schema(schemas.SUBMISSION)
        .format(file_format)
        .load(landing_dir)
    )
