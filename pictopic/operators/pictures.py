"""Apply decoders, models and encoders to image bytes in batch and streaming DataFrames.

Images are processed in the task that reads them, and only the results are passed downstream. Each
image is decoded once for all steps, and each model is loaded once per task and called in batches.
A corrupt image fails only its own row, but an unavailable model fails the task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.image import ImageSchema
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from pictopic import schemas
from pictopic.functions.files import decode_base64, encode_base64, image_format
from pictopic.functions.text import join_fragments
from pictopic.imaging.codecs import DecodedImage, get_decoder
from pictopic.imaging.pixels import (
    MAX_ENCODED_BYTES,
    MAX_SIDE,
    Encoder,
    encode_within_budget,
    downscale,
)
from pictopic.session import register_pickle_by_value

# A loader takes model options and returns a function that maps a batch of RGB arrays to text fragments per image.
ModelLoader = Callable[..., Callable[[Sequence[np.ndarray]], Iterable[Iterable[str]]]]
Decoder = Callable[[bytes], DecodedImage]

OCR_OPTIONS = {"languages": ("en",), "paragraph": True}
CAPTION_OPTIONS = {
    "max_length": 32,
    "num_beams": 4,
    "no_repeat_ngram_size": 3,
    "early_stopping": True,
}
INFERENCE_BATCH_SIZE = 16

_DECODED_SCHEMA = schemas.struct(
    picture_error=schemas.STRING,
    width=schemas.INT,
    height=schemas.INT,
    n_channels=schemas.INT,
)
_IMAGE_CHANNEL_ORDER = {1: [0], 3: [2, 1, 0], 4: [2, 1, 0, 3]}
_FRAGMENTS_TYPE = ArrayType(schemas.STRING)
_NEW_SIZE_SCHEMA = schemas.struct(new_width=schemas.INT, new_height=schemas.INT)
# Decoded pixels can be far larger than the source files, so input and output batches are flushed at this size.
_MAX_BATCH_BYTES = 16 << 20
_DEVICE_ERROR_PATTERN = re.compile(
    r"out of memory|\bcuda\b|cudnn|cublas", re.IGNORECASE
)

_BatchFunction = Callable[[Sequence[DecodedImage]], Sequence[tuple]]


class ImageStep(NamedTuple):
    """A processing step applied to decoded images.

    ``start`` runs once per task and returns a batch function that computes each image's values for
    ``fields``. ``finish`` then derives the step's final columns from those fields in the JVM.
    """

    fields: StructType
    start: Callable[[], _BatchFunction]
    finish: Callable[[DataFrame], DataFrame] = lambda df: df


def _make_text_model_factory(
    loader: ModelLoader, options: Mapping
) -> Callable[[], _BatchFunction]:
    def start() -> _BatchFunction:
        model = loader(**options)

        def predict_batch(images: Sequence[DecodedImage]) -> list[tuple]:
            predictions = model([image.rgb for image in images])
            return [
                ([str(fragment) for fragment in prediction if fragment],)
                for prediction in predictions
            ]

        return predict_batch

    return start


def for_each_image(
    func: Callable[[DecodedImage], tuple],
) -> Callable[[], _BatchFunction]:
    """Wrap a per-image function that needs no setup as an ``ImageStep.start`` callable."""
    return lambda: lambda images: [func(image) for image in images]


def recognise_text(
    ocr_loader: ModelLoader, options: Mapping = OCR_OPTIONS
) -> ImageStep:
    """Return an OCR step that adds ``ocr_text`` and ``n_paragraphs`` ('' and 0 if no text is extracted)."""

    def finish(df: DataFrame) -> DataFrame:
        paragraphs = F.coalesce("paragraphs", F.array())
        ocr_df = df.withColumns(
            {"ocr_text": join_fragments(paragraphs), "n_paragraphs": F.size(paragraphs)}
        )
        return ocr_df.drop("paragraphs")

    return ImageStep(
        schemas.struct(paragraphs=_FRAGMENTS_TYPE),
        _make_text_model_factory(ocr_loader, options),
        finish,
    )


def caption(
    caption_loader: ModelLoader, options: Mapping = CAPTION_OPTIONS
) -> ImageStep:
    """Return a step that adds ``caption_text`` (null if captioning fails)."""
    return ImageStep(
        schemas.struct(fragments=_FRAGMENTS_TYPE),
        _make_text_model_factory(caption_loader, options),
        lambda df: df.withColumn(
            "caption_text", join_fragments(F.col("fragments"))
        ).drop("fragments"),
    )


def hash_pixels() -> ImageStep:
    """Return a step that adds ``rgb_md5``, a hash of the RGB pixels that is independent of the file encoding."""

    def apply(image: DecodedImage) -> tuple:
        return (hashlib.md5(image.rgb).hexdigest(),)

    return ImageStep(schemas.struct(rgb_md5=schemas.STRING), for_each_image(apply))


def resize(max_side: int = MAX_SIDE) -> ImageStep:
    """Return a step that adds the downscaled ``rgb`` bytes and size, with ``corner_red`` and ``mean_red`` as spot checks."""

    def apply(image: DecodedImage) -> tuple:
        resized = downscale(image.rgb, max_side)
        return (
            resized.shape[1],
            resized.shape[0],
            int(resized[0, 0, 0]),
            float(resized[:, :, 0].mean()),
            resized.tobytes(),
        )

    fields = schemas.struct(
        _NEW_SIZE_SCHEMA,
        corner_red=schemas.INT,
        mean_red=schemas.DOUBLE,
        rgb=schemas.BINARY,
    )
    return ImageStep(fields, for_each_image(apply))


def compress(encoder: Encoder, budget: int = MAX_ENCODED_BYTES) -> ImageStep:
    """Return a step that adds the best ``quality`` for the byte budget, the ``encoded`` bytes and a ``fits`` flag."""
    return ImageStep(
        schemas.struct(quality=schemas.INT, encoded=schemas.BINARY),
        for_each_image(lambda image: encode_within_budget(image.rgb, encoder, budget)),
        lambda df: df.withColumn("fits", F.octet_length("encoded") <= budget),
    )


def encode_inline(
    encoder: Encoder, max_side: int = MAX_SIDE, budget: int = MAX_ENCODED_BYTES
) -> ImageStep:
    """Return a step that adds ``image_base64``, a downscaled and compressed message payload, and its dimensions."""

    def apply(image: DecodedImage) -> tuple:
        resized = downscale(image.rgb, max_side)
        return (
            resized.shape[1],
            resized.shape[0],
            encode_within_budget(resized, encoder, budget)[1],
        )

    return ImageStep(
        schemas.struct(_NEW_SIZE_SCHEMA, payload=schemas.BINARY),
        for_each_image(apply),
        lambda df: df.withColumn("image_base64", encode_base64(F.col("payload"))).drop(
            "payload"
        ),
    )


def process_images(
    df: DataFrame, *steps: ImageStep, decoder: Decoder | None = None
) -> DataFrame:
    """Decode ``content`` and replace it with ``width``, ``height``, ``n_channels`` and the steps' columns.

    All rows are preserved. Values that could not be computed are null, with the cause in ``picture_error``.
    Errors unrelated to the image fail the task so that Spark retries it: a model or codec that cannot be
    loaded, an out-of-memory or device error, or a step that also fails on a blank image.
    """
    register_pickle_by_value()
    added_schema = schemas.struct(_DECODED_SCHEMA, *(step.fields for step in steps))
    passthrough_schema = schemas.drop_fields(df.schema, "content")
    result_type = pa.struct(to_arrow_schema(added_schema))
    step_factories = [(step.fields.names, step.start) for step in steps]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        step_funcs = None
        decode = decoder or get_decoder()
        for batch in batches:
            step_funcs = step_funcs or [
                (field_names, start()) for field_names, start in step_factories
            ]
            results = _process_contents(
                (content.as_py() for content in batch.column("content")),
                decode,
                step_funcs,
            )
            offset = 0
            for chunk in _batch_by_size(results, _result_size_bytes):
                passthrough_cols = (
                    batch.slice(offset, len(chunk))
                    .select(passthrough_schema.names)
                    .columns
                )
                yield pa.record_batch(
                    [*passthrough_cols, *pa.array(chunk, result_type).flatten()],
                    passthrough_schema.names + added_schema.names,
                )
                offset += len(chunk)

    processed_df = df.mapInArrow(
        process_partition, schemas.struct(passthrough_schema, added_schema)
    )
    for step in steps:
        processed_df = step.finish(processed_df)
    return processed_df


def _process_contents(
    contents: Iterable[bytes | None],
    decoder: Decoder,
    step_funcs: Sequence[tuple[list, _BatchFunction]],
) -> Iterator[dict]:
    decoded = (_try_decode(content, decoder) for content in contents)
    for batch in _batch_by_size(
        decoded, lambda row: row[1].pixels.nbytes if row[1] else 0, INFERENCE_BATCH_SIZE
    ):
        if valid_rows := [(result, image) for result, image in batch if image]:
            for field_names, batch_func in step_funcs:
                _run_step(field_names, batch_func, valid_rows)
        yield from (result for result, _ in batch)


def _try_decode(
    content: bytes | None, decoder: Decoder
) -> tuple[dict, DecodedImage | None]:
    if content is None:
        return {}, None
    try:
        image = decoder(content)
    except Exception as error:
        return {"picture_error": _format_error_or_raise(error)}, None
    return dict(zip(("height", "width", "n_channels"), image.pixels.shape)), image


def _run_step(
    field_names: list[str],
    batch_func: _BatchFunction,
    rows: Sequence[tuple[dict, DecodedImage]],
) -> None:
    """Add a step's output to each result. A failed batch is retried one image at a time to isolate the error."""
    try:
        outputs = batch_func([image for _, image in rows])
    except Exception as error:
        error_message = _format_error_or_raise(error)
        if len(rows) > 1:
            for row in rows:
                _run_step(field_names, batch_func, [row])
        else:
            # Health check with a blank image: raises if the step fails regardless of its input.
            batch_func([DecodedImage(np.zeros((64, 64, 3), np.uint8))])
            rows[0][0].setdefault("picture_error", error_message)
        return
    for (result, _), values in zip(rows, outputs, strict=True):
        result.update(zip(field_names, values))


def _format_error_or_raise(error: Exception) -> str:
    """Format the error as a string, or re-raise it if it is an infrastructure error."""
    if isinstance(
        error, (ImportError, MemoryError, ConnectionError, TimeoutError)
    ) or _DEVICE_ERROR_PATTERN.search(str(error)):
        raise error
    return f"{type(error).__name__}: {error}"


def _result_size_bytes(result: dict) -> int:
    return sum(len(value) for value in result.values() if isinstance(value, bytes))


def _batch_by_size(
    items: Iterable, size_func: Callable[..., int], max_items: int | None = None
) -> Iterator[list]:
    batch, n_bytes = [], 0
    for item in items:
        batch.append(item)
        n_bytes += size_func(item)
        if n_bytes >= _MAX_BATCH_BYTES or len(batch) == max_items:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def validate_images(files_df: DataFrame) -> DataFrame:
    """Add ``image_format``, ``recognised`` and ``n_bytes``, detecting the format from magic bytes only."""
    detected_format = image_format(F.col("content"))
    return files_df.withColumns(
        {
            "image_format": detected_format,
            "recognised": detected_format.isNotNull(),
            "n_bytes": F.length("content").cast("long"),
        }
    )


def filter_recognised_images(files_df: DataFrame) -> DataFrame:
    """Keep the files whose magic bytes match a known image format."""
    return files_df.where(image_format(F.col("content")).isNotNull())


def decoded_images(
    files_df: DataFrame, *steps: ImageStep, decoder: Decoder | None = None
) -> DataFrame:
    """Run ``process_images``, drop undecodable files and add ``pixel_mode`` as defined by Spark's image schema."""
    decoded_df = process_images(files_df, *steps, decoder=decoder).where(
        F.col("width").isNotNull()
    )
    return decoded_df.withColumn("pixel_mode", (F.col("n_channels") - 1) * 8)


def to_image_schema(files_df: DataFrame, origin_col: str = "file_name") -> DataFrame:
    """Return ``file_name`` and an ``image`` struct in Spark's image schema for each decodable file.

    Unlike Spark's image data source, which accepts some truncated files, this requires complete files.
    """

    def to_bgr_bytes(decoded_image: DecodedImage) -> tuple:
        return (
            decoded_image.pixels[
                :, :, _IMAGE_CHANNEL_ORDER[decoded_image.n_channels]
            ].tobytes(),
        )

    decoded_df = decoded_images(
        files_df,
        ImageStep(schemas.struct(data=schemas.BINARY), for_each_image(to_bgr_bytes)),
    )
    renamed_df = decoded_df.withColumnsRenamed(
        {"n_channels": "nChannels", "pixel_mode": "mode"}
    )
    image = F.struct(*ImageSchema.imageFields).alias("image")
    return renamed_df.withColumn("origin", F.col(origin_col)).select("file_name", image)


def get_image_sizes(images_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the dimensions of each ``image`` and the size of its pixel data in bytes."""
    return images_df.select(
        "file_name",
        "image.width",
        "image.height",
        F.col("image.nChannels").alias("n_channels"),
        F.length("image.data").cast("long").alias("n_pixel_bytes"),
        *extra_cols,
    )


def extract_ocr_text(files_df: DataFrame, ocr_loader: ModelLoader) -> DataFrame:
    """Run OCR on each file with a recognised image format. Files that fail to decode get ''."""
    return process_images(
        filter_recognised_images(files_df), recognise_text(ocr_loader)
    )


def caption_images(files_df: DataFrame, caption_loader: ModelLoader) -> DataFrame:
    """Add ``caption_text`` and drop the files that could not be captioned."""
    return process_images(files_df, caption(caption_loader)).where(
        F.col("caption_text").isNotNull()
    )


def process_inline_images(posts_df: DataFrame, *steps: ImageStep) -> DataFrame:
    """Run ``process_images`` on the ``image_base64`` payload, adding ``n_bytes`` and ``status``.

    The status is 'missing', 'bad_base64', 'bad_image' or 'ok'. The payload column is dropped.
    """
    payload = F.col("image_base64")
    content_df = posts_df.withColumns(
        {"has_payload": payload.isNotNull(), "content": decode_base64(payload)}
    )
    sized_df = content_df.withColumn("n_bytes", F.length("content").cast("long")).drop(
        "image_base64"
    )
    status = (
        F.when(~F.col("has_payload"), "missing")
        .when(F.col("n_bytes").isNull(), "bad_base64")
        .when(F.col("width").isNull(), "bad_image")
        .otherwise("ok")
    )
    return (
        process_images(sized_df, *steps)
        .withColumn("status", status)
        .drop("has_payload")
    )
