"""Tests for image decoding, resizing, model inference and file sources. Corrupt files are synthetic."""

import os
import struct
import sys
import zlib
from collections import Counter
from types import SimpleNamespace
from unittest.mock import MagicMock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PythonException

from pictopic import schemas
from pictopic.imaging import codecs, pixels, pretrained, stand_ins
from pictopic.imaging.codecs import get_decoder, decode_plain_png
from pictopic.operators import pictures
from pictopic.plans.enrichment import process_image_files
from pictopic.sources import files
from pictopic.sources.tables import Table
from pictopic.streaming.pictures import watch_image_folder
from pictopic.streaming.runner import start_parquet_sink
from tests import by_hand
from tests.helpers import (
    assert_rows_equal,
    make_df,
    make_text_png,
    png,
    collect_sorted_rows,
)

SIDE_LENGTHS = st.integers(1, 12)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def make_image_files_df(spark, contents: dict[str, bytes]):
    df = make_df(
        spark,
        schemas.IMAGE_FILE,
        *({"file_name": n, "content": c} for n, c in contents.items()),
    )
    return df.drop("modified_at")


@deterministic_settings
@given(
    arrays(np.uint8, st.tuples(SIDE_LENGTHS, SIDE_LENGTHS, st.sampled_from([1, 3, 4]))),
    st.lists(st.integers(0, 4), min_size=1),
)
def test_png_round_trips_with_any_row_filters(image, filters):
    for row_filters in (filters, [filter_type % 3 for filter_type in filters]):
        assert np.array_equal(decode_plain_png(png(image, row_filters)).pixels, image)


def test_truncated_or_corrupt_png_fails_to_decode():
    valid_png = make_text_png("complete")
    for i in range(len(valid_png)):
        for corrupt_png in (
            valid_png[:i],
            valid_png[:i] + bytes([valid_png[i] ^ 1]) + valid_png[i + 1 :],
        ):
            with pytest.raises((ValueError, OSError)):
                decode_plain_png(corrupt_png)


@pytest.mark.parametrize(
    "size, fitted",
    [
        ((1600, 1200), (800, 600)),
        ((600, 2400), (200, 800)),
        ((1078, 500), (799, 371)),
        ((4000, 2), (800, 1)),
    ],
)
def test_compute_target_size(size, fitted):
    assert (
        pixels.compute_target_size(*size)
        == fitted
        == pixels.compute_target_size(*fitted)
    )


@deterministic_settings
@given(
    arrays(np.uint8, st.tuples(SIDE_LENGTHS, SIDE_LENGTHS, st.just(3))), SIDE_LENGTHS
)
def test_downscale_uses_area_averaging(rgb, max_side):
    downscaled = pixels.downscale(rgb, max_side)
    for channel in range(3):
        expected = by_hand.resize_by_area_average(
            rgb[:, :, channel], downscaled.shape[1], downscaled.shape[0]
        )
        assert np.abs(downscaled[:, :, channel] - expected).max() <= 0.501


def test_compress_uses_first_quality_within_budget_or_falls_back_to_lowest(spark):
    images_df = make_image_files_df(
        spark,
        {str(width): png(np.zeros((1, width))) for width in (10, 20, 50, 100, 200)},
    )
    compressed_df = pictures.decoded_images(
        images_df, pictures.compress(stand_ins.encoder, budget=30)
    )
    expected = [
        (10, 90, True),
        (20, 50, True),
        (50, 20, True),
        (100, 10, True),
        (200, 10, False),
    ]
    assert_rows_equal(compressed_df.select("width", "quality", "fits"), expected)


def test_decodes_image_over_200_megapixels():
    def make_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    side = 14_200
    header = struct.pack(">IIBBBBB", side, side, 8, 0, 0, 0, 0)
    scanlines = zlib.compress(bytes(side * (side + 1)), 1)
    content = (
        b"\x89PNG\r\n\x1a\n"
        + make_chunk(b"IHDR", header)
        + make_chunk(b"IDAT", scanlines)
        + make_chunk(b"IEND", b"")
    )
    assert get_decoder()(content).pixels.shape == (side, side, 1)


def test_installed_pillow_is_used_even_for_tiny_images_with_pixel_limit_disabled(
    monkeypatch,
):
    mock_pillow = MagicMock()
    mock_pillow.Image.open().convert.return_value = np.full((1, 1, 3), 7, np.uint8)
    monkeypatch.setitem(sys.modules, "PIL", mock_pillow)
    monkeypatch.setattr(codecs, "find_spec", bool)
    assert (
        get_decoder()(png([[0]])).pixels.max() == 7
        and mock_pillow.Image.MAX_IMAGE_PIXELS is None
    )


def test_bad_image_is_rejected_without_failing_its_batch(spark, tmp_path):
    def load_model(**_options):
        def predict(batch):
            if any(rgb.shape[1] == 4 for rgb in batch):
                raise RuntimeError("too narrow")
            return [[f"one of {len(batch)}"] for _ in batch]

        return predict

    images_df = make_image_files_df(
        spark, {f"{n:02}": make_text_png("x" if n == 17 else "xx") for n in range(19)}
    ).coalesce(1)
    target = Table(spark, tmp_path / "target")
    rejects = Table(spark, tmp_path / "rejects")
    process_image_files(images_df, [pictures.caption(load_model)], target, rejects)
    assert Counter(collect_sorted_rows(target.read(), "caption_text")) == {
        ("one of 16",): 16,
        ("one of 1",): 2,
    }
    assert collect_sorted_rows(rejects.read()) == [("17", "RuntimeError: too narrow")]


@pytest.mark.parametrize(
    "error", [MemoryError("none left"), RuntimeError("the weights are gone")]
)
def test_persistent_model_error_fails_job(spark, error):
    def predict(_batch):
        raise error

    with pytest.raises(PythonException, match=str(error)):
        pictures.caption_images(
            make_image_files_df(spark, {"a": make_text_png("x")}), lambda **_: predict
        ).collect()


def test_models_receive_options_load_once_per_task_and_report_per_image_errors(spark):
    load_calls = []

    def load_model(**options):
        load_calls.append(options)

        def predict(batch):
            if any(rgb.shape[1] == 4 for rgb in batch):
                raise RuntimeError("too narrow")
            return [
                [
                    f"{len(load_calls)} loads",
                    *(f"{name}={value}" for name, value in options.items()),
                ]
                for _ in batch
            ]

        return predict

    images_df = make_image_files_df(
        spark, {"a": make_text_png("x"), "b": b"junk", "c": make_text_png("xx")}
    ).coalesce(1)
    rows = pictures.process_images(
        images_df, pictures.recognise_text(load_model), pictures.caption(load_model)
    ).collect()
    assert (rows[0].ocr_text, rows[0].caption_text, rows[0].picture_error) == (
        "",
        None,
        "RuntimeError: too narrow",
    )
    assert rows[1].width is None and rows[1].picture_error
    assert rows[2].ocr_text == "2 loads languages=('en',) paragraph=True"
    assert (
        rows[2].caption_text
        == "2 loads max_length=32 num_beams=4 no_repeat_ngram_size=3 early_stopping=True"
    )


def test_model_load_error_fails_job(spark):
    def load_model(**_options):
        raise FileNotFoundError("no weights")

    with pytest.raises(PythonException, match="no weights"):
        pictures.caption_images(
            make_image_files_df(spark, {"a": make_text_png("x")}), load_model
        ).collect()


def test_large_results_stay_aligned_with_input_rows_across_output_batches(spark):
    def decode_to_large_image(content):
        return SimpleNamespace(
            pixels=np.empty((1, 1, 3)), rgb=np.full(6 << 20, content[0], np.uint8)
        )

    images_df = make_image_files_df(
        spark, {letter: letter.encode() for letter in "abcdefg"}
    ).coalesce(1)
    extract_rgb = pictures.for_each_image(lambda image: (image.rgb.tobytes(),))
    step = pictures.ImageStep(schemas.struct(rgb=schemas.BINARY), extract_rgb)
    result_df = pictures.process_images(images_df, step, decoder=decode_to_large_image)
    assert collect_sorted_rows(
        result_df.selectExpr("file_name", "substring(rgb, -1)")
    ) == [(c, c.encode()) for c in "abcdefg"]


def test_pretrained_loaders_forward_options_to_underlying_packages(monkeypatch):
    mock_packages = {name: MagicMock() for name in ("easyocr", "transformers", "PIL")}
    for name, package in mock_packages.items():
        monkeypatch.setitem(sys.modules, name, package)
    caption_pipeline = mock_packages["transformers"].pipeline.return_value
    caption_pipeline.return_value = [[{"generated_text": "a cat"}]]
    pretrained.recogniser(**pictures.OCR_OPTIONS)(["pixels"])
    mock_packages["easyocr"].Reader.assert_called_once_with(["en"], gpu="cpu")
    mock_packages["easyocr"].Reader().readtext.assert_called_once_with(
        "pixels", detail=0, paragraph=True
    )
    assert pretrained.captioner(**pictures.CAPTION_OPTIONS)(["pixels"]) == [["a cat"]]
    assert caption_pipeline.call_args.kwargs == {
        "batch_size": 1,
        "generate_kwargs": pictures.CAPTION_OPTIONS,
    }


def test_special_file_names_round_trip_without_path_traversal(spark, tmp_path):
    names = [
        "a b+c.png",
        "50%25.",
        "_x",
        ".y",
        "../up",
        "a:b",
        "escaped@z@",
        "é.gz",
        "[a]{b}*?#",
        "",
        "x._COPYING_",
    ]
    files_df = make_image_files_df(
        spark, {name: b"<" + name.encode() for name in names}
    )
    assert files.write_files(files_df, str(tmp_path / "files")) == len(names)
    files.write_files(
        make_image_files_df(spark, {"_x": b"must not replace the first"}),
        str(tmp_path / "files"),
    )
    assert collect_sorted_rows(
        files.read_files(spark, str(tmp_path / "files")), "file_name", "content"
    ) == collect_sorted_rows(files_df)
    assert [entry.name for entry in tmp_path.iterdir()] == ["files"]


def test_to_image_schema_matches_spark_image_source(spark, tmp_path):
    rng = np.random.default_rng(1)
    contents = {
        f"{n} +%.jpg": png(rng.integers(0, 256, (3, 2, n)), (4, 1)) for n in (1, 3, 4)
    } | {"no.png": b"text"}
    files.write_files(make_image_files_df(spark, contents), str(tmp_path))
    columns = [
        "file_name",
        *(f"image.{name}" for name in ("height", "width", "nChannels", "mode", "data")),
    ]
    actual = collect_sorted_rows(
        pictures.to_image_schema(make_image_files_df(spark, contents)), *columns
    )
    assert (
        actual == collect_sorted_rows(files.read_images(spark, str(tmp_path)), *columns)
        and len(actual) == 3
    )


@pytest.mark.parametrize("watch", [watch_image_folder, files.stream_images])
def test_restarted_file_stream_processes_each_file_exactly_once(spark, tmp_path, watch):
    input_dir = str(tmp_path / "files")
    output_dir = str(tmp_path / "sizes")
    for new_files in (
        {"a b.png": png(np.zeros((2, 3, 4))), "[junk]*?.png": b"junk"},
        {"old": png(np.zeros((1, 5)))},
    ):
        files.write_files(make_image_files_df(spark, new_files), input_dir)
        if "old" in new_files:
            os.utime(f"{input_dir}/old", (1e9, 1e9))
        start_parquet_sink(
            pictures.get_image_sizes(watch(spark, input_dir)),
            output_dir,
            tmp_path / "checkpoint",
        ).awaitTermination()
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [
        ("a b.png", 3, 2, 4, 24),
        ("old", 5, 1, 1, 5),
    ]
