"""Tests for listing and reading large directories on the executors. The images and corrupt files are synthetic."""

import hashlib
import struct
from urllib.parse import unquote

import numpy as np
import pyarrow.fs
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader

from pictopic.plans.enrichment import catalogue_folder
from pictopic.sources import large_folders
from pictopic.sources.large_folders import LargeFolder
from pictopic.sources.tables import Table
from pictopic.streaming.pictures import watch_image_folder
from pictopic.streaming.runner import start_parquet_sink
from tests.helpers import assert_rows_equal, png, collect_sorted_rows

PNG = png(np.array([[[1, 2, 3]]]))
BMP = (
    b"BM"
    + struct.pack("<IIIIiiHH24x", 58, 0, 54, 40, 1, 1, 1, 24)
    + bytes([3, 2, 1, 0])
)
PIXELS = bytes([3, 2, 1])


def write_files(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_catalogue_stores_origin_and_pixels_for_images_with_special_file_names(
    spark, tmp_path
):
    images = dict.fromkeys(
        [".dot", "_line", "a b+%41é.gz", "a:b", "day=1/deep"], PNG
    ) | {"[b] {c}*%é.bmp": BMP}
    ignored_files = {
        "empty": b"",
        "cut.png": PNG[:-4],
        "text": b"BMX",
        "x._COPYING_": PNG,
        "." + "0" * 32: PNG,
        "sub/x": PNG,
    }
    folder = write_files(tmp_path / "my files", images | ignored_files)
    target = Table(spark, tmp_path / "images")
    catalogue_folder(folder, target)
    stored_rows = collect_sorted_rows(
        target.read(),
        "origin",
        "file_name",
        "n_channels",
        "pixel_mode",
        "pixels",
        "pixel_md5",
    )
    digest = hashlib.md5(PIXELS).hexdigest()
    expected = [
        (f"file://{folder}/{name}", name.rpartition("/")[2], 3, 16, PIXELS, digest)
        for name in images
    ]
    assert_rows_equal(
        [(unquote(origin), *rest) for origin, *rest in stored_rows], expected
    )


def test_driver_loads_file_paths_in_batches_without_listing_directory(
    spark, tmp_path, monkeypatch
):
    load_calls = []
    original_load = DataFrameReader.load
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda reader, paths: load_calls.append(paths) or original_load(reader, paths),
    )
    monkeypatch.setattr(large_folders, "FILES_PER_GROUP", 2)
    images = {f"{n}.png": PNG for n in range(5)} | {f"{n}.bmp": BMP for n in range(5)}
    catalogue_df = catalogue_folder(
        write_files(tmp_path / "files", images), Table(spark, tmp_path / "images")
    )
    assert_rows_equal(
        catalogue_df.select("file_name", "pixel_md5"),
        [(name, hashlib.md5(PIXELS).hexdigest()) for name in images],
    )
    assert [len(paths) for paths in load_calls] == [2, 2, 1]


def test_catalogue_handles_globs_and_empty_or_missing_directories(spark, tmp_path):
    folder = write_files(tmp_path / "files", {"a/x.png": PNG, "a/y.bmp": BMP})
    target = Table(spark, tmp_path / "images")
    assert collect_sorted_rows(
        catalogue_folder(f"{folder}/*/*.png", target), "file_name"
    ) == [("x.png",)]
    assert catalogue_folder(folder, target).count() == 0
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        catalogue_folder(f"{folder}/missing", target)


def test_file_deleted_after_listing_is_skipped(spark, tmp_path):
    folder = LargeFolder.at(spark, write_files(tmp_path, {"here": b"1"}))
    entries_df = spark.createDataFrame([("here",), ("gone",)], "entry string")
    assert collect_sorted_rows(folder.read(entries_df), "file_name", "content") == [
        ("here", b"1")
    ]


def test_non_local_filesystem_lists_same_entries(tmp_path):
    write_files(
        tmp_path / "files",
        dict.fromkeys(["a", "_b", "day=1/c", "sub/d", "e._COPYING_"], b""),
    )
    filesystem = pyarrow.fs.SubTreeFileSystem(
        str(tmp_path), pyarrow.fs.LocalFileSystem()
    )
    assert sorted(large_folders._entries(filesystem, "files")) == ["_b", "a", "day=1/c"]


def run_stream_once(spark, folder, output_dir):
    file_names_df = watch_image_folder(spark, folder).select("file_name")
    query = start_parquet_sink(
        file_names_df, output_dir / "seen", output_dir / "checkpoint"
    )
    query.awaitTermination()
    return query.lastProgress, [
        name
        for (name,) in collect_sorted_rows(spark.read.parquet(str(output_dir / "seen")))
    ]


def test_watch_image_folder_tracks_seen_files_in_state_store(spark, tmp_path):
    batches = [
        ({"a": PNG, "junk": b"x"}, 2, ["a"]),
        ({}, 2, ["a"]),
        ({"_b": PNG, "c._COPYING_": PNG}, 3, ["_b", "a"]),
    ]
    for new_files, expected_state_rows, expected_names in batches:
        progress, names = run_stream_once(
            spark, write_files(tmp_path / "files", new_files), tmp_path
        )
        assert [state.numRowsTotal for state in progress.stateOperators] == [
            expected_state_rows
        ]
        assert names == expected_names


def test_file_added_before_uncommitted_batch_replay_is_processed_exactly_once(
    spark, tmp_path
):
    run_stream_once(spark, write_files(tmp_path / "files", {"a": PNG}), tmp_path)
    run_stream_once(spark, write_files(tmp_path / "files", {"b": PNG}), tmp_path)
    for name in ("1", ".1.crc", "1.crc", ".1.crc.crc"):
        (tmp_path / "checkpoint" / "commits" / name).unlink(missing_ok=name != "1")
    _, names = run_stream_once(
        spark, write_files(tmp_path / "files", {"c": PNG}), tmp_path
    )
    assert names == ["a", "b", "c"]
