"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import contextlib
import io
import math
import os
import struct
import zlib
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timezone

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from pictopic import schemas
from pictopic.taxonomy import Community, Taxonomy

TAXONOMY = Taxonomy(
    (
        Community("goals", 1, 0, "sport"),
        Community("films", 2, 1, "ent"),
        Community("Votes", 3, 2, "pol"),
        Community("cats", 4, 3, "oth"),
        Community("hoops", 5, 0, "sport"),
    )
)


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables.")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in os.listdir(data_dir):
            path = (
                f"{data_dir}/{name}/*.parquet"
                if os.path.isdir(f"{data_dir}/{name}")
                else f"{data_dir}/{name}"
            )
            if name.endswith(".parquet"):
                connection.read_parquet(path).create_view(name.removesuffix(".parquet"))
        return pa.table(connection.sql(statement))


def make_df(spark: SparkSession, schema: StructType, *rows: dict) -> DataFrame:
    """Create a DataFrame from partial rows, filling omitted columns with null."""
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, unknown_columns
    return schemas.create_small_dataframe(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def make_submission(
    feed_seq: int, post_id: str, url: str | None, subreddit: str = "goals", **fields
) -> dict:
    return {
        "feed_seq": feed_seq,
        "id": post_id,
        "url": url,
        "subreddit": {"display_name": subreddit},
        **fields,
    }


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        return [str(v) for v in row if not isinstance(v, float)], [
            v for v in row if isinstance(v, float)
        ]

    return sorted(
        (tuple(map(_normalize_value, row)) for row in rows), key=floats_last_key
    )


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, normalising timestamps to UTC and NaN to a comparable string."""
    if isinstance(table, DataFrame):
        table = (table.select(*columns) if columns else table).toArrow()
    utc_columns = (
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return _sort_rows(zip(*(column.to_pylist() for column in utc_columns)))


def records(df: DataFrame) -> list[dict]:
    return [dict(zip(df.columns, row)) for row in collect_sorted_rows(df)]


def evaluate(
    spark: SparkSession,
    func: Callable[[Column], Column],
    dtype: DataType,
    values: Sequence,
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = schemas.create_small_dataframe(
        spark, enumerate(values), schemas.struct(place=schemas.INT, value=dtype)
    )
    results = dict(collect_sorted_rows(df.select("place", func(df["value"]))))
    return [results[i] for i in range(len(values))]


def assert_evaluates_to(
    spark: SparkSession, func: Callable[[Column], Column], dtype: DataType, cases: dict
) -> None:
    assert dict(zip(cases, evaluate(spark, func, dtype, list(cases)))) == cases


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and comparing floats with a tolerance."""
    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else _sort_rows(actual)
    )
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        rows_match = len(left) == len(right) and all(
            (
                math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(left, right)
        )
        assert rows_match, f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_records_equal(actual: DataFrame, expected: Iterable[dict]) -> None:
    """Like ``assert_rows_equal``, but ``expected`` holds dicts keyed by column name and must not be empty."""
    expected_rows = [[row[name] for name in actual.columns] for row in expected]
    assert expected_rows, "an empty result would prove nothing"
    assert_rows_equal(actual, expected_rows)


def png(pixels, filters: Sequence[int] = (0,)) -> bytes:
    """Encode height x width x channels values as a PNG, cycling through the given row filters."""
    pixels = np.atleast_3d(np.asarray(pixels, np.uint8))
    height, width, channels = pixels.shape
    rows = [[0] * (width + 1) * channels] + [
        [0] * channels + row.reshape(-1).tolist() for row in pixels
    ]
    data = bytearray()
    for y in range(height):
        filter_type, prev_row, row = filters[y % len(filters)], rows[y], rows[y + 1]
        data.append(filter_type)
        for value, left, up, upper_left in zip(
            row[channels:], row, prev_row[channels:], prev_row
        ):
            paeth = min(
                (left, up, upper_left),
                key=lambda candidate: abs(left + up - upper_left - candidate),
            )
            data.append(
                (value - (0, left, up, (left + up) // 2, paeth)[filter_type]) % 256
            )

    def encode_chunk(chunk_type: bytes, body: bytes) -> bytes:
        return (
            struct.pack(">I", len(body))
            + chunk_type
            + body
            + struct.pack(">I", zlib.crc32(chunk_type + body))
        )

    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    compressed = zlib.compress(bytes(data))
    idat_chunks = encode_chunk(b"IDAT", compressed[:5]) + encode_chunk(
        b"IDAT", compressed[5:]
    )
    return (
        b"\x89PNG\r\n\x1a\n"
        + encode_chunk(b"IHDR", header)
        + idat_chunks
        + encode_chunk(b"IEND", b"")
    )


def make_text_png(top: str, bottom: str = "") -> bytes:
    """Build a wide red PNG from which the stub OCR model reads ``top`` and ``bottom`` as paragraphs."""
    pixels = np.zeros((2, max(len(top), len(bottom)) + 3, 3), np.uint8)
    pixels[0, : len(top), 0] = list(top.encode())
    pixels[1, : len(bottom), 0] = list(bottom.encode())
    return png(pixels)
