"""Row-by-row reference implementations of the jobs, independent of Spark and the library under test."""

from __future__ import annotations

import base64
import csv
import io
import json
import math
import re
import struct
import zlib
from functools import cache
from urllib.parse import urlsplit

import numpy as np

from tests.helpers import read_table_rows

CATEGORIES = ("sport", "ent", "pol", "oth")
ARCHIVE_COLUMNS = (
    "id title subreddit score num_comments created_utc author upvote_ratio img_filename ocr_text url selftext "
    "img_url caption_text"
).split()
MESSAGE_STRING_FIELDS = "id title selftext ocr_text caption_text subreddit author img_url img_filename".split()
INTEGER_FIELDS = ["score", "num_comments"]
DOUBLE_FIELDS = ["created_utc", "upvote_ratio"]
MESSAGE_FIELDS = MESSAGE_STRING_FIELDS + INTEGER_FIELDS + DOUBLE_FIELDS


def deduplicate(rows: list[dict], *identity: str) -> list[dict]:
    """Deduplicate rows on the ``identity`` key columns and sort them by that key."""
    rows_by_key = {tuple(row[name] for name in identity): row for row in rows}
    return [rows_by_key[key] for key in sorted(rows_by_key)]


def without_non_finite(row: dict) -> dict:
    return {
        name: None if isinstance(v, float) and not math.isfinite(v) else v
        for name, v in row.items()
    }


def is_image(content: bytes) -> bool:
    return bool(
        re.match(
            rb"\x89PNG\r\n\x1a\n|\xff\xd8\xff|II\*\0|MM\0\*|BM|RIFF....WEBP",
            content,
            re.DOTALL,
        )
    )


@cache
def pixels(content: bytes) -> np.ndarray | None:
    """Decode a PNG byte by byte into a (height, width, channels) array, or return None if it is not a complete PNG."""
    if not (
        content.startswith(b"\x89PNG\r\n\x1a\n") and content.endswith(b"IEND\xaeB`\x82")
    ):
        return None
    width, height, _, colour_type = struct.unpack(">IIBB", content[16:26])
    channels = {0: 1, 2: 3, 6: 4}[colour_type]
    compressed = b""
    remaining = content[8:]
    while remaining:
        length = int.from_bytes(remaining[:4])
        compressed += remaining[8 : 8 + length] if remaining[4:8] == b"IDAT" else b""
        remaining = remaining[12 + length :]
    raw = io.BytesIO(zlib.decompress(compressed))
    rows = [bytearray((width + 1) * channels)]
    for _ in range(height):
        filter_type = raw.read(1)[0]
        row = bytearray(channels) + raw.read(width * channels)
        prev_row = rows[-1]
        for i in range(channels, len(row) if filter_type else 0):
            left, up, upper_left = (
                row[i - channels],
                prev_row[i],
                prev_row[i - channels],
            )
            if filter_type == 4:
                predictor = min(
                    (left, up, upper_left),
                    key=lambda value: abs(left + up - upper_left - value),
                )
            else:
                predictor = (0, left, up, (left + up) // 2)[filter_type]
            row[i] = (row[i] + predictor) % 256
        rows.append(row)
    return np.frombuffer(b"".join(rows), np.uint8).reshape(
        height + 1, width + 1, channels
    )[1:, 1:]


def rgb(content: bytes) -> np.ndarray | None:
    decoded = pixels(content)
    return (
        None
        if decoded is None
        else decoded[:, :, [0, 0, 0] if decoded.shape[2] == 1 else [0, 1, 2]]
    )


def paragraphs(content: bytes) -> list[str]:
    texts = []
    for row in () if pixels(content) is None else rgb(content)[[0, -1], :, 0].tolist():
        end = next(
            (i for i, value in enumerate(row) if not 32 <= value <= 126), len(row)
        )
        texts += [bytes(row[:end]).decode()] if end else []
    return texts


def caption(content: bytes) -> str | None:
    if (image := rgb(content)) is None:
        return None
    channel_sums = [int(image[:, :, channel].sum()) for channel in range(3)]
    shape = ("square", "wide", "tall")[np.sign(image.shape[1] - image.shape[0])]
    return f"a {shape} {('red', 'green', 'blue')[channel_sums.index(max(channel_sums))]} picture"


def get_resized_dimensions(content: bytes) -> tuple[int, int]:
    height, width, _ = pixels(content).shape
    scale = min(800 / width, 800 / height)
    return (
        (width, height)
        if scale >= 1
        else (max(1, math.floor(width * scale)), max(1, math.floor(height * scale)))
    )


def resize_by_area_average(channel: np.ndarray, width: int, height: int) -> np.ndarray:
    def overlap_weights(old_size: int, new_size: int) -> np.ndarray:
        edges = np.linspace(0, old_size, new_size + 1)[:, None]
        cells = np.arange(old_size)
        return (
            (np.minimum(edges[1:], cells + 1) - np.maximum(edges[:-1], cells)).clip(0)
            * new_size
            / old_size
        )

    return (
        overlap_weights(channel.shape[0], height)
        @ channel
        @ overlap_weights(channel.shape[1], width).T
    )


def select_quality(n_rgb_bytes: int) -> int:
    return next(
        (
            quality
            for quality in range(90, 10, -10)
            if n_rgb_bytes * quality // 100 <= 1 << 20
        ),
        10,
    )


def compute_inline_sizes(content: bytes) -> dict:
    width, height = get_resized_dimensions(content)
    n_bytes = 3 * width * height * select_quality(3 * width * height) // 100
    return {
        "new_width": width,
        "new_height": height,
        "payload_chars": 4 * math.ceil(n_bytes / 3),
    }


def read_image_files(folder: str) -> dict[str, bytes]:
    return {
        file["file_name"]: file["content"]
        for file in read_table_rows(folder, "image_files")
    }


def read_downloads(folder: str) -> dict[str, bytes | None]:
    assets = read_table_rows(folder, "remote_assets")
    return {
        asset["url"]: asset["content"]
        for asset in assets
        if asset["http_status"] == 200
    }


def labels(folder: str) -> dict[str, int]:
    return {
        community["subreddit"]: community["label"]
        for community in read_table_rows(folder, "communities")
    }


def read_archived_ids(folder: str) -> set[str]:
    return {post["id"] for post in read_table_rows(folder, "archive_posts")}


def build_asset_filename(post_id: str, url: str | None) -> str | None:
    return (
        None
        if url is None
        else f"{post_id}.{urlsplit(url).path.split('/')[-1].split('.')[-1]}"
    )


def deliveries(folder: str, use_store: bool = True) -> list[dict]:
    """Return deduplicated, flattened submissions in feed order, with image ``content``, OCR, caption and ``outcome``."""
    label_map = labels(folder)
    files = read_image_files(folder) if use_store else {}
    downloads = read_downloads(folder)
    result = []
    for raw in deduplicate(read_table_rows(folder, "submissions"), "feed_seq"):
        subreddit = (raw["subreddit"] or {}).get("display_name")
        filename = build_asset_filename(raw["id"], raw["url"])
        post = raw | {
            "subreddit": subreddit,
            "author": (raw["author"] or {}).get("name"),
            "img_filename": filename,
        }
        content = files.get(filename, downloads.get(raw["url"]))
        post |= {
            "label": label_map.get(subreddit),
            "content": content,
            "ocr_text": None,
            "caption_text": None,
        }
        if (
            subreddit not in label_map
            or raw["is_self"]
            or raw["is_video"]
            or raw["post_hint"] not in (None, "image")
        ):
            post["outcome"] = "skipped"
        elif content is None or not is_image(content):
            post["outcome"] = "fetch_failed" if content is None else "not_image"
        else:
            post |= {
                "outcome": "enriched",
                "ocr_text": " ".join(paragraphs(content)),
                "caption_text": caption(content),
            }
        result.append(post)
    return result


def get_latest_per_id(rows: list[dict]) -> list[dict]:
    return list({row["id"]: row for row in rows}.values())


def published(folder: str, use_store: bool = True, inline: bool = False) -> list[dict]:
    seen_ids = read_archived_ids(folder)
    published_posts = []
    for post in deliveries(folder, use_store):
        if post["outcome"] == "enriched" and not (
            inline and pixels(post["content"]) is None
        ):
            published_posts.append(
                post | {"archived": post["id"] not in seen_ids, "img_url": post["url"]}
            )
            seen_ids.add(post["id"])
    return published_posts


def build_message_document(post: dict) -> dict:
    return without_non_finite(
        {name: post["url" if name == "img_url" else name] for name in MESSAGE_FIELDS}
    )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def parse_message(value: bytes | None) -> dict | str:
    """Parse a message into a typed document, or return the rejection reason."""
    if not value:
        return "empty"
    try:
        message = json.loads(value.decode(), parse_constant=_reject_json_constant)
    except ValueError:
        return "malformed"
    if not isinstance(message, dict) or not isinstance(
        document := message.get("document"), dict
    ):
        return "no_document"
    if document.get("id") is None:
        return "no_id"
    parsed = dict.fromkeys([*MESSAGE_FIELDS, "image_base64"])
    for name in parsed:
        value = document.get(name)
        if name in INTEGER_FIELDS:
            parsed[name] = (
                value if type(value) is int and -(2**31) <= value < 2**31 else None
            )
        elif name in DOUBLE_FIELDS:
            parsed[name] = float(value) if type(value) in (int, float) else None
        elif value is not None:
            parsed[name] = (
                value
                if isinstance(value, str)
                else json.dumps(value, separators=(",", ":"))
            )
    return parsed


def read_decoded_messages(folder: str, table: str) -> list[dict]:
    messages = deduplicate(read_table_rows(folder, table), "offset_no", "partition_no")
    return [
        msg | document
        for msg in messages
        if isinstance(document := parse_message(msg["msg_value"]), dict)
    ]


def decode_inline_payload(text: str | None) -> tuple[str, bytes | None]:
    if text is None:
        return "missing", None
    encoded = text.replace("\r", "").replace("\n", "")
    if not re.fullmatch(
        r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", encoded
    ):
        return "bad_base64", None
    content = base64.b64decode(encoded)
    return "bad_image" if pixels(content) is None else "ok", content


def parse_csv(content: str, any_layout: bool = False) -> list[dict] | str:
    """Parse CSV content into typed records, or return the reason the file is rejected."""
    records = filter(None, csv.reader(io.StringIO(content, newline=""), strict=True))
    try:
        header = next(records, [])
    except csv.Error:
        return "bad_header"
    has_valid_columns = "id" in header and len(
        set(header) & set(ARCHIVE_COLUMNS)
    ) == len(header)
    if not (has_valid_columns if any_layout else header == ARCHIVE_COLUMNS):
        return "bad_header"
    try:
        rows = [dict(zip(header, record, strict=True)) for record in records]
        return [
            {name: _parse_csv_value(name, record.get(name)) for name in ARCHIVE_COLUMNS}
            for record in rows
        ]
    except (csv.Error, ValueError):
        return "malformed"


def _parse_csv_value(name: str, text: str | None) -> str | float | None:
    if not text or name not in INTEGER_FIELDS + DOUBLE_FIELDS:
        return text or None
    if set(text) - set("0123456789+-.eE") or (
        name in INTEGER_FIELDS and not -(2**31) <= int(text) < 2**31
    ):
        raise ValueError(text)
    return int(text) if name in INTEGER_FIELDS else float(text)


def all_text(post: dict) -> str:
    return " ".join(
        post[name]
        for name in ("title", "selftext", "ocr_text", "caption_text")
        if post[name] is not None
    )


def bucket(token: str) -> int:
    """Return the low 16 bits of the token's 32-bit MurmurHash3 with seed 42."""

    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> (32 - bits)) % 2**32

    data, state = token.encode(), 42
    for i in range(0, len(data), 4):
        state ^= (
            rotate_left(int.from_bytes(data[i : i + 4], "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if i + 4 <= len(data):
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state % 2**16


@cache
def _weights(folder: str) -> dict[int, dict]:
    return {row["bucket_no"]: row for row in read_table_rows(folder, "model_weights")}


def predicted_category(folder: str, text: str) -> str:
    tokens = re.split(r"[ \t\n\v\f\r]", text.lower())
    while text and tokens and not tokens[-1]:
        tokens.pop()
    weights = _weights(folder)
    matched = [
        weights[bucket_no] for bucket_no in map(bucket, tokens) if bucket_no in weights
    ]
    margins = [
        weights[-1][f"w_{name}"] + sum(row["idf"] * row[f"w_{name}"] for row in matched)
        for name in CATEGORIES
    ]
    return CATEGORIES[margins.index(max(margins))]
