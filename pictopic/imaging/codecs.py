"""Image decoding with Pillow if it is installed, or with a minimal fallback PNG decoder otherwise."""

from __future__ import annotations

import io
import struct
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from importlib.util import find_spec

import numpy as np

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3, 6: 4}
_SUB, _UP, _AVERAGE, _PAETH = 1, 2, 3, 4


@dataclass
class DecodedImage:
    """A greyscale, RGB or RGBA image, stored as a uint8 array of shape (height, width, channels)."""

    pixels: np.ndarray

    @property
    def n_channels(self) -> int:
        """The number of channels: 1, 3 or 4."""
        return self.pixels.shape[2]

    @cached_property
    def rgb(self) -> np.ndarray:
        """RGB pixels for model input. Greyscale is replicated across channels; alpha is dropped without blending."""
        return (
            self.pixels.repeat(3, axis=2)
            if self.n_channels == 1
            else np.ascontiguousarray(self.pixels[:, :, :3])
        )


def get_decoder() -> Callable[[bytes], DecodedImage]:
    """Return the decoder used for all images on this host, regardless of size. It raises on incomplete images."""
    return _decode_with_pillow if find_spec("PIL") else decode_plain_png


def _decode_with_pillow(content: bytes) -> DecodedImage:
    from PIL import Image

    Image.MAX_IMAGE_PIXELS = None
    if content.startswith(_PNG_SIGNATURE):
        # Validate every chunk: Pillow ignores corruption after the pixel data, which the fallback decoder rejects.
        deque(_iter_png_chunks(content), maxlen=0)
    image = Image.open(io.BytesIO(content))
    return DecodedImage(
        np.atleast_3d(
            np.asarray(
                image if image.mode in ("L", "RGB", "RGBA") else image.convert("RGB")
            )
        )
    )


def _iter_png_chunks(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Yield the type and data of each chunk. Raise if the file is truncated or fails a CRC check."""
    start, chunk_type = len(_PNG_SIGNATURE), b""
    while chunk_type != b"IEND":
        end = start + 8 + int.from_bytes(content[start : start + 4])
        if content[end : end + 4] != zlib.crc32(content[start + 4 : end]).to_bytes(4):
            raise ValueError("the PNG is cut off or damaged")
        chunk_type = content[start + 4 : start + 8]
        yield chunk_type, content[start + 8 : end]
        start = end + 4


def decode_plain_png(content: bytes) -> DecodedImage:
    """Decode a complete 8-bit, non-interlaced greyscale, RGB or RGBA PNG. Raise for any other input."""
    if not content.startswith(_PNG_SIGNATURE):
        raise ValueError("not a PNG, and Pillow is not installed")
    (_, header), *chunks = _iter_png_chunks(content)
    width, height, bit_depth, colour_type, _, _, interlaced = struct.unpack(
        ">IIBBBBB", header
    )
    n_channels = _CHANNELS_BY_COLOUR_TYPE.get(colour_type)
    if bit_depth != 8 or interlaced or not (n_channels and width and height):
        raise ValueError("not a plain PNG, and Pillow is not installed")
    row_bytes = 1 + width * n_channels
    compressed = b"".join(data for chunk_type, data in chunks if chunk_type == b"IDAT")
    raw = zlib.decompressobj().decompress(compressed, height * row_bytes + 1)
    scanlines = np.frombuffer(raw, np.uint8).reshape(height, row_bytes)
    filters = scanlines[:, 0]
    pixels = scanlines[:, 1:].reshape(height, width, n_channels).copy()
    for y in np.flatnonzero(filters):
        pixels[y] = _unfilter_scanline(
            int(filters[y]), pixels[y], pixels[y - 1] if y else np.zeros_like(pixels[0])
        )
    return DecodedImage(pixels)


def _unfilter_scanline(
    kind: int, row: np.ndarray, previous_row: np.ndarray
) -> np.ndarray:
    """Reverse a PNG scanline filter, which stores each byte as its residual from a neighbour-based predictor."""
    if kind == _SUB:
        return row.cumsum(axis=0, dtype=np.uint8)
    if kind == _UP:
        return row + previous_row
    if kind not in (_AVERAGE, _PAETH):
        raise ValueError("the PNG has an unknown row filter")
    bytes_per_pixel = row.shape[1]
    decoded = bytearray(bytes_per_pixel)
    previous_bytes = previous_row.tobytes()
    for residual, up, up_left in zip(
        row.tobytes(), previous_bytes, bytes(bytes_per_pixel) + previous_bytes
    ):
        left = decoded[-bytes_per_pixel]
        if kind == _AVERAGE:
            predictor = (left + up) // 2
        else:
            dist_left = abs(up - up_left)
            dist_up = abs(left - up_left)
            dist_up_left = abs(left + up - 2 * up_left)
            predictor = (
                left
                if dist_left <= dist_up and dist_left <= dist_up_left
                else up if dist_up <= dist_up_left else up_left
            )
        decoded.append((residual + predictor) % 256)
    return np.frombuffer(decoded, np.uint8, offset=bytes_per_pixel).reshape(row.shape)
