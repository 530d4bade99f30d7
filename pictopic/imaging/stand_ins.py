"""Stub implementations of the OCR model, the captioning model and the JPEG encoder.

They are deterministic functions of the pixels, for dry runs and for testing the jobs that call the models.
They perform no real inference; see ``pictopic.imaging.pretrained`` for the real models.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np

_PRINTABLE_PREFIX_PATTERN = re.compile(rb"[ -~]*")


def recogniser(**_options) -> Callable[[Sequence[np.ndarray]], list[list[str]]]:
    """Build an OCR stub that decodes the red channel of the top and bottom rows as ASCII, one paragraph per row."""

    def extract_text(rgb: np.ndarray) -> list[str]:
        return [
            _PRINTABLE_PREFIX_PATTERN.match(rgb[row, :, 0].tobytes())[0].decode("ascii")
            for row in (0, -1)
        ]

    return lambda images: [extract_text(rgb) for rgb in images]


def captioner(**_options) -> Callable[[Sequence[np.ndarray]], list[list[str]]]:
    """Build a captioning stub that describes the image's shape and dominant colour, e.g. 'a wide blue picture'."""

    def generate_caption(rgb: np.ndarray) -> list[str]:
        height, width, _ = rgb.shape
        shape = "wide" if width > height else "tall" if height > width else "square"
        colour = ("red", "green", "blue")[
            rgb.sum(axis=0, dtype=np.int64).sum(axis=0).argmax()
        ]
        return ["a", shape, colour, "picture"]

    return lambda images: [generate_caption(rgb) for rgb in images]


def encoder(rgb: np.ndarray, quality: int) -> bytes:
    """Return the first ``quality`` percent of the raw bytes, so that size scales with quality as in a real codec."""
    return rgb.reshape(-1)[: rgb.size * quality // 100].tobytes()
