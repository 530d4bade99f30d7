"""Downscale and compress images so that they can be embedded in a message."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

MAX_SIDE = 800
MAX_ENCODED_BYTES = 1 << 20
QUALITY_LEVELS = range(90, 0, -10)

Encoder = Callable[[np.ndarray, int], bytes]


def compute_target_size(
    width: int, height: int, max_side: int = MAX_SIDE
) -> tuple[int, int]:
    """Fit both dimensions within ``max_side``, preserving the aspect ratio. Never upscales or returns 0."""
    scale = min(1, max_side / max(width, height))
    return max(1, int(width * scale)), max(1, int(height * scale))


def downscale(rgb: np.ndarray, max_side: int = MAX_SIDE) -> np.ndarray:
    """Downscale the image to fit within ``max_side`` using area averaging."""
    height, width, _ = rgb.shape
    new_width, new_height = compute_target_size(width, height, max_side)
    if (new_width, new_height) == (width, height):
        return rgb
    return np.rint(
        _downsample_axis(_downsample_axis(rgb, new_height, axis=0), new_width, axis=1)
    ).astype(np.uint8)


def _downsample_axis(pixels: np.ndarray, target_size: int, axis: int) -> np.ndarray:
    """Downsample one axis to ``target_size``. Each iteration adds the next overlapping source line to every output line."""
    span = pixels.shape[axis] / target_size
    starts = np.arange(target_size) * span
    means = 0
    for offset in range(math.ceil(span) + 1):
        indices = starts.astype(int) + offset
        overlap = (
            np.minimum(starts + span, indices + 1) - np.maximum(starts, indices)
        ).clip(0)
        weights = np.expand_dims((overlap / span).astype(np.float32), (1 - axis, 2))
        means += pixels.take(indices, axis, mode="clip") * weights
    return means


def encode_within_budget(
    rgb: np.ndarray, encoder: Encoder, max_bytes: int = MAX_ENCODED_BYTES
) -> tuple[int, bytes]:
    """Return ``(quality, bytes)`` for the highest quality that fits ``max_bytes``, or for the lowest if none does."""
    attempts = ((quality, bytes(encoder(rgb, quality))) for quality in QUALITY_LEVELS)
    return next(
        attempt
        for attempt in attempts
        if len(attempt[1]) <= max_bytes or attempt[0] == QUALITY_LEVELS[-1]
    )
