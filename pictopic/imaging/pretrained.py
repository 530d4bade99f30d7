"""Pretrained OCR and captioning models and the JPEG encoder. Executors must have their packages and weights."""

from __future__ import annotations

import io
from collections.abc import Callable, Sequence

import numpy as np
from pyspark import TaskContext

CAPTION_CHECKPOINT = "Salesforce/blip-image-captioning-base"

_BatchModel = Callable[[Sequence[np.ndarray]], list[list[str]]]


def _get_device() -> str:
    """Return the GPU that Spark assigned to this task, falling back to the CPU."""
    task_context = TaskContext.get()
    gpu = task_context.resources().get("gpu") if task_context else None
    return f"cuda:{gpu.addresses[0]}" if gpu else "cpu"


def recogniser(languages: Sequence[str], **options) -> _BatchModel:
    """Build a batch OCR function backed by ``easyocr``."""
    import easyocr

    reader = easyocr.Reader(list(languages), gpu=_get_device())
    return lambda images: [reader.readtext(rgb, detail=0, **options) for rgb in images]


def captioner(checkpoint: str = CAPTION_CHECKPOINT, **options) -> _BatchModel:
    """Build a batch captioning function from any ``transformers`` image-to-text checkpoint."""
    from PIL import Image
    from transformers import pipeline

    device = _get_device()
    precision = "float32" if device == "cpu" else "float16"
    caption_pipeline = pipeline(
        "image-to-text", model=checkpoint, device=device, torch_dtype=precision
    )

    def generate_captions(images: Sequence[np.ndarray]) -> list[list[str]]:
        outputs = caption_pipeline(
            list(map(Image.fromarray, images)),
            batch_size=len(images),
            generate_kwargs=options,
        )
        return [
            [prediction["generated_text"] for prediction in output]
            for output in outputs
        ]

    return generate_captions


def encoder(rgb: np.ndarray, quality: int) -> bytes:
    """Encode an image as JPEG with Pillow, at a quality from 1 to 100."""
    from PIL import Image

    buffer = io.BytesIO()
    Image.fromarray(rgb).save(buffer, format="JPEG", quality=quality)
    return buffer.getvalue()
