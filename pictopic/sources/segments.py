"""Idempotent directory writes that never modify existing data.

Each write creates a new numbered subdirectory, a *segment*, which is committed once it contains
Spark's ``_SUCCESS`` marker. An ``added`` segment is a delta that appends to the contents, and a
``whole`` segment is a snapshot that supersedes all earlier segments. Failed writes therefore have
no effect, and retries are detected by their idempotency key. Cleanup of superseded segments is
left to the storage retention policy. Each directory supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from pictopic.sources import filesystem

_SEGMENT_NAME_PATTERN = re.compile(r"(\d{10})-(added|whole)-([\w-]+)")
_SUCCESS_MARKER = "_SUCCESS"


class Segment(NamedTuple):
    """Metadata for one write: its sequence number, snapshot flag, idempotency key and directory."""

    number: int
    whole: bool
    key: str
    folder: str


class SegmentLog:
    """An ordered log of the segments under one path, independent of file format.

    An externally written path is treated as a single read-only snapshot. To extend such data, pass
    it as the ``base`` of a new path: it then serves as the first segment without being copied or
    modified.
    """

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.base = base
        self._known_complete: set[Segment] = set()
        self._names: set[str] | None = None

    def current(self) -> list[Segment]:
        """Return the committed segments from the latest snapshot onward, oldest first."""
        all_segments = self._listed()
        if all_segments is None:
            return [Segment(0, True, "", self.path)]
        current_segments: list[Segment] = []
        for segment in filter(self._is_complete, reversed(all_segments)):
            current_segments.insert(0, segment)
            if segment.whole:
                return current_segments
        return (
            [Segment(0, True, "", str(self.base)), *current_segments]
            if self.base
            else current_segments
        )

    def require(self) -> list[Segment]:
        """Return the current segments, raising ``FileNotFoundError`` if there are none."""
        segments = self.current()
        if not segments:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        return segments

    def written(self, key: str) -> Segment | None:
        """Return the committed segment with this idempotency key, if any."""
        matching_segments = (
            segment for segment in self._listed() or [] if segment.key == key
        )
        return next(filter(self._is_complete, matching_segments), None)

    def superseded(self) -> list[str]:
        """Return the superseded segment directories, which can be deleted once running jobs stop reading them."""
        current_segments = self.current()
        return [
            segment.folder
            for segment in self._listed() or []
            if current_segments and segment < current_segments[0]
        ]

    def write(
        self,
        save_fn: Callable[[Segment], None],
        whole: bool,
        key: str | None = None,
        number: int | None = None,
    ) -> Segment:
        """Write a segment with ``save_fn`` and commit it, or return the one already committed under ``key``.

        ``number`` defaults to the next sequence number.
        """
        all_segments = self._listed()
        if all_segments is None:
            raise ValueError(
                f"{self.path} holds files from other software; write to a new folder instead."
            )
        if key and (existing_segment := self.written(key)):
            return existing_segment
        key = key or uuid.uuid4().hex
        number = number or (all_segments[-1].number + 1 if all_segments else 1)
        name = f"{number:010d}-{'whole' if whole else 'added'}-{key}"
        if not _SEGMENT_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"A write key may hold only letters, digits, '_' and '-', not {key!r}."
            )
        segment = Segment(number, whole, key, f"{self.path}/{name}")
        if self._names is not None:
            self._names = self._names | {name}
        save_fn(segment)
        filesystem.touch(self.spark, f"{segment.folder}/{_SUCCESS_MARKER}")
        return segment

    def _listed(self) -> list[Segment] | None:
        """List all segments, committed or not. Return None if the path contains only non-segment entries."""
        names = (
            filesystem.visible_names(self.spark, self.path)
            if self._names is None
            else sorted(self._names)
        )
        matches = filter(None, map(_SEGMENT_NAME_PATTERN.fullmatch, names))
        segments = [
            Segment(int(m[1]), m[2] == "whole", m[3], f"{self.path}/{m[0]}")
            for m in matches
        ]
        return None if names and not segments else segments

    def _is_complete(self, segment: Segment) -> bool:
        """Return whether a segment is committed.

        Commits are permanent, so they are cached to avoid repeated checks in long-running streams.
        """
        if segment not in self._known_complete and filesystem.exists(
            self.spark, f"{segment.folder}/{_SUCCESS_MARKER}"
        ):
            self._known_complete.add(segment)
        return segment in self._known_complete


@contextmanager
def listed_once(*outputs: object) -> Iterator[None]:
    """Cache the directory listing of each ``SegmentLog`` in ``outputs`` for the duration of the block.

    While its listing is cached, a log sees only the new segments that it writes itself.
    """
    segment_logs = [output for output in outputs if isinstance(output, SegmentLog)]
    try:
        for segment_log in segment_logs:
            segment_log._names = set(
                filesystem.visible_names(segment_log.spark, segment_log.path)
            )
        yield
    finally:
        for segment_log in segment_logs:
            segment_log._names = None
