"""A commit log of numbered JSON records that jobs use to track completed work."""

import json
import logging
import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

from slopefit.sources.files import SharedPath

_log = logging.getLogger(__name__)

_RECORD_NAME = re.compile(r"(\d+)\.json")
_RECORD_CACHE_SIZE = 256


class Journal:
    """An append-only log of small records, supporting a single writer and multiple readers.

    A job writes its data to a new path and then commits it by appending a record that points to it.
    Data without a complete record is invisible to readers, so no cleanup is needed before a
    restart.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = SharedPath(spark, path)
        matches = map(_RECORD_NAME.fullmatch, self._folder.names())
        seq_nums = [int(match[1]) for match in matches if match]
        self._first = min(seq_nums, default=1)
        self._last = max(seq_nums, default=0)
        self._seen: dict[int, dict] = {}

    def _file(self, seq_num: int) -> SharedPath:
        return self._folder / f"{seq_num:010d}.json"

    def _catch_up(self) -> None:
        while self._file(self._last + 1).exists():
            self._last += 1

    def append(self, record: dict) -> int:
        """Append a record and return its 1-based sequence number."""
        self._catch_up()
        self._file(self._last + 1).create_text(json.dumps(record))
        self._last += 1
        return self._last

    def get(self, seq_num: int) -> dict | None:
        """Return the record with this sequence number, or None if it is missing or truncated."""
        if seq_num not in self._seen:
            file = self._file(seq_num)
            if not file.exists():
                return None
            if len(self._seen) >= _RECORD_CACHE_SIZE:
                self._seen.clear()
            try:
                self._seen[seq_num] = json.loads(file.read_text())
            except json.JSONDecodeError:
                _log.warning("ignoring the incomplete record %s", file)
                return None
        return self._seen[seq_num]

    def numbered(self) -> Iterator[tuple[int, dict]]:
        """Lazily iterate over complete records with their sequence numbers, newest first."""
        self._catch_up()
        seq_nums = range(self._last, self._first - 1, -1)
        return (
            (seq_num, record)
            for seq_num in seq_nums
            if (record := self.get(seq_num)) is not None
        )

    def newest_first(self) -> Iterator[dict]:
        """Lazily iterate over complete records, newest first."""
        return (record for _, record in self.numbered())

    def latest(self) -> dict | None:
        """Return the latest complete record, or None if there is none."""
        return next(self.newest_first(), None)
