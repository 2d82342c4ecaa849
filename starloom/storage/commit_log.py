"""A commit log of numbered JSON records. Creating a record publishes a change."""

import json
from bisect import bisect_left

from starloom.runtime.files import Folder


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the same table first. Tables support one writer at a time."""


class CommitLog:
    """An append-only log of immutable records, numbered consecutively from 1."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._records: dict[int, dict] = {}
        self._seen = 0

    def last_number(self) -> int:
        """Return the latest commit number (0 if none). Exponential search avoids a file listing."""
        last_seen, step = self._seen, 1
        while self._exists(last_seen + step):
            last_seen, step = last_seen + step, step * 2
        candidates = range(last_seen + 1, last_seen + step)
        self._seen = last_seen + bisect_left(
            candidates, True, key=lambda n: not self._exists(n)
        )
        return self._seen

    def read(self, number: int) -> dict:
        """Return the record with the given commit number."""
        if number not in self._records:
            self._records[number] = json.loads(
                self._folder.read_text(_file_name(number))
            )
        return self._records[number]

    def write(self, number: int, record: dict) -> None:
        """Publish a record. ``number`` must directly follow the last commit the writer saw."""
        try:
            self._folder.create_text(_file_name(number), json.dumps(record))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{error} was committed by another writer"
            ) from error

    def _exists(self, number: int) -> bool:
        return self._folder.exists(_file_name(number))


def _file_name(number: int) -> str:
    return f"{number:010d}.json"
