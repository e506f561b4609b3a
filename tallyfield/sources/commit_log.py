"""A versioned JSON document that supports multiple writers through optimistic concurrency control.

A writer reads the latest version, computes the new content and tries to create the next version's file. Exactly one
writer succeeds per version; the others re-read the log and retry. Versions start at 1 and are contiguous and
immutable. Atomicity relies on :func:`~tallyfield.sources.documents.create_document` and shares its limitations.
"""

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tallyfield.sources.documents import create_document, exists, read_document


@dataclass(frozen=True)
class CommitLog:
    """An append-only commit log stored in ``folder``, with one file per version."""

    spark: SparkSession
    folder: str

    def has(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return exists(self.spark, self._path(version))

    def latest(self) -> int:
        """Return the latest version, or 0 if empty. Uses exponential search, as listing cost grows with the log."""
        upper_bound = 1
        while self.has(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda version: not self.has(version),
            )
            - 1
        )

    def read(self, version: int) -> Any:
        """Return the content of ``version``; raises ``FileNotFoundError`` if it does not exist."""
        return read_document(self.spark, self._path(version))

    def commit(self, build_content: Callable[[int], Any]) -> int:
        """Commit ``build_content(latest_version)`` as the next version and return the new version number.

        ``build_content`` is called again after each write conflict. If it returns None, nothing is committed and the
        version it was called with is returned.
        """
        while True:
            version = self.latest()
            if (content := build_content(version)) is None:
                return version
            if create_document(self.spark, self._path(version + 1), content):
                return version + 1

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:012d}.json"
