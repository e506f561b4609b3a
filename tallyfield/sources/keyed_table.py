"""Idempotent upserts on plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyfield.operators.ranking import first_per_key
from tallyfield.sources.documents import glob_paths, write_document
from tallyfield.sources.parquet import write_table
from tallyfield.sources.tables import create_empty_df

_CHANGES = "_changes.json"
_SNAPSHOT = "_snapshot.json"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as ``version=`` partitions, exposing the latest row for each key.

    Upsert cost is proportional to the size of the changes. Every ``snapshot_every``-th version is a full
    snapshot, so a read scans at most that many partitions and older ones can be expired. A version becomes
    visible once its commit marker is written. Rewriting a version replaces it, so batch replays are idempotent.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 16

    def versions(self, before: int | None = None) -> list[int]:
        """Return the committed versions, starting from the latest snapshot."""
        markers = {}
        for path in glob_paths(self.spark, f"{self.path}/version=*/_*.json"):
            version_str, marker = path.rsplit("=", 1)[1].split("/")
            if before is None or int(version_str) < before:
                markers[int(version_str)] = marker
        last_snapshot = max(
            (version for version, marker in markers.items() if marker == _SNAPSHOT),
            default=0,
        )
        return sorted(version for version in markers if version >= last_snapshot)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just prior to version ``before``."""
        paths = [self._folder(version) for version in self.versions(before)]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        df = (
            self.spark.read.schema(f"{self.schema}, version BIGINT")
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return (
            first_per_key(df, self.keys, "version DESC") if len(paths) > 1 else df
        ).drop("version")

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Insert or replace the rows for the keys in ``changes``, leaving all other rows unchanged."""
        if len(self.versions(version)) < self.snapshot_every:
            self._commit(changes, version, _CHANGES)
        else:
            union_df = changes.selectExpr("*", "0 AS _age").unionByName(
                self.read(version).selectExpr("*", "1 AS _age")
            )
            self.replace(
                first_per_key(union_df, self.keys, "_age").drop("_age"), version
            )

    def replace(self, rows: DataFrame, version: int) -> None:
        """Replace the table contents by committing ``rows`` as a full snapshot."""
        self._commit(rows, version, _SNAPSHOT)

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _commit(self, rows: DataFrame, version: int, marker: str) -> None:
        write_table(rows, self._folder(version))
        write_document(
            self.spark, f"{self._folder(version)}/{marker}", {"keys": list(self.keys)}
        )
