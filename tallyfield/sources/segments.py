"""Parquet tables that ingest overlapping loads and are compacted into one segment per position range.

A manifest lists the active loads and segments with their position bounds. Every change writes new folders and then
commits the next manifest version, so readers always see each row exactly once and an interrupted job leaves the tables
unchanged. Loads and compactions may run concurrently: each applies its change to the latest version at commit time.
Folders that the manifest no longer references are not deleted, so earlier versions stay readable;
:meth:`SegmentStore.unreferenced` lists them for cleanup.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyfield.functions.expressions import aliased_exprs
from tallyfield.operators.ranking import first_per_key
from tallyfield.operators.repeats import split_duplicate_candidates
from tallyfield.session import concurrently
from tallyfield.sources.commit_log import CommitLog
from tallyfield.sources.documents import escape_glob, glob_paths
from tallyfield.sources.parquet import write_table
from tallyfield.sources.tables import create_empty_df

RANGE_WIDTH = 1_000_000

# A LOAD part may duplicate any row. SEGMENT and NEW_ROWS parts share no rows with any other part of either kind.
LOAD = "load"
NEW_ROWS = "new_rows"
SEGMENT = "segment"


class TableLayout(NamedTuple):
    """A table's schema, its deduplication ``keys``, and the SQL expression for a row's integer ``position``.

    Keys and position must not be null. A table without a position has a single segment.
    """

    schema: str
    keys: Sequence[str]
    position: str = "0L"


class Part(NamedTuple):
    """An active data folder, with its minimum and maximum position and the ranges in which it has rows."""

    kind: str
    folder: str
    low: int
    high: int
    ranges: list[int]

    def overlaps(self, other: "Part") -> bool:
        """Return whether the two parts could contain the same row."""
        return (
            self.low <= other.high
            and other.low <= self.high
            and not set(self.ranges).isdisjoint(other.ranges)
        )


class Manifest(NamedTuple):
    """The parts of every table at one version, and the range width, which is fixed by the first load."""

    version: int
    width: int
    parts: dict[str, list[Part]]


@dataclass(frozen=True)
class SegmentStore:
    """A versioned store for ``tables``, rooted at ``folder``."""

    spark: SparkSession
    folder: str
    tables: Mapping[str, TableLayout]
    range_width: int = RANGE_WIDTH

    @property
    def is_started(self) -> bool:
        """Whether the store has at least one commit."""
        return self._log.has(1)

    def manifest(self, version: int | None = None) -> Manifest:
        """Return the manifest for ``version``, by default the latest. Version 0 is the empty store."""
        version = self._log.latest() if version is None else version
        log_entry = self._log.read(version) if version else {"tables": {}}
        parts = {
            table: [Part(**part) for part in log_entry["tables"].get(table, [])]
            for table in self.tables
        }
        return Manifest(version, log_entry.get("range_width", self.range_width), parts)

    def read(
        self,
        table: str,
        window: tuple[int, int] | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Read deduplicated rows, optionally within a ``window`` of positions. Parts outside it are pruned."""
        parts = self.manifest(version).parts[table]
        if window is None:
            return self._once(table, parts)
        overlapping = [
            part for part in parts if part.low <= window[1] and window[0] <= part.high
        ]
        return self._once(table, overlapping).where(
            F.expr(self.tables[table].position).between(*window)
        )

    def added(self, table: str, since: int, until: int | None = None) -> DataFrame:
        """Return the deduplicated rows that are in version ``until`` (default: latest) but not in version ``since``.

        Only the loads between the two versions are read, even if they have since been compacted. A LOAD part is also
        anti-joined with the keys of the earlier parts it overlaps; NEW_ROWS parts require no earlier data to be read.
        """
        base_parts, *snapshots = (
            manifest.parts[table] for manifest in self._manifests(since, until)
        )
        loads = {
            part.folder: part
            for parts in snapshots
            for part in parts
            if part.kind != SEGMENT and part not in base_parts
        }
        return self._once(table, list(loads.values()), known=base_parts)

    def append(
        self, loads: Iterable[tuple[str, DataFrame]], only_new: bool = False
    ) -> int:
        """Write each (table, DataFrame) pair as a separate load, commit them atomically and return the version.

        With ``only_new``, rows are deduplicated on write, so later reads can skip that step. A load that overlaps a
        part it was not checked against, from this call or a concurrent writer, is downgraded to a LOAD part.
        """
        snapshot, loads = self.manifest(), list(loads)
        written = concurrently(
            self.spark,
            [partial(self._store_load, *load, snapshot, only_new) for load in loads],
        )
        new_parts = [
            (table, part) for (table, _), parts in zip(loads, written) for part in parts
        ]

        def add_new_parts(current: Manifest) -> dict[str, list[Part]]:
            if current.width != snapshot.width:
                raise ValueError(
                    f"{self.folder} was begun with ranges of {current.width}, not of {snapshot.width}"
                )
            for table, part in new_parts:
                unchecked = (
                    other
                    for other in current.parts[table]
                    if other not in snapshot.parts[table]
                )
                current.parts[table].append(
                    part._replace(kind=LOAD)
                    if any(map(part.overlaps, unchecked))
                    else part
                )
            return current.parts

        return self._commit(add_new_parts).version

    def compact(self, max_loads: int = 0) -> None:
        """For each table with more than ``max_loads`` loads, merge them into the segments of the affected ranges.

        Loads committed in the meantime stay active alongside the new segments. If a concurrent compaction replaces
        some of a table's parts first, the result for that table is discarded and retried on the latest version.
        """
        snapshot = self.manifest()
        n_loads = {
            table: sum(part.kind != SEGMENT for part in parts)
            for table, parts in snapshot.parts.items()
        }
        to_compact = [table for table in self.tables if n_loads[table] > max_loads]
        merges = dict(
            zip(
                to_compact,
                concurrently(
                    self.spark,
                    [partial(self._merge, table, snapshot) for table in to_compact],
                ),
            )
        )

        def replace_merged_parts(current: Manifest) -> dict[str, list[Part]]:
            return {
                table: [part for part in current.parts[table] if part not in merged]
                + segments
                for table, (merged, segments) in merges.items()
                if all(part in current.parts[table] for part in merged)
            }

        active_parts = self._commit(replace_merged_parts).parts
        if any(
            segments[0] not in active_parts[table]
            for table, (_, segments) in merges.items()
        ):
            self.compact(max_loads)

    def range_of(self, table: str, width: int) -> str:
        """Return the SQL expression for a row's range ID: its position floor-divided by ``width``."""
        position = self.tables[table].position
        return f"({position} - pmod({position}, {width})) DIV {width}"

    def unreferenced(self, keep_from: int | None = None) -> list[str]:
        """List the folders left by compacted loads, replaced segments and interrupted jobs.

        Delete them only while no job is running. Folders referenced by the latest version, or by any version from
        ``keep_from`` onwards, are excluded.
        """
        retained = (
            [self.manifest()] if keep_from is None else self._manifests(keep_from)
        )
        referenced = tuple(
            {
                f"/{part.folder}"
                for manifest in retained
                for parts in manifest.parts.values()
                for part in parts
            }
        )
        patterns = (
            f"{escape_glob(self.folder)}/*/{suffix}"
            for suffix in ("load-*", "segments-*/range=*")
        )
        return [
            path
            for pattern in patterns
            for path in glob_paths(self.spark, pattern)
            if not path.endswith(referenced)
        ]

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/manifests")

    def _manifests(self, first: int, last: int | None = None) -> list[Manifest]:
        latest = self._log.latest()
        last = latest if last is None else last
        if not 0 <= first <= last <= latest:
            raise ValueError(
                f"{self.folder} has the versions 0 to {latest}, not {first} to {last}"
            )
        return [self.manifest(version) for version in range(first, last + 1)]

    def _commit(self, change: Callable[[Manifest], dict[str, list[Part]]]) -> Manifest:
        """Commit the parts that ``change`` returns for each updated table. With no updates, no version is created."""

        def build_log_entry(version: int) -> dict | None:
            current = self.manifest(version)
            if not (updates := change(current)):
                return None
            tables = {
                table: [
                    part._asdict() for part in sorted(parts, key=lambda part: part.low)
                ]
                for table, parts in (current.parts | updates).items()
            }
            return {"range_width": current.width, "tables": tables}

        return self.manifest(self._log.commit(build_log_entry))

    def _scan(self, table: str, parts: Iterable[Part]) -> DataFrame:
        schema = self.tables[table].schema
        paths = [f"{self.folder}/{part.folder}" for part in parts]
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*paths) if paths else create_empty_df(self.spark, schema)

    def _keys(
        self, table: str, parts: Iterable[Part], range_ids: set[int]
    ) -> DataFrame:
        overlapping = (part for part in parts if range_ids.intersection(part.ranges))
        return self._scan(table, overlapping).select(*self.tables[table].keys)

    def _without(
        self, table: str, rows: DataFrame, parts: Iterable[Part], range_ids: set[int]
    ) -> DataFrame:
        """Deduplicate ``rows``, which must lie within ``range_ids``, and drop those already in ``parts``."""
        keys = list(self.tables[table].keys)
        existing_keys_df = self._keys(table, parts, range_ids)
        return (
            first_per_key(rows, keys, keys[0])
            .join(existing_keys_df, keys, "left_anti")
            .select(*rows.columns)
        )

    def _once(
        self, table: str, parts: Sequence[Part], known: Sequence[Part] = ()
    ) -> DataFrame:
        """Read ``parts`` deduplicated. Only LOAD parts and the keys of overlapping ``parts`` or ``known`` are shuffled."""
        raw_parts, deduped_parts = (
            [part for part in parts if (part.kind == LOAD) == is_load]
            for is_load in (True, False)
        )
        range_ids = {range_id for part in raw_parts for range_id in part.ranges}
        df = self._scan(table, deduped_parts)
        if not raw_parts:
            return df
        return df.union(
            self._without(
                table, self._scan(table, raw_parts), [*deduped_parts, *known], range_ids
            )
        )

    def _spans(self, table: str, rows: DataFrame, width: int) -> list[Row]:
        """Return the minimum and maximum position of each non-empty range."""
        positions_df = rows.select(
            *aliased_exprs(
                number=self.range_of(table, width), position=self.tables[table].position
            )
        )
        return sorted(
            positions_df.groupBy("number")
            .agg(*aliased_exprs(low="min(position)", high="max(position)"))
            .collect()
        )

    def _store_load(
        self, table: str, rows: DataFrame, manifest: Manifest, only_new: bool
    ) -> list[Part]:
        rows, parts = (
            rows.to(create_empty_df(self.spark, self.tables[table].schema).schema),
            manifest.parts[table],
        )
        if only_new:
            range_ids = (
                {span.number for span in self._spans(table, rows, manifest.width)}
                if parts
                else set()
            )
            unique_df, candidates_df = split_duplicate_candidates(
                rows, self._keys(table, parts, range_ids)
            )
            rows = unique_df.union(
                self._without(table, candidates_df, parts, range_ids)
            )
        folder = f"{table}/load-{uuid.uuid4().hex}"
        if not (
            spans := self._spans(
                table, write_table(rows, f"{self.folder}/{folder}"), manifest.width
            )
        ):
            return []
        return [
            Part(
                NEW_ROWS if only_new else LOAD,
                folder,
                spans[0].low,
                spans[-1].high,
                [span[0] for span in spans],
            )
        ]

    def _merge(self, table: str, manifest: Manifest) -> tuple[list[Part], list[Part]]:
        """Write compacted segments, and return the parts to replace and the segments that replace them.

        Loads are range-partitioned by range ID and key, which co-locates duplicates and spreads even a very large range
        across all tasks. Rows that are already in a segment are rewritten without a shuffle.
        """
        layout = self.tables[table]
        parts = manifest.parts[table]
        folder = f"{table}/segments-{uuid.uuid4().hex}"
        range_ids = {
            range_id
            for part in parts
            if part.kind != SEGMENT
            for range_id in part.ranges
        }
        merged = [part for part in parts if range_ids.intersection(part.ranges)]
        segments, loads = (
            [part for part in merged if (part.kind == SEGMENT) == is_segment]
            for is_segment in (True, False)
        )
        select_cols = ["*", *aliased_exprs(range=self.range_of(table, manifest.width))]
        sort_cols = ["range", *layout.keys]
        existing_df = self._scan(table, segments)
        incoming_df = self._scan(table, loads)
        if segments and any(part.kind == LOAD for part in loads):
            incoming_df = incoming_df.join(
                existing_df.select(*layout.keys), list(layout.keys), "left_anti"
            )
        new_df = first_per_key(
            incoming_df.select(*select_cols).repartitionByRange(*sort_cols),
            sort_cols,
            layout.keys[0],
        )
        sorted_df = (
            existing_df.select(*select_cols).unionByName(new_df) if segments else new_df
        ).sortWithinPartitions(*sort_cols)
        sorted_df.write.parquet(
            f"{self.folder}/{folder}", partitionBy="range", compression="zstd"
        )
        written_df = self._scan(table, [Part(SEGMENT, folder, 0, 0, [])])
        spans = self._spans(table, written_df, manifest.width)
        return merged, [
            Part(SEGMENT, f"{folder}/range={range_id}", low, high, [range_id])
            for range_id, low, high in spans
        ]
