"""Persisted monthly summaries of transfer values, so drift monitoring only has to process new months."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyfield.functions.calendar import format_month_index, utc_month_index
from tallyfield.ledger.tables import deduplicate_log
from tallyfield.operators.sketches import (
    SUMMARY_SCHEMA,
    compare_summaries,
    describe_summaries,
    merge_cumulative_summaries,
    merge_summaries,
    build_summaries,
)
from tallyfield.session import materialize
from tallyfield.sources.documents import exists, read_document, write_document
from tallyfield.sources.parquet import write_table
from tallyfield.sources.segments import SegmentStore
from tallyfield.sources.tables import create_empty_df
from tallyfield.sources.task_files import qualify_path

_DATED_VALUE = (
    f"{format_month_index(utc_month_index('block_timestamp'))} AS month",
    "value",
)
_SCHEMA = f"month STRING, {SUMMARY_SCHEMA}"


def _month_filter_sql(label: str) -> str:
    """Build a timestamp range filter for a 'YYYY-MM' UTC month, which allows Parquet predicate pushdown."""
    start = datetime.strptime(label, "%Y-%m")
    end = start.replace(start.year + start.month // 12, start.month % 12 + 1)
    return f"(block_timestamp >= TIMESTAMP '{start}Z' AND block_timestamp < TIMESTAMP '{end}Z')"


@dataclass(frozen=True)
class MonthlySummaries(ABC):
    """Monthly summaries stored in ``folder``, computed over deduplicated transfers with finite values."""

    spark: SparkSession
    folder: str

    @abstractmethod
    def summaries(self) -> DataFrame:
        """Return one row per stored month."""

    def drift(self) -> DataFrame:
        """Compare each month after the first to a baseline of all earlier months, binned by baseline decile."""
        summaries = self.summaries()
        return compare_summaries(
            merge_cumulative_summaries(summaries, "month"), summaries, ["month"]
        )

    def profile(self) -> DataFrame:
        """Return cumulative value statistics as of the end of each month."""
        return describe_summaries(
            merge_cumulative_summaries(self.summaries(), "month", inclusive=True),
            ["month"],
        )


class ValueHistory(MonthlySummaries):
    """Value history that is updated by overwriting whole month partitions."""

    def add(self, transfers: DataFrame, months: Sequence[str] | None = None) -> None:
        """Summarise the given months (default all), overwriting only their partitions."""
        filtered = (
            transfers
            if months is None
            else transfers.where(
                " OR ".join(["false", *map(_month_filter_sql, months)])
            )
        )
        writer = build_summaries(
            deduplicate_log(filtered, _DATED_VALUE), ["month"]
        ).write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.folder, mode="overwrite", partitionBy="month", compression="zstd"
        )

    def summaries(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.folder)


class IncrementalValueHistory(MonthlySummaries):
    """Value history updated incrementally from a ledger store, so late transfers do not force a month's recompute.

    Merging a sketch twice would double-count its values. A single checkpoint file therefore records both the current
    summaries and the ledger version they cover, and it is written last.
    """

    def catch_up(self, store: SegmentStore) -> int:
        """Merge in the transfers added since the last checkpoint and return the ledger version reached."""
        ledger_path = qualify_path(self.spark, store.folder)
        until = store.manifest().version
        checkpoint = self._progress()
        if checkpoint.get("ledger", ledger_path) != ledger_path:
            raise ValueError(
                f"{self.folder} follows {checkpoint['ledger']}, not {ledger_path}"
            )
        if (since := checkpoint.get("version", 0)) == until:
            return until
        new_values = store.added("transfers", since, until).selectExpr(*_DATED_VALUE)
        existing = self._stored(checkpoint)
        updates = materialize(build_summaries(new_values, ["month"]))
        merged = merge_summaries(
            existing.join(updates, "month", "left_semi").unionByName(updates), ["month"]
        )
        new_checkpoint = {
            "ledger": ledger_path,
            "version": until,
            "summaries": f"summaries-{uuid.uuid4().hex}",
        }
        write_table(
            existing.join(updates, "month", "left_anti").unionByName(merged),
            f"{self.folder}/{new_checkpoint['summaries']}",
        )
        write_document(self.spark, f"{self.folder}/progress.json", new_checkpoint)
        return until

    def summaries(self) -> DataFrame:
        return self._stored(self._progress())

    def _progress(self) -> dict:
        path = f"{self.folder}/progress.json"
        return read_document(self.spark, path) if exists(self.spark, path) else {}

    def _stored(self, checkpoint: dict) -> DataFrame:
        if not checkpoint:
            return create_empty_df(self.spark, _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(
            f"{self.folder}/{checkpoint['summaries']}"
        )
