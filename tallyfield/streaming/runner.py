"""Run Structured Streaming queries that read file sources and write to keyed tables."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tallyfield.sources.keyed_table import KeyedTable
from tallyfield.sources.tables import SCHEMAS


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as a Spark interval string for windows and watermarks."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


@dataclass(frozen=True)
class StreamJob:
    """Reads Parquet files as they land in ``inbox`` and stores its checkpoint and tables in ``target``."""

    spark: SparkSession
    inbox: str
    target: str
    files_per_batch: int = 1000

    def read(self, table_name: str) -> DataFrame:
        """Read ``inbox`` as a stream, using the declared schema of the given raw table."""
        reader = self.spark.readStream.schema(SCHEMAS[table_name])
        return reader.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        ).parquet(self.inbox)

    def catch_up(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "update",
        conf_overrides: Mapping[str, str] | None = None,
    ) -> list[StreamingQueryProgress]:
        """Process all available micro-batches with ``write_batch``, which must be idempotent, and return the progress.

        A query copies the session config when it starts, so ``conf_overrides`` apply to this query only.
        """
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", f"{self.target}/checkpoint"
        )
        with ExitStack() as stack:
            for name, value in (conf_overrides or {}).items():
                stack.callback(self.spark.conf.set, name, self.spark.conf.get(name))
                self.spark.conf.set(name, value)
            query = writer.foreachBatch(write_batch).trigger(availableNow=True).start()
        query.awaitTermination()
        return query.recentProgress

    def keep_current(self, aggregate_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert a streaming aggregate's changed rows for each available micro-batch and return the output table."""
        table = KeyedTable(
            self.spark,
            f"{self.target}/table",
            aggregate_df.schema.toNullable().toDDL(),
            keys,
        )
        self.catch_up(aggregate_df, table.upsert)
        return table.read()
