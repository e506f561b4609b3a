"""Running totals of case reports and pool events."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfield.functions.calendar import format_month_index, utc_month_index
from tallyfield.functions.expressions import aliased_exprs
from tallyfield.functions.numbers import total
from tallyfield.ingest.feed import parse_study_reports
from tallyfield.ledger.tables import EVENT_COUNTS, LOG_POSITION
from tallyfield.panels.silver import select_geocoded_reports
from tallyfield.streaming.runner import StreamJob


def update_case_totals(job: StreamJob) -> DataFrame:
    """Update report and case totals per unit and half-year. A late report updates its original period."""
    keys = ["unit", "year", "half"]
    reports = select_geocoded_reports(parse_study_reports(job.read("case_reports")))
    return job.keep_current(
        reports.groupBy(*keys).agg(
            *aliased_exprs(n_reports="count(*)", cases=total("cases"))
        ),
        keys,
    )


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop duplicates within each Arrow batch up front, because streaming deduplication shuffles every row."""
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()


def update_event_counts(job: StreamJob) -> DataFrame:
    """Update event counts by type per pool and UTC month. Each event counts once, even if duplicated or late.

    This keeps every event's log position in the state store: two numbers each, evenly distributed across partitions.
    """
    keys = ["pair_address", "month"]
    month = format_month_index(utc_month_index("block_timestamp"))
    events = job.read("pool_events").select(
        *LOG_POSITION, "pair_address", "event_type", *aliased_exprs(month=month)
    )
    new_events = events.mapInArrow(
        _deduplicate_within_partition, events.schema
    ).dropDuplicates(list(LOG_POSITION))
    counts = new_events.groupBy(*keys).agg(
        *aliased_exprs(
            n_events="count(*)", **EVENT_COUNTS, last_block="max(block_number)"
        )
    )
    return job.keep_current(counts, keys)
