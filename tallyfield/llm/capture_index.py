"""A globally sorted capture index, built with an external merge sort.

Each task sorts its captures into runs of bounded length and partitions them at shared split keys. The run segments
in each key range are then merged with a loser tree (Knuth, "Sorting and Searching", 5.4.1). The split keys include
the capture date and archive location, so even a single URL's history can be spread over many ranges.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfield.llm.batches import get_shuffle_partitions, stored
from tallyfield.operators.ordered import add_running_aggregates

RUN_ROWS = 100_000
RANGE_ROWS = 200_000
# Bounds the number of split keys. Beyond ten billion captures, ranges grow in size rather than in number.
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 20
READ_AHEAD = 256

_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"(?P<host>[^/?#]*?)(?P<port>:\d+)?(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#|\Z)"
)


def url_key(url: str) -> str:
    """Canonicalise a URL into a SURT-style key that sorts by domain, such as ``com,example)/a?x=1``.

    Ignores case, scheme, user info, a leading ``www``, default ports, the fragment and query parameter order.
    """
    host, port, path, query = _URL_PATTERN.match(url.lower()).groups("")
    domain = ",".join(reversed(host.strip(".").split("."))) + (
        "" if port in (":80", ":443") else port
    )
    return f"{domain}){path.rstrip('/') or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def loser_tree_merge(runs: Iterable[Iterable]) -> Iterator:
    """Merge sorted runs with one comparison per tree level for each item. Ties go to the earlier run."""
    iterators = [iter(run) for run in runs]
    n_runs = len(iterators)

    def next_entry(run_index: int) -> tuple:
        """Return the run's next ``(is_exhausted, item, run_index)`` entry; exhausted runs sort last."""
        return next(
            ((False, item, run_index) for item in iterators[run_index]),
            (True, run_index, run_index),
        )

    winners = [None] * n_runs + [next_entry(run_index) for run_index in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if n_runs else (True,)
    while not winner[0]:
        _, item, run_index = winner
        yield item
        winner = next_entry(run_index)
        node = (n_runs + run_index) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def _sort_key(capture: dict) -> tuple:
    """Return the sort key: URL key and date, with page id, file and offset as tie-breakers. Nulls sort first."""
    page_id = -math.inf if capture["page_id"] is None else capture["page_id"]
    return (
        capture["url_key"],
        capture["date"] or "",
        page_id,
        capture["file"] or "",
        capture["offset"] or 0,
    )


def _with_url_key(capture: dict) -> dict:
    return capture | {"url_key": url_key(capture["url"] or "")}


def _iter_run_captures(run: pa.StructArray, run_index: int) -> Iterator[tuple]:
    """Yield ``(sort_key, run_index, capture)`` for a run, converting ``READ_AHEAD`` rows to Python at a time."""
    for start in range(0, len(run), READ_AHEAD):
        yield from (
            (_sort_key(capture), run_index, capture)
            for capture in run[start : start + READ_AHEAD].to_pylist()
        )


def _sample_range_boundaries(captures_df: DataFrame, range_rows: int) -> list[tuple]:
    """Return split keys for evenly sized ranges, based on two samples of ``SAMPLES_PER_RANGE`` rows per range.

    Sampling by page is deterministic across runs, but counts a heavily duplicated capture only once. Sampling by
    archive location reflects that skew and adds the keys needed to split up the duplicates.
    """
    n_captures = captures_df.count()
    n_ranges = min(
        max(
            get_shuffle_partitions(captures_df.sparkSession),
            math.ceil(n_captures / range_rows),
        ),
        MAX_RANGES,
    )
    sample_modulus = max(n_captures // (SAMPLES_PER_RANGE * n_ranges), 1)
    keys_df = captures_df.select("url", "date", "page_id", "file", "offset")

    def sample_keys_by(*columns: str) -> set[tuple]:
        sample_df = keys_df.where(
            F.xxhash64(*columns) % sample_modulus == 0
        ).dropDuplicates(list(columns))
        return {_sort_key(_with_url_key(row.asDict())) for row in sample_df.collect()}

    location_sample = sample_keys_by("file", "offset")
    duplicate_counts = Counter(key[:3] for key in location_sample)
    sampled_keys = sample_keys_by("page_id", "url", "date") | {
        key for key in location_sample if duplicate_counts[key[:3]] > 1
    }
    return sorted(sampled_keys)[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]


def merge_capture_index(
    captures_df: DataFrame, run_rows: int = RUN_ROWS, range_rows: int = RANGE_ROWS
) -> DataFrame:
    """Add or replace ``url_key``, ``key_range`` and ``position`` in the captures of one or more archives.

    Ordering by range and position is equivalent to ordering by URL key and date, so each URL's captures are
    contiguous and chronological. The split keys are sampled and only affect how evenly the ranges are sized.
    """
    spark = captures_df.sparkSession
    captures_df = stored(
        captures_df.drop("url_key", "key_range", "position"), "captures"
    )
    split_keys = spark.sparkContext.broadcast(
        _sample_range_boundaries(captures_df, range_rows)
    )

    entry_ddl = f"{captures_df.schema.toDDL()}, url_key string"
    segment_schema = StructType.fromDDL(
        f"key_range long, run array<struct<{entry_ddl}>>"
    )
    result_schema = StructType.fromDDL(f"{entry_ddl}, key_range long, position long")
    segment_arrow_schema = to_arrow_schema(segment_schema)
    result_arrow_schema = to_arrow_schema(result_schema)

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in batched(
            (_with_url_key(row) for batch in batches for row in batch.to_pylist()),
            run_rows,
        ):
            segments = groupby(
                sorted(run, key=_sort_key),
                lambda row: bisect_right(split_keys.value, _sort_key(row)),
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {"key_range": key_range, "run": list(segment)}
                    for key_range, segment in segments
                ],
                segment_arrow_schema,
            )

    def merge_runs(runs: pa.Table) -> pa.Table:
        merged = loser_tree_merge(
            _iter_run_captures(run.values, run_index)
            for run_index, run in enumerate(runs["run"])
        )
        key_range = runs["key_range"][0].as_py()
        rows = (
            row | {"key_range": key_range, "position": position}
            for position, (_, _, row) in enumerate(merged)
        )
        return pa.concat_tables(
            pa.Table.from_pylist(list(batch), result_arrow_schema)
            for batch in batched(rows, 10_000)
        )

    return (
        captures_df.mapInArrow(sort_runs, segment_schema)
        .groupBy("key_range")
        .applyInArrow(merge_runs, result_schema)
    )


def add_capture_sequence(index_df: DataFrame) -> DataFrame:
    """Add a 1-based ``capture_no`` and the total ``n_captures`` per URL key to a merged index."""
    index_df = index_df.drop("capture_no", "n_captures")
    return add_running_aggregates(
        index_df,
        ["url_key"],
        ["key_range", "position"],
        {"capture_no": ("sum", "1")},
        {"n_captures": "1"},
    )
