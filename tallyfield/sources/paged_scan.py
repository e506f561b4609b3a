"""A Spark data source for querying a paginated service directly, without landing it first.

Comparisons in a ``where`` are pushed down with every request. The service does not report a row count, so planning
finds the last page by exponential search: it requests a single row from pages 0, 1, 3, 7, ... until one is empty, then
runs a binary search. This takes about 2 * log2(pages) small requests, after which each page is read as one partition.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)
from pyspark.sql.types import StructType

from tallyfield.functions.expressions import identifier
from tallyfield.functions.text import WHITESPACE_CHARS
from tallyfield.session import materialize
from tallyfield.sources.paged import (
    PAGE_SIZE,
    FilterCondition,
    PagedSource,
    PageRequest,
)

FILTER_PUSHDOWN_KEY = "spark.sql.python.filterPushdown.enabled"

_FILTER_OPERATORS = {
    EqualTo: "=",
    GreaterThan: ">",
    GreaterThanOrEqual: ">=",
    LessThan: "<",
    LessThanOrEqual: "<=",
}


def count_pages(has_rows: Callable[[int], bool]) -> int:
    """Find the zero-based index of the first empty page by exponential search (Bentley and Yao, 1976)."""
    lower, upper = 0, 1
    while has_rows(upper - 1):
        lower, upper = upper, 2 * upper
    return bisect_left(
        range(upper), True, lower, upper - 1, key=lambda page: not has_rows(page)
    )


def _parse_integers(strings: pa.Array) -> pa.Array:
    """Parse strings as integers with the same rules as :func:`~tallyfield.functions.numbers.parse_integer`."""
    matches = pc.extract_regex(
        pc.utf8_trim(strings, WHITESPACE_CHARS),
        r"^(?P<number>[+-]?[0-9]{1,15})(?:\.0*)?$",
    )
    return pc.utf8_ltrim(pc.struct_field(matches, "number"), "+").cast(pa.int64())


class PagedReader(DataSourceReader):
    """Plans and reads one scan of the columns in ``names``. ``int_columns`` are typed and support filter pushdown."""

    def __init__(
        self,
        source: PagedSource,
        names: list[str],
        int_columns: Collection[str],
        page_rows: int,
    ):
        self.source = source
        self.names = names
        self.numbers = int_columns
        self.page_rows = page_rows

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        """Push comparisons on integer columns down to the service and return the remaining filters to Spark."""
        pushed = [
            f
            for f in filters
            if type(f) in _FILTER_OPERATORS and f.attribute[0] in self.numbers
        ]
        conditions = (
            FilterCondition(f.attribute[0], _FILTER_OPERATORS[type(f)], f.value)
            for f in pushed
        )
        sorted_conditions = sorted(
            conditions,
            key=lambda condition: (self.names.index(condition.column), condition),
        )
        self.source = replace(
            self.source, where=(*self.source.where, *sorted_conditions)
        )
        return [f for f in filters if f not in pushed]

    def _fetch(self, page: int, limit: int) -> list:
        return list(
            self.source.fetch(
                PageRequest(
                    self.source.where, self.source.order, page * self.page_rows, limit
                )
            )
        )

    def partitions(self) -> list[InputPartition]:
        """Return one ``(page, is_last)`` partition per page. An empty source has a single empty page."""
        n_pages = max(count_pages(lambda page: bool(self._fetch(page, 1))), 1)
        return [InputPartition((page, page == n_pages - 1)) for page in range(n_pages)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """Fetch one page. Failed requests are retried through Spark's task retries."""
        page, is_last = partition.value
        rows = self._fetch(page, self.page_rows)
        if len(rows) > self.page_rows or (len(rows) < self.page_rows and not is_last):
            raise ValueError(
                f"page {page} has {len(rows)} rows; {self.source.name} changed or ignores the page size"
            )
        string_arrays = {
            name: pa.array([row.get(name) for row in rows], pa.string())
            for name in self.names
        }
        yield pa.record_batch(
            string_arrays
            | {name: _parse_integers(string_arrays[name]) for name in self.numbers}
        )


class PagedTable:
    """A table backed by a paginated service. ``int_columns`` are nullable integers and all other columns are strings.

    Creating an instance registers the data source and enables filter pushdown for the session's Python data sources.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: PagedSource,
        int_columns: Collection[str] = (),
        page_rows: int = PAGE_SIZE,
    ):
        names = StructType.fromDDL(source.schema).names
        format_name = f"paged_{uuid.uuid4().hex}"

        class PagedDataSource(DataSource):
            """Data source options must be strings, so each fetcher is captured in its own class."""

            @classmethod
            def name(cls) -> str:
                return format_name

            def schema(self) -> str:
                return ", ".join(
                    f"{identifier(name)} {'BIGINT' if name in int_columns else 'STRING'}"
                    for name in names
                )

            def reader(self, schema: StructType) -> PagedReader:
                return PagedReader(source, names, int_columns, page_rows)

        spark.conf.set(FILTER_PUSHDOWN_KEY, "true")
        spark.dataSource.register(PagedDataSource)
        self._spark, self._format = spark, format_name

    def where(self, condition: Column | str = "true") -> DataFrame:
        """Fetch the rows matching an arbitrary condition, pushing supported predicates down to the service.

        The result is materialized in the shared directory, so downstream steps see the same rows without new requests.
        A lazy DataFrame would be unsafe to reuse: Spark 4.1 applies the most recently pushed filters to all its scans.
        """
        return materialize(
            self._spark.read.format(self._format).load().where(condition)
        )
