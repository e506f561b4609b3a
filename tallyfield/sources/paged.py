"""Fetch paginated sources that do not report a total row count.

Tasks fetch pages in parallel, in batches that double in size until a partial page is returned. Each attempt writes
to its own directory, and readers follow a pointer file that is updated only once the fetch completes. Failed, retried
or repeated fetches therefore never lose or duplicate rows.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyfield.functions.expressions import aliased_exprs_once, literal, aliased_exprs
from tallyfield.functions.numbers import parse_integer
from tallyfield.session import concurrently, materialize
from tallyfield.sources.documents import exists, read_document, write_document

log = logging.getLogger(__name__)

PAGE_SIZE = 50_000
FIRST_WAVE, MAX_WAVE = 2, 64
POINTER_FILE = "landed.json"


class FilterCondition(NamedTuple):
    """A predicate on a column parsed as an integer, applied by the source before pagination."""

    column: str
    operator: str
    value: int


class SortKey(NamedTuple):
    """A source sort column, ordered ascending with nulls last and compared as an integer or by code point."""

    column: str
    numeric: bool = True

    def sql(self, row: str = "") -> str:
        """Return the SQL expression for the sort value, from a top-level column or a field of the struct ``row``."""
        column_ref = f"{row}.{self.column}" if row else self.column
        return parse_integer(column_ref) if self.numeric else column_ref


class PageRequest(NamedTuple):
    """The parameters of a single page request."""

    where: tuple[FilterCondition, ...]
    order: tuple[SortKey, ...]
    offset: int
    limit: int


PageFetcher = Callable[[PageRequest], Sequence[Mapping[str, str | None]]]


@dataclass(frozen=True)
class PagedSource:
    """A source with an all-string ``schema``. ``fetch`` runs on executors and must return rows in a stable order."""

    name: str
    schema: str
    fetch: PageFetcher
    where: tuple[FilterCondition, ...] = ()
    order: tuple[SortKey, ...] = ()


class SourceFetchError(RuntimeError):
    """Raised when fetching a source still fails after one retry."""


def _fetch_page_batch(
    spark: SparkSession, source: PagedSource, pages: range, page_rows: int
) -> DataFrame:
    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch["id"].to_pylist()):
            rows = list(
                source.fetch(
                    PageRequest(source.where, source.order, page * page_rows, page_rows)
                )
            )
            yield pa.record_batch(
                {"page": [page], "n_rows": [len(rows)], "value": [json.dumps(rows)]}
            )

    page_ids_df = spark.range(pages.start, pages.stop, numPartitions=len(pages))
    return materialize(
        page_ids_df.mapInArrow(
            fetch_partition, "page BIGINT, n_rows BIGINT, value STRING"
        )
    )


def _fetch_all_pages(
    spark: SparkSession, source: PagedSource, folder: str, page_rows: int
) -> None:
    pages, n_partial_pages = range(FIRST_WAVE), 0
    while not n_partial_pages:
        batch_df = _fetch_page_batch(spark, source, pages, page_rows)
        for page, n_rows in sorted(batch_df.select("page", "n_rows").collect()):
            if n_rows > (0 if n_partial_pages else page_rows):
                raise ValueError(
                    f"page {page} has {n_rows} rows; the source changed or ignores the page size"
                )
            n_partial_pages += n_rows < page_rows
        batch_df.where("n_rows > 0").select("page", "value").write.partitionBy(
            "page"
        ).mode("append").text(folder)
        pages = range(pages.stop, pages.stop + min(2 * len(pages), MAX_WAVE))


def land_source(
    spark: SparkSession,
    source: PagedSource,
    landing_dir: str,
    page_rows: int = PAGE_SIZE,
) -> None:
    """Fetch all pages of a source as JSON under ``<landing_dir>/<name>``, retrying once on failure."""
    for is_last_attempt in (False, True):
        version = f"fetch-{uuid.uuid4().hex}"
        try:
            _fetch_all_pages(
                spark, source, f"{landing_dir}/{source.name}/{version}", page_rows
            )
        except Exception as error:
            if is_last_attempt:
                raise SourceFetchError(
                    f"the source {source.name} failed twice"
                ) from error
            log.warning(
                "the source %s failed and is fetched again", source.name, exc_info=True
            )
        else:
            return write_document(
                spark, f"{landing_dir}/{source.name}/{POINTER_FILE}", {"pages": version}
            )


def get_landed_path(spark: SparkSession, landing_dir: str, name: str) -> str | None:
    """Return the directory of a source's latest completed fetch, or ``None`` if there is none."""
    pointer = f"{landing_dir}/{name}/{POINTER_FILE}"
    return (
        f"{landing_dir}/{name}/{read_document(spark, pointer)['pages']}"
        if exists(spark, pointer)
        else None
    )


def summarise_pages(
    spark: SparkSession, source: PagedSource, landing_dir: str
) -> DataFrame:
    """Return each landed page's row count and first and last sort keys, plus the source's total and distinct counts."""

    def sort_key_expr(row: str) -> str:
        values = (f"coalesce(string({key.sql(row)}), '')" for key in source.order)
        return (
            f"concat_ws('|', {', '.join(values)})" if source.order else "string(NULL)"
        )

    pages_df = spark.read.text(
        get_landed_path(spark, landing_dir, source.name), recursiveFileLookup=True
    ).select(
        *aliased_exprs(
            page="bigint(regexp_extract(_metadata.file_path, 'page=([0-9]+)/[^/]+$', 1))"
        ),
        aliased_exprs_once(r=f"from_json(value, 'ARRAY<STRUCT<{source.schema}>>')"),
    )
    row_counts_df = pages_df.selectExpr("explode(r) AS row").groupBy("row").count()
    n_rows, n_distinct = row_counts_df.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    return pages_df.select(
        *aliased_exprs(
            source=literal(source.name), page="page", n_rows="bigint(size(r))"
        ),
        *aliased_exprs(
            first_key=sort_key_expr("r[0]"), last_key=sort_key_expr("element_at(r, -1)")
        ),
        *aliased_exprs(source_rows=f"{n_rows}L", source_distinct=f"{n_distinct}L"),
    )


def fetch_sources(
    spark: SparkSession,
    sources: Sequence[PagedSource],
    landing_dir: str,
    page_rows: int = PAGE_SIZE,
) -> DataFrame:
    """Land all ``sources`` in the layout the ingest jobs expect and return their :func:`summarise_pages` output."""

    def land_and_summarise(source: PagedSource) -> DataFrame:
        land_source(spark, source, landing_dir, page_rows)
        return summarise_pages(spark, source, landing_dir)

    return reduce(
        DataFrame.unionByName,
        concurrently(
            spark, [partial(land_and_summarise, source) for source in sources]
        ),
    )
