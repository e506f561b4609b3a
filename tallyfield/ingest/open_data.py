"""Definitions of the six open-data sources: the table, request filters and sort order for each."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyfield.functions.calendar import FIRST_YEAR
from tallyfield.functions.expressions import aliased_exprs
from tallyfield.functions.numbers import total
from tallyfield.ingest.feed import FEED_SOURCES, SEVERE_CASE_EVENT_CODE
from tallyfield.sources.paged import (
    PAGE_SIZE,
    FilterCondition,
    PagedSource,
    PageFetcher,
    SortKey,
)
from tallyfield.sources.paged_scan import PagedTable
from tallyfield.sources.tables import SCHEMAS

FEED_NUMERIC_COLUMNS = ("cod_eve", "ano", "semana", "cod_dpto_o", "cod_mun_o", "conteo")
FEED_SORT_KEYS = (
    SortKey("ano"),
    SortKey("semana"),
    SortKey("cod_dpto_o"),
    SortKey("cod_mun_o"),
)
ENROLMENT_SORT_KEYS = (
    SortKey("ano"),
    SortKey("coddepto"),
    SortKey("codmunicipio"),
    SortKey("idregimen", numeric=False),
)

SOURCE_REQUESTS = {
    **{
        name: (
            "case_reports",
            (
                FilterCondition("cod_eve", "=", code),
                FilterCondition("ano", ">=", FIRST_YEAR),
            ),
            FEED_SORT_KEYS,
        )
        for code, name in FEED_SOURCES.items()
    },
    "enrolment": ("enrolment", (), ENROLMENT_SORT_KEYS),
    **{table: (table, (), ()) for table in ("areas", "facilities", "capacity")},
}


def build_open_data_sources(fetchers: Mapping[str, PageFetcher]) -> list[PagedSource]:
    """Build the sources for ``fetch_sources`` from page fetchers keyed by source name."""
    return [
        PagedSource(name, SCHEMAS[table], fetchers[name], filters, sort_keys)
        for name, (table, filters, sort_keys) in SOURCE_REQUESTS.items()
    ]


def open_remote_feed(
    spark: SparkSession, fetcher: PageFetcher, page_rows: int = PAGE_SIZE
) -> PagedTable:
    """Open the remote weekly feed with numeric code and count columns. Filters on those columns are pushed down."""
    source = PagedSource(
        "case_reports", SCHEMAS["case_reports"], fetcher, order=FEED_SORT_KEYS
    )
    return PagedTable(spark, source, FEED_NUMERIC_COLUMNS, page_rows)


def fetch_source_case_totals(
    feed: PagedTable, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Fetch current severe case totals per year and parent, for reconciliation with a stored copy.

    ``feed`` is the table returned by :func:`open_remote_feed`.
    """
    reports = feed.where(f"cod_eve = {SEVERE_CASE_EVENT_CODE} AND ano >= {first_year}")
    return reports.groupBy(*aliased_exprs(year="ano", parent="cod_dpto_o")).agg(
        *aliased_exprs(
            n_reports="count(*)", cases=total("conteo"), last_week="max(semana)"
        )
    )
