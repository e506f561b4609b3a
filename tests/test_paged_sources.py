import pytest

from tallyfield.ingest import queries
from tallyfield.ingest.open_data import SOURCE_REQUESTS, build_open_data_sources
from tallyfield.sources.paged import (
    FilterCondition,
    PagedSource,
    SortKey,
    SourceFetchError,
    fetch_sources,
    land_source,
)
from tallyfield.sources.tables import SCHEMAS, read_table

ROWS = [
    {"cod_mpio": f" {number // 2}", **({"dpto": "Ñ\n"} if number % 4 == 1 else {})}
    for number in range(20)
]


def areas(fetch):
    return PagedSource(
        "areas",
        SCHEMAS["areas"],
        fetch,
        order=(SortKey("cod_mpio"), SortKey("dpto", numeric=False)),
    )


def make_page_fetcher(rows):
    return lambda request: rows[request.offset : request.offset + request.limit]


def read_landed_rows(spark, landing_dir):
    rows = read_table(spark, str(landing_dir), "areas").collect()
    return sorted((row.cod_mpio, row.dpto or "") for row in rows)


@pytest.mark.parametrize("page_rows", [3, 10, 50])
def test_each_row_is_written_exactly_once_for_any_page_size(spark, tmp_path, page_rows):
    for _ in range(2):
        pages = (
            fetch_sources(
                spark, [areas(make_page_fetcher(ROWS))], str(tmp_path), page_rows
            )
            .orderBy("page")
            .collect()
        )
    assert [row.n_rows for row in pages] == [
        min(page_rows, 20 - start) for start in range(0, 20, page_rows)
    ]
    assert (pages[0].first_key, pages[-1].last_key, *pages[0][-2:]) == (
        "0|",
        "9|",
        20,
        15,
    )
    assert read_landed_rows(spark, tmp_path) == sorted(
        (row["cod_mpio"], row.get("dpto", "")) for row in ROWS
    )


def test_source_is_retried_once_and_failed_fetch_preserves_existing_data(
    spark, tmp_path
):
    fetch_page = make_page_fetcher(ROWS)
    failure_marker = tmp_path / "has-failed"

    def flaky_fetch(request):
        if request.offset == 15 and not failure_marker.exists():
            failure_marker.touch()
            raise ConnectionError
        return fetch_page(request)

    land_source(spark, areas(flaky_fetch), str(tmp_path), page_rows=5)
    assert failure_marker.exists() and len(read_landed_rows(spark, tmp_path)) == 20
    with pytest.raises(SourceFetchError, match="areas"):
        land_source(
            spark,
            areas(lambda request: fetch_page(request)[request.offset == 0 :]),
            str(tmp_path),
            page_rows=5,
        )
    assert len(read_landed_rows(spark, tmp_path)) == 20


def test_feeds_are_filtered_at_source_and_ingested_from_landed_pages(spark, tmp_path):
    def fetch_feed(request):
        if (
            request.where[1:] != (FilterCondition("ano", ">=", 2016),)
            or len(request.order) != 4
            or request.offset
        ):
            return []
        return [
            {
                "cod_eve": str(request.where[0].value),
                "ano": "2020",
                "conteo": str(request.where[0].value),
            }
        ]

    pages_df = fetch_sources(
        spark,
        build_open_data_sources(dict.fromkeys(SOURCE_REQUESTS, fetch_feed)),
        str(tmp_path),
    )
    assert sorted(pages_df.collect()) == [
        (name, 0, 1, "2020|||", "2020|||", 1, 1) for name in ("cases", "deaths")
    ]
    assert queries.ingest_case_feed(spark, str(tmp_path)).first().cases == 549
    assert queries.ingest_death_feed(spark, str(tmp_path)).first().deaths == 550
