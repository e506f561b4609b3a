import json
import operator
from math import log2

import pytest

from tallyfield.functions.numbers import parse_integer
from tallyfield.ingest.open_data import (
    FEED_SORT_KEYS,
    open_remote_feed,
    fetch_source_case_totals,
)
from tallyfield.sources.paged import PagedSource
from tallyfield.sources.paged_scan import PagedTable, count_pages

REPORTS = [
    {
        "cod_eve": str(549 + n % 2),
        "ano": str(2014 + n % 5),
        "semana": str(n),
        "cod_dpto_o": "5",
        "conteo": "2",
    }
    for n in range(100)
]


@pytest.fixture
def service(tmp_path):
    """Return a fake fetcher that applies server-side filters and logs each request, and a reader for the log."""
    log_path, reports = tmp_path / "requests", REPORTS
    comparators = {
        "=": operator.eq,
        ">": operator.gt,
        ">=": operator.ge,
        "<": operator.lt,
        "<=": operator.le,
    }

    def fetch(request):
        with log_path.open("a") as log_file:
            log_file.write(json.dumps(request) + "\n")
        rows = reports
        for column, op, value in request.where:
            rows = [row for row in rows if comparators[op](int(row[column]), value)]
        return rows[request.offset : request.offset + request.limit]

    return fetch, lambda: list(map(json.loads, log_path.read_text().splitlines()))


def test_exponential_search_finds_page_count_in_logarithmic_probes():
    for n_pages in [*range(70), 10**9]:
        probes = []
        assert (
            count_pages(
                lambda page, seen=probes, size=n_pages: seen.append(page) or page < size
            )
            == n_pages
        )
        assert len(probes) == len(set(probes)) <= 2 * log2(n_pages + 1) + 2


def test_filters_are_pushed_down_and_each_page_is_fetched_once(spark, service):
    fetch, read_requests = service
    totals = fetch_source_case_totals(
        open_remote_feed(spark, fetch, page_rows=7)
    ).collect()
    assert sorted(totals) == [
        (2016, 5, 10, 20, 92),
        (2017, 5, 10, 20, 98),
        (2018, 5, 10, 20, 94),
    ]
    for where, order, _, _ in read_requests():
        assert where == [["cod_eve", "=", 549], ["ano", ">=", 2016]] and order == list(
            map(list, FEED_SORT_KEYS)
        )
    assert sorted(offset for *_, offset, limit in read_requests() if limit > 1) == [
        0,
        7,
        14,
        21,
        28,
    ]


def test_unsupported_filters_run_in_spark_and_filters_do_not_leak_between_scans(
    spark, service
):
    feed = open_remote_feed(spark, service[0], page_rows=50)
    assert [
        row.semana for row in feed.where("semana > 90 AND semana % 4 = 0").collect()
    ] == [92, 96]
    assert feed.where("ano < 2000").count() == 0
    assert feed.where().count() == 100
    assert [
        row.semana
        for row in feed.where("semana = 1").union(feed.where("semana = 2")).collect()
    ] == [1, 2]


def test_numeric_column_parsing_matches_parse_integer(spark):
    texts = [
        None,
        "",
        " 3\t",
        "+03",
        "-3.00",
        "3.",
        "3.5",
        "3d",
        "+-3",
        "\xa07\u3000",
        "7\n",
        "\x1c7",
        "٣",
        "9" * 16,
    ]
    rows = [{"text": text, "number": text} for text in texts]
    source = PagedSource(
        "odd",
        "text STRING, number STRING",
        lambda request: rows[request.offset :][: request.limit],
    )
    actual = (
        PagedTable(spark, source, ["number"])
        .where()
        .selectExpr("number", parse_integer("text"))
        .collect()
    )
    assert len(actual) == len(texts) and all(
        number == expected for number, expected in actual
    )


def test_scan_fails_if_source_shrinks_during_read(spark):
    source = PagedSource(
        "unsteady",
        "text STRING",
        lambda request: [{"text": "x"}] if request.offset < 9 else [],
    )
    with pytest.raises(Exception, match="unsteady changed"):
        PagedTable(spark, source, page_rows=3).where()
