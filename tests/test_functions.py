import csv
import random
from datetime import UTC, datetime

import pytest

from tallyfield.functions.calendar import (
    week_to_half_year,
    format_month_index,
    week_to_month,
    week_to_quarter,
    utc_month_index,
)
from tallyfield.functions.expressions import literal
from tallyfield.functions.numbers import (
    parse_decimal_comma,
    divide_half_even,
    finite_or_null,
    parse_hex_amount,
    pearson,
    parse_integer,
)
from tallyfield.functions.text import (
    normalize_name,
    slugify,
    split_fields,
    trim_whitespace,
    zero_pad,
)
from tallyfield.sources.tables import create_local_df
from tests.support import settings


def evaluate(spark, sql, values, data_type="STRING"):
    rows = (
        create_local_df(spark, [(value,) for value in values], f"x {data_type}")
        .selectExpr(sql)
        .collect()
    )
    return dict(zip(values, (row[0] for row in rows)))


def test_parse_integer(spark):
    valid = {
        "3": 3,
        " 3": 3,
        "03": 3,
        "+3": 3,
        "-3": -3,
        "3.0": 3,
        "\t3\xa0": 3,
        "3\n": 3,
        "9" * 15: 10**15 - 1,
    }
    invalid = [
        "3d",
        "3,5",
        "3.5",
        "N/D",
        "",
        " ",
        None,
        "1e3",
        "9" * 16,
        "3\x01",
        "3 4",
        "\N{ARABIC-INDIC DIGIT THREE}",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, parse_integer("x"), expected) == expected


def test_parse_decimal_comma(spark):
    expected = {
        "-35,58": -35.58,
        " 7.5 ": 7.5,
        "4": 4.0,
        ",5": None,
        "1,2,3": None,
        "NaN": None,
        "1d": None,
    }
    assert evaluate(spark, parse_decimal_comma("x"), expected) == expected


def test_parse_hex_amount_returns_nearest_double(spark):
    rng = random.Random(1)
    numbers = [0, 2**256 - 1, *(rng.getrandbits(bits) for bits in range(1, 257, 5))]
    expected = {
        template.format(number): float(number)
        for number in numbers
        for template in ("0x{:x}", " {:064X}\t")
    }
    expected |= dict.fromkeys(["", "0x", "0xg", "-1", "1" * 65, "1p4"])
    assert evaluate(spark, parse_hex_amount("x"), expected) == expected


def test_division_rounds_half_to_even(spark):
    expected = {1: 0.0, 3: 0.02, 5: 0.02, -3: -0.02, 201: 1.0, 203: 1.02}
    assert (
        evaluate(spark, divide_half_even("x", "200", places=2), expected, "BIGINT")
        == expected
    )
    assert evaluate(
        spark, divide_half_even("1", "x", places=3, per=100), [0, 3], "BIGINT"
    ) == {0: None, 3: 33.333}


def test_non_finite_values_become_null(spark):
    values = [1.5, float("nan"), float("inf"), float("-inf"), None]
    assert list(evaluate(spark, finite_or_null("x"), values, "DOUBLE").values()) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_pearson_ignores_nulls_and_returns_null_for_constants(spark):
    df = create_local_df(
        spark, [(1.0, 2.0), (2.0, 4.0), (90.0, None)], "x DOUBLE, y DOUBLE"
    )
    assert df.selectExpr(pearson("x", "y"), pearson("x", "0.1D")).first() == (
        pytest.approx(1),
        None,
    )


def test_normalize_name_maps_spelling_variants_to_same_value(spark):
    spellings = [
        " Zarandúa, D.C. ",
        "zarandu\N{COMBINING ACUTE ACCENT}a_d-c",
        "ZARANDUA\xa0\tD C",
        None,
    ]
    normalized_df = create_local_df(
        spark, [(name,) for name in spellings], "x STRING"
    ).select(normalize_name("x"))
    assert [row[0] for row in normalized_df.collect()] == ["ZARANDUA D C"] * 3 + [""]


def test_text_helpers(spark):
    assert list(
        evaluate(
            spark, trim_whitespace("x"), ["\t\N{EM SPACE}a b\x85\n", "\x1fa"]
        ).values()
    ) == ["a b", "\x1fa"]
    assert list(
        evaluate(spark, slugify("x"), [" Nº Consultas ", "AÑO (nac.)"]).values()
    ) == ["n_consultas", "ano_nac"]
    padded = {501: "00501", 1234567: "1234567", None: None}
    assert evaluate(spark, zero_pad("x", 5), padded, "BIGINT") == padded


def test_literal_escapes_quotes_and_backslashes(spark):
    text = 'it\'s a \\ and a "quote"'
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text


@pytest.mark.parametrize("delimiter", [",", ";", "|", "\t"])
def test_split_fields_matches_csv_reader(spark, delimiter):
    rng = random.Random(2)
    lines = {
        "".join(rng.choices(["a", "ñ", " ", '"', delimiter], k=rng.randint(1, 9)))
        for _ in range(600)
    }
    lines.add(f'"{"long " * 9000}""{delimiter}"{delimiter}end')
    expected = {line: next(csv.reader([line], delimiter=delimiter)) for line in lines}
    assert evaluate(spark, split_fields("x", literal(delimiter)), expected) == expected


def test_week_maps_to_half_year_quarter_and_month(spark):
    sql = (
        f"array({week_to_half_year('x')}, {week_to_quarter('x')}, {week_to_month('x')})"
    )
    periods = evaluate(spark, sql, [13, 26, 27, 53, None], "INT")
    assert periods == {
        13: [1, 1, 4],
        26: [1, 2, 7],
        27: [2, 3, 7],
        53: [2, 5, 13],
        None: [2, None, None],
    }


def test_utc_month_index_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2020, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2021, 1, 1, tzinfo=UTC),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        months = evaluate(
            spark, format_month_index(utc_month_index("x")), timestamps, "TIMESTAMP"
        )
    assert list(months.values()) == ["2020-12", "2021-01"]
