"""Building blocks for the ``duckdb_sql`` module of each package.

Those modules state, in the plainest SQL and for another engine, what the jobs beside them return. The
tests compare the two; no job runs this SQL.
"""

WHITESPACE_CHAR_CLASS = r"\t-\r\x{85}\p{Z}"


def with_ctes(query: str, **tables: str) -> str:
    """``query`` with each of ``tables`` defined by a query of its own."""
    definitions = ", ".join(
        f"{name} AS MATERIALIZED ({sql})" for name, sql in tables.items()
    )
    return f"WITH {definitions} SELECT * FROM ({query})"


def expand_template(template: str, names: str, separator: str = ", ") -> str:
    """``template`` once for each of the space-separated ``names``, which takes the place of ``@``."""
    return separator.join(template.replace("@", name) for name in names.split())


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHAR_CLASS}]+|[{WHITESPACE_CHAR_CLASS}]+$', '', 'g')"


def whole(text: str) -> str:
    return rf"try_cast(regexp_extract({trim_whitespace(text)}, '^([+-]?[0-9]{{1,15}})(\.0*)?$', 1) AS BIGINT)"


def parse_decimal(text: str) -> str:
    return rf"try_cast(regexp_extract({trim_whitespace(text)}, '^[+-]?[0-9]{{1,15}}(\.[0-9]*)?$') AS DOUBLE)"


def normalize_name(name: str) -> str:
    return f"upper(trim(regexp_replace(strip_accents(coalesce({name}, '')), '[-,._{WHITESPACE_CHAR_CLASS}]+', ' ', 'g')))"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def divide_half_even(numerator: str, denominator: str, places: int) -> str:
    scaled = f"(({numerator})::HUGEINT * {10**places})"
    divisor = f"nullif({denominator}, 0)"
    quotient = f"(abs({scaled}) // abs({divisor}))"
    twice_rest = f"2 * (abs({scaled}) % abs({divisor}))"
    goes_up = f"({twice_rest} + {quotient} % 2 > abs({divisor}))::INT"
    return f"(sign({scaled}) * sign({divisor}) * ({quotient} + {goes_up}))::DOUBLE / {10**places}"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"
