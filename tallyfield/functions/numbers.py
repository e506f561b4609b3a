"""Strict number parsing and arithmetic that return null instead of raising errors."""

from collections.abc import Sequence

from tallyfield.functions.expressions import double
from tallyfield.functions.text import WHITESPACE_PATTERN


def _extract_number_text(text: str, pattern: str) -> str:
    return rf"get(regexp_extract_all({text}, r'\A{WHITESPACE_PATTERN}*+{pattern}{WHITESPACE_PATTERN}*+\z', 1), 0)"


def parse_integer(text: str) -> str:
    """Parse a signed integer of up to 15 digits: ' 3', '03' and '3.0' return 3, while '3d' and '3,5' return null.

    Nearly all values are digits only and take a fast path that skips the much slower regex.
    """
    is_digits_only = f"{text} != '' AND octet_length({text}) <= 15 AND trim(LEADING '0123456789' FROM {text}) = ''"
    digits = _extract_number_text(text, r"([+-]?[0-9]{1,15})(?:\.0*)?")
    return f"CAST(IF({is_digits_only}, {text}, {digits}) AS BIGINT)"


def parse_decimal(text: str) -> str:
    """Like :func:`parse_integer`, but allow any fractional part and return a double."""
    digits = _extract_number_text(text, r"([+-]?[0-9]{1,15}(?:\.[0-9]*)?)")
    return f"CAST({digits} AS DOUBLE)"


def parse_decimal_comma(text: str) -> str:
    """Parse a number that uses a comma as the decimal separator, such as '-35,58'."""
    return parse_decimal(f"replace({text}, ',', '.')")


def parse_hex_amount(text: str) -> str:
    """Parse an unsigned hex integer of up to 256 bits, with an optional '0x' prefix, to the nearest double.

    ``conv`` is limited to 64 bits, whereas the cast accepts hexadecimal floating-point strings of any width.
    """
    digits = _extract_number_text(text, "(?:0[xX])?([0-9a-fA-F]{1,64})")
    return f"CAST(concat('0x', {digits}, 'p0') AS DOUBLE)"


def finite_or_null(value: str) -> str:
    """Return ``value``, or null if it is NaN or infinite."""
    return f"IF(abs({value}) < double('Infinity'), {value}, NULL)"


def total(value: str) -> str:
    """Sum the non-null values, returning 0 if there are none."""
    return f"coalesce(sum({value}), 0)"


def rate(numerator: str, denominator: str, per: int = 1) -> str:
    """Return ``per * numerator / denominator``, or null if the denominator is not positive."""
    return f"IF(({denominator}) > 0, {per}D * ({numerator}) / ({denominator}), NULL)"


def divide_half_even(
    numerator: str, denominator: str, places: int, per: int = 1
) -> str:
    """Divide integers in decimal arithmetic and round half to even. Division by zero returns null."""
    scaled = f"CAST(CAST({numerator} AS DECIMAL(19, 0)) * {per} AS DECIMAL(21, 0))"
    return f"CAST(bround(try_divide({scaled}, CAST({denominator} AS DECIMAL(19, 0))), {places}) AS DOUBLE)"


def signed_log(value: str) -> str:
    """Apply a signed log1p transform, which compresses wide ranges and is defined and monotonic for all values."""
    return f"signum({value}) * ln(1 + abs({value}))"


def standardized_weighted_sum(
    values: Sequence[str],
    means: Sequence[float],
    scales: Sequence[float],
    weights: Sequence[float],
) -> str:
    """Express a linear model in SQL as the sum of ``weight * (value - mean) / scale``."""
    terms = (
        f"({value} - {double(mean)}) * {double(weight / scale)}"
        for value, mean, scale, weight in zip(
            values, means, scales, weights, strict=True
        )
    )
    return f"({' + '.join(['0D', *terms])})"


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate over rows where both values are non-null; null if either is constant."""
    x, y = f"IF({y} IS NULL, NULL, {x})", f"IF({x} IS NULL, NULL, {y})"
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"IF({has_variance}, try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"
