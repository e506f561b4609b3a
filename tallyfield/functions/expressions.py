"""Helpers for converting between Python values, Spark SQL expression strings and DataFrame columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword for ``select`` or ``agg``, e.g. ``aliased_exprs(n_rows="count(*)")``."""
    return [F.expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def aliased_exprs_once(**expressions: str) -> Column:
    """Like :func:`aliased_exprs`, but evaluate expensive expressions only once.

    Otherwise predicate pushdown would duplicate them in every filter, and codegen would merge them into a
    method too large for the JVM to compile. The single-row generator acts as a barrier to both.
    """
    return F.expr(
        f"inline(array(struct({', '.join(f'{sql} AS {name}' for name, sql in expressions.items())})))"
    )


def identifier(name: str) -> str:
    """Quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(number: float | None) -> str:
    """Return a SQL double literal. A bare ``0.3`` would be parsed as a decimal."""
    return "double(NULL)" if number is None else f"{float(number)!r}D"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an IN predicate that checks ``value`` against the given strings."""
    return f"{value} IN ({', '.join(map(literal, choices))})"


def array_of(values: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(values)})"


def map_of(entries: Mapping[str, str]) -> str:
    """Build a map from string keys to SQL expressions."""
    return f"map({', '.join(f'{literal(key)}, {value}' for key, value in entries.items())})"


def case_when(branches: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that returns the result of the first true condition."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches.items()
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if branches else otherwise
