"""Top-k selection, overall or per key, and pagination."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfield.operators.ordered import add_row_numbers


def top_k_rows(
    rows: DataFrame, k: int, order: Sequence[Column | str], rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows by ``order``, with a leading 1-based rank column. Each task sends only its top ``k``."""
    return (
        rows.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*")
    )


def top_k_per_key(
    rows: DataFrame, keys: Sequence[str], k: int, order: str, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each key by the SQL ``order``, with their 1-based rank.

    Spark plans a row number filter as a window group limit on both sides of the shuffle, so each task
    sends at most ``k`` rows for a hot key.
    """
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    )
    return rows.selectExpr("*", f"{row_number_sql} AS {rank_col}").where(
        f"{rank_col} <= {k}"
    )


def first_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by the SQL ``order``."""
    return top_k_per_key(rows, keys, 1, order, "_position").drop("_position")


def paginate(
    rows: DataFrame, order: Sequence[str], page: int, page_rows: int
) -> DataFrame:
    """Return one page of rows in SQL ``order``, with leading ``position`` (1-based), ``page`` and ``n_matches`` columns.

    Pages are 0-based, and a page past the end is clamped to the last one. ``OFFSET`` would send all earlier
    pages through one task; here the last page costs no more than the first.
    """
    clamped_page = f"least({page}, (n_matches - 1) DIV {page_rows})"
    return (
        add_row_numbers(rows, [], order, "position", "n_matches")
        .selectExpr("position", f"{clamped_page} AS page", "n_matches", *rows.columns)
        .where(f"(position - 1) DIV {page_rows} = page")
    )
