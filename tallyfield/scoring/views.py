"""Views over scored units: rankings, regional summaries, histories and paginated search."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfield.functions.calendar import STUDY_YEARS, study_years_array
from tallyfield.functions.expressions import aliased_exprs
from tallyfield.operators.ranking import paginate, top_k_per_key, top_k_rows
from tallyfield.scoring.scorer import risk_tier_sql
from tallyfield.session import materialize

DISPLAY_DECIMALS = 4
PAGE_SIZE = 50


def _order_by_rate_desc() -> list[Column | str]:
    return [F.round("rate", DISPLAY_DECIMALS).desc(), "unit"]


def ranked_units(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` units by rate per region. ``national_rank`` is set for those in the overall top ``k``."""
    regional_top_df = materialize(
        top_k_per_key(
            scores,
            ["parent"],
            k,
            f"round(rate, {DISPLAY_DECIMALS}) DESC, unit",
            "parent_rank",
        )
    )
    national_top_df = top_k_rows(
        regional_top_df, k, _order_by_rate_desc(), "national_rank"
    ).select("unit", "national_rank")
    output_cols = (
        "unit parent parent_rank national_rank unit_code unit_name predicted rate tier"
    )
    return regional_top_df.join(F.broadcast(national_top_df), "unit", "left").select(
        *output_cols.split()
    )


def summarise_top_regions(scores: DataFrame, k: int = 200) -> DataFrame:
    """Aggregate the top ``k`` units by rate to one row per region: unit count, mean rate, mean cases and tier."""
    return (
        scores.orderBy(*_order_by_rate_desc())
        .limit(k)
        .groupBy("parent")
        .agg(
            *aliased_exprs(
                n_units="count(*)",
                mean_rate="avg(rate)",
                mean_cases="avg(predicted)",
                tier=risk_tier_sql("avg(rate)"),
            )
        )
    )


def build_yearly_history(
    scores: DataFrame, catalog_df: DataFrame, years: range = STUDY_YEARS
) -> DataFrame:
    """Return the rate and interval for every catalogue unit and study year, flagging years that have no score."""
    spine_df = catalog_df.selectExpr(
        "unit", f"explode({study_years_array(years)}) AS year"
    )
    rate_factor_expr = "IF(predicted = 0, 1, rate / predicted)"
    joined_df = spine_df.join(scores, ["unit", "year"], "left").selectExpr(
        "*", "predicted IS NOT NULL AS available"
    )
    return joined_df.select(
        *"unit year available predicted rate tier".split(),
        *aliased_exprs(
            rate_low=f"low * {rate_factor_expr}",
            rate_high=f"high * {rate_factor_expr}",
            has_interval="coalesce(high > low, false)",
            is_latest="year <=> max(IF(available, year, NULL)) OVER (PARTITION BY unit)",
        ),
    )


@dataclass(frozen=True)
class SearchQuery:
    """Filter, sort and pagination options. ``text`` is a case-insensitive literal substring of the code or names."""

    text: str = ""
    parent: int | None = None
    tier: str | None = None
    sort_by: str = "rate"
    descending: bool = False
    page: int = 0


def search_page(scores: DataFrame, search: SearchQuery) -> DataFrame:
    """Return one page of matching units, breaking ties by ascending ``unit``.

    Strings use Unicode collation, so accented letters sort with their base letter.
    """
    searchable_text = F.lower(F.concat_ws(" ", "unit_code", "unit_name", "parent_name"))
    matches_df = scores.where(searchable_text.contains(search.text.strip().lower()))
    for col_name, filter_value in (("parent", search.parent), ("tier", search.tier)):
        if filter_value is not None:
            matches_df = matches_df.where(F.col(col_name) == filter_value)
    is_string_col = dict(scores.dtypes)[search.sort_by] == "string"
    sort_key = (
        f"{search.sort_by} COLLATE UNICODE"
        if is_string_col
        else f"round({search.sort_by}, {DISPLAY_DECIMALS})"
    )
    return paginate(
        matches_df,
        [f"{sort_key} DESC" if search.descending else sort_key, "unit"],
        search.page,
        PAGE_SIZE,
    )
