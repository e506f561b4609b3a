"""Clean the typed feed and reconcile it with the area catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfield.functions.calendar import (
    WEEKS_PER_YEAR,
    week_to_half_year,
    is_study_year,
    week_to_month,
    week_to_quarter,
    regime_flags,
)
from tallyfield.functions.expressions import case_when, aliased_exprs
from tallyfield.functions.numbers import total
from tallyfield.ingest.catalog import CODES_PER_PARENT
from tallyfield.operators.joins import lookup_join
from tallyfield.session import materialize
from tallyfield.sources.documents import collect_summaries, write_manifest
from tallyfield.sources.parquet import write_table

# Sentinel parent codes that match no region, and the mapping from retired unit codes to their replacements.
UNKNOWN_PARENT, ABROAD = 0, 1
RETIRED_UNIT_MAPPING = {94663: 94001}

_IS_GEOCODED = (
    f"parent NOT IN ({UNKNOWN_PARENT}, {ABROAD}) AND unit % {CODES_PER_PARENT} != 0"
)
_CURRENT_UNIT_SQL = case_when(
    {f"unit = {old}": str(new) for old, new in RETIRED_UNIT_MAPPING.items()}, "unit"
)


def select_geocoded_reports(feed: DataFrame) -> DataFrame:
    """Keep typed reports with a valid area code, remap retired codes and add ``half``. Supports streaming input."""
    return feed.where(_IS_GEOCODED).withColumns(
        {"unit": F.expr(_CURRENT_UNIT_SQL), "half": F.expr(week_to_half_year("week"))}
    )


def silver_cases(
    feed: DataFrame, catalog: DataFrame, clamp_periods: bool = False
) -> DataFrame:
    """Enrich the geocoded reports with catalogue attributes and calendar columns.

    Reports whose unit is not in the catalogue are kept, flagged as ``orphan``, and use the names from the feed.
    With ``clamp_periods``, the last weeks of a year are clamped to quarter 4 and month 12.
    """
    lookup_df = catalog.select(
        "unit",
        "unit_type",
        "longitude",
        "latitude",
        *aliased_exprs(
            listed="true", listed_name="unit_name", listed_parent="parent_name"
        ),
    )
    return lookup_join(
        select_geocoded_reports(feed), lookup_df, ["unit"], "left"
    ).select(
        "unit",
        "parent",
        *aliased_exprs(
            unit_name="IF(listed, listed_name, unit_name)",
            parent_name="IF(listed, listed_parent, parent_name)",
        ),
        "unit_type",
        *aliased_exprs(orphan="listed IS NULL"),
        *"longitude latitude year week half".split(),
        *aliased_exprs(
            quarter=week_to_quarter("week", clamp_periods),
            month=week_to_month("week", clamp_periods),
        ),
        "cases",
        *aliased_exprs(**regime_flags("year")),
    )


def write_silver(
    feed: DataFrame, catalog: DataFrame, path: str, clamp_periods: bool = False
) -> DataFrame:
    """Write :func:`silver_cases` and a manifest of counts overall, per year and for the top 15 parents by cases."""
    written_df = write_table(silver_cases(feed, catalog, clamp_periods), path)
    area_counts_df = materialize(
        written_df.groupBy("year", "parent", "unit", "orphan").agg(
            *aliased_exprs(n="count(*)", cases="sum(cases)")
        )
    )
    volume_exprs = aliased_exprs(
        rows=total("n"), cases=total("cases"), units="count(DISTINCT unit)"
    )
    overall_exprs = aliased_exprs(
        parents="count(DISTINCT parent)", orphan_rows=total("IF(orphan, n, 0)")
    )
    metrics = collect_summaries(
        {
            "overall": area_counts_df.agg(*volume_exprs, *overall_exprs),
            "years": area_counts_df.groupBy("year").agg(*volume_exprs).orderBy("year"),
            "top_parents": area_counts_df.groupBy("parent")
            .agg(*volume_exprs)
            .orderBy(F.desc("cases"), "parent")
            .limit(15),
        }
    )
    write_manifest(written_df, path, **metrics.pop("overall")[0], **metrics)
    return written_df


def aggregate_by_grain(feed: DataFrame) -> DataFrame:
    """Count each unit's reports and cases by year, half-year and week; ``grain`` identifies the aggregation level."""
    weekly_df = (
        select_geocoded_reports(feed)
        .groupBy("unit", "year", "half", "week")
        .agg(*aliased_exprs(n="count(*)", cases="sum(cases)"))
    )
    grouping_sets = [
        ["unit", "year"],
        ["unit", "year", "half"],
        ["unit", "year", "half", "week"],
    ]
    return weekly_df.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        *aliased_exprs(
            grain="CASE WHEN grouping(half) = 1 THEN 'year' WHEN grouping(week) = 1 THEN 'half' ELSE 'week' END",
            n_reports="sum(n)",
            cases=total("cases"),
        )
    )


def reconcile_reports(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count reports and cases per year by status: included in the panels, or the reason for exclusion.

    Each report gets exactly one status in the ``fate`` column, so the counts sum to the input totals.
    """
    counts_df = feed.groupBy(
        "year",
        "parent",
        *aliased_exprs(
            unit=_CURRENT_UNIT_SQL, in_calendar=f"week BETWEEN 1 AND {WEEKS_PER_YEAR}"
        ),
    ).agg(*aliased_exprs(n="count(*)", cases="sum(cases)"))
    status_sql = f"""CASE
        WHEN year IS NULL THEN 'unreadable_year'
        WHEN parent IS NULL OR parent = {UNKNOWN_PARENT} THEN 'unknown_parent'
        WHEN parent = {ABROAD} THEN 'abroad'
        WHEN unit IS NULL OR unit % {CODES_PER_PARENT} = 0 THEN 'unknown_unit'
        WHEN listed IS NULL THEN 'not_in_catalog'
        WHEN NOT {is_study_year("year")} THEN 'outside_study_years'
        WHEN in_calendar THEN 'both_panels'
        ELSE 'half_year_panel_only' END"""
    joined_df = counts_df.join(
        catalog.selectExpr("unit", "true AS listed"), "unit", "left"
    )
    return joined_df.groupBy("year", *aliased_exprs(fate=status_sql)).agg(
        *aliased_exprs(n_reports="sum(n)", cases=total("cases"))
    )
