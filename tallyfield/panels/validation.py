"""Data quality rules that the silver table and both panels must pass before they are published."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyfield.functions.calendar import STUDY_YEARS, WEEKS_PER_YEAR
from tallyfield.functions.expressions import double, literal
from tallyfield.functions.numbers import rate
from tallyfield.ingest.catalog import CODES_PER_PARENT
from tallyfield.operators.profiling import union_all
from tallyfield.panels.half_year import PANEL_COLUMNS
from tallyfield.panels.silver import ABROAD, UNKNOWN_PARENT


class ValidationRule(NamedTuple):
    """A check that compares a SQL aggregate with a threshold using the operator in ``relation``."""

    name: str
    observed: str
    relation: str
    threshold: float
    blocking: bool = False


class ValidationError(RuntimeError):
    """Raised when at least one blocking rule fails."""


def check_rules(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Evaluate all rules in one aggregation; return ``rule``, ``observed``, ``threshold``, ``blocking``, ``passed``."""
    result_exprs = (
        f"struct({literal(rule.name)} AS rule, double({rule.observed}) AS observed, "
        f"{double(rule.threshold)} AS threshold, {rule.blocking} AS blocking, "
        f"{rule.observed} {rule.relation} {double(rule.threshold)} AS passed)"
        for rule in rules
    )
    return df.selectExpr(f"array({', '.join(result_exprs)}) AS outcomes").selectExpr(
        "inline(outcomes)"
    )


def _coverage_pct_sql(condition: str) -> str:
    return f"coalesce({rate(f'count_if({condition})', 'count(*)', per=100)}, 0)"


def check_layers(
    silver_df: DataFrame,
    half_year_df: DataFrame,
    weekly_df: DataFrame,
    n_units: int,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Evaluate every rule for a catalogue of ``n_units`` units. Failures are returned, not raised."""
    missing_columns = [
        name for name in PANEL_COLUMNS if name not in half_year_df.columns
    ]
    panel_rules = [
        ValidationRule(
            "half_year_rows", "count(*)", "=", 2 * len(years) * n_units, blocking=True
        ),
        ValidationRule(
            "missing_columns", str(len(missing_columns)), "=", 0, blocking=True
        ),
        ValidationRule(
            "poverty_coverage",
            _coverage_pct_sql("poverty_total IS NOT NULL"),
            ">=",
            99,
            blocking=True,
        ),
        ValidationRule(
            "population_coverage",
            _coverage_pct_sql("population IS NOT NULL"),
            ">=",
            99,
            blocking=True,
        ),
        ValidationRule(
            "facility_coverage",
            _coverage_pct_sql("facilities > 0"),
            ">=",
            75,
            blocking=True,
        ),
        ValidationRule("negative_rows", "count_if(cases < 0)", "=", 0),
        ValidationRule(
            "silent_conflicts", "count_if(silent = 1 AND cases != 0)", "=", 0
        ),
        ValidationRule(
            "codes_out_of_range", "count_if(unit NOT BETWEEN 1000 AND 99999)", "=", 0
        ),
    ]
    exclusion_condition = (
        f"parent IN ({UNKNOWN_PARENT}, {ABROAD}) OR unit % {CODES_PER_PARENT} = 0"
    )
    silver_rules = [
        ValidationRule("silver_negative_rows", "count_if(cases < 0)", "=", 0),
        ValidationRule(
            "silver_excluded_rows", f"count_if({exclusion_condition})", "=", 0
        ),
        ValidationRule("silver_parents", "count(DISTINCT parent)", ">=", 32),
        ValidationRule("silver_units", "count(DISTINCT unit)", ">=", 1100),
    ]
    padded_df = half_year_df.selectExpr(
        "*", *(f"double(NULL) AS {name}" for name in missing_columns)
    )
    return union_all(
        [
            check_rules(padded_df, panel_rules),
            check_rules(
                weekly_df,
                [
                    ValidationRule(
                        "weekly_rows",
                        "count(*)",
                        "=",
                        WEEKS_PER_YEAR * len(years) * n_units,
                    )
                ],
            ),
            check_rules(silver_df, silver_rules),
        ]
    )


def get_blocking_failures(results_df: DataFrame) -> list[str]:
    """Return the sorted names of the blocking rules that failed."""
    return sorted(
        row.rule for row in results_df.where("blocking AND NOT passed").collect()
    )


def require_valid(results_df: DataFrame) -> None:
    """Raise :class:`ValidationError` listing the failed blocking rules, if there are any."""
    if failed_rules := get_blocking_failures(results_df):
        raise ValidationError(f"blocking rules failed: {', '.join(failed_rules)}")
