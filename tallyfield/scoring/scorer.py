"""Compute expected cases, a bootstrap interval, a rate and a risk tier per unit and year."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfield.functions.expressions import double, aliased_exprs
from tallyfield.functions.text import zero_pad
from tallyfield.ml.intervals import N_DRAWS, interval_bounds
from tallyfield.modelling.count_model import RESIDUALS, CountModel
from tallyfield.modelling.metrics import per_thousand
from tallyfield.modelling.registry import (
    CHALLENGER,
    CHAMPION,
    NoChampionError,
    Registry,
)
from tallyfield.modelling.table import RAW_FEATURES, ROW_KEY
from tallyfield.operators.ranking import first_per_key
from tallyfield.operators.sampling import sample_with_replacement

# Inclusive lower thresholds of the high and medium risk tiers, as rates per 1,000.
HIGH_RATE, MEDIUM_RATE = 1.5, 0.8


def risk_tier_sql(
    rate: str, high: float = HIGH_RATE, medium: float = MEDIUM_RATE
) -> str:
    """Return a SQL expression that buckets ``rate`` into 'high', 'medium' or 'low'. A null rate yields null."""
    return (
        f"CASE WHEN {rate} >= {double(high)} THEN 'high' WHEN {rate} >= {double(medium)} THEN 'medium' "
        f"WHEN {rate} IS NOT NULL THEN 'low' END"
    )


def aggregate_unit_years(df: DataFrame) -> DataFrame:
    """Aggregate half-year model rows to one row per unit and year, averaging exposure and features."""
    avg_exprs = {
        name: f"avg({name})" for name in ("exposure", "log_exposure", *RAW_FEATURES)
    }
    return df.groupBy("unit", "parent", "unit_name", "parent_name", "year").agg(
        *aliased_exprs(**avg_exprs)
    )


def select_requested_units(
    df: DataFrame, year: int | None = None, unit_codes: Sequence[str] | None = None
) -> DataFrame:
    """Return the :func:`aggregate_unit_years` rows for ``year``, by default each unit's latest year.

    Unknown unit codes are ignored.
    """
    if unit_codes is not None:
        df = df.where(F.expr(zero_pad("unit", 5)).isin(*unit_codes))
    if year is not None:
        return aggregate_unit_years(df.where(F.col("year") == year))
    return first_per_key(aggregate_unit_years(df), ["unit"], "year DESC")


@dataclass(frozen=True)
class Scorer:
    """A model and a sorted bootstrap sample of its residuals, shared by all units so intervals are comparable."""

    model: CountModel
    draws: list[float]

    @classmethod
    def load(cls, spark: SparkSession, folder: str, n_draws: int = N_DRAWS) -> "Scorer":
        """Load a model that was saved with its residuals."""
        draws = sample_with_replacement(
            spark.read.parquet(f"{folder}/{RESIDUALS}"), ROW_KEY, "residual", n_draws
        )
        return cls(CountModel.load(spark, folder), sorted(draws))

    def score(self, units_df: DataFrame, coverage: float = 0.9) -> DataFrame:
        """Predict half-year cases, with an interval, rate and tier, for rows from :func:`aggregate_unit_years`."""
        rate_expr = per_thousand("predicted")
        return self.model.predict(units_df).select(
            "unit",
            "parent",
            *aliased_exprs(unit_code=zero_pad("unit", 5)),
            *"unit_name parent_name year predicted".split(),
            *aliased_exprs(**interval_bounds("predicted", self.draws, coverage)),
            *aliased_exprs(
                rate=rate_expr,
                tier=risk_tier_sql(rate_expr),
                n_draws=str(len(self.draws)),
            ),
        )


def compare_model_scores(
    units_df: DataFrame, champion: CountModel, challenger: CountModel | None
) -> DataFrame:
    """Return both models' predicted cases, rate and tier per unit, with challenger-minus-champion deltas.

    Without a challenger, the challenger and delta columns are null.
    """
    scored_df = champion.predict(units_df, "champion_cases")
    if challenger is None:
        scored_df = scored_df.selectExpr("*", "double(NULL) AS challenger_cases")
    else:
        scored_df = challenger.predict(scored_df, "challenger_cases")
    score_exprs = {}
    for role in ("champion", "challenger"):
        cases_col = f"{role}_cases"
        rate_expr = per_thousand(f"{role}_cases")
        score_exprs |= {
            cases_col: cases_col,
            f"{role}_rate": rate_expr,
            f"{role}_tier": risk_tier_sql(rate_expr),
        }
    delta_exprs = {
        f"delta_{name}": f"challenger_{name} - champion_{name}"
        for name in ("cases", "rate")
    }
    return scored_df.select("unit", "year", *aliased_exprs(**score_exprs)).select(
        "*", *aliased_exprs(**delta_exprs)
    )


def score_by_alias(units_df: DataFrame, folder: str) -> DataFrame:
    """Score units with the champion and challenger of the registry in ``folder``.

    Returns each model's version, predicted cases, interval and rate, with challenger-minus-champion deltas. Each
    interval is bootstrapped from that model's residuals. Without a challenger, its columns and the deltas are null.
    """
    registry = Registry(units_df.sparkSession, folder)
    scored_df = units_df.select("unit", "year")
    score_cols = {"cases": "predicted", "low": "low", "high": "high", "rate": "rate"}
    for alias in (CHAMPION, CHALLENGER):
        if version_info := registry.resolve(alias):
            model_scores_df = Scorer.load(
                units_df.sparkSession, registry.model_folder(version_info)
            ).score(units_df)
            rename_exprs = (
                f"{column} AS {alias}_{name}" for name, column in score_cols.items()
            )
            model_scores_df = model_scores_df.selectExpr(
                "unit",
                "year",
                f"{version_info['version']} AS {alias}_version",
                *rename_exprs,
            )
            scored_df = scored_df.join(model_scores_df, ["unit", "year"])
        elif alias == CHAMPION:
            raise NoChampionError(f"the registry {folder} has no champion")
        else:
            null_exprs = (f"double(NULL) AS {alias}_{name}" for name in score_cols)
            scored_df = scored_df.selectExpr(
                "*", f"int(NULL) AS {alias}_version", *null_exprs
            )
    delta_exprs = {
        f"delta_{name}": f"{CHALLENGER}_{name} - {CHAMPION}_{name}"
        for name in ("cases", "rate")
    }
    return scored_df.select("*", *aliased_exprs(**delta_exprs))
