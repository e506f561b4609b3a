"""One-week-ahead case forecasts for each unit, based on the recent history of the unit and its region.

Unlike the covariates, these features vary from row to row, so grouping barely reduces the training set and boosting
distributes it across many tasks and reducers. Window functions are partitioned by unit or region over weekly totals,
so partition size is bounded by the number of weeks in the study.
"""

from pyspark.sql import DataFrame

from tallyfield.analysis.outbreaks import WEEK_INDEX_SQL
from tallyfield.functions.calendar import WEEKS_PER_YEAR, StudyConfig
from tallyfield.functions.expressions import aliased_exprs
from tallyfield.ml.boosted_model import BoostedTrees
from tallyfield.ml.boosting import Candidate, fit_boosted_trees
from tallyfield.ml.trees import TreeSettings
from tallyfield.modelling.table import TRAIN_OR_VALIDATION, VALIDATION
from tallyfield.operators.joins import lookup_join

FORECAST_TREE_SETTINGS = TreeSettings(
    learning_rate=0.3,
    max_depth=4,
    max_leaves=12,
    feature_share=1,
    max_trees=20,
    patience=3,
)


def _trailing_mean(
    column: str, partition_key: str, max_lag: int, min_lag: int = 1
) -> str:
    """Return SQL for the mean of ``column`` from ``max_lag`` to ``min_lag`` weeks before the current row."""
    return f"avg({column}) OVER (PARTITION BY {partition_key} ORDER BY t ROWS BETWEEN {max_lag} PRECEDING AND {min_lag} PRECEDING)"


_UNIT_LAG_FEATURES = {
    **{
        f"cases_{lag}_before": _trailing_mean("cases", "unit", lag, lag)
        for lag in (1, 2)
    },
    **{
        f"mean_of_{window_size}": _trailing_mean("cases", "unit", window_size)
        for window_size in (4, 13, WEEKS_PER_YEAR)
    },
    "mean_a_year_before": _trailing_mean(
        "cases", "unit", WEEKS_PER_YEAR, WEEKS_PER_YEAR - 3
    ),
}
FORECAST_FEATURES = (*_UNIT_LAG_FEATURES, "regional_trend", "week", "pandemic")


def forecast_rows(weekly_df: DataFrame, study: StudyConfig) -> DataFrame:
    """Build forecast features from a dense weekly panel, from its second year onward, using only earlier weeks.

    Negative corrections are clipped to 0 cases. ``regional_trend`` is the smoothed ratio of the region's 4-week
    trailing mean to its 52-week trailing mean.
    """
    cases_df = weekly_df.select(
        *"unit parent year week pandemic".split(),
        *aliased_exprs(cases="greatest(cases, 0)", t=WEEK_INDEX_SQL),
    )
    recent_mean, annual_mean = (
        f"({_trailing_mean('cases', 'parent', window_size)} + 0.5D)"
        for window_size in (4, WEEKS_PER_YEAR)
    )
    region_totals_df = cases_df.groupBy("parent", "t").agg(
        *aliased_exprs(cases="sum(cases)")
    )
    trends_df = region_totals_df.select(
        "parent", "t", *aliased_exprs(regional_trend=f"{recent_mean} / {annual_mean}")
    )
    lagged_df = cases_df.select("*", *aliased_exprs(**_UNIT_LAG_FEATURES)).where(
        f"year > {study.first_year}"
    )
    features_df = lookup_join(lagged_df, trends_df, ["parent", "t"], "left").fillna(
        1.0, ["regional_trend"]
    )
    return features_df.select(
        "unit",
        "year",
        *aliased_exprs(split=study.split_of("year")),
        "cases",
        *FORECAST_FEATURES,
    )


def fit_forecast(
    features_df: DataFrame, settings: TreeSettings = FORECAST_TREE_SETTINGS
) -> BoostedTrees:
    """Fit Poisson trees on the training years of :func:`forecast_rows`, with early stopping on the validation year."""
    train_val_df = features_df.where(TRAIN_OR_VALIDATION)
    candidates = [Candidate(settings, held_out=1)]
    return fit_boosted_trees(
        train_val_df,
        FORECAST_FEATURES,
        "cases",
        "poisson",
        candidates,
        f"int({VALIDATION})",
    )[0]
