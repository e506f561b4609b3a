"""Robustness checks for a model's ranking of areas: across years, across spatial scales and without unreliable data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfield.functions.expressions import double, map_of, aliased_exprs
from tallyfield.functions.numbers import rate
from tallyfield.modelling.count_model import fit_regression
from tallyfield.modelling.metrics import evaluate_counts, per_thousand
from tallyfield.modelling.table import OUTCOME_COLUMNS, TEST, TRAIN, Preprocessing
from tallyfield.operators.association import spearman_by
from tallyfield.operators.ordered import add_row_numbers
from tallyfield.operators.profiling import union_all
from tallyfield.operators.ranking import top_k_rows
from tallyfield.panels.half_year import PROVIDER_COLUMNS
from tallyfield.session import concurrently, materialize

BACKTEST_YEARS = (2019, 2020, 2021, 2022)
MAX_STABLE_VARIATION = 0.15


def run_expanding_window_backtest(
    df: DataFrame, test_years: Sequence[int] = BACKTEST_YEARS
) -> DataFrame:
    """For each test year, refit the preprocessing and regression on earlier years only and evaluate on that year.

    The ranking is ``unstable`` if the coefficient of variation of its correlations exceeds 0.15 or is undefined.
    """

    def predict_fold(year: int) -> DataFrame:
        train_df = df.where(f"year < {year}")
        predictions_df = fit_regression(train_df).predict(df.where(f"year = {year}"))
        return predictions_df.select(
            "*", *aliased_exprs(test_year="year", n_train=f"{train_df.count()}L")
        )

    fold_dfs = concurrently(
        df.sparkSession, [partial(predict_fold, year) for year in test_years]
    )
    metrics_df = evaluate_counts(
        union_all(fold_dfs), ["test_year", "n_train"], places=None
    )
    # An unpartitioned window is safe here because there is only one row per test year.
    cv_expr = "try_divide(stddev_samp(spearman) OVER (), abs(avg(spearman) OVER ()))"
    summary_df = metrics_df.selectExpr(
        *"test_year n_train".split(),
        "n_rows AS n_test",
        *"rate_mae spearman log_r2".split(),
        f"IF(count(spearman) OVER () = {len(test_years)}, {cv_expr}, NULL) AS spearman_cv",
    )
    return summary_df.select(
        "*",
        *aliased_exprs(
            unstable=f"coalesce(spearman_cv > {double(MAX_STABLE_VARIATION)}, true)"
        ),
    )


def evaluate_register_sensitivity(df: DataFrame) -> DataFrame:
    """Measure the regression's sensitivity to the provider registers, where a zero may only mean 'not listed'.

    Returns one row per ``scenario``: the baseline model ('as_is'), a refit on units with listed providers
    ('listed_units_only') and a refit without provider features ('without_providers'). Each row has the test-year
    metrics and ``agreement``, the Spearman correlation with the baseline's predicted rates.
    """
    train_df = df.where(TRAIN)
    preprocessing = Preprocessing.fit(train_df)
    provider_features = [
        name for name in preprocessing.features if name in PROVIDER_COLUMNS
    ]
    fit = partial(fit_regression, preprocessing=preprocessing)
    scenarios = {
        "as_is": partial(fit, train_df),
        "listed_units_only": partial(
            fit, train_df.where(f"greatest({', '.join(provider_features)}) > 0")
        ),
        "without_providers": partial(
            fit,
            train_df,
            features=[f for f in preprocessing.features if f not in provider_features],
        ),
    }
    models = dict(zip(scenarios, concurrently(df.sparkSession, scenarios.values())))
    scored_df = preprocessing.apply(df.where(TEST)).select(
        *OUTCOME_COLUMNS,
        *(model.predictor.prediction().alias(name) for name, model in models.items()),
    )
    scenario_map_expr = map_of({name: name for name in scenarios})
    predictions_df = materialize(scored_df).selectExpr(
        "*", f"explode({scenario_map_expr}) AS (scenario, predicted)"
    )
    rates_df = predictions_df.select(
        "scenario",
        *aliased_exprs(own=per_thousand("predicted"), usual=per_thousand("as_is")),
    )
    agreement_df = spearman_by(rates_df, ["scenario"], "own", "usual").toDF(
        "scenario", "agreement"
    )
    return evaluate_counts(predictions_df, ["scenario"]).join(agreement_df, "scenario")


def compare_unit_and_region_ranks(predictions_df: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` units by predicted rate, each with its region's rank among all regions.

    A hotspot is ``confirmed`` when its region is also in the top quartile. An unconfirmed hotspot may be an
    artefact of how the boundaries are drawn.
    """
    sum_cols = aliased_exprs(predicted="sum(predicted)", exposure="sum(exposure)")
    pooled_rate = rate("predicted", "exposure", per=1000)
    unit_totals_df = materialize(
        predictions_df.groupBy("unit", "parent").agg(*sum_cols)
    )
    parent_rates_df = (
        unit_totals_df.groupBy("parent")
        .agg(*sum_cols)
        .select("parent", *aliased_exprs(parent_rate=pooled_rate))
    )
    parent_ranks_df = add_row_numbers(
        parent_rates_df, [], ["parent_rate DESC", "parent"], "parent_rank", "n_parents"
    )
    top_units_df = top_k_rows(
        unit_totals_df.select("unit", "parent", *aliased_exprs(rate=pooled_rate)),
        k,
        [F.desc("rate"), "unit"],
    )
    return parent_ranks_df.join(F.broadcast(top_units_df), "parent").selectExpr(
        *top_units_df.columns,
        "parent_rate",
        "parent_rank",
        "n_parents",
        "parent_rank <= ceil(n_parents / 4) AS confirmed",
    )
