"""The count model packaged as a ``pyspark.ml`` pipeline that predicts cases from raw half-year panel rows."""

from collections.abc import Sequence
from math import nan

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.sql import DataFrame

from tallyfield.functions.calendar import StudyConfig
from tallyfield.functions.expressions import identifier, aliased_exprs
from tallyfield.ingest.census import POVERTY_COLUMNS
from tallyfield.ml.search import HoldoutSearch, HoldoutSearchModel
from tallyfield.ml.stages import (
    CountRegressor,
    MedianImputer,
    PrincipalComponents,
    Stage,
    declare_param,
)
from tallyfield.modelling.metrics import METRICS, evaluate_counts
from tallyfield.modelling.table import (
    CANDIDATE_FEATURES,
    EXPOSURE_EXPRESSIONS,
    POVERTY_EXPLAINED_VARIANCE,
    RAW_FEATURES,
    ROW_KEY,
    TEST,
    TRAIN,
    VALIDATION,
)
from tallyfield.operators.profiling import union_all
from tallyfield.session import concurrently
from tallyfield.sources.parquet import write_table
from tallyfield.sources.tables import create_local_df

DISPERSIONS = (0.25, 0.5, 1.0, 2.0)


class Exposure(Stage, Transformer):
    """Filters to rows with a positive population and adds ``exposure`` (half the population) and ``log_exposure``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (
            dataset.where("population > 0")
            .drop(*EXPOSURE_EXPRESSIONS)
            .select("*", *aliased_exprs(**EXPOSURE_EXPRESSIONS))
        )


class CountEvaluator(Stage, Evaluator, HasLabelCol, HasPredictionCol):
    """Computes one unrounded metric from :func:`~tallyfield.modelling.metrics.evaluate_counts`, or NaN if undefined."""

    metricName = declare_param(
        "metricName", f"one of {', '.join(METRICS)}", TypeConverters.toString
    )
    defaults = {
        "metricName": "spearman",
        "labelCol": "cases",
        "predictionCol": "predicted",
    }

    def _evaluate(self, dataset: DataFrame) -> float:
        if self["metricName"] not in METRICS:
            raise ValueError(f"metricName must be {self.metricName.doc}")
        eval_cols = aliased_exprs(
            cases=identifier(self["labelCol"]),
            predicted=identifier(self["predictionCol"]),
            whole="true",
        )
        metrics_df = evaluate_counts(
            dataset.select(*ROW_KEY, "parent", "exposure", *eval_cols),
            ["whole"],
            places=None,
        )
        (value,) = metrics_df.select(self["metricName"]).first() or [None]
        return nan if value is None else value

    def isLargerBetter(self) -> bool:
        """Return True for every metric except ``rate_mae``."""
        return self["metricName"] != "rate_mae"


def preprocessing_stages(training_filter: str = "true") -> list[Stage]:
    """Return the stages for exposure, median imputation and the poverty principal components ``poverty_pc*``."""
    pca_params = {
        "inputCols": POVERTY_COLUMNS,
        "outputPrefix": "poverty_pc",
        "varianceKept": POVERTY_EXPLAINED_VARIANCE,
    }
    imputer = MedianImputer(inputCols=RAW_FEATURES, trainingRows=training_filter)
    return [
        Exposure(),
        imputer,
        PrincipalComponents(**pca_params, trainingRows=training_filter),
    ]


def count_pipeline(dispersion: float = 1.0) -> Pipeline:
    """Build the preprocessing and regression pipeline. The fitted model does not require a ``cases`` column."""
    column_params = {
        "labelCol": "cases",
        "offsetCol": "log_exposure",
        "predictionCol": "predicted",
    }
    regressor = CountRegressor(
        featureCols=[*CANDIDATE_FEATURES, "poverty_pc*"],
        dispersion=dispersion,
        **column_params,
    )
    return Pipeline(stages=[*preprocessing_stages(), regressor])


def build_labelled_panel(panel_df: DataFrame, study: StudyConfig) -> DataFrame:
    """Return the panel rows with a non-negative case count, with their ``split`` and the raw model input columns."""
    columns = (*ROW_KEY, "parent", "population", "cases", *RAW_FEATURES)
    return panel_df.where("cases >= 0").select(
        *columns, *aliased_exprs(split=study.split_of("year"))
    )


def build_dispersion_search(
    dispersions: Sequence[float] = DISPERSIONS,
) -> HoldoutSearch:
    """Build a grid search over dispersion that maximises the regional Spearman correlation in the validation year.

    Ties are broken by the lowest rate MAE, then the lowest dispersion.
    """
    pipeline = count_pipeline()
    param_grid = [
        {pipeline.getStages()[-1].dispersion: float(value)}
        for value in sorted(dispersions)
    ]
    evaluators = [CountEvaluator(metricName=name) for name in ("spearman", "rate_mae")]
    return HoldoutSearch(pipeline, param_grid, evaluators, TRAIN, VALIDATION)


def package_count_model(
    df: DataFrame, folder: str, dispersions: Sequence[float] = DISPERSIONS
) -> DataFrame:
    """Tune on the output of :func:`build_labelled_panel`, save all candidates, and report metrics after reloading them.

    The models are saved to ``<folder>/search``, which must not exist yet. The best model's predictions are
    written to ``<folder>/predictions``.
    """
    spark = df.sparkSession
    build_dispersion_search(dispersions).fit(df).save(f"{folder}/search")
    search_model = HoldoutSearchModel.load(f"{folder}/search")

    indexed_predictions = enumerate(
        trial.model.transform(df) for trial in search_model.tried
    )
    columns = (*ROW_KEY, "parent", "split", "cases", "exposure", "predicted")
    scored_df = union_all(
        [
            trial_df.selectExpr(*columns, f"{index} AS candidate")
            for index, trial_df in indexed_predictions
        ]
    )
    split_totals, test_metric_rows, _ = concurrently(
        spark,
        [
            scored_df.groupBy("candidate", "split")
            .agg(*aliased_exprs(n_rows="count(*)", predicted="sum(predicted)"))
            .collect,
            lambda: evaluate_counts(
                scored_df.where(TEST), ["candidate"], places=None
            ).collect(),
            lambda: write_table(
                search_model.transform(df).select(*columns), f"{folder}/predictions"
            ),
        ],
    )
    n_train = next((row.n_rows for row in split_totals if row.split == "train"), 0)
    predicted_totals = {
        (row.candidate, row.split): row.predicted for row in split_totals
    }
    test_metrics = {
        row.candidate: (row.spearman, row.rate_mae) for row in test_metric_rows
    }
    report_rows = []
    for index, trial in enumerate(search_model.tried):
        validation_results = predicted_totals.get((index, "validation")), *trial.metrics
        test_results = predicted_totals.get((index, "test")), *test_metrics.get(
            index, (None, None)
        )
        report_rows.append(
            (
                trial.settings["dispersion"],
                n_train,
                *validation_results,
                *test_results,
                index == search_model.best,
            )
        )
    metric_fields = (
        f"{split}_{name} DOUBLE"
        for split in ("val", "test")
        for name in ("predicted", "spearman", "mae")
    )
    return create_local_df(
        spark,
        report_rows,
        f"dispersion DOUBLE, n_train BIGINT, {', '.join(metric_fields)}, best BOOLEAN",
    )
