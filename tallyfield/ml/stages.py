"""``pyspark.ml`` stages for the library's preprocessing, count models and boosted classifier.

The stages compose with any other stage in a ``Pipeline``, can be tuned with Spark's validators or
:class:`~tallyfield.ml.search.HoldoutSearch`, and support standard MLlib persistence. All fitted state is stored in
model params. Columns are resolved by name, and each row is scored independently of the others.
"""

from abc import abstractmethod
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, replace
from fnmatch import fnmatchcase
from itertools import batched
from math import nan
from typing import Any, ClassVar

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasThreshold,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfield.functions.expressions import double, identifier
from tallyfield.ml.boosted_model import BoostedTrees
from tallyfield.ml.boosting import Candidate, fit_boosted_trees
from tallyfield.ml.classification_metrics import ROC_AUC_SQL, roc_curve
from tallyfield.ml.glm import CountRegression, fit_count_regression
from tallyfield.ml.pca import PcaFit, fit_pca
from tallyfield.ml.trees import TreeSettings
from tallyfield.operators.distribution import medians


def declare_param(name: str, doc: str, converter: Any = None) -> Param:
    """Create a class-level ``Param``, which is copied to each instance."""
    return Param(Params._dummy(), name, doc, converter)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that accepts params as keyword arguments and persists them as JSON."""

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **kwargs: Any):
        super().__init__()
        for cls in reversed(type(self).__mro__):
            self._setDefault(**vars(cls).get("defaults", {}))
        self._set(**kwargs)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)


class TrainableStage(Stage, Estimator):
    """Base estimator with an optional SQL filter that selects the training rows."""

    trainingRows = declare_param(
        "trainingRows",
        "the SQL condition for the rows to learn from",
        TypeConverters.toString,
    )
    defaults = {"trainingRows": "true"}


def _as_double(name: str) -> str:
    """Return SQL that casts a column to double and converts NaN to null."""
    return f"nanvl(double({identifier(name)}), double(NULL))"


class MedianImputerModel(Stage, Model):
    """Casts columns to double and imputes missing values with the fitted medians."""

    medians = declare_param("medians", "the value that fills the gaps of each column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fill_values = self["medians"].items()
        return dataset.withColumns(
            {
                name: F.expr(f"nvl({_as_double(name)}, {double(value)})")
                for name, value in fill_values
            }
        )


class MedianImputer(TrainableStage, HasInputCols):
    """Computes exact, interpolated medians, unlike MLlib's ``Imputer``. Columns with no values default to 0."""

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        input_cols = self["inputCols"]
        train_df = dataset.where(self["trainingRows"])
        numeric_df = train_df.select(
            *(F.expr(_as_double(name)).alias(name) for name in input_cols)
        )
        return MedianImputerModel(medians=medians(numeric_df, input_cols))


class _HasOutputPrefix(Stage):
    outputPrefix = declare_param(
        "outputPrefix",
        "the name of the scores before their number",
        TypeConverters.toString,
    )
    defaults = {"outputPrefix": "pc"}


class PrincipalComponentsModel(_HasOutputPrefix, Model):
    """Adds one score column per principal component."""

    components = declare_param(
        "components",
        "the training means and scales, loadings and shares of the variance",
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score_exprs = PcaFit(**self["components"]).scores(self["outputPrefix"])
        return dataset.withColumns(
            {name: F.expr(expr) for name, expr in score_exprs.items()}
        )


class PrincipalComponents(TrainableStage, _HasOutputPrefix, HasInputCols):
    """Standardises the inputs and keeps the fewest components that reach the target explained variance.

    Input columns must not contain missing values.
    """

    varianceKept = declare_param(
        "varianceKept", "the share of the variance to keep", TypeConverters.toFloat
    )
    defaults = {"varianceKept": 0.85}

    def _fit(self, dataset: DataFrame) -> PrincipalComponentsModel:
        pca_fit = fit_pca(
            dataset.where(self["trainingRows"]), self["inputCols"], self["varianceKept"]
        )
        return PrincipalComponentsModel(
            components=asdict(pca_fit), outputPrefix=self["outputPrefix"]
        )


class FeatureStage(TrainableStage):
    """Base estimator that trains on feature columns, given by name or wildcard pattern."""

    featureCols = declare_param(
        "featureCols",
        "the features; a name with * stands for all that match, as the number of components is only known once fitted",
        TypeConverters.toListString,
    )

    def _features(self, dataset: DataFrame) -> list[str]:
        def match_columns(pattern: str) -> list[str]:
            return sorted(
                name for name in dataset.columns if fnmatchcase(name, pattern)
            )

        return [
            name
            for pattern in self["featureCols"]
            for name in (match_columns(pattern) if "*" in pattern else [pattern])
        ]


class CountRegressorModel(Stage, Model, HasPredictionCol):
    """Adds the expected count using a native Spark expression, so scoring stays in the JVM."""

    fitted = declare_param(
        "fitted", "the feature names, means, scales and coefficients"
    )

    @property
    def regression(self) -> CountRegression:
        """The fitted regression, including coefficients, standard errors and convergence status."""
        return CountRegression(**self["fitted"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self["predictionCol"], self.regression.prediction())


class CountRegressor(FeatureStage, HasLabelCol, HasPredictionCol):
    """Negative binomial regression with a log link. A dispersion of 0 gives Poisson regression."""

    offsetCol = declare_param(
        "offsetCol",
        "the logarithm of the exposure, if there is one",
        TypeConverters.toString,
    )
    dispersion = declare_param(
        "dispersion",
        "the variance is mean + dispersion × mean²",
        TypeConverters.toFloat,
    )
    defaults = {"dispersion": 1.0}

    def _fit(self, dataset: DataFrame) -> CountRegressorModel:
        if self["dispersion"] < 0:
            raise ValueError("the dispersion cannot be negative")
        train_df = dataset.where(self["trainingRows"])
        features = self._features(dataset)
        offset = identifier(self["offsetCol"]) if self.isDefined("offsetCol") else "0D"
        regression = fit_count_regression(
            train_df, features, identifier(self["labelCol"]), offset, self["dispersion"]
        )
        return CountRegressorModel(
            fitted=asdict(regression), predictionCol=self["predictionCol"]
        )


class _BoostedModel(Stage, Model, HasPredictionCol):
    fitted = declare_param("fitted", "the feature names, bin edges, settings and trees")

    @property
    def trees(self) -> BoostedTrees:
        """The fitted tree ensemble, for inspection or explanation."""
        return BoostedTrees.from_document(self["fitted"])


class Booster(FeatureStage, HasLabelCol, HasPredictionCol):
    """Base estimator for boosted trees. Features must not have missing values; rows with a null label are ignored.

    Search candidates share passes over the data, so fitting many takes little longer than fitting the slowest one.
    """

    settings = declare_param(
        "settings", "the fields of TreeSettings that differ from their defaults"
    )
    stoppingRows = declare_param(
        "stoppingRows",
        "the SQL condition for the rows to stop on",
        TypeConverters.toString,
    )
    defaults = {"settings": {}, "stoppingRows": "false"}
    loss: ClassVar[str]

    def _candidate(self, held_out: int) -> Candidate:
        return Candidate(TreeSettings(**self["settings"]), held_out)

    @abstractmethod
    def _model(self, trees: BoostedTrees) -> Model:
        """Wrap the fitted trees in a model stage."""

    def _fit_together(
        self,
        dataset: DataFrame,
        param_maps: Sequence[dict[Param, Any]],
        fold: str | None,
        held_out: Sequence[int],
    ) -> list[list[Model]]:
        """Fit one model per param map and held-out fold, batching maps with the same rows, label and features."""
        boosters = [self.copy(param_map) for param_map in param_maps]
        groups = defaultdict(list)
        models = {}
        for index, booster in enumerate(boosters):
            label = identifier(booster["labelCol"])
            stopping_filter = booster["stoppingRows"]
            row_filter = f"(({booster['trainingRows']}) OR ({stopping_filter})) AND {label} IS NOT NULL"
            groups[
                row_filter,
                fold or f"IF({stopping_filter}, 1, 0)",
                label,
                *booster._features(dataset),
            ].append(index)
        for (row_filter, fold_expr, label, *features), indices in groups.items():
            candidates = [
                boosters[index]._candidate(fold_id)
                for index in indices
                for fold_id in held_out
            ]
            ensembles = fit_boosted_trees(
                dataset.where(row_filter),
                features,
                label,
                self.loss,
                candidates,
                fold_expr,
            )
            for index, fold_ensembles in zip(
                indices, batched(ensembles, len(held_out))
            ):
                models[index] = list(map(boosters[index]._model, fold_ensembles))
        return [models[index] for index in range(len(boosters))]

    def _fit(self, dataset: DataFrame) -> Model:
        return next(self.fitMultiple(dataset, [{}]))[1]

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict[Param, Any]]
    ) -> Iterator[tuple[int, Model]]:
        """Return an ``(index, model)`` pair per param map. Called by Spark's validators and ``HoldoutSearch``."""
        return enumerate(
            [model for (model,) in self._fit_together(dataset, paramMaps, None, [1])]
        )

    def fitFolds(
        self,
        dataset: DataFrame,
        paramMaps: Sequence[dict[Param, Any]],
        fold: str,
        n_folds: int,
    ) -> list[list[Model]]:
        """For each param map, return one model per held-out fold, followed by a model fitted on all folds.

        ``fold`` is a SQL expression that assigns each row to a fold.
        """
        for booster in map(self.copy, paramMaps):
            if (
                booster["settings"].get("patience")
                or booster["stoppingRows"] != "false"
            ):
                raise ValueError(
                    "cross-validation needs a fixed number of trees, or a fold would judge its own choice"
                )
        return self._fit_together(dataset, paramMaps, fold, [*range(n_folds), -1])


class PoissonBoosterModel(_BoostedModel):
    """Adds the expected count predicted by the boosted trees."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self["predictionCol"], self.trees.prediction())


class PoissonBooster(Booster):
    """Boosted trees with Poisson loss."""

    loss = "poisson"

    def _model(self, trees: BoostedTrees) -> PoissonBoosterModel:
        return PoissonBoosterModel(
            fitted=trees.to_document(), predictionCol=self["predictionCol"]
        )


class BoostedClassifierModel(_BoostedModel, HasProbabilityCol, HasThreshold):
    """Adds an MLlib-style class probability vector and predicts 1 at or above the threshold."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probability_col = self["probabilityCol"]
        scored_df = dataset.withColumn(probability_col, self.trees.prediction())
        positive_prob = F.col(identifier(probability_col))
        prediction = (positive_prob >= self["threshold"]).cast("double")
        class_probs = F.array(1 - positive_prob, positive_prob)
        return scored_df.withColumns(
            {
                probability_col: array_to_vector(class_probs),
                self["predictionCol"]: prediction,
            }
        )


class BoostedClassifier(Booster, HasProbabilityCol, HasThreshold):
    """Boosted trees with logistic loss for binary (0/1) labels."""

    balanced = declare_param(
        "balanced",
        "whether both classes carry the same total weight",
        TypeConverters.toBoolean,
    )
    defaults = {"balanced": False}
    loss = "logistic"

    def _candidate(self, held_out: int) -> Candidate:
        return replace(super()._candidate(held_out), balanced=self["balanced"])

    def _model(self, trees: BoostedTrees) -> BoostedClassifierModel:
        output_params = {
            name: self[name]
            for name in ("predictionCol", "probabilityCol", "threshold")
        }
        return BoostedClassifierModel(fitted=trees.to_document(), **output_params)


class RocEvaluator(Stage, Evaluator, HasLabelCol, HasProbabilityCol):
    """Computes the exact ROC AUC (MLlib bins the curve by default). Returns NaN unless both classes are present."""

    def _evaluate(self, dataset: DataFrame) -> float:
        score = vector_to_array(F.col(identifier(self["probabilityCol"])))[1]
        scores_df = dataset.select(
            score.alias("score"), F.col(identifier(self["labelCol"])).alias("label")
        )
        (auc,) = (
            roc_curve(scores_df, [], "score", "label = 1")
            .selectExpr(ROC_AUC_SQL)
            .first()
        )
        return nan if auc is None else auc
