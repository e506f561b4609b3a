"""Training, persistence and scoring for a count model bundled with its preprocessing."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyfield.ml.boosted_model import BoostedTrees
from tallyfield.ml.boosting import Candidate, fit_boosted_trees
from tallyfield.ml.glm import CountRegression, fit_count_regression
from tallyfield.ml.trees import TreeSettings
from tallyfield.modelling.table import (
    TRAIN_OR_VALIDATION,
    ROW_KEY,
    VALIDATION,
    Preprocessing,
)
from tallyfield.sources.documents import read_document, write_document
from tallyfield.sources.parquet import write_table

NEGBIN = "glm_negbin"
POISSON = "glm_poisson"
BOOSTED = "boost_poisson"
DISPERSION = {NEGBIN: 1.0, POISSON: 0.0}

FINAL_EARLY_STOPPING = {"max_trees": 300, "patience": 25}
DEFAULT_TREE_SETTINGS = TreeSettings(**FINAL_EARLY_STOPPING)

MODEL_FILE, RESIDUALS = "model.json", "residuals"


@dataclass(frozen=True)
class CountModel:
    """Predicts half-year case counts for rows of the model table. Columns are resolved by name, never by position."""

    family: str
    preprocessing: Preprocessing
    predictor: CountRegression | BoostedTrees

    def predict(self, rows: DataFrame, prediction_col: str = "predicted") -> DataFrame:
        """Add the expected count to ``rows``, leaving the input columns unchanged."""
        with_original_df = rows.selectExpr("*", "struct(*) AS _row")
        return self.preprocessing.apply(with_original_df).select(
            "_row.*", self.predictor.prediction().alias(prediction_col)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the feature names, preprocessing, settings and parameters as one JSON document."""
        predictor = (
            self.predictor.to_document()
            if self.family == BOOSTED
            else asdict(self.predictor)
        )
        document = {
            "family": self.family,
            "preprocessing": asdict(self.preprocessing),
            "predictor": predictor,
        }
        write_document(spark, f"{folder}/{MODEL_FILE}", document)

    def save_with_residuals(self, rows: DataFrame, folder: str) -> None:
        """Save the model with its train and validation residuals, which scoring uses for prediction intervals."""
        residuals_df = self.predict(rows.where(TRAIN_OR_VALIDATION)).selectExpr(
            *ROW_KEY, "cases - predicted AS residual"
        )
        write_table(residuals_df, f"{folder}/{RESIDUALS}")
        self.save(rows.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CountModel":
        """Load a model written by :meth:`save`."""
        document = read_document(spark, f"{folder}/{MODEL_FILE}")
        family = document["family"]
        params = document["predictor"]
        predictor = (
            BoostedTrees.from_document(params)
            if family == BOOSTED
            else CountRegression(**params)
        )
        return cls(
            family, Preprocessing.from_document(document["preprocessing"]), predictor
        )


def fit_regression(
    train: DataFrame,
    family: str = NEGBIN,
    preprocessing: Preprocessing | None = None,
    features: Sequence[str] | None = None,
    offset: str = "log_exposure",
) -> CountModel:
    """Fit a count regression with the SQL expression ``offset``.

    By default, the preprocessing is fitted on ``train`` and all of its features are used.
    """
    preprocessing = preprocessing or Preprocessing.fit(train)
    features = preprocessing.features if features is None else features
    regression = fit_count_regression(
        preprocessing.apply(train), features, "cases", offset, DISPERSION[family]
    )
    return CountModel(family, preprocessing, regression)


def fit_boosted(
    rows: DataFrame,
    preprocessing: Preprocessing,
    settings: Sequence[TreeSettings],
    features: Sequence[str] | None = None,
    begun: BoostedTrees | None = None,
) -> list[CountModel]:
    """Fit a Poisson booster for each of ``settings`` on the train split, with early stopping on the validation split.

    Trees do not support an offset, so log exposure is added as a feature. ``begun`` is a model to warm-start from.
    """
    features = [
        *(preprocessing.features if features is None else features),
        "log_exposure",
    ]
    candidates = [
        Candidate(tree_settings, held_out=1, begun=begun) for tree_settings in settings
    ]
    train_val_df = preprocessing.apply(rows.where(TRAIN_OR_VALIDATION))
    ensembles = fit_boosted_trees(
        train_val_df,
        features,
        "cases",
        "poisson",
        candidates,
        fold=f"int({VALIDATION})",
    )
    return [CountModel(BOOSTED, preprocessing, trees) for trees in ensembles]
