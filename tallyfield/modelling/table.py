"""The modelling table for count models and the preprocessing fitted on it."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyfield.functions.calendar import StudyConfig
from tallyfield.functions.expressions import aliased_exprs_once, double
from tallyfield.ingest.census import POVERTY_COLUMNS
from tallyfield.ml.pca import PcaFit, fit_pca
from tallyfield.operators.distribution import medians
from tallyfield.panels.derived import COVARIATE_TABLES
from tallyfield.panels.lake import open_layers
from tallyfield.session import materialize, new_scratch_path
from tallyfield.sources.parquet import write_table

TRAIN = "split = 'train'"
VALIDATION = "split = 'validation'"
TEST = "split = 'test'"
TRAIN_OR_VALIDATION = "split IN ('train', 'validation')"

ROW_KEY = ("unit", "year", "half")
OUTCOME_COLUMNS = (
    "unit",
    "parent",
    "year",
    "half",
    "split",
    "cases",
    "exposure",
    "log_exposure",
    "rate",
)

# Covariates that models can use directly. The poverty indices are used through their principal components.
CANDIDATE_FEATURES = (
    *("pct_rural", "omission", "pct_subsidised"),
    *(
        "facilities_level1",
        "facilities_level2",
        "facilities_level3",
        "facilities_state",
    ),
    *(
        "delivery_beds",
        "adult_icu_beds",
        "neonatal_icu_beds",
        "delivery_rooms",
        "surgery_rooms",
        "capacity_score",
    ),
    *("pandemic", "reform"),
)
RAW_FEATURES = (*CANDIDATE_FEATURES, *POVERTY_COLUMNS)

# Provider counts and regime flags are never null; only census and insurance features have missing values.
NULLABLE_FEATURES = ("pct_rural", "omission", "pct_subsidised", *POVERTY_COLUMNS)

POVERTY_EXPLAINED_VARIANCE = 0.85

EXPOSURE_EXPRESSIONS = {
    "exposure": "population / 2",
    "log_exposure": "ln(greatest(population / 2, 1))",
}


def model_rows(
    panel_df: DataFrame,
    extra_columns: Sequence[str] = (),
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Build the modelling table from the half-year panel, adding exposure, rate per 1,000 and a time-based split.

    Only rows with a positive population and a non-negative case count are kept. Exposure is half the population.
    Features are cast to double with nulls preserved, and ``extra_columns`` are passed through.
    """
    return panel_df.where("population > 0 AND cases >= 0").selectExpr(
        *"unit parent unit_name parent_name year half".split(),
        f"{study.split_of('year')} AS split",
        "cases",
        *(f"{expr} AS {name}" for name, expr in EXPOSURE_EXPRESSIONS.items()),
        "1000D * cases / (population / 2) AS rate",
        *(f"double({name}) AS {name}" for name in RAW_FEATURES),
        *extra_columns,
    )


def derive_model_rows(
    spark: SparkSession,
    source: str,
    covariate_tables: Sequence[str] = COVARIATE_TABLES,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build :func:`model_rows` from a lake or a folder of raw sources.

    The result is written to Parquet so that each fit reads only the columns it needs.
    """
    layers = open_layers(spark, source)
    df = model_rows(
        layers.panel("cases", *covariate_tables), extra_columns, layers.study
    )
    return write_table(df, new_scratch_path(spark, "model-rows"))


def derive_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Like :func:`derive_model_rows` but without features, so only the case feed and the census are read."""
    layers = open_layers(spark, source)
    df = model_rows(layers.panel("cases", "population"), study=layers.study)
    return materialize(df.selectExpr(*OUTCOME_COLUMNS))


def fill_nulls(df: DataFrame, fill_values: dict[str, float]) -> DataFrame:
    """Replace nulls in each column named in ``fill_values`` with its fill value."""
    return df.selectExpr(
        *(
            (
                f"coalesce({name}, {double(fill_values[name])}) AS {name}"
                if name in fill_values
                else name
            )
            for name in df.columns
        )
    )


@dataclass(frozen=True)
class Preprocessing:
    """Median imputation and poverty PCA, fitted on the training rows and applied unchanged to all other rows."""

    medians: dict[str, float]
    poverty: PcaFit

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Preprocessing":
        """Fit the medians and the PCA on training rows from :func:`model_rows`."""
        fill_values = medians(train_df, NULLABLE_FEATURES)
        return cls(
            fill_values,
            fit_pca(
                fill_nulls(train_df, fill_values),
                POVERTY_COLUMNS,
                POVERTY_EXPLAINED_VARIANCE,
            ),
        )

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> "Preprocessing":
        """Deserialise from the output of ``dataclasses.asdict``."""
        return cls(document["medians"], PcaFit(**document["poverty"]))

    @property
    def poverty_scores(self) -> dict[str, str]:
        """The SQL expression for each poverty component's score, keyed by feature name."""
        return self.poverty.scores("poverty_pc")

    @property
    def features(self) -> list[str]:
        """The names of all features that a model can use."""
        return [*CANDIDATE_FEATURES, *self.poverty_scores]

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute nulls and add the poverty component scores."""
        imputed_df = fill_nulls(df, self.medians)
        return (
            imputed_df.select("*", aliased_exprs_once(**self.poverty_scores))
            if self.poverty_scores
            else imputed_df
        )
