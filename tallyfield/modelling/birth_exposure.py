"""Negative binomial model of severe cases per 1,000 live births, using births instead of population as exposure."""

from dataclasses import replace

from pyspark.sql import DataFrame

from tallyfield.functions.expressions import aliased_exprs
from tallyfield.ingest.births import BIRTH_INDICATORS
from tallyfield.modelling.count_model import fit_regression
from tallyfield.modelling.metrics import evaluate_counts
from tallyfield.modelling.smoothing import GammaPrior
from tallyfield.modelling.table import ROW_KEY, TRAIN, Preprocessing
from tallyfield.operators.distribution import medians
from tallyfield.session import materialize
from tallyfield.sources.documents import records, write_document

BIRTH_FEATURES = (
    *(f"pct_{name}" for name in BIRTH_INDICATORS),
    "mean_age",
    "mean_visits",
)
BIRTH_COLUMNS = ("births", "expected_births", *BIRTH_FEATURES)

# Below this many births per year, the raw rate is too sensitive to a single case.
MIN_STABLE_BIRTHS = 50

_OFFSET = "ln(expected_births)"


def fit_birth_exposure_model(df: DataFrame, folder: str) -> DataFrame:
    """Fit on the training rows with birth counts and return predictions and stable rates for all rows that have them.

    ``df`` is the model table with ``BIRTH_COLUMNS``. Writes the model to ``folder``, along with a report of the offset
    source, the number of excluded rows, and validation and test metrics. If no training row has a birth count, the
    population model is saved as a fallback, the report records this, and predictions are null.
    """
    spark = df.sparkSession
    with_births_df = df.where("births IS NOT NULL")
    n_excluded, n_train = df.selectExpr(
        "count_if(births IS NULL)", f"count(IF({TRAIN}, births, NULL))"
    ).first()
    preprocessing = Preprocessing.fit(df.where(TRAIN))
    if n_train:
        train_df = with_births_df.where(TRAIN)
        features = [*preprocessing.features, *BIRTH_FEATURES]
        preprocessing = replace(
            preprocessing,
            medians=preprocessing.medians | medians(train_df, BIRTH_FEATURES),
        )
        model = fit_regression(
            train_df, preprocessing=preprocessing, features=features, offset=_OFFSET
        )
        predictions_df = model.predict(with_births_df)
    else:
        model = fit_regression(df.where(TRAIN), preprocessing=preprocessing)
        predictions_df = with_births_df.selectExpr("*", "double(NULL) AS predicted")
    model.save(spark, folder)

    output_cols = [*ROW_KEY, "split", "cases", "births", "expected_births", "predicted"]
    exposure_df = materialize(
        predictions_df.selectExpr(*output_cols, "parent", "expected_births AS exposure")
    )
    report = {
        "offset_source": (
            "births" if n_train else "population, as no training row has births"
        ),
        "rows_without_births": n_excluded,
        "metrics": (
            records(evaluate_counts(exposure_df.where(f"NOT {TRAIN}"), ["split"]))
            if n_train
            else []
        ),
    }
    write_document(spark, f"{folder}/report.json", report)
    rate_expr = "1000 * cases / expected_births"
    return (
        GammaPrior.fit(exposure_df)
        .smooth(exposure_df)
        .select(
            *output_cols,
            *aliased_exprs(
                rate=rate_expr, predicted_rate="1000 * predicted / expected_births"
            ),
            *aliased_exprs(
                stable_rate=f"IF(births >= {MIN_STABLE_BIRTHS}, {rate_expr}, smoothed_rate)"
            ),
        )
    )
