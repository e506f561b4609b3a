"""Prediction intervals for counts, based on a single bootstrap sample of a model's residuals."""

from collections.abc import Sequence
from math import ceil, floor

from pyspark.ml import Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfield.functions.expressions import double, identifier
from tallyfield.ml.stages import TrainableStage, Stage, declare_param
from tallyfield.operators.sampling import sample_with_replacement
from tallyfield.session import materialize

N_DRAWS = 200


def interval_bounds(
    prediction_expr: str, draws: Sequence[float], coverage: float
) -> dict[str, str]:
    """Build SQL for the ``low`` and ``high`` percentiles of max(0, prediction + draw), or the prediction if no draws.

    ``draws`` must be sorted. Clipping preserves their order, so the same two draws determine a percentile for every row.
    """
    if not 0 <= coverage <= 1:
        raise ValueError("the coverage must be from 0 to 1")

    def build_percentile_expr(quantile: float) -> str:
        if not draws:
            return prediction_expr
        position = quantile * (len(draws) - 1)
        lower, upper = (
            f"greatest({prediction_expr} + {double(draws[round_fn(position)])}, 0)"
            for round_fn in (floor, ceil)
        )
        return f"{lower} + ({upper} - {lower}) * {double(position % 1)}"

    return {
        "low": build_percentile_expr((1 - coverage) / 2),
        "high": build_percentile_expr((1 + coverage) / 2),
    }


class _HasCoverage(Stage, HasPredictionCol):
    coverage = declare_param(
        "coverage",
        "the share of the residuals that an interval spans",
        TypeConverters.toFloat,
    )
    defaults = {"coverage": 0.9}


class ResidualIntervalModel(_HasCoverage, Model):
    """Adds ``low`` and ``high`` columns, null where the prediction is null. Coverage can be changed without refitting."""

    draws = declare_param(
        "draws", "the drawn residuals in ascending order", TypeConverters.toListFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction_col = identifier(self["predictionCol"])
        bounds = interval_bounds(
            prediction_col, self["draws"], self["coverage"]
        ).items()
        return dataset.withColumns(
            {
                name: F.expr(f"nvl2({prediction_col}, {bound}, NULL)")
                for name, bound in bounds
            }
        )


class ResidualInterval(TrainableStage, _HasCoverage, HasLabelCol):
    """Samples the residuals of the upstream count model, so that a saved pipeline needs no residuals table."""

    keyCols = declare_param(
        "keyCols",
        "the columns that identify a row and fix the draw",
        TypeConverters.toListString,
    )
    nDraws = declare_param("nDraws", "how many residuals to draw", TypeConverters.toInt)
    defaults = {"nDraws": N_DRAWS}

    def _fit(self, dataset: DataFrame) -> ResidualIntervalModel:
        keys = list(map(identifier, self["keyCols"]))
        residual_expr = f"double({identifier(self['labelCol'])} - {identifier(self['predictionCol'])}) AS _residual"
        # Materialise first, or the null filter and both sampling passes would each rerun the upstream model.
        residuals_df = materialize(
            dataset.where(self["trainingRows"]).selectExpr(*keys, residual_expr)
        )
        draws = sorted(
            sample_with_replacement(
                residuals_df.dropna(subset="_residual"),
                keys,
                "_residual",
                self["nDraws"],
            )
        )
        return ResidualIntervalModel(
            draws=draws, coverage=self["coverage"], predictionCol=self["predictionCol"]
        )
