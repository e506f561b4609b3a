import numpy as np

from tallyfield.ml import shapley
from tallyfield.ml.boosted_model import BoostedTrees
from tallyfield.ml.trees import TreeSettings
from tallyfield.operators.matrices import apply_matrix_udf
from tests.support import settings

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}


def test_concatenated_batches_are_bounded_and_preserve_row_alignment(spark):
    batch_size_col = apply_matrix_udf(
        lambda batch: np.column_stack([batch, np.full(len(batch), len(batch))]),
        ["id"],
        25,
    )
    with settings(spark, SMALL_BATCH_CONF):
        actual = (
            spark.range(0, 130, numPartitions=2)
            .where("id < 65")
            .select("id", batch_size_col)
            .collect()
        )
    assert list(map(tuple, actual)) == [
        (row_id, [row_id, 30 if row_id < 60 else 5]) for row_id in range(65)
    ]


def test_shap_values_are_computed_in_one_call_across_arrow_batches(spark, monkeypatch):
    monkeypatch.setattr(
        shapley,
        "_explain",
        lambda _, batch: np.full((len(batch), 1), float(len(batch))),
    )
    model = BoostedTrees(["id"], [[]], "poisson", TreeSettings(), 0.0, [], [])
    with settings(spark, SMALL_BATCH_CONF):
        actual = (
            spark.range(0, 95, numPartitions=1)
            .select(shapley.contributions(model), model.prediction())
            .collect()
        )
    assert list(map(tuple, actual)) == 95 * [([95], 1)]
