"""MLlib classifiers trained on deterministically partitioned data, so that a seed gives the same model on every run."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import TypeVar

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfield.functions.expressions import array_of, double, literal
from tallyfield.operators.sampling import SEED
from tallyfield.session import materialize, new_scratch_path
from tallyfield.sources.documents import write_document

Fitted = TypeVar("Fitted", LogisticRegressionModel, RandomForestClassificationModel)

MAX_PARTITION_ROWS = 200_000
SMALL_TABLE_PARTITIONS = 8


def repartition_deterministically(
    rows: DataFrame, keys: Sequence[str], min_partition_rows: int = 20_000
) -> DataFrame:
    """Repartition and sort ``rows`` so that partitioning and row order depend only on the unique ``keys``.

    MLlib seeds its row sampling per partition, so a different partitioning or order would produce a different forest.
    """
    rows = materialize(rows)
    n_rows = rows.count()
    n_partitions = max(
        2,
        min(SMALL_TABLE_PARTITIONS, n_rows // min_partition_rows),
        ceil(n_rows / MAX_PARTITION_ROWS),
    )
    return materialize(
        rows.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    )


def with_feature_vector(rows: DataFrame, values: Sequence[str]) -> DataFrame:
    """Assemble the SQL expressions in ``values`` into the vector column ``features``."""
    return rows.withColumn(
        "features",
        array_to_vector(F.expr(array_of(f"double({value})" for value in values))),
    )


def drop_training_summary(model: Fitted) -> Fitted:
    """Remove the training summary from a fitted classifier in place and return the classifier.

    The summary references the session and is serialised with every scoring task. Once a session has created an
    ``Observation`` it is no longer serialisable, which would make the model unserialisable too.
    """
    model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return model


class SummaryFreeForest(RandomForestClassifier):
    """A random forest that applies :func:`drop_training_summary` to every model it fits, including inside a validator."""

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        return drop_training_summary(super()._fit(dataset))


@dataclass(frozen=True)
class BalancedForest:
    """A random forest for a 0/1 label, trained with balanced class weights.

    If the training data had a single class, ``model`` is None and ``only_class`` is predicted with probability 1.
    """

    features: list[str]
    settings: dict[str, int]
    model: RandomForestClassificationModel | None
    only_class: int | None = None

    def with_probability(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the probability of class 1."""
        if self.model is None:
            return rows.withColumn(name, F.lit(self.only_class).cast("double"))
        scored_df = self.model.transform(with_feature_vector(rows, self.features))
        return scored_df.select(
            *rows.columns, vector_to_array(F.col("probability"))[1].alias(name)
        )

    def gain_shares(self) -> dict[str, float]:
        """Return each feature's fraction of the total weighted impurity decrease, or all zeros if there are no splits.

        MLlib's built-in feature importances weight every tree equally, so the gains are summed from the saved nodes.
        """
        gains = {}
        if self.model is not None:
            spark = SparkSession.active()
            self.model.save(model_path := new_scratch_path(spark, "forest"))
            splits_df = (
                spark.read.parquet(f"{model_path}/data")
                .select("nodeData.*")
                .where("leftChild >= 0")
            )
            # Cast to decimal so that the sum does not depend on row order.
            impurity_decrease = "CAST(gain * aggregate(impurityStats, 0D, (total, weight) -> total + weight) AS DECIMAL(38, 18))"
            gains = dict(
                splits_df.groupBy("split.featureIndex")
                .agg(F.expr(f"sum({impurity_decrease})"))
                .collect()
            )
        total_gain = sum(gains.values()) or 1
        return {
            name: float(gains.get(index, 0) / total_gain)
            for index, name in enumerate(self.features)
        }

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the settings to ``<folder>/model.json`` and the MLlib model to ``<folder>/trees``."""
        if self.model is not None:
            self.model.write().overwrite().save(f"{folder}/trees")
        metadata = {
            "features": self.features,
            "settings": self.settings,
            "only_class": self.only_class,
        }
        write_document(spark, f"{folder}/model.json", metadata)


def fit_balanced_forest(
    rows: DataFrame, features: Sequence[str], label: str, **settings: int
) -> BalancedForest:
    """Fit on the output of :func:`repartition_deterministically`, passing ``settings`` to ``RandomForestClassifier``."""
    class_counts = dict(rows.groupBy(label).count().collect())
    if len(class_counts) < 2:
        return BalancedForest(
            list(features), settings, None, next(iter(class_counts), None)
        )
    # Weights rounded to multiples of 2**-20 sum exactly in any order, so ties between splits break deterministically.
    class_weights = array_of(
        double(
            round(2**20 * sum(class_counts.values()) / 2 / class_counts[value]) / 2**20
        )
        for value in (0, 1)
    )
    weighted_df = with_feature_vector(rows, features).selectExpr(
        "features", label, f"{class_weights}[{label}] AS weight"
    )
    column_params = {
        "labelCol": label,
        "weightCol": "weight",
        "predictionCol": "",
        "rawPredictionCol": "",
    }
    forest = SummaryFreeForest(**column_params, seed=SEED, **settings)
    return BalancedForest(list(features), settings, forest.fit(weighted_df))


@dataclass(frozen=True)
class LogisticClassifier:
    """A logistic regression over the ``classes`` that were ``seen`` in training. ``model`` is None with fewer than two."""

    values: list[str]
    classes: list[str]
    seen: list[str]
    model: LogisticRegressionModel | None

    def with_probabilities(self, rows: DataFrame, name: str) -> DataFrame:
        """Add an array of class probabilities. Unseen classes get 0; the array is null if no class was seen."""
        if not self.seen:
            return rows.selectExpr("*", f"CAST(NULL AS ARRAY<DOUBLE>) AS {name}")
        if self.model is None:
            scored_df = rows.selectExpr("*", "array(1D) AS fitted")
        else:
            scored_df = self.model.transform(with_feature_vector(rows, self.values))
            scored_df = scored_df.withColumn(
                "fitted", vector_to_array(F.col("probability"))
            )
        probability_exprs = (
            f"fitted[{self.seen.index(value)}]" if value in self.seen else "0D"
            for value in self.classes
        )
        return scored_df.selectExpr(
            *rows.columns, f"{array_of(probability_exprs)} AS {name}"
        )


def fit_logistic(
    train: DataFrame,
    values: Sequence[str],
    label: str,
    classes: Sequence[str],
    l2: float = 0.01,
) -> LogisticClassifier:
    """Fit a binary or multinomial model of the string ``label`` on the standardised SQL expressions in ``values``."""
    distinct_labels = {row[0] for row in train.selectExpr(label).distinct().collect()}
    seen_classes = [value for value in classes if value in distinct_labels]
    model = None
    if len(seen_classes) > 1:
        label_index_expr = f"array_position({array_of(map(literal, seen_classes))}, {label}) - 1 AS label"
        labelled_df = with_feature_vector(train, values).selectExpr(
            "features", label_index_expr
        )
        model = drop_training_summary(LogisticRegression(regParam=l2).fit(labelled_df))
    return LogisticClassifier(list(values), list(classes), seen_classes, model)
