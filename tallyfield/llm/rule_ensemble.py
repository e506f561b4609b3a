"""An interpretable rule-based quality classifier (Friedman and Popescu, "Predictive learning via rule ensembles").

Each decision path in a shallow random forest over text statistics is a candidate conjunctive rule. Lasso logistic
regression selects and weights a sparse subset, which compiles to one column expression, so scoring is a projection.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfield.functions.expressions import array_of, double, aliased_exprs
from tallyfield.llm.quality_rules import clean_quality_labels
from tallyfield.llm.statistics import compute_text_statistics
from tallyfield.operators.matrices import arrow_to_matrix
from tallyfield.operators.sampling import sample_distinct
from tallyfield.session import materialize, new_scratch_path
from tallyfield.sources.documents import read_document, write_document

log = logging.getLogger(__name__)

STATISTICS = (
    "n_words",
    "mean_word_length",
    "symbols_per_word",
    "exclamations_per_word",
    "stops_per_word",
    "capital_share",
    "digit_share",
    "distinct_word_share",
    "dup_line_share",
    "words_per_line",
)
TRAINING_PARTITIONS = 4
MAX_SWEEPS = 10_000
TOLERANCE = 1e-7


class Condition(NamedTuple):
    """A comparison of a statistic with a threshold, using ``<=`` or ``>``."""

    statistic: str
    operator: str
    threshold: float


Conjunction = tuple[Condition, ...]


def rule_sql(rule: Conjunction) -> str:
    """Render a rule as a SQL predicate."""
    return " AND ".join(
        f"{statistic} {operator} {double(threshold)}"
        for statistic, operator, threshold in rule
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of good quality are the ``intercept`` plus the weights of all matching rules.

    ``converged`` indicates whether the lasso solver reached its optimum.
    """

    intercept: float
    rules: tuple[tuple[Conjunction, float], ...] = ()
    converged: bool = True

    def statistics(self) -> list[str]:
        """Return the statistics referenced by the rules; only these are computed when scoring."""
        return sorted(
            {condition.statistic for rule, _ in self.rules for condition in rule}
        )

    def compile(self) -> Column:
        """Build an expression for the probability of good quality over columns named after the statistics."""
        terms = [
            f"IF({rule_sql(rule)}, {double(weight)}, 0D)" for rule, weight in self.rules
        ]
        return F.expr(
            f"1 / (1 + exp(-({' + '.join([double(self.intercept), *terms])})))"
        )

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` and ``predicted`` label, which is 1 if ``score >= threshold``.

        All statistics are 0 for a null or blank text. Texts are never truncated.
        """
        scored = compute_text_statistics(
            docs.select("doc_id", "text"), self.statistics()
        )
        scored = scored.select("doc_id", self.compile().alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Filter ``docs`` to rows scoring at least ``threshold``, preserving all columns. Requires no shuffle."""
        with_stats = compute_text_statistics(
            docs.selectExpr("struct(*) AS document", "text"), self.statistics()
        )
        return with_stats.where(self.compile() >= threshold).select("document.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single JSON document."""
        write_document(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        saved = read_document(spark, path)
        rules = (
            (tuple(Condition(*condition) for condition in rule), weight)
            for rule, weight in saved["rules"]
        )
        return cls(saved["intercept"], tuple(rules), saved.get("converged", True))


class TreeSplit(NamedTuple):
    """A decision tree split: rows go ``left`` if the feature at index ``statistic`` is at most ``threshold``."""

    statistic: int
    threshold: float
    left: int
    right: int


def _extract_tree_splits(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> list[dict[int, TreeSplit]]:
    """Return each tree's splits keyed by node id. They are only accessible from Python through the saved model."""
    forest.save(model_dir := new_scratch_path(spark, "rule-forest"))
    nodes = spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData.*")
    trees = defaultdict(dict)
    fields = (
        "split.featureIndex",
        "split.leftCategoriesOrThreshold[0]",
        "leftChild",
        "rightChild",
    )
    for tree_id, node_id, *split_values in (
        nodes.where("leftChild >= 0").selectExpr("treeID", "id", *fields).collect()
    ):
        trees[tree_id][node_id] = TreeSplit(*split_values)
    return list(trees.values())


def iter_tree_paths(
    tree: Mapping[int, TreeSplit], node_id: int = 0, path: Conjunction = ()
) -> Iterator[Conjunction]:
    """Yield the decision path to each descendant of ``node_id``, given the ``path`` to that node.

    Among conditions with the same statistic and operator, only the deepest is kept, since it is the tightest.
    """
    if split := tree.get(node_id):
        for operator, child in (("<=", split.left), (">", split.right)):
            new_condition = Condition(
                STATISTICS[split.statistic], operator, split.threshold
            )
            rule = tuple(
                sorted(
                    [
                        *(
                            condition
                            for condition in path
                            if condition[:2] != new_condition[:2]
                        ),
                        new_condition,
                    ]
                )
            )
            yield rule
            yield from iter_tree_paths(tree, child, rule)


class LassoFit(NamedTuple):
    """The fitted intercept, the weight of each candidate rule, and whether the solver converged."""

    intercept: float
    weights: list[float]
    converged: bool


def fit_lasso_logistic(
    rule_matrix: np.ndarray, n_rows: np.ndarray, n_good: np.ndarray, penalty: float
) -> LassoFit:
    """Minimize the mean log loss plus ``penalty`` times the L1 norm of the standardized rule weights.

    Each row of ``rule_matrix`` indicates the rules matched by a group of ``n_rows`` documents. Each coordinate
    descent sweep updates the active set plus the coordinate with the largest KKT violation. Steps are clipped to
    [-1, 1], which guarantees descent.
    """
    sample_weight = n_rows / n_rows.sum()
    positive_weight = n_good / n_rows.sum()
    support = sample_weight @ rule_matrix
    features = np.vstack([np.ones(len(rule_matrix)), (rule_matrix - support).T])
    penalties = np.append(0, penalty * np.sqrt(np.abs(support * (1 - support))))
    weights = np.zeros(len(features))
    log_odds = np.zeros(len(rule_matrix))
    for _ in range(MAX_SWEEPS):
        neg_gradient = features @ (
            positive_weight - sample_weight / (1 + np.exp(-log_odds))
        )
        violation = np.where(
            weights,
            np.abs(neg_gradient - penalties * np.sign(weights)),
            np.abs(neg_gradient) - penalties,
        )
        if violation.max() < TOLERANCE:
            break
        for j in np.union1d(np.flatnonzero(weights), violation.round(12).argmax()):
            prob = 1 / (1 + np.exp(-log_odds))
            curvature = features[j] ** 2 @ (sample_weight * prob * (1 - prob))
            unpenalized = curvature * weights[j] + features[j] @ (
                positive_weight - sample_weight * prob
            )
            step = np.clip(
                (unpenalized - np.clip(unpenalized, -penalties[j], penalties[j]))
                / curvature
                - weights[j],
                -1,
                1,
            )
            weights[j] += step
            log_odds += step * features[j]
    else:
        log.warning("the rule weights are not optimal after %d sweeps", MAX_SWEEPS)
    return LassoFit(
        float(weights[0] - support @ weights[1:]),
        weights[1:].tolist(),
        bool(violation.max() < TOLERANCE),
    )


def _sample_training_rows(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Return statistics and labels for the labelled documents with the smallest id hashes.

    Partitioning and row order are deterministic regardless of the cluster.
    """
    matched_labels = clean_quality_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample = sample_distinct(materialize(matched_labels), ["doc_id"], max_rows, seed)
    training = compute_text_statistics(
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), STATISTICS
    ).distinct()
    partition_id = F.pmod(F.hash("doc_id"), F.lit(TRAINING_PARTITIONS))
    return materialize(
        training.repartitionById(
            TRAINING_PARTITIONS, partition_id
        ).sortWithinPartitions(*training.columns)
    )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    n_trees: int = 30,
    max_conditions: int = 3,
    penalty: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Train a model to predict ``labels.quality`` from the texts of at most ``max_training_rows`` labelled documents.

    Duplicate rows count once. If the labels contain fewer than two classes, the model is intercept-only and
    predicts the smoothed fraction of good labels, which is 0.5 when there are no labels.
    """
    training = _sample_training_rows(docs, labels, max_training_rows, seed)
    n_good, n_bad = training.selectExpr(
        "count_if(quality = 1)", "count_if(quality = 0)"
    ).first()
    baseline_model = RuleEnsemble(math.log((n_good + 1) / (n_bad + 1)))
    if not (n_good and n_bad):
        return baseline_model

    forest = RandomForestClassifier(
        labelCol="quality",
        numTrees=n_trees,
        maxDepth=max_conditions,
        maxBins=128,
        minInstancesPerNode=2,
        seed=seed,
    ).fit(
        VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(
            training
        )
    )
    candidates = sorted(
        {
            rule
            for tree in _extract_tree_splits(docs.sparkSession, forest)
            for rule in iter_tree_paths(tree)
        }
    )
    candidates.sort(key=len)
    if not candidates:
        return baseline_model

    # The lasso only needs row and label counts for each combination of matching rules.
    patterns = training.groupBy(
        *aliased_exprs(holds=array_of(map(rule_sql, candidates)))
    )
    pattern_counts = (
        patterns.agg(*aliased_exprs(n_rows="count(*)", n_good="sum(quality)"))
        .orderBy("holds")
        .toArrow()
    )
    rule_matrix = arrow_to_matrix(pattern_counts["holds"].combine_chunks())
    fit = fit_lasso_logistic(
        rule_matrix,
        pattern_counts["n_rows"].to_numpy(),
        pattern_counts["n_good"].to_numpy(),
        penalty,
    )
    rules = tuple(
        (rule, weight) for rule, weight in zip(candidates, fit.weights) if weight
    )
    return RuleEnsemble(fit.intercept, rules, fit.converged)
