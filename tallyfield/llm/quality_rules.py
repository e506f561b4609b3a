"""Quality rules with thresholds calibrated to bound the false rejection rate.

The rules tighten together over a grid of strictness levels that is fixed before any label is seen, so every
labelled document is a holdout. In each stratum, levels are tested in order from the loosest, using an exact
binomial bound on the false rejection rate, until one fails. Fixed-sequence testing needs no correction across
levels, and a Bonferroni correction covers the strata: with the stated confidence, the bound holds simultaneously
for every certified level of every stratum (Angelopoulos et al., "Learn then Test", 2021).

Implemented entirely with DataFrame operations and SQL functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfield.functions.expressions import (
    array_of,
    aliased_exprs_once,
    double,
    identifier,
    literal,
    aliased_exprs,
)
from tallyfield.llm.binomial import clopper_pearson_upper_bound
from tallyfield.llm.statistics import compute_text_statistics
from tallyfield.operators.joins import lookup_join
from tallyfield.session import materialize

N_LEVELS = 40
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


@dataclass(frozen=True)
class ThresholdRule:
    """A rule that rejects texts whose ``statistic`` is beyond a cutoff ranging from ``loosest`` to ``strictest``."""

    name: str
    statistic: str
    loosest: float
    strictest: float

    def cutoffs(self) -> list[float]:
        """Return geometrically spaced cutoffs for levels 1 to ``N_LEVELS``. Level 0 rejects nothing."""
        return [
            self.loosest * (self.strictest / self.loosest) ** (step / (N_LEVELS - 1))
            for step in range(N_LEVELS)
        ]

    def levels_passed(self) -> str:
        """Return SQL for the strictest level at which this rule still accepts the text."""
        operator = "<=" if self.strictest < self.loosest else ">="
        return f"size(filter({array_of(map(double, self.cutoffs()))}, cutoff -> {self.statistic} {operator} cutoff))"


RULES = (
    ThresholdRule("symbols", "symbols_per_word", 3.0, 0.02),
    ThresholdRule("capitals", "capital_share", 0.9, 0.2),
    ThresholdRule("long_words", "mean_word_length", 40.0, 10.0),
    ThresholdRule("short_words", "mean_word_length", 1.1, 3.0),
    ThresholdRule("repeated_lines", "dup_line_share", 0.95, 0.4),
    ThresholdRule("few_distinct_words", "distinct_word_share", 0.01, 0.2),
)


def clean_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one ``quality`` (0 or 1) per ``doc_id``. Nulls and other values are dropped; conflicts resolve to 0."""
    valid_labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(
        *aliased_exprs(quality="int(min(quality))")
    )


def measure(
    docs: DataFrame, stratum: str = "lang", rules: Sequence[ThresholdRule] = RULES
) -> DataFrame:
    """Compute each document's stratum, base counts, ``base_failed`` flag and strictest passing level per rule.

    A null stratum is replaced with the empty string.
    """
    texts = docs.selectExpr(
        "doc_id", f"coalesce(string({identifier(stratum)}), '') AS stratum", "text"
    )
    return compute_text_statistics(
        texts, [*BASE_COUNTS, *(rule.statistic for rule in rules)]
    ).select(
        "doc_id",
        "stratum",
        *BASE_COUNTS,
        *aliased_exprs(
            base_failed=BASE_FAILURE_CONDITION,
            passed=array_of(rule.levels_passed() for rule in rules),
        ),
    )


def calibrate_thresholds(
    doc_metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[ThresholdRule] = RULES,
) -> DataFrame:
    """Select a ``level`` for each labelled stratum and return it with its ``cutoffs``, counts and ``risk_bound``.

    The risk is the false rejection rate among good documents that pass the base rules; duplicate rows count as
    one trial. Selects the certified level with the fewest misclassifications, breaking ties toward the loosest.
    """
    labelled = doc_metrics.where("NOT base_failed").join(
        clean_quality_labels(labels), "doc_id"
    )
    trials = labelled.groupBy("doc_id", "stratum", "quality").agg(
        *aliased_exprs(top="min(array_min(passed))")
    )
    level_counts = trials.groupBy("stratum", "top").agg(
        *aliased_exprs(good="count_if(quality = 1)", bad="count_if(quality = 0)")
    )
    # The collected list is bounded: each stratum has at most one row of counts per level.
    strata = materialize(
        level_counts.groupBy("stratum").agg(
            *aliased_exprs(tallies="collect_list(struct(top, good, bad))")
        )
    )
    alpha = double((1 - confidence) / max(strata.count(), 1))

    def rejected_count_sql(label: str) -> str:
        return f"aggregate(tallies, 0L, (total, t) -> total + IF(t.top < level, t.{label}, 0))"

    levels = strata.selectExpr(
        "*", f"explode(sequence(0, {N_LEVELS})) AS level"
    ).select(
        "stratum",
        "level",
        *aliased_exprs(n_good="aggregate(tallies.good, 0L, (total, n) -> total + n)"),
        *aliased_exprs(
            good_rejected=rejected_count_sql("good"),
            bad_rejected=rejected_count_sql("bad"),
        ),
    )
    bound_sql = f"IF(level = 0, 0D, {clopper_pearson_upper_bound('good_rejected', 'n_good', alpha)})"
    # The bound is non-decreasing in the level, so this filter stops each test sequence at its first failure.
    certified = levels.select("*", aliased_exprs_once(risk_bound=bound_sql)).where(
        F.col("risk_bound") <= max_false_rejection
    )
    summary_sql = "struct(level, n_good, good_rejected, bad_rejected, risk_bound)"
    best_levels = certified.groupBy("stratum").agg(
        *aliased_exprs(
            best=f"max_by({summary_sql}, (bad_rejected - good_rejected, -level))"
        )
    )
    cutoff_exprs = (
        f"get({array_of(map(double, rule.cutoffs()))}, best.level - 1) AS {rule.name}"
        for rule in rules
    )
    return best_levels.selectExpr(
        "stratum", "best.*", f"struct({', '.join(cutoff_exprs)}) AS cutoffs"
    )


def apply_thresholds(
    doc_metrics: DataFrame,
    thresholds: DataFrame,
    rules: Sequence[ThresholdRule] = RULES,
) -> DataFrame:
    """Flag documents as kept or rejected using :func:`calibrate_thresholds` levels; missing strata get level 0."""
    with_levels = lookup_join(
        doc_metrics,
        thresholds.select("stratum", "level", "risk_bound"),
        ["stratum"],
        "left",
    )
    failed_rules_sql = f"filter({array_of(literal(rule.name) for rule in rules)}, (name, i) -> passed[i] < level)"
    return with_levels.fillna({"level": 0, "risk_bound": 0.0}).select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        *aliased_exprs(
            kept="NOT base_failed AND array_min(passed) >= level",
            broken_rules=failed_rules_sql,
        ),
        "stratum",
        "level",
        "risk_bound",
    )


def risk_controlled_filter(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[ThresholdRule] = RULES,
) -> DataFrame:
    """Measure ``docs`` once, calibrate on ``labels`` (``doc_id``, ``quality``) and flag each row as kept or rejected.

    Null and empty texts fail the base rules. Only the base rules apply to a stratum with too few good labels to
    certify any level, or to all documents if there are no labels. Texts are never truncated.
    """
    doc_metrics = materialize(measure(docs, stratum, rules))
    return apply_thresholds(
        doc_metrics,
        calibrate_thresholds(
            doc_metrics, labels, max_false_rejection, confidence, rules
        ),
        rules,
    )
