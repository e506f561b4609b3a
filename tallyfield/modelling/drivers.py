"""Rank the features that drive predicted area-level risk nationally, by region and by risk decile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfield.functions.expressions import array_of, double, literal, aliased_exprs
from tallyfield.ml.shapley import base_value, contributions
from tallyfield.modelling.count_model import CountModel
from tallyfield.modelling.metrics import per_thousand
from tallyfield.operators.ordered import add_row_numbers
from tallyfield.session import materialize, repartition_across_tasks
from tallyfield.sources.documents import collect_summaries, write_document
from tallyfield.sources.json_files import write_json

N_EXAMPLES = 5

# Exposure measures a unit's size rather than its risk, so it is excluded from the ranking.
SIZE_FEATURE = "log_exposure"

_SCOPES = {"nation": "0L", "parent": "parent", "decile": "bigint(decile)"}


def compute_unit_contributions(df: DataFrame, model: CountModel) -> DataFrame:
    """Return each unit's mean predicted ``rate``, ``log_predicted`` and per-feature SHAP ``contributions``.

    ``decile`` is the unit's 1-based risk decile, ordered by rate with ties broken by unit code.
    """
    trees = model.predictor
    features_df = repartition_across_tasks(
        model.preprocessing.apply(df).select(
            "unit", "parent", "exposure", *trees.features
        ),
        "unit",
    )
    shap_df = features_df.withColumns(
        {"effects": contributions(trees), "predicted": trees.prediction()}
    )
    mean_shap_expr = array_of(
        f"avg(effects[{index}])" for index in range(len(trees.features))
    )
    units_df = shap_df.groupBy("unit", "parent").agg(
        *aliased_exprs(
            rate=f"avg({per_thousand('predicted')})", log_predicted="avg(ln(predicted))"
        ),
        *aliased_exprs(
            contributions=f"map_from_arrays({array_of(map(literal, trees.features))}, {mean_shap_expr})"
        ),
    )
    return add_row_numbers(
        materialize(units_df), [], ["rate", "unit"], "place", "n_units"
    ).select(
        *units_df.columns,
        *aliased_exprs(
            decile="int(1 + 10 * (place - 1) DIV n_units)",
            base_value=double(base_value(trees)),
        ),
    )


def _deterministic_mean(expr: str) -> str:
    """Return SQL for a mean using an order-independent decimal sum, so near ties rank the same in every run."""
    return f"double(sum(CAST({expr} AS DECIMAL(38, 18)))) / count(*)"


def rank_drivers_by_scope(units_df: DataFrame) -> DataFrame:
    """Average :func:`compute_unit_contributions` output by scope, group and feature, and rank by mean magnitude."""
    groups_expr = array_of(
        f"struct('{scope}' AS scope, {key} AS group_id)"
        for scope, key in _SCOPES.items()
    )
    exploded_df = units_df.selectExpr(
        "*", "explode(contributions) AS (feature, effect)"
    ).selectExpr("*", f"inline({groups_expr})")
    means_df = exploded_df.groupBy("scope", "group_id", "feature").agg(
        *aliased_exprs(
            n_units="count(*)",
            mean_rate=_deterministic_mean("rate"),
            mean_log_predicted=_deterministic_mean("log_predicted"),
        ),
        *aliased_exprs(
            base_value="max(base_value)",
            mean_contribution=_deterministic_mean("effect"),
            mean_magnitude=_deterministic_mean("abs(effect)"),
        ),
    )
    is_size_feature = f"feature = {literal(SIZE_FEATURE)}"
    rank_expr = f"row_number() OVER (PARTITION BY scope, group_id ORDER BY {is_size_feature}, mean_magnitude DESC, feature)"
    return means_df.select(
        "*", *aliased_exprs(rank=f"IF({is_size_feature}, NULL, {rank_expr})")
    )


def write_driver_report(
    units_df: DataFrame, drivers_df: DataFrame, folder: str
) -> None:
    """Write ``report.json`` (national ranking, highest- and lowest-rate units) and ``regions`` (top driver of each)."""
    report_cols = ("feature", "mean_contribution", "mean_magnitude")
    top_drivers_df = drivers_df.where("scope = 'parent' AND rank = 1")
    write_json(
        top_drivers_df.selectExpr(
            "group_id AS parent", "n_units", "mean_rate", *report_cols
        ),
        f"{folder}/regions",
    )
    sections = {
        "nation": drivers_df.where("scope = 'nation' AND rank IS NOT NULL")
        .orderBy("rank")
        .select(*report_cols),
        "highest_units": units_df.orderBy(F.desc("rate"), F.desc("unit")).limit(
            N_EXAMPLES
        ),
        "lowest_units": units_df.orderBy("rate", "unit").limit(N_EXAMPLES),
    }
    write_document(
        units_df.sparkSession, f"{folder}/report.json", collect_summaries(sections)
    )
