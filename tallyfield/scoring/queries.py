"""Scoring jobs. ``source`` is a stored lake, its publication folder or a folder of raw sources.

``model`` is the folder of a saved model, or a registry folder, which resolves to its champion. If it is omitted, a
negative binomial model is first fitted on the same source and saved.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyfield.modelling.count_model import (
    DEFAULT_TREE_SETTINGS,
    MODEL_FILE,
    NEGBIN,
    POISSON,
    CountModel,
    fit_boosted,
    fit_regression,
)
from tallyfield.modelling.packaging import build_labelled_panel
from tallyfield.modelling.registry import CHALLENGER, CHAMPION, Registry, model_folder
from tallyfield.modelling.table import TEST, TRAIN, Preprocessing, derive_model_rows
from tallyfield.operators.profiling import union_all
from tallyfield.panels.derived import COVARIATE_TABLES
from tallyfield.panels.lake import open_layers
from tallyfield.scoring.pipeline import package_scorer, score_with_packaged_model
from tallyfield.scoring.scorer import (
    Scorer,
    select_requested_units,
    score_by_alias,
    compare_model_scores,
    aggregate_unit_years,
)
from tallyfield.scoring.views import (
    SearchQuery,
    summarise_top_regions,
    ranked_units,
    search_page,
    build_yearly_history,
)
from tallyfield.session import concurrently, materialize, new_scratch_path
from tallyfield.sources.documents import exists, write_document
from tallyfield.sources.parquet import write_table

EXAMPLE_SEARCHES = (
    SearchQuery(text=" San ", sort_by="rate", descending=True),
    SearchQuery(tier="low", sort_by="unit_name", page=1),
    SearchQuery(parent=20, sort_by="predicted", page=999),
)


def _load_scorer(rows: DataFrame, model: str | None) -> Scorer:
    if model is None:
        model = new_scratch_path(rows.sparkSession, NEGBIN)
        fit_regression(rows.where(TRAIN)).save_with_residuals(rows, model)
    return Scorer.load(rows.sparkSession, model_folder(rows.sparkSession, model))


def score_units(
    spark: SparkSession,
    source: str,
    model: str | None = None,
    year: int | None = None,
    unit_codes: Sequence[str] | None = None,
) -> DataFrame:
    """Score each unit's latest or given year: expected half-year cases, a 90% interval, rate and risk tier."""
    features_df = derive_model_rows(spark, source)
    return _load_scorer(features_df, model).score(
        select_requested_units(features_df, year, unit_codes)
    )


def rank_units(
    spark: SparkSession, source: str, model: str | None = None, year: int | None = None
) -> DataFrame:
    """Rank the ten units with the highest predicted rate, nationally and within every region."""
    return ranked_units(score_units(spark, source, model, year))


def top_units_by_parent(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Summarise by region the 200 units with the highest predicted rate."""
    return summarise_top_regions(score_units(spark, source, model))


def unit_history(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Return every unit's predicted rate and interval for each year."""
    features_df = derive_model_rows(spark, source)
    scores_df = _load_scorer(features_df, model).score(
        aggregate_unit_years(features_df)
    )
    layers = open_layers(spark, source)
    return build_yearly_history(scores_df, layers.catalog, layers.study.years)


def search_scored_units(
    spark: SparkSession,
    source: str,
    model: str | None = None,
    searches: Sequence[SearchQuery] = EXAMPLE_SEARCHES,
) -> DataFrame:
    """Return one page of scored units per search. The ``request`` column holds the search's 1-based index."""
    scores_df = materialize(score_units(spark, source, model))
    page_dfs = concurrently(
        spark, [partial(search_page, scores_df, search) for search in searches]
    )
    output_cols = "position page n_matches unit unit_name predicted rate tier".split()
    return union_all(
        df.selectExpr(f"{request_id} AS request", *output_cols)
        for request_id, df in enumerate(page_dfs, 1)
    )


def compare_models(
    spark: SparkSession,
    source: str,
    champion: str | None = None,
    challenger: str | None = None,
) -> DataFrame:
    """Compare two saved models' scores for every unit; by default negative binomial against Poisson.

    A registry folder resolves to the alias matching the argument it is passed as. If it is passed as ``champion``
    and ``challenger`` is omitted, it supplies both models.
    """
    features_df = derive_model_rows(spark, source)
    if champion is None:
        train_df = features_df.where(TRAIN)
        preprocessing = Preprocessing.fit(train_df)

        def fit_and_save(family: str) -> str:
            model_path = new_scratch_path(spark, family)
            fit_regression(train_df, family, preprocessing).save(spark, model_path)
            return model_path

        champion, challenger = concurrently(
            spark,
            [
                partial(fit_and_save, NEGBIN),
                lambda: challenger or fit_and_save(POISSON),
            ],
        )
    challenger_path = model_folder(spark, challenger or champion, CHALLENGER)
    has_challenger = (challenger or challenger_path != champion) and exists(
        spark, f"{challenger_path}/{MODEL_FILE}"
    )
    challenger_model = (
        CountModel.load(spark, challenger_path) if has_challenger else None
    )
    return compare_model_scores(
        select_requested_units(features_df),
        CountModel.load(spark, model_folder(spark, champion)),
        challenger_model,
    )


def challenger_rollout(
    spark: SparkSession, source: str, registry: str | None = None
) -> DataFrame:
    """Simulate a rollout: register a champion and a challenger, promote the challenger, and roll it back.

    The champion is a negative binomial model and the challenger is a boosted tree model. All units are scored by
    alias after each of the four stages, and the alias changes are written to ``rollout.json`` in the registry.
    """
    features_df = derive_model_rows(spark, source)
    model_registry = Registry(spark, registry or new_scratch_path(spark, "registry"))
    preprocessing = Preprocessing.fit(features_df.where(TRAIN))
    units_df = materialize(select_requested_units(features_df))
    regression_model, (boosted_model,) = concurrently(
        spark,
        [
            partial(fit_regression, features_df.where(TRAIN), NEGBIN, preprocessing),
            partial(fit_boosted, features_df, preprocessing, [DEFAULT_TREE_SETTINGS]),
        ],
    )
    stages = [
        lambda: model_registry.point(
            CHAMPION, model_registry.register(regression_model, features_df)
        ),
        lambda: model_registry.point(
            CHALLENGER, model_registry.register(boosted_model, features_df)
        ),
        lambda: model_registry.point(
            CHAMPION, model_registry.resolve(CHALLENGER)["version"]
        ),
        lambda: model_registry.roll_back(CHAMPION),
    ]
    alias_changes, score_dfs = [], []
    for stage, update_alias in enumerate(stages, 1):
        alias_changes.append({"stage": stage, **update_alias()._asdict()})
        score_dfs.append(
            score_by_alias(units_df, model_registry.folder).selectExpr(
                f"{stage} AS stage", "*"
            )
        )
    write_document(spark, f"{model_registry.folder}/rollout.json", alias_changes)
    return union_all(score_dfs)


def packaged_risk_scores(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Save feature selection, tuned trees, intervals and tiers as one model, and score the test year's raw rows."""
    layers = open_layers(spark, source)
    folder = target or new_scratch_path(spark, "scorer")
    panel_df = write_table(
        build_labelled_panel(layers.panel("cases", *COVARIATE_TABLES), layers.study),
        new_scratch_path(spark, "panel"),
    )
    package_scorer(panel_df, folder)
    return score_with_packaged_model(
        panel_df.where(TEST).drop("cases", "split"), folder
    )
