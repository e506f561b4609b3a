"""Ledger jobs that read from a source directory or a ledger store.

If ``target`` is omitted, output is written to a new shared scratch directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfield.functions.expressions import double, aliased_exprs
from tallyfield.functions.numbers import signed_log
from tallyfield.ledger import activity, quality, reserves
from tallyfield.ledger.collapse_models import (
    BOOSTER_SETTINGS,
    FOREST_MODEL_NAME,
    MODEL_NAMES,
    FitKey,
    compare_classifiers,
    fit_collapse_models,
    compute_feature_importances,
    fit_save_and_predict,
)
from tallyfield.ledger.collapse_search import tune_collapse_model
from tallyfield.ledger.dataset import (
    POOL_FEATURES,
    labelled_pools,
    split_pools,
    with_class_ratio,
)
from tallyfield.ledger.first_day import (
    first_day,
    with_early_token_state,
    compute_pool_cutoffs,
)
from tallyfield.ledger.stratum_model import predict_strata, evaluate_stratum_predictions
from tallyfield.ledger.tables import (
    LOG_POSITION,
    Ledger,
    describe_block_ranges,
    merge_payloads,
    summarize_monthly_additions,
    open_ledger_store,
    build_pool_overview,
    read_ledger_table,
)
from tallyfield.ledger.value_history import IncrementalValueHistory, ValueHistory
from tallyfield.ml.classification_metrics import ROC_AUC_SQL, roc_curve
from tallyfield.operators.association import linear_correlations
from tallyfield.operators.distribution import histogram, unpivot_columns
from tallyfield.operators.sampling import sample_distinct
from tallyfield.session import materialize, new_scratch_path
from tallyfield.sources.documents import records, write_document
from tallyfield.sources.parquet import write_table


def _read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    return [read_ledger_table(spark, source, name) for name in names]


def _load_labelled_pools(spark: SparkSession, source: str) -> DataFrame:
    return labelled_pools(Ledger.read(spark, source))


def consolidate_ledger_batches(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Merge overlapping monthly JSON payloads into the four ledger tables and return a pool overview."""
    return build_pool_overview(
        merge_payloads(
            spark, source, target or new_scratch_path(spark, "ledger"), multi_line
        )
    )


def compact_ledger_loads(spark: SparkSession, source: str) -> DataFrame:
    """Compact a ledger store into one segment per table and block range, and return statistics for each range."""
    store = open_ledger_store(spark, source)
    store.compact()
    return describe_block_ranges(store)


def ledger_changes(
    spark: SparkSession, source: str, since: int = 0, until: int | None = None
) -> DataFrame:
    """Report monthly counts of rows added between two ledger versions, including how many arrived late."""
    return summarize_monthly_additions(open_ledger_store(spark, source), since, until)


def ledger_profile(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Profile the CSV exports in ``<source>/<table>``: types, nulls, distinct and most frequent values."""
    return quality.profile_exports(
        spark, source, target or new_scratch_path(spark, "ledger-profile"), multi_line
    )


def ledger_block_window(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Convert the CSV logs in ``<source>/<table>`` to Parquet and summarise their blocks and a one-month window."""
    return quality.convert_logs(
        spark, source, target or new_scratch_path(spark, "ledger"), multi_line
    )


def ledger_orphans(spark: SparkSession, source: str) -> DataFrame:
    """Check referential integrity by listing orphaned address references in pools, events and transfers."""
    return quality.find_orphaned_references(Ledger.read(spark, source))


def ledger_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return value counts for pool classes, event types and token decimals."""
    return quality.count_category_values(
        *_read_tables(spark, source, "pools", "pool_events")
    )


def approximate_transfer_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each token with approximate distinct counts and value quantiles, for when exact ones are too slow."""
    return quality.compute_token_sketches(read_ledger_table(spark, source, "transfers"))


def monthly_event_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count pool events per month, deriving dates from block numbers."""
    return activity.count_events_by_month(
        read_ledger_table(spark, source, "pool_events")
    )


def monthly_ledger_activity(spark: SparkSession, source: str) -> DataFrame:
    """Report active pools, events by type, transfers and new pools by class for each month."""
    return activity.aggregate_monthly_activity(
        *_read_tables(spark, source, "pools", "pool_events", "transfers")
    )


def top_senders(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten addresses by total value sent."""
    return activity.get_top_senders(read_ledger_table(spark, source, "transfers"))


def transfer_sample(spark: SparkSession, source: str, size: int = 50_000) -> DataFrame:
    """Draw a deterministic uniform sample of distinct transfers for quick exploration."""
    return sample_distinct(
        read_ledger_table(spark, source, "transfers"), LOG_POSITION, size
    )


def monthly_transfer_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure month-over-month drift in the distribution of transfer values."""
    return activity.compute_monthly_value_drift(
        read_ledger_table(spark, source, "transfers")
    )


def _update_value_history(
    spark: SparkSession, source: str, target: str, months: Sequence[str] | None
) -> ValueHistory:
    history = ValueHistory(spark, f"{target}/summaries")
    history.add(read_ledger_table(spark, source, "transfers"), months)
    return history


def drift_from_summaries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Check each month's transfer values for drift against all earlier months, using only stored summaries.

    Only the given ``months`` ('YYYY-MM'; default all) are read and summarised; others in ``target`` are preserved.
    """
    target = target or new_scratch_path(spark, "value-history")
    return write_table(
        _update_value_history(spark, source, target, months).drift(), f"{target}/report"
    )


def follow_transfer_drift(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally update a ledger store's drift report from the transfers added since the last run.

    The output matches :func:`drift_from_summaries`. ``target`` stores the summaries and their checkpoint.
    """
    history = IncrementalValueHistory(
        spark, target or new_scratch_path(spark, "followed-values")
    )
    history.catch_up(open_ledger_store(spark, source))
    return write_table(history.drift(), f"{history.folder}/report")


def transfer_history_profile(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Compute cumulative transfer value statistics at each month end by merging the stored monthly summaries."""
    return _update_value_history(
        spark, source, target or new_scratch_path(spark, "value-history"), months
    ).profile()


def lifecycle_by_stratum(spark: SparkSession, source: str) -> DataFrame:
    """Compare the pool classes by lifespan, activity, final withdrawals and sender concentration."""
    return activity.summarize_lifecycles_by_stratum(
        activity.compute_pool_lifecycles(
            *_read_tables(spark, source, "pools", "pool_events", "transfers")
        )
    )


def pool_reserves(spark: SparkSession, source: str) -> DataFrame:
    """Decode the 256-bit reserves of every pool snapshot into amounts, price and liquidity."""
    return reserves.extract_snapshots(
        *_read_tables(spark, source, "pools", "pool_events")
    )


def drawdown_recovery(spark: SparkSession, source: str) -> DataFrame:
    """Compute the maximum drawdown and subsequent recovery of each pool's liquidity and price."""
    return reserves.unpivot_drawdowns(
        reserves.compute_pool_drawdowns(
            *_read_tables(spark, source, "pools", "pool_events")
        )
    )


def collapse_labels(spark: SparkSession, source: str) -> DataFrame:
    """Label the pools that were drained or dumped and then abandoned."""
    return reserves.label_pools(
        *_read_tables(spark, source, "pools", "pool_events", "transfers")
    )


def first_day_features(spark: SparkSession, source: str) -> DataFrame:
    """Compute each pool's features as of about 24 hours after its first snapshot."""
    return first_day(Ledger.read(spark, source)).drop("supply", "concentration")


def holder_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Measure each token's holder concentration at the end of its pool's first day."""
    pools, events, transfers = _read_tables(
        spark, source, "pools", "pool_events", "transfers"
    )
    token_state = with_early_token_state(compute_pool_cutoffs(pools, events), transfers)
    return token_state.select(
        "pair_address", "token_address", "cutoff_block", "supply", "concentration"
    )


def labelled_pool_dataset(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the table of first-day pool features with collapse labels and export it as CSV."""
    return labelled_pools(
        Ledger.read(spark, source),
        export=target or new_scratch_path(spark, "pool-dataset"),
    )


def stratified_split(spark: SparkSession, source: str) -> DataFrame:
    """Assign the labelled pools to a train/test split and five folds, stratified by label."""
    return with_class_ratio(
        split_pools(_load_labelled_pools(spark, source).select("pair_address", "label"))
    )


def pool_feature_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise linear correlations among the first-day features and the label."""
    correlations = linear_correlations(
        _load_labelled_pools(spark, source), [*POOL_FEATURES, "label"]
    )
    return correlations.toDF("variable_a", "variable_b", "n_pools", "correlation")


def pool_feature_histograms(
    spark: SparkSession, source: str, bins: int = 30
) -> DataFrame:
    """Compute signed-log histograms of the first-day features, separately for collapsed and surviving pools."""
    log_features = _load_labelled_pools(spark, source).select(
        "label", *aliased_exprs(**{name: signed_log(name) for name in POOL_FEATURES})
    )
    return histogram(
        unpivot_columns(log_features, POOL_FEATURES, keep=["label"]),
        ["feature", "label"],
        bins,
    )


def collapse_roc_points(
    spark: SparkSession, source: str, score: str = "-creation_gap"
) -> DataFrame:
    """Compute the exact ROC curve of a collapse score, by default the negated gap from token to pool creation."""
    curve = materialize(
        roc_curve(
            _load_labelled_pools(spark, source),
            [],
            score,
            f"label = {reserves.COLLAPSED}",
        )
    )
    (auc,) = curve.selectExpr(ROC_AUC_SQL).first()
    return curve.select(
        "threshold", "tp", "fp", "tpr", "fpr", *aliased_exprs(auc=double(auc))
    )


def collapse_forest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict collapse from first-day features with a class-balanced random forest, and save the model."""
    output_dir = target or new_scratch_path(spark, "collapse")
    return fit_save_and_predict(
        split_pools(_load_labelled_pools(spark, source)),
        [FitKey(FOREST_MODEL_NAME)],
        output_dir,
    ).drop("model", "held_out")


def collapse_boosting(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict collapse with two presets of class-weighted boosted trees, and save the models."""
    output_dir = target or new_scratch_path(spark, "collapse")
    fit_keys = [FitKey(name) for name in BOOSTER_SETTINGS]
    return fit_save_and_predict(
        split_pools(_load_labelled_pools(spark, source)), fit_keys, output_dir
    ).drop("held_out")


def packaged_collapse_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Tune the boosted collapse classifier by cross-validation in shared passes, save it, and test the saved model."""
    return tune_collapse_model(
        split_pools(_load_labelled_pools(spark, source)),
        target or new_scratch_path(spark, "collapse"),
    )


def classifier_feature_importance(spark: SparkSession, source: str) -> DataFrame:
    """Compare first-day feature importances across the three collapse classifiers."""
    models = fit_collapse_models(
        split_pools(_load_labelled_pools(spark, source)),
        [FitKey(name) for name in MODEL_NAMES],
    )
    return compute_feature_importances(spark, models)


def compare_collapse_classifiers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train, cross-validate, test and save the three collapse classifiers."""
    return compare_classifiers(
        split_pools(_load_labelled_pools(spark, source)),
        target or new_scratch_path(spark, "collapse"),
    )


def stratum_logistic_baseline(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict each pool's activity class by logistic regression and write test metrics for the last five months."""
    predictions = materialize(
        predict_strata(
            _load_labelled_pools(spark, source),
            read_ledger_table(spark, source, "pools"),
        )
    )
    output_dir = target or new_scratch_path(spark, "stratum")
    write_document(
        spark,
        f"{output_dir}/metrics.json",
        records(evaluate_stratum_predictions(predictions)),
    )
    return predictions
