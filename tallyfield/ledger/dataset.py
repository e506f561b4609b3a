"""Training dataset for the collapse models: first-day features with labels derived from the full history."""

from pyspark.sql import DataFrame

from tallyfield.functions.expressions import double, aliased_exprs
from tallyfield.ledger.first_day import first_day
from tallyfield.ledger.reserves import COLLAPSED, SURVIVED, label_pools
from tallyfield.ledger.tables import Ledger
from tallyfield.operators.sampling import stratified_split
from tallyfield.session import concurrently, materialize
from tallyfield.sources.csv_files import write_csv
from tallyfield.sources.documents import records, write_manifest

POOL_FEATURES = (
    *("n_syncs", "base_reserve", "price", "liquidity", "n_transfers"),
    *("n_addresses", "concentration", "mints", "burns", "creation_gap"),
)
N_FOLDS = 5

_HAS_REQUIRED_FEATURES = "base_reserve IS NOT NULL AND creation_gap IS NOT NULL"


def labelled_pools(ledger: Ledger, export: str | None = None) -> DataFrame:
    """Return the pools whose ``POOL_FEATURES`` are all non-null, with their labels.

    If an ``export`` folder is given, also write the dataset as CSV, with a manifest that counts the excluded pools.
    """
    features, labels = concurrently(
        ledger.pools.sparkSession,
        [
            lambda: first_day(ledger).drop("token_address"),
            lambda: materialize(
                label_pools(ledger.pools, ledger.pool_events, ledger.transfers)
            ),
        ],
    )
    columns = [
        "pair_address",
        "token_address",
        *POOL_FEATURES,
        "label",
        "collapse_type",
    ]
    pools = materialize(features.join(labels, "pair_address").selectExpr(*columns))
    dataset = pools.where(_HAS_REQUIRED_FEATURES)
    if export is not None:
        write_csv(dataset, export)
        count_exprs = aliased_exprs(
            rows=f"count_if({_HAS_REQUIRED_FEATURES})",
            collapsed=f"count_if({_HAS_REQUIRED_FEATURES} AND label = {COLLAPSED})",
            survived=f"count_if({_HAS_REQUIRED_FEATURES} AND label = {SURVIVED})",
            left_out=f"count_if(NOT ({_HAS_REQUIRED_FEATURES}))",
        )
        write_manifest(dataset, export, **records(pools.agg(*count_exprs))[0])
    return dataset


def split_pools(dataset: DataFrame) -> DataFrame:
    """Add an 80/20 train/test ``split`` and five training folds, all stratified by label."""
    return materialize(
        stratified_split(dataset, ["pair_address"], "label", n_folds=N_FOLDS)
    )


def with_class_ratio(split_df: DataFrame) -> DataFrame:
    """Add ``class_ratio``, the ratio of collapsed to surviving pools in the training split."""
    train_df = split_df.where("split = 'train'")
    (ratio,) = train_df.selectExpr(
        f"try_divide(count_if(label = {COLLAPSED}), count_if(label = {SURVIVED}))"
    ).first()
    return split_df.select("*", *aliased_exprs(class_ratio=double(ratio)))
