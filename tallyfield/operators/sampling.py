"""Deterministic sampling and train/test splits.

Randomness comes from a seeded hash of each row's key. Unlike ``rand``, it does not depend on row order,
file layout or task retries.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfield.functions.expressions import double, aliased_exprs
from tallyfield.operators.ordered import add_row_numbers

SEED = 42


def uniform(keys: Sequence[str], seed: int = SEED) -> str:
    """Return SQL for a pseudorandom number in [0, 1), determined by the keys and the seed."""
    return f"(shiftrightunsigned(xxhash64({seed}, {', '.join(keys)}), 11) / {double(2**53)})"


def random_fold(keys: Sequence[str], n_folds: int, seed: int = SEED) -> str:
    """Return SQL for a fold from 0 to ``n_folds - 1``, independent of :func:`uniform` with the same seed."""
    return f"int(pmod(xxhash64('fold', {seed}, {', '.join(keys)}), {n_folds}))"


def sample_distinct(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of exactly ``size`` distinct rows, or all of them if there are fewer.

    Rows with equal keys are assumed to be exact duplicates. The sample is the rows with the smallest random
    values. Only rows below a threshold are shuffled; if duplicates leave too few, the threshold is raised
    until there are enough.
    """
    random_sql = uniform(keys, seed)
    threshold = 1.5 * size / max(df.count(), 1)
    while (
        0 < threshold < 1
        and df.where(f"{random_sql} < {double(threshold)}")
        .select(*keys)
        .distinct()
        .count()
        < size
    ):
        threshold *= 4
    return (
        df.where(f"{random_sql} < {double(threshold)}")
        .distinct()
        .orderBy(F.expr(random_sql), *keys)
        .limit(size)
    )


def sample_with_replacement(
    df: DataFrame, keys: Sequence[str], value_col: str, size: int, seed: int = SEED
) -> list:
    """Return ``size`` independent uniform draws from ``value_col``, or an empty list for an empty table.

    At most ``size`` distinct rows can be drawn, so only that many are collected. The table's row count
    determines only which draws repeat.
    """
    n_rows = df.count()
    if n_rows == 0:
        return []
    sampled_rows = (
        df.orderBy(F.expr(uniform(keys, seed)), *keys)
        .limit(size)
        .select(value_col)
        .collect()
    )
    _, sample_indices = np.unique(
        np.random.default_rng(seed).integers(n_rows, size=size), return_inverse=True
    )
    return [sampled_rows[index][0] for index in sample_indices]


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    test_fraction: float = 0.2,
    n_folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and, for train rows, ``fold``, preserving label proportions to within one row."""
    numbered_df = add_row_numbers(
        df, [label_col], [uniform(keys, seed), *keys], "_position", "_size"
    )
    is_test = f"_position > _size - round(_size * {double(test_fraction)})"
    return numbered_df.select(
        *df.columns,
        *aliased_exprs(
            split=f"IF({is_test}, 'test', 'train')",
            fold=f"IF({is_test}, NULL, int((_position - 1) % {n_folds}))",
        ),
    )
