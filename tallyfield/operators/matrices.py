"""Process numeric columns as NumPy blocks on executors and compute their first and second moments.

A covariance matrix of 30 columns would take hundreds of SQL aggregates. One matrix product per Arrow
batch computes it in a single cheap pass, and the size of each task's result depends only on the column count.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tallyfield.functions.expressions import array_of

Summary = TypeVar("Summary")

# Each task returns one summary, so this also limits how much an aggregation collects to the driver.
MAX_TASKS = 8192


def to_matrix_row(exprs: Sequence[str]) -> Column:
    """Combine SQL expressions into a single array column of doubles."""
    return F.expr(array_of(f"double({expr})" for expr in exprs))


def arrow_to_matrix(batch: pa.ListArray) -> np.ndarray:
    """Convert an Arrow batch of :func:`to_matrix_row` values to a two-dimensional NumPy array."""
    return batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def aggregate_blocks(
    matrix_df: DataFrame,
    summarise: Callable[[np.ndarray], Summary],
    merge: Callable[[Summary, Summary], Summary],
    zero_value: Summary,
) -> Summary:
    """Summarise each block of a :func:`to_matrix_row` DataFrame, merging per partition and then on the driver."""

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = (
            summarise(arrow_to_matrix(batch[0])) for batch in batches if batch.num_rows
        )
        yield pa.record_batch(
            {"summary": [pickle.dumps(reduce(merge, summaries, zero_value))]}
        )

    partition_summaries = (
        matrix_df.coalesce(MAX_TASKS)
        .mapInArrow(summarise_partition, "summary BINARY")
        .collect()
    )
    return reduce(
        merge, (pickle.loads(row.summary) for row in partition_summaries), zero_value
    )


def apply_matrix_udf(
    func: Callable[[np.ndarray], np.ndarray],
    exprs: Sequence[str],
    min_block_rows: int = 0,
) -> Column:
    """Return an array column by applying ``func``, which maps a block of ``exprs`` to one output row per input row.

    By default, a block is one Arrow batch. For a function with high per-call overhead, set ``min_block_rows``
    to concatenate batches until they reach that size.
    """

    def apply_batch(batch: pa.Array) -> pa.Array:
        results = func(arrow_to_matrix(batch))
        offsets = np.arange(len(results) + 1, dtype=np.int32) * results.shape[1]
        return pa.ListArray.from_arrays(offsets, results.ravel())

    def apply_buffered(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= min_block_rows:
                yield apply_batch(pa.concat_arrays(buffer))
                buffer = []
        if buffer:
            yield apply_batch(pa.concat_arrays(buffer))

    return F.arrow_udf(
        apply_buffered if min_block_rows else apply_batch, ArrayType(DoubleType())
    )(to_matrix_row(exprs))


class Moments(NamedTuple):
    """Row count, means and scatter matrix (centred cross products) of a set of columns."""

    n: float
    mean: np.ndarray
    scatter: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix."""
        return self.scatter / max(self.n, 1)

    @property
    def varies(self) -> np.ndarray:
        """A boolean mask of the non-constant columns."""
        return np.diag(self.scatter) > 0

    @property
    def scale(self) -> np.ndarray:
        """The population standard deviations, with 1 for constant columns."""
        return np.where(self.varies, np.sqrt(np.diag(self.covariance)), 1.0)

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix, with zeros for constant columns."""
        return np.clip(self.covariance / self.scale / self.scale[:, None], -1, 1)


def _compute_block_moments(values: np.ndarray, weight: np.ndarray) -> tuple:
    # Shift by the first row to keep large offsets out of the sums and make constant columns exactly 0.
    shifted = values - values[0]
    shifted_mean = weight @ shifted / weight.sum()
    centred = shifted - shifted_mean
    return weight.sum(), values[0] + shifted_mean, (centred.T * weight) @ centred


def _merge(left: tuple, right: tuple) -> tuple:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1983)."""
    (n_left, mean_left, scatter_left), (n_right, mean_right, scatter_right) = (
        left,
        right,
    )
    if not n_left or not n_right:
        return left if n_left else right
    n = n_left + n_right
    delta = mean_right - mean_left
    scatter_between = np.outer(delta, delta) * (n_left * n_right / n)
    return (
        n,
        mean_left + delta * (n_right / n),
        scatter_left + scatter_right + scatter_between,
    )


def merge_moments(partial_moments: Iterable[Moments]) -> Moments:
    """Merge the moments of disjoint sets of rows."""
    return Moments(*reduce(_merge, partial_moments))


def compute_moments_by_fold(
    df: DataFrame, columns: Sequence[str], fold: str, n_folds: int, weight: str = "1"
) -> list[Moments]:
    """Compute the moments of non-null ``columns`` for each ``fold`` from 0 to ``n_folds - 1`` in one pass."""
    empty_moments = (
        0.0,
        np.zeros(len(columns)),
        np.zeros((len(columns), len(columns))),
    )

    def summarise_folds(block: np.ndarray) -> list[tuple]:
        fold_blocks = (block[block[:, 0] == fold_id] for fold_id in range(n_folds))
        return [
            (
                _compute_block_moments(fold_block[:, 2:], weight=fold_block[:, 1])
                if len(fold_block)
                else empty_moments
            )
            for fold_block in fold_blocks
        ]

    def merge_folds(left: list[tuple], right: list[tuple]) -> list[tuple]:
        return list(map(_merge, left, right))

    matrix_df = df.select(to_matrix_row([fold, weight, *columns]).alias("row"))
    return [
        Moments(*fold_moments)
        for fold_moments in aggregate_blocks(
            matrix_df, summarise_folds, merge_folds, [empty_moments] * n_folds
        )
    ]


def compute_moments(
    df: DataFrame, columns: Sequence[str], weight: str = "1"
) -> Moments:
    """Compute the moments of non-null ``columns``, counting each row ``weight`` times."""
    return compute_moments_by_fold(df, columns, "0", 1, weight)[0]
