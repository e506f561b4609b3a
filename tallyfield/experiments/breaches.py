"""Detect periods in which an experiment's best current score stays below a threshold.

A finished run's score stays active until the next run of the same model family, and the experiment's level is
the maximum active score. Computing it requires a time-ordered sweep. To avoid skew from a hot experiment landing
on a single task, scores are range-partitioned and each range is seeded with scores carried forward from earlier ones.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfield.experiments.gates import FINISHED
from tallyfield.functions.expressions import double, aliased_exprs
from tallyfield.functions.numbers import finite_or_null
from tallyfield.operators.ordered import (
    RANGE_ID_COLUMN,
    repartition_by_range_id,
    assign_range_ids,
    add_running_aggregates,
)

IS_SCORED_RUN = f"{FINISHED} AND family IS NOT NULL AND end_time IS NOT NULL AND {finite_or_null('test_spearman')} IS NOT NULL"

# Sentinel timestamp that sorts carried-forward scores before a range's own rows.
_CARRY_FORWARD_SENTINEL = -(2**63)


def _carry_forward_scores(ranged_df: DataFrame) -> DataFrame:
    """Return each family's active score at the start of every later range that its experiment spans."""
    spans_df = ranged_df.groupBy("experiment_id").agg(
        *aliased_exprs(
            first_range=f"min({RANGE_ID_COLUMN})", last_range=f"max({RANGE_ID_COLUMN})"
        )
    )
    # Safe to broadcast: at most one experiment crosses each range boundary.
    multi_range_df = ranged_df.join(
        F.broadcast(spans_df.where("first_range < last_range")), "experiment_id"
    )
    last_scores_df = multi_range_df.groupBy(
        "experiment_id", "family", RANGE_ID_COLUMN, "last_range"
    ).agg(*aliased_exprs(score="max_by(score, time)"))
    end_range_sql = f"coalesce(lead({RANGE_ID_COLUMN}) OVER (PARTITION BY experiment_id, family ORDER BY {RANGE_ID_COLUMN}), last_range)"
    return (
        last_scores_df.select("*", *aliased_exprs(holds_until=end_range_sql))
        .where(f"{RANGE_ID_COLUMN} < holds_until")
        .selectExpr(
            "experiment_id",
            "family",
            "score",
            f"explode(sequence({RANGE_ID_COLUMN} + 1, holds_until)) AS {RANGE_ID_COLUMN}",
        )
    )


def _max_over_intervals(scores: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the maximum active score at each position, where ``scores[i]`` is active over ``[i, ends[i])``.

    Uses a reverse sparse table: each interval is covered by two overlapping blocks of power-of-two length.
    Blocks are processed from longest to shortest, each propagating its score to its two halves.
    """
    starts = np.arange(len(scores))
    max_scores = np.full(len(scores), -np.inf)
    powers = np.log2(ends - starts).astype(int)
    for power in range(powers.max(), -1, -1):
        block_size, mask = 2**power, powers == power
        max_scores[block_size:] = np.maximum(
            max_scores[block_size:], max_scores[:-block_size]
        )
        for block_starts in (starts[mask], ends[mask] - block_size):
            np.maximum.at(max_scores, block_starts, scores[mask])
    return max_scores


def _sweep_levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the level after each sorted row, with a step number that breaks ties between equal timestamps."""
    active_rows, step_offset = None, 0
    for batch in batches:
        rows = pd.concat([active_rows, batch], ignore_index=True)
        position = rows.index.to_series()
        replaced_at = position.groupby(
            [rows.experiment_id, rows.family], dropna=False
        ).shift(-1)
        experiment_end = (
            position.groupby(rows.experiment_id, dropna=False).transform("max") + 1
        )
        ends = replaced_at.fillna(experiment_end).to_numpy(int)
        levels = _max_over_intervals(rows.score.to_numpy(), ends)[-len(batch) :]
        yield batch[["experiment_id", "time"]].assign(
            step=np.arange(step_offset, step_offset + len(batch)), level=levels
        )
        active_rows = rows[ends == len(rows)]
        step_offset = step_offset + len(batch)


def compute_experiment_levels(runs_df: DataFrame) -> DataFrame:
    """Compute each experiment's ``level`` after applying all scores at each timestamp (``time``, in microseconds)."""
    grouped_runs = runs_df.where(IS_SCORED_RUN).groupBy(
        "experiment_id", "family", *aliased_exprs(time="unix_micros(end_time)")
    )
    ranged_df = assign_range_ids(
        grouped_runs.agg(*aliased_exprs(score="max(test_spearman)")),
        ["experiment_id", "time"],
    )
    n_ranges = ranged_df.rdd.getNumPartitions()
    if n_ranges > 1:
        ranged_df = ranged_df.unionByName(
            _carry_forward_scores(ranged_df).withColumn(
                "time", F.lit(_CARRY_FORWARD_SENTINEL)
            )
        )
    sorted_df = repartition_by_range_id(ranged_df, n_ranges).sortWithinPartitions(
        "experiment_id", "time"
    )
    levels_df = sorted_df.mapInPandas(
        _sweep_levels, "experiment_id BIGINT, time BIGINT, step BIGINT, level DOUBLE"
    )
    grouped_levels = levels_df.where(F.col("time") != _CARRY_FORWARD_SENTINEL).groupBy(
        "experiment_id", "time"
    )
    return grouped_levels.agg(*aliased_exprs(level="max_by(level, step)"))


def find_breaches(runs_df: DataFrame, limit: float) -> DataFrame:
    """Return each period with a level below ``limit``, with its start, end (null if ongoing) and ``lowest_level``."""
    levels_df = compute_experiment_levels(runs_df).select(
        "*", *aliased_exprs(healthy=f"level >= {double(limit)}")
    )
    # Gaps and islands: rows belong to the same breach if they share the next healthy timestamp.
    breach_end_agg = {
        "breach_end": ("min", "IF(healthy, timestamp_micros(time), NULL)")
    }
    breached_df = add_running_aggregates(
        levels_df, ["experiment_id"], ["time DESC"], breach_end_agg
    ).where("NOT healthy")
    return breached_df.groupBy("experiment_id", "breach_end").agg(
        *aliased_exprs(
            breach_start="timestamp_micros(min(time))", lowest_level="min(level)"
        )
    )
