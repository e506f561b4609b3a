"""Keyed state for breach alerts: each experiment's current scores, open breach and recent readings.

Readings within a short grace period of an experiment's latest reading are buffered in the state, so out-of-order ones
can still be sorted into place. Older readings are *finalized*: only each family's last score and the open breach are
kept. An event-time timeout finalizes the buffer once the watermark has passed it, so the state of an idle experiment
shrinks to one score per family.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import partial
from itertools import groupby
from math import inf
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyfield.experiments.breaches import IS_SCORED_RUN
from tallyfield.functions.expressions import aliased_exprs
from tallyfield.streaming.runner import to_interval_string

# An experiment that would buffer more readings than this is handled by a distributed replay instead of a single task.
MAX_RECENT = 100_000

# Change types. A ``CONTINUED`` breach began before a replay, so its start is only available in the stored table.
BREACH = "breach"
WITHDRAWN = "withdrawn"
CONTINUED = "continued"
REPLAY = "replay"

_READINGS = "ARRAY<STRUCT<time BIGINT, score DOUBLE, family STRING>>"
_STATE = f"holding {_READINGS}, recent {_READINGS}, start BIGINT, lowest DOUBLE"
_CHANGE = {
    "experiment_id": "BIGINT",
    "change": "STRING",
    "start": "BIGINT",
    "stop": "BIGINT",
    "lowest": "DOUBLE",
}


class Reading(NamedTuple):
    """A family's score at a time in microseconds. Sorts by time, then score, so the highest score wins a tie."""

    time: int
    score: float
    family: str


# Maps each breach's start time to its end time and lowest level.
Breaches = dict[int | None, tuple[int | None, float]]


@dataclass
class BreachTracker:
    """The state of one experiment. ``lowest`` is set if a breach is open as of the last finalized reading."""

    limit: float
    holding: dict[str, Reading] = field(default_factory=dict)
    recent: list[Reading] = field(default_factory=list)
    start: int | None = None
    lowest: float | None = None

    @property
    def settled_until(self) -> float:
        """The time of the last finalized reading."""
        return max((reading.time for reading in self.holding.values()), default=-inf)

    def _level(self) -> float:
        return max(reading.score for reading in self.holding.values())

    def settle(self, until: float) -> Breaches:
        """Finalize the buffered readings up to ``until``, and return the breaches that were open in that period."""
        to_finalize = sorted(
            reading for reading in self.recent if reading.time <= until
        )
        self.recent = [reading for reading in self.recent if reading.time > until]
        breaches = {} if self.lowest is None else {self.start: (None, self.lowest)}
        for time, group in groupby(to_finalize, lambda reading: reading.time):
            self.holding.update((reading.family, reading) for reading in group)
            if (level := self._level()) < self.limit:
                self.start = time if self.lowest is None else self.start
                self.lowest = min(level, inf if self.lowest is None else self.lowest)
                breaches[self.start] = None, self.lowest
            elif self.lowest is not None:
                breaches[self.start] = time, self.lowest
                self.start = self.lowest = None
        return breaches

    def outlook(self) -> Breaches:
        """Return the provisional breaches from the last finalized reading onwards, assuming no late data arrives."""
        return replace(self, holding=dict(self.holding)).settle(inf)

    def skip(self, readings: Iterable[Reading]) -> None:
        """Apply readings of any age without computing breaches. Scores stay exact; an open breach loses its history."""
        for reading in [*self.recent, *readings]:
            self.holding[reading.family] = max(
                reading, self.holding.get(reading.family, reading)
            )
        self.recent, self.start, self.lowest = (
            [],
            None,
            inf if self._level() < self.limit else None,
        )


def _to_readings(rows: pd.DataFrame) -> list[Reading]:
    return list(map(Reading, *(rows[name].tolist() for name in Reading._fields)))


def _apply_readings(
    tracker: BreachTracker, batches: Iterable[pd.DataFrame]
) -> list[tuple]:
    """Add a micro-batch's readings to the state, and return the resulting breach changes or a replay request."""
    before, replay_start = tracker.outlook(), inf
    for pdf in (pdf for pdf in batches if len(pdf)):
        min_time = int(pdf["time"].min())
        if (
            replay_start == inf
            and min_time > tracker.settled_until
            and len(tracker.recent) + len(pdf) <= MAX_RECENT
        ):
            tracker.recent += _to_readings(pdf)
        else:
            replay_start = min(
                replay_start, min_time, *(reading.time for reading in tracker.recent)
            )
            tracker.skip(
                _to_readings(
                    pdf.sort_values(["time", "score"]).groupby("family").tail(1)
                )
            )
    if replay_start < inf:
        return [(REPLAY, replay_start, None, None)]
    after = tracker.outlook()
    changed = [
        (start, *breach)
        for start, breach in after.items()
        if before.get(start) != breach
    ]
    withdrawn = [
        (WITHDRAWN, start, None, None) for start in before.keys() - after.keys()
    ]
    return [
        (CONTINUED if breach[0] is None else BREACH, *breach) for breach in changed
    ] + withdrawn


def _update_group_state(
    key: tuple,
    batches: Iterable[pd.DataFrame],
    state: GroupState,
    limit: float,
    grace: timedelta,
) -> Iterator[pd.DataFrame]:
    tracker = BreachTracker(limit)
    if state.exists:
        holding, recent, *open_breach = state.get
        latest_by_family = {
            reading.family: reading for reading in map(Reading._make, holding)
        }
        tracker = BreachTracker(
            limit, latest_by_family, list(map(Reading._make, recent)), *open_breach
        )
    # Updates to a continued breach are merged into the stored row and cannot be retracted.
    is_continued = tracker.lowest is not None and tracker.start is None
    changes = _apply_readings(tracker, [] if state.hasTimedOut else batches)

    max_time = max((reading.time for reading in tracker.recent), default=0)
    cutoff = max(
        1000 * state.getCurrentWatermarkMs(),
        max_time - grace // timedelta(microseconds=1),
    )
    tracker.settle(inf if is_continued else cutoff)
    holding, recent = (
        list(map(tuple, readings))
        for readings in (tracker.holding.values(), tracker.recent)
    )
    state.update((holding, recent, tracker.start, tracker.lowest))
    if recent:
        state.setTimeoutTimestamp(max_time // 1000 + 1)
    if changes:
        yield pd.DataFrame(
            [(*key, *change) for change in changes], columns=list(_CHANGE), dtype=object
        )


def stream_breach_changes(
    runs_df: DataFrame, limit: float, grace: timedelta
) -> DataFrame:
    """Return a change stream for ``runs_df``, where each row has a ``change`` type and the affected breach."""
    readings_df = runs_df.where(IS_SCORED_RUN).select(
        "experiment_id",
        "family",
        "end_time",
        *aliased_exprs(time="unix_micros(end_time)", score="test_spearman"),
    )
    # Spark drops late rows, so duplicate each reading: one copy advances the watermark, the null-time copy is processed.
    duplicated_df = readings_df.selectExpr(
        "* EXCEPT (end_time)", "explode(array(end_time, NULL)) AS clock"
    )
    watermarked_df = duplicated_df.withWatermark(
        "clock", to_interval_string(grace)
    ).where("clock IS NULL")
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _CHANGE.items())
    changes_df = watermarked_df.groupBy("experiment_id").applyInPandasWithState(
        partial(_update_group_state, limit=limit, grace=grace),
        schema,
        _STATE,
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    time_cols = aliased_exprs(
        breach_start="timestamp_micros(start)", breach_end="timestamp_micros(stop)"
    )
    return changes_df.select(
        "experiment_id", "change", *time_cols, *aliased_exprs(lowest_level="lowest")
    )
