"""Dyadic decomposition for summing over the intervals that contain a point, as an equi-join of logarithmic size.

A *dyadic interval* covers 2 ** level consecutive integers, starts at a multiple of its length and is identified by
(level, number). A range decomposes into at most two dyadic intervals per level, and a point lies in one per level.
The two share a dyadic interval if and only if the point is in the range.
"""


def _dyadic_levels(end: str) -> str:
    return f"sequence(0, length(bin({end})) - 1)"


def dyadic_intervals_in_range(start: str, end: str) -> str:
    """Return SQL for the array of dyadic intervals that make up [``start``, ``end``), where ``start`` >= 0."""
    start_index = f"(shiftright(bigint({start}) - 1, level) + 1)"
    end_index = f"shiftright(bigint({end}), level)"
    left_interval = f"IF({start_index} < {end_index} AND {start_index} % 2 = 1, struct(level AS level, {start_index} AS number), NULL)"
    right_interval = f"IF({start_index} < {end_index} AND {end_index} % 2 = 1, struct(level AS level, {end_index} - 1 AS number), NULL)"
    return f"array_compact(flatten(transform({_dyadic_levels(end)}, level -> array({left_interval}, {right_interval}))))"


def dyadic_intervals_containing(point: str, end: str) -> str:
    """Return SQL for the array of dyadic intervals containing ``point``, at the levels used by ranges up to ``end``."""
    return f"transform({_dyadic_levels(end)}, level -> struct(level AS level, shiftright(bigint({point}), level) AS number))"
