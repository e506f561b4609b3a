"""Detect under-reporting, over-reporting and non-reporting units by comparing each with its peer group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfield.functions.expressions import double, aliased_exprs
from tallyfield.functions.numbers import rate
from tallyfield.session import materialize

# Width, in percentage points, of the poverty and rurality bands that define a peer group.
PEER_BAND_PCT = 25


def _peer_band_sql(pct_column: str) -> str:
    return f"IF({pct_column} IS NULL, -1, int(least(greatest({pct_column}, 0), 99) / {PEER_BAND_PCT}))"


def classify_reporting_patterns(
    panel_df: DataFrame, tolerance: float = 2, min_z: float = 1.96
) -> DataFrame:
    """Classify each unit of the half-year panel as 'silent', 'under_reporting', 'over_reporting' or 'adequate'.

    A unit is silent if it never reported. Otherwise its cases are compared with the count ``expected`` at the
    pooled rate of its reporting peers. The rate is leave-one-out, so a large city does not dominate its own
    benchmark. A unit under- or over-reports when the ``ratio`` is off by more than a factor of ``tolerance`` and
    the deviation exceeds Poisson noise (``z_score``). Units without population or peers cannot be evaluated and
    default to adequate. The classes identify audit candidates and should not be used as training labels.
    """
    peer_keys = ["poverty_band", "rural_band"]
    units_df = materialize(
        panel_df.groupBy(
            *"unit parent unit_name parent_name population".split(),
            *aliased_exprs(
                poverty_band=_peer_band_sql("poverty_total"),
                rural_band=_peer_band_sql("pct_rural"),
            ),
        ).agg(
            *aliased_exprs(
                cases="sum(cases)", n_periods="count(*)", silent_periods="sum(silent)"
            )
        )
    )
    is_peer = "population > 0 AND silent_periods < n_periods"
    peer_totals_df = (
        units_df.where(is_peer)
        .groupBy(*peer_keys)
        .agg(*aliased_exprs(pool_cases="sum(cases)", pool_people="sum(population)"))
    )
    peer_rate_expr = rate(
        f"pool_cases - IF({is_peer}, cases, 0)",
        f"pool_people - IF({is_peer}, population, 0)",
    )
    # The peer totals are small enough to broadcast: one row per pair of bands.
    scored_df = (
        units_df.join(F.broadcast(peer_totals_df), peer_keys, "left")
        .select(
            "*",
            *aliased_exprs(
                expected=f"IF(population > 0, population * {peer_rate_expr}, NULL)"
            ),
        )
        .select(
            "*",
            *aliased_exprs(
                ratio=rate("cases", "expected"),
                z_score="2 * (sqrt(greatest(cases, 0)) - sqrt(expected))",
            ),
        )
    )
    pattern_expr = f"""CASE
        WHEN silent_periods = n_periods THEN 'silent'
        WHEN ratio < {double(1 / tolerance)} AND z_score < {double(-min_z)} THEN 'under_reporting'
        WHEN ratio > {double(tolerance)} AND z_score > {double(min_z)} THEN 'over_reporting'
        ELSE 'adequate' END"""
    output_columns = "unit parent unit_name parent_name population cases silent_periods expected ratio z_score"
    return scored_df.select(
        *output_columns.split(), *aliased_exprs(pattern=pattern_expr)
    )
