"""Time series operators: maximum drawdown and filling missing months."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyfield.functions.calendar import format_month_index
from tallyfield.functions.expressions import aliased_exprs
from tallyfield.operators.ordered import add_running_aggregates
from tallyfield.session import materialize


def compute_max_drawdowns(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], series_cols: Sequence[str]
) -> DataFrame:
    """Compute each series' maximum drawdown from its running peak and the fraction recovered.

    Returns one row per key with ``n_points``, ``last_position`` (from the first order column) and a struct per
    series: ``valley_position``, ``peak``, ``valley``, ``final``, ``drawdown`` and ``recovery``. The valley is
    the first point with the largest absolute decline. A ratio with a zero denominator is 0.
    """
    order_sql = ", ".join(order)
    peak_measures = {f"{name}_peak": ("max", name) for name in series_cols}
    running_peaks_df = add_running_aggregates(
        df.select(*keys, *order, *series_cols), keys, order, peak_measures
    )
    valley_exprs = {
        name: f"min(struct({name} - {name}_peak AS depth, {order_sql}, {name}_peak AS peak, {name} AS valley))"
        for name in series_cols
    }
    valleys_df = running_peaks_df.groupBy(*keys).agg(
        *aliased_exprs(
            n_points="count(*)",
            final=f"max(struct({order_sql}, {', '.join(series_cols)}))",
            **valley_exprs,
        )
    )

    def drawdown_struct_sql(name: str) -> str:
        peak = f"{name}.peak"
        valley = f"{name}.valley"
        final = f"final.{name}"
        return (
            f"struct({name}.{order[0]} AS valley_position, {peak} AS peak, {valley} AS valley, {final} AS final, "
            f"coalesce(try_divide({valley} - {peak}, {peak}), 0D) AS drawdown, "
            f"coalesce(try_divide({final} - {valley}, {peak} - {valley}), 0D) AS recovery)"
        )

    return valleys_df.select(
        *keys,
        "n_points",
        *aliased_exprs(
            last_position=f"final.{order[0]}",
            **{name: drawdown_struct_sql(name) for name in series_cols},
        ),
    )


def fill_missing_months(monthly_df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Fill gaps between the first and last ``month`` index, zero-fill ``count_cols`` and format months as 'YYYY-MM'."""
    monthly_df = materialize(monthly_df)
    bounds_df = monthly_df.agg(
        *aliased_exprs(earliest="min(month)", latest="max(month)")
    )
    all_months_df = bounds_df.selectExpr("explode(sequence(earliest, latest)) AS month")
    column_exprs = {
        name: f"coalesce({name}, 0)" if name in count_cols else name
        for name in monthly_df.columns
    }
    return all_months_df.join(monthly_df, "month", "left").select(
        *aliased_exprs(**column_exprs | {"month": format_month_index("month")})
    )
