"""Outbreak alerts on weekly counts.

The window functions here are partitioned by unit and run over pre-aggregated weekly counts. A unit has at most one
row per study week, however many reports it sent, so window partition size does not grow with data volume.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfield.functions.calendar import (
    FIRST_YEAR,
    LAST_YEAR,
    STUDY_YEARS,
    WEEKS_PER_YEAR,
)
from tallyfield.functions.expressions import (
    aliased_exprs_once,
    double,
    map_of,
    aliased_exprs,
)
from tallyfield.functions.numbers import rate
from tallyfield.session import materialize, repartition_across_tasks
from tallyfield.sources.documents import exists, read_document, write_document
from tallyfield.sources.parquet import write_table

HORIZON_WEEKS = (2, 4, 6)

# Week indices are the same in every study, so weeks before the default first year have negative indices.
WEEK_INDEX_SQL = f"(year - {FIRST_YEAR}) * {WEEKS_PER_YEAR} + week - 1"
_UNIT_WEEK_WINDOW = "OVER (PARTITION BY unit ORDER BY t)"
YEAR_AND_WEEK_EXPRS = {
    "year": f"int(floor(t / {WEEKS_PER_YEAR}) + {FIRST_YEAR})",
    "week": f"int(pmod(t, {WEEKS_PER_YEAR}) + 1)",
}


def get_week_indices(years: range) -> range:
    """Return the index of every week in ``years``, as defined by ``WEEK_INDEX_SQL``."""
    return range(
        (years.start - FIRST_YEAR) * WEEKS_PER_YEAR,
        (years.stop - FIRST_YEAR) * WEEKS_PER_YEAR,
    )


def to_week_index(year: int, week: int, last_year: int = LAST_YEAR) -> int:
    """Convert a year and week to a week index. This is the Python equivalent of ``WEEK_INDEX_SQL``."""
    if not (year <= last_year and 1 <= week <= WEEKS_PER_YEAR):
        raise ValueError(f"the weekly panel has no week {week} of {year}")
    return (year - FIRST_YEAR) * WEEKS_PER_YEAR + week - 1


def detect_moving_baseline_alerts(
    weekly_df: DataFrame,
    window_size: int = 7,
    sigmas: float = 3,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Return the weeks whose cases exceed the moving average by more than ``sigmas`` sample standard deviations.

    This is the C1 method of Hutwagner et al. (2003), with the previous ``window_size`` weeks as the baseline.
    Missing weeks count as 0, so ``weekly_df`` may be the dense panel or only its reported weeks.
    """
    week_indices = get_week_indices(years)
    # A week with no cases can only alert after a negative correction, so zero-fill only the weeks that follow one.
    fill_end_expr = (
        f"least(reported + IF(cases < 0, {window_size}, 0), {week_indices[-1]})"
    )
    series_df = (
        weekly_df.selectExpr("unit", "cases", f"{WEEK_INDEX_SQL} AS reported")
        .where("cases != 0")
        .selectExpr("*", f"explode(sequence(reported, {fill_end_expr})) AS t")
        .repartition("unit")
        .groupBy("unit", "t")
        .agg(*aliased_exprs(cases="sum(IF(t = reported, cases, 0))"))
    )
    trailing_window = f"OVER (PARTITION BY unit ORDER BY t RANGE BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
    rolling_sums_df = series_df.select(
        "*",
        *aliased_exprs(
            total=f"coalesce(sum(cases) {trailing_window}, 0)",
            squares=f"coalesce(sum(pow(cases, 2)) {trailing_window}, 0)",
        ),
    )
    # Scale both sides of the comparison to integers, so rounding cannot trigger an alert exactly at the threshold.
    scaled_df = rolling_sums_df.select(
        "*",
        *aliased_exprs(
            rise=f"{window_size} * cases - total",
            spread=f"{window_size} * squares - pow(total, 2)",
        ),
    )
    alerts_df = scaled_df.where(f"t >= {week_indices[0] + window_size}").where(
        f"rise > 0 AND pow(rise, 2) * {window_size - 1} > {double(sigmas**2 * window_size)} * spread"
    )
    sigma_expr = f"sqrt(greatest(spread, 0) / {window_size * (window_size - 1)})"
    return alerts_df.select(
        "unit",
        *aliased_exprs(**YEAR_AND_WEEK_EXPRS),
        "cases",
        *aliased_exprs(
            baseline=f"total / {window_size}",
            sigma=sigma_expr,
            severity=f"try_divide(rise / {window_size}, {sigma_expr})",
        ),
    )


def _fit_seasonal_curves(
    weekly_df: DataFrame, harmonics: int, last_curve_year: int
) -> DataFrame:
    """Fit a Fourier series per stratum and year on prior years, giving a ``curve`` of 52 seasonal factors around 1."""
    fourier_terms = {
        f"{trig_fn}{k}": f"{trig_fn}(2 * pi() * {k} * week / {WEEKS_PER_YEAR})"
        for k in range(1, harmonics + 1)
        for trig_fn in ("cos", "sin")
    }
    totals_df = (
        weekly_df.where(f"year < {last_curve_year}")
        .groupBy("stratum", "year", "week")
        .agg(*aliased_exprs(cases="sum(cases)"))
    )
    history_df = totals_df.selectExpr(
        "stratum",
        "week",
        "cases",
        f"explode(sequence(year + 1, {last_curve_year})) AS year",
    )
    # A pseudocount of ten cases per week shrinks the curve of a sparse stratum towards no seasonality.
    smoothed_total_expr = f"sum(cases) + {10 * WEEKS_PER_YEAR}"
    coefficients = {
        name: f"2 * sum(cases * {term}) / ({smoothed_total_expr})"
        for name, term in fourier_terms.items()
    }
    factor_expr = " + ".join(
        ["1", *(f"{name} * {term}" for name, term in fourier_terms.items())]
    )
    curve_expr = f"transform(sequence(1, {WEEKS_PER_YEAR}), week -> greatest({factor_expr}, 0.1D))"
    return (
        history_df.groupBy("stratum", "year")
        .agg(*aliased_exprs(**coefficients))
        .select("stratum", "year", *aliased_exprs(curve=curve_expr))
    )


@dataclass(frozen=True)
class OutbreakModel:
    """A moving seasonal baseline for weekly cases, together with its alert thresholds.

    ``units`` assigns each unit a low-cardinality ``stratum``. The expected count is the unit's average over the
    previous 52 weeks times a seasonal factor from its stratum's ``curves``, since individual units are too sparse
    to fit their own. The variance is quasi-Poisson with the unit's recent dispersion. Alerts never depend on future
    data. The training data runs through ``last_year``; all later years use the curve fitted on that full history.
    ``first_year`` is a warm-up period that only provides the baseline for the second year.
    """

    units: DataFrame
    curves: DataFrame
    sigmas: float = 2
    min_cases: int = 2
    last_year: int = LAST_YEAR
    first_year: int = FIRST_YEAR

    @classmethod
    def fit(
        cls,
        weekly_df: DataFrame,
        units_df: DataFrame,
        harmonics: int = 2,
        years: range = STUDY_YEARS,
    ) -> Self:
        """Fit each year's seasonal curves on the preceding years. Extra columns in ``units_df`` are passed through."""
        units_df = materialize(units_df)
        counts_df = (
            weekly_df.select("unit", "year", "week", "cases")
            .where("cases > 0")
            .join(units_df, "unit")
        )
        curves_df = materialize(
            _fit_seasonal_curves(counts_df, harmonics, years[-1] + 1)
        )
        return cls(units_df, curves_df, last_year=years[-1], first_year=years[0])

    @property
    def first_logged_year(self) -> int:
        """The first year of the alert log, which includes the last two fitted years for comparison with new weeks."""
        return max(self.last_year - 1, self.first_year + 1)

    def save(self, folder: str) -> None:
        """Write the units, curves and alert rule. The rule is written last and marks the save as complete."""
        write_table(self.units, f"{folder}/units")
        write_table(self.curves, f"{folder}/curves")
        rule = {
            name: getattr(self, name)
            for name in ("sigmas", "min_cases", "first_year", "last_year")
        }
        write_document(self.units.sparkSession, f"{folder}/rule.json", rule)

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a completed :meth:`save`."""
        return exists(spark, f"{folder}/rule.json")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by :meth:`save`."""
        units_df, curves_df = (
            spark.read.parquet(f"{folder}/{name}") for name in ("units", "curves")
        )
        return cls(units_df, curves_df, **read_document(spark, f"{folder}/rule.json"))

    def _dense_series(
        self,
        weekly_df: DataFrame,
        first_week: int,
        last_week: int,
        horizons: Sequence[int],
    ) -> DataFrame:
        """Build one row per unit and week ``t`` with its cases, trailing-year sums and sums over each horizon.

        Cumulative sums are computed over the reported weeks and forward-filled into one array per unit, which also
        covers the unreported weeks. The week rows are generated last, so the dense rows are never sorted or shuffled.
        """

        def seasonal_sum_sql(week_offsets: Iterable[int]) -> str:
            return " + ".join(
                f"coalesce(curve[pmod(t + {offset}, {WEEKS_PER_YEAR})], 1D)"
                for offset in week_offsets
            )

        def forward_fill_sql(field: str) -> str:
            """Build SQL for an array of the cumulative sum at every week, starting at ``first_week - 1``."""
            leading_zeros = f"array_repeat(0, int(coalesce(steps[0].t, {last_week + 1}) - ({first_week - 1})))"
            return f"concat({leading_zeros}, coalesce(flatten(transform(steps, s -> array_repeat(s.{field}, s.n))), array()))"

        def range_sum_sql(cumsum_column: str, start: int, end: int) -> str:
            """Build SQL for the sum over weeks (t + ``start``, t + ``end``], which is null past ``last_week``."""
            start_sum, end_sum = (
                f"get({cumsum_column}, int(greatest(t + {offset + 1 - first_week}, 0)))"
                for offset in (start, end)
            )
            return f"{end_sum} - {start_sum}"

        year_bounds = [
            FIRST_YEAR + t // WEEKS_PER_YEAR for t in (first_week, last_week)
        ]
        counts_df = (
            weekly_df.where(F.col("year").between(*year_bounds))
            .where("cases > 0")
            .select("*", *aliased_exprs(t=WEEK_INDEX_SQL))
        )
        cumulative_df = counts_df.where(
            F.col("t").between(first_week, last_week)
        ).select(
            "unit",
            "t",
            *aliased_exprs(
                so_far=f"sum(cases) {_UNIT_WEEK_WINDOW}",
                squares=f"sum(pow(cases, 2)) {_UNIT_WEEK_WINDOW}",
            ),
            *aliased_exprs(
                n=f"int(lead(t, 1, {last_week + 1}) {_UNIT_WEEK_WINDOW} - t)"
            ),
        )
        steps_df = cumulative_df.groupBy("unit").agg(
            *aliased_exprs(
                steps="sort_array(collect_list(struct(t, so_far, squares, n)))"
            )
        )
        # The curves are small enough to broadcast: one row per stratum and study year.
        dense_df = (
            repartition_across_tasks(self.units.join(steps_df, "unit", "left"), "unit")
            .select(
                *self.units.columns,
                aliased_exprs_once(
                    so_far=forward_fill_sql("so_far"),
                    squares=forward_fill_sql("squares"),
                ),
            )
            .selectExpr("*", "explode(sequence({}, {})) AS year".format(*year_bounds))
            .selectExpr("*", f"least(year, {self.last_year + 1}) AS curve_year")
            .join(
                F.broadcast(self.curves.withColumnRenamed("year", "curve_year")),
                ["stratum", "curve_year"],
                "left",
            )
            .selectExpr("*", f"explode(sequence(1, {WEEKS_PER_YEAR})) AS week")
            .select("*", *aliased_exprs(t=WEEK_INDEX_SQL))
        )
        return dense_df.where(F.col("t").between(first_week, last_week)).select(
            *self.units.columns,
            *"year week t".split(),
            *aliased_exprs(
                cases=range_sum_sql("so_far", -1, 0), season=seasonal_sum_sql([0])
            ),
            *aliased_exprs(
                in_year=range_sum_sql("so_far", -WEEKS_PER_YEAR - 1, -1),
                squares=range_sum_sql("squares", -WEEKS_PER_YEAR - 1, -1),
            ),
            *aliased_exprs(
                **{
                    f"cases_in_{horizon}": range_sum_sql("so_far", 0, horizon)
                    for horizon in horizons
                }
            ),
            *aliased_exprs(
                **{
                    f"season_in_{horizon}": seasonal_sum_sql(range(1, horizon + 1))
                    for horizon in horizons
                }
            ),
        )

    def baselines(
        self,
        weekly_df: DataFrame,
        scored_weeks: range | None = None,
        horizons: Sequence[int] = HORIZON_WEEKS,
    ) -> DataFrame:
        """Compute ``expected`` cases and an ``alert`` flag for each unit and week index in ``scored_weeks``.

        For backtesting, ``outbreak_in_<h>`` applies the same test to the total of the next h weeks against the
        current week's forecast; it is null where the horizon extends past the scored weeks. By default all fitted
        years except the first are scored.
        """
        scored_weeks = (
            get_week_indices(range(self.first_year + 1, self.last_year + 1))
            if scored_weeks is None
            else scored_weeks
        )

        def exceeds_threshold_sql(observed: str, expected: str) -> str:
            threshold_expr = (
                f"{expected} + {double(self.sigmas)} * sqrt(dispersion * {expected})"
            )
            return f"{observed} >= {self.min_cases} AND {observed} > {threshold_expr}"

        series_df = self._dense_series(
            weekly_df, scored_weeks[0] - WEEKS_PER_YEAR, scored_weeks[-1], horizons
        )
        # A pseudocount of 0.5 keeps the level positive for a unit with no cases in the past year.
        level_expr = f"(in_year + 0.5D) / {WEEKS_PER_YEAR}"
        variance_to_mean_expr = f"try_divide({WEEKS_PER_YEAR} * squares - pow(in_year, 2), {WEEKS_PER_YEAR - 1} * in_year)"
        baselines_df = series_df.where(f"t >= {scored_weeks[0]}").select(
            *self.units.columns,
            *"year week cases".split(),
            *aliased_exprs(
                expected=f"{level_expr} * season",
                dispersion=f"greatest({variance_to_mean_expr}, 1D)",
            ),
            *(f"cases_in_{horizon}" for horizon in horizons),
            *aliased_exprs(
                **{
                    f"expected_in_{horizon}": f"{level_expr} * season_in_{horizon}"
                    for horizon in horizons
                }
            ),
        )
        outbreak_exprs = {
            f"outbreak_in_{horizon}": exceeds_threshold_sql(
                f"cases_in_{horizon}", f"expected_in_{horizon}"
            )
            for horizon in horizons
        }
        return baselines_df.select(
            "*",
            *aliased_exprs(
                alert=exceeds_threshold_sql("cases", "expected"), **outbreak_exprs
            ),
        )


def backtest_alerts(
    baselines_df: DataFrame, horizons: Sequence[int] = HORIZON_WEEKS
) -> DataFrame:
    """Compute precision, recall and lift of :class:`OutbreakModel` alerts per stratum (plus 'all') and horizon.

    ``lift`` is precision divided by ``outbreak_rate``, the precision that random alerts would achieve.
    """
    outbreak_columns = {str(horizon): f"outbreak_in_{horizon}" for horizon in horizons}
    outcomes_df = (
        baselines_df.groupBy("stratum", "alert", *outbreak_columns.values())
        .count()
        .selectExpr("*", f"explode({map_of(outbreak_columns)}) AS (ahead, outbreak)")
        .where("outbreak IS NOT NULL")
        .withColumn("stratum", F.expr("explode(array(stratum, 'all'))"))
    )
    count_conditions = {
        "n_weeks": "true",
        "n_alerts": "alert",
        "n_outbreaks": "outbreak",
        "n_hits": "alert AND outbreak",
    }
    totals_df = outcomes_df.groupBy(
        "stratum", *aliased_exprs(horizon="int(ahead)")
    ).agg(
        *aliased_exprs(
            **{
                name: f"sum(IF({condition}, count, 0))"
                for name, condition in count_conditions.items()
            }
        )
    )
    metric_exprs = aliased_exprs(
        precision=rate("n_hits", "n_alerts"),
        recall=rate("n_hits", "n_outbreaks"),
        outbreak_rate=rate("n_outbreaks", "n_weeks"),
    )
    return totals_df.select("*", *metric_exprs).select(
        "*", *aliased_exprs(lift=rate("precision", "outbreak_rate"))
    )


def fit_outbreak_model(
    half_year_df: DataFrame, weekly_df: DataFrame, years: range = STUDY_YEARS
) -> OutbreakModel:
    """Fit a model stratified by rurality and capacity for complicated deliveries, as seasonality may vary with both."""
    stratum_expr = "concat(IF(pct_rural >= 50, 'rural', 'urban'), IF(capacity_score >= 2, '_equipped', '_basic'))"
    units_df = half_year_df.select(
        "unit", "parent", *aliased_exprs(stratum=stratum_expr)
    ).distinct()
    return OutbreakModel.fit(weekly_df, units_df, years=years)
