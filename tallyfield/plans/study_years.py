"""Create a study for any period and roll it forward when a new year of data is published.

A study is stored as a lake, so every analysis, modelling and scoring job can read it and use its period and split::

    study.json          the current period and split; updated last
    gold/               both panels, partitioned by year
    periods/<tag>/      each period's count model, validation results, test metrics and scored rows
    surveillance/       the outbreak model and the alert log
"""

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyfield.analysis.outbreaks import OutbreakModel, fit_outbreak_model
from tallyfield.functions.calendar import (
    LAST_YEAR,
    STUDY_YEARS,
    WEEKS_PER_YEAR,
    StudyConfig,
    week_to_half_year,
    is_study_year,
)
from tallyfield.functions.expressions import aliased_exprs
from tallyfield.modelling.count_model import CountModel, fit_regression
from tallyfield.modelling.metrics import evaluate_counts
from tallyfield.modelling.table import ROW_KEY, TEST, TRAIN, model_rows
from tallyfield.panels.derived import ALL_PANEL_INPUTS, DerivedLayers
from tallyfield.panels.lake import STUDY_FILE, Lake
from tallyfield.panels.validation import check_layers
from tallyfield.panels.weekly import weekly_panel
from tallyfield.plans.surveillance import log_new_weeks, read_logged_alerts
from tallyfield.session import concurrently, materialize, new_scratch_path
from tallyfield.sources.documents import exists, records, write_document
from tallyfield.sources.parquet import overwrite_year_partitions, write_table


@dataclass(frozen=True)
class StoredStudy(Lake):
    """A persisted study. Steps only add or overwrite the new period's data, so an interrupted run is safe to retry."""

    @property
    def is_started(self) -> bool:
        """Whether :meth:`start` has finished."""
        return exists(self.spark, f"{self.root}/{STUDY_FILE}")

    @property
    def _outbreak_model(self) -> str:
        return f"{self.root}/surveillance/model"

    def period(self, study: StudyConfig) -> str:
        """Return the folder that holds the model and reports for the given period and split."""
        return f"{self.root}/periods/{study.last_year}-{study.validation_year}-{study.test_year}"

    def start(self, source: str, study: StudyConfig = StudyConfig()) -> None:
        """Build both panels from raw sources, then fit and save the count model and the outbreak model."""
        self._store_years(DerivedLayers(self.spark, source, study), "true")

        def fit_and_save_outbreak_model() -> None:
            model = fit_outbreak_model(
                self.read("half_year"), self.read("weekly"), study.years
            )
            model.save(self._outbreak_model)

        concurrently(
            self.spark, [partial(self._refit, study), fit_and_save_outbreak_model]
        )
        write_document(self.spark, f"{self.root}/{STUDY_FILE}", asdict(study))

    def roll(self, source: str, study: StudyConfig) -> DataFrame:
        """Extend to ``study`` if needed, and return its rows scored by the previous and refitted count models."""
        scored_path = f"{self.period(study)}/scored"
        if study != self.study or not exists(self.spark, scored_path):
            self._extend(source, self.study, study)
            write_document(self.spark, f"{self.root}/{STUDY_FILE}", asdict(study))
        return self.spark.read.parquet(scored_path)

    def _store_years(self, layers: DerivedLayers, years: str) -> None:
        layers.cases, layers.births = concurrently(
            self.spark,
            [lambda: materialize(layers.cases), lambda: materialize(layers.births)],
        )
        weekly_df = weekly_panel(
            layers.cases, layers.catalog, layers.births, years=layers.study.years
        )
        write_jobs = [
            lambda: overwrite_year_partitions(
                layers.panel(*ALL_PANEL_INPUTS).where(years), self.path("half_year")
            ),
            lambda: overwrite_year_partitions(
                weekly_df.where(years), self.path("weekly")
            ),
            lambda: write_table(layers.catalog, self.path("catalog")),
        ]
        concurrently(self.spark, write_jobs)

    def _rows(self, study: StudyConfig) -> DataFrame:
        """Return the model rows for ``study``, which may not be the current period yet."""
        return model_rows(
            self.read("half_year").where(is_study_year("year", study.years)),
            study=study,
        )

    def _refit(self, study: StudyConfig) -> CountModel:
        features_df = self._rows(study)
        model = fit_regression(features_df.where(TRAIN))
        model.save_with_residuals(features_df, self.period(study))
        write_document(self.spark, f"{self.period(study)}/{STUDY_FILE}", asdict(study))
        return model

    def _validate(self, layers: DerivedLayers) -> None:
        panel_dfs = (self.read("half_year"), self.read("weekly"))
        study = layers.study
        results_df = check_layers(
            layers.cases, *panel_dfs, layers.catalog.count(), study.years
        )
        write_document(
            self.spark, f"{self.period(study)}/validation.json", records(results_df)
        )

    def _alerts_by_half(self, last_year: int) -> DataFrame:
        log_path = f"{self.root}/surveillance/log"
        log_new_weeks(
            self.spark,
            self._outbreak_model,
            self.path("weekly"),
            log_path,
            last_year,
            WEEKS_PER_YEAR,
        )
        grouped = read_logged_alerts(self.spark, log_path).groupBy(
            "unit", "year", *aliased_exprs(half=week_to_half_year("week"))
        )
        return grouped.agg(*aliased_exprs(n_alerts="int(count(*))"))

    def _extend(
        self, source: str, old_study: StudyConfig, new_study: StudyConfig
    ) -> None:
        if new_study.last_year < old_study.last_year or new_study == old_study:
            raise ValueError(f"the study already runs to {old_study.last_year}")
        if new_study.first_year != old_study.first_year:
            raise ValueError(
                f"the study begins in {old_study.first_year}; another first year needs another folder"
            )
        layers = DerivedLayers(self.spark, source, new_study)
        previous_model = CountModel.load(self.spark, self.period(old_study))
        self._store_years(layers, f"year > {old_study.last_year}")
        jobs = (
            partial(self._refit, new_study),
            partial(self._alerts_by_half, new_study.last_year),
            partial(self._validate, layers),
        )
        refitted_model, alerts_df, _ = concurrently(self.spark, jobs)

        predictions_df = previous_model.predict(
            refitted_model.predict(self._rows(new_study)), "previous_predicted"
        )
        unpivot_expr = "explode(map('refitted', predicted, 'previous', previous_predicted)) AS (model, predicted)"
        test_df = predictions_df.where(TEST).selectExpr(
            *ROW_KEY, "parent", "cases", "exposure", unpivot_expr
        )
        write_document(
            self.spark,
            f"{self.period(new_study)}/metrics.json",
            records(evaluate_counts(test_df, ["model"])),
        )
        first_logged_year = OutbreakModel.load(
            self.spark, self._outbreak_model
        ).first_logged_year
        scored_df = predictions_df.join(alerts_df, list(ROW_KEY), "left").select(
            *ROW_KEY,
            *"split cases predicted previous_predicted".split(),
            *aliased_exprs(
                n_alerts=f"IF(year >= {first_logged_year}, coalesce(n_alerts, 0), NULL)"
            ),
        )
        write_table(scored_df, f"{self.period(new_study)}/scored")


def start_study(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_year: int | None = None,
    last_year: int = LAST_YEAR + 1,
    validation_year: int | None = None,
    test_year: int | None = None,
) -> DataFrame:
    """Write the panels and models for a study period to ``target``, and evaluate the count model by year.

    By default the study covers the seven years ending in ``last_year``, split as in :func:`roll_study_year`. Any job
    that reads the target as its source uses this period. The call is idempotent, and raises ``ValueError`` if the
    target already holds a different study.
    """
    study = StudyConfig.ending(
        last_year,
        validation_year,
        test_year,
        first_year or last_year - len(STUDY_YEARS) + 1,
    )
    stored_study = StoredStudy(spark, target or new_scratch_path(spark, "study"))
    if not stored_study.is_started:
        stored_study.start(source, study)
    if stored_study.study != study:
        raise ValueError(f"{target} already holds {stored_study.study}")
    scored_df = CountModel.load(spark, stored_study.period(study)).predict(
        model_rows(stored_study.panel(), study=study)
    )
    return evaluate_counts(scored_df, ["year"]).select(
        "*", *aliased_exprs(split=study.split_of("year"))
    )


def roll_study_year(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    last_year: int = LAST_YEAR + 1,
    validation_year: int | None = None,
    test_year: int | None = None,
) -> DataFrame:
    """Extend the study at ``target`` to ``last_year``, refit its count model, and score and monitor the new year.

    By default the last year is the test year and the year before it is the validation year. A target without a study
    is first initialised with 2016 to 2022. Earlier years and models are left unchanged, and the call is idempotent.
    """
    stored_study = StoredStudy(spark, target or new_scratch_path(spark, "study"))
    study = StudyConfig.ending(
        last_year, validation_year, test_year, stored_study.study.first_year
    )
    if not stored_study.is_started:
        stored_study.start(source)
    return stored_study.roll(source, study)
