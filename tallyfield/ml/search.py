"""Grid search for a pipeline on a fixed validation set, such as a later year, and for a booster on fixed folds.

Spark's ``TrainValidationSplit`` splits at random and refits the best candidate on all rows; with time series data,
either would leak future data into the model. It also refits every stage for every candidate, whereas here the stages
before the first tuned stage are fitted and applied once. ``CrossValidator`` processes its folds sequentially and then
refits the best candidate, whereas here all those fits share the same passes over the data.
"""

from collections.abc import Sequence
from functools import partial
from itertools import batched
from math import isnan
from statistics import fmean
from typing import Any, NamedTuple

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from tallyfield.ml.stages import Booster
from tallyfield.session import concurrently, materialize
from tallyfield.sources.documents import read_document, write_document

CANDIDATES_FILE = "candidates.json"


class CandidateResult(NamedTuple):
    """A candidate's settings by parameter name, one metric per evaluator (None if undefined), and its fitted model."""

    settings: dict[str, Any]
    metrics: list[float | None]
    model: PipelineModel


class HoldoutSearchModel(Model, MLReadable, MLWritable):
    """Holds every candidate of a search and transforms with the best one.

    Each is saved as a complete ``PipelineModel`` in ``candidates/<index>``, and ``candidates.json`` records the best.
    """

    def __init__(self, candidates: Sequence[CandidateResult], best: int):
        super().__init__()
        self.tried, self.best = list(candidates), best

    @property
    def bestModel(self) -> PipelineModel:
        """The best candidate's model, named to match Spark's validators."""
        return self.tried[self.best].model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.bestModel.transform(dataset)

    def to_document(self) -> dict[str, Any]:
        """Return each candidate's settings and metrics, and the index of the best candidate."""
        summaries = [
            {"settings": candidate.settings, "metrics": candidate.metrics}
            for candidate in self.tried
        ]
        return {"best": self.best, "candidates": summaries}

    def write(self) -> MLWriter:
        """Return the writer used by ``save``."""
        return _SearchModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the reader used by ``load``."""
        return _SearchModelReader()


class _SearchModelWriter(MLWriter):
    def __init__(self, search_model: HoldoutSearchModel):
        super().__init__()
        self.search = search_model

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        candidates = self.search.tried
        save_tasks = [
            partial(candidate.model.save, f"{path}/candidates/{index}")
            for index, candidate in enumerate(candidates)
        ]
        concurrently(
            spark,
            [
                *save_tasks,
                partial(DefaultParamsWriter.saveMetadata, self.search, path, spark),
            ],
        )
        write_document(spark, f"{path}/{CANDIDATES_FILE}", self.search.to_document())


class _SearchModelReader(MLReader):
    def load(self, path: str) -> HoldoutSearchModel:
        document = read_document(self.sparkSession, f"{path}/{CANDIDATES_FILE}")
        summaries = document["candidates"]
        load_tasks = (
            partial(PipelineModel.load, f"{path}/candidates/{index}")
            for index in range(len(summaries))
        )
        models = concurrently(self.sparkSession, load_tasks)
        return HoldoutSearchModel(
            [
                CandidateResult(**summary, model=model)
                for summary, model in zip(summaries, models)
            ],
            document["best"],
        )


class _BaseSearch(Estimator):
    def __init__(
        self, grid: Sequence[dict[Param, Any]], evaluators: Sequence[Evaluator]
    ):
        super().__init__()
        self.grid = list(grid)
        self.evaluators = list(evaluators)

    def _check(self, stages: Sequence[Estimator | Transformer]) -> None:
        tuned_uids = {param.parent for param_map in self.grid for param in param_map}
        if not (self.grid and self.evaluators) or tuned_uids.difference(
            stage.uid for stage in stages
        ):
            raise ValueError(
                "a search needs an evaluator and a grid over parameters of its own stages"
            )

    def _rank(self, metrics: Sequence[float | None]) -> list[tuple[bool, float]]:
        signs = (
            -1 if evaluator.isLargerBetter() else 1 for evaluator in self.evaluators
        )
        return [
            (value is None, sign * (value or 0)) for sign, value in zip(signs, metrics)
        ]

    def _ranked(
        self, models: Sequence[PipelineModel], metric_values: Sequence[float | None]
    ) -> HoldoutSearchModel:
        """Build the search model from ``metric_values``, a flat list ordered by candidate and then by evaluator."""
        candidates = [
            CandidateResult(
                {param.name: value for param, value in param_map.items()},
                list(metrics),
                model,
            )
            for param_map, metrics, model in zip(
                self.grid,
                batched(metric_values, len(self.evaluators)),
                models,
                strict=True,
            )
        ]
        return HoldoutSearchModel(
            candidates,
            min(
                range(len(candidates)),
                key=lambda index: self._rank(candidates[index].metrics),
            ),
        )


class HoldoutSearch(_BaseSearch):
    """Fits ``pipeline`` on the ``training`` rows for each param map in ``grid`` and evaluates it on ``validation`` rows.

    Both are SQL predicates on the input. Candidates are ranked by the first evaluator, with the others as tie-breakers.
    Undefined metrics rank last, and any remaining tie goes to the earlier candidate.
    """

    def __init__(
        self,
        pipeline: Pipeline,
        grid: Sequence[dict[Param, Any]],
        evaluators: Sequence[Evaluator],
        training: str,
        validation: str,
    ):
        super().__init__(grid, evaluators)
        self.pipeline = pipeline
        self.training = training
        self.validation = validation

    def _n_shared(self) -> int:
        """Count the leading stages that are identical for all candidates."""
        stage_uids = [stage.uid for stage in self.pipeline.getStages()]
        return min(
            (
                stage_uids.index(param.parent)
                for param_map in self.grid
                for param in param_map
            ),
            default=len(stage_uids),
        )

    def _fit_varied(
        self, stages: Sequence[Estimator | Transformer], train_df: DataFrame
    ) -> list[PipelineModel]:
        """Fit ``stages`` per candidate. The first stage gets the whole grid so that it can share work across them."""
        spark = train_df.sparkSession
        stages_by_candidate = [list(stages) for _ in self.grid]
        if stages and isinstance(stages[0], Estimator):
            model_iter = stages[0].fitMultiple(train_df, self.grid)
            for index, model in concurrently(
                spark, [partial(next, model_iter)] * len(self.grid)
            ):
                stages_by_candidate[index][0] = model
        pipelines = (
            Pipeline(stages=candidate_stages)
            for candidate_stages in stages_by_candidate
        )
        return concurrently(
            spark,
            [
                partial(pipeline.fit, train_df, param_map)
                for pipeline, param_map in zip(pipelines, self.grid)
            ],
        )

    def _fit(self, dataset: DataFrame) -> HoldoutSearchModel:
        self._check(self.pipeline.getStages())
        spark = dataset.sparkSession
        stages = self.pipeline.getStages()
        n_shared = self._n_shared()
        shared_model = Pipeline(stages=stages[:n_shared]).fit(
            dataset.where(self.training)
        )
        splits = (
            shared_model.transform(dataset.where(predicate))
            for predicate in (self.training, self.validation)
        )
        train_df, validation_df = concurrently(
            spark, [partial(materialize, df) for df in splits]
        )

        models = self._fit_varied(stages[n_shared:], train_df)
        eval_tasks = [
            partial(evaluator.evaluate, model.transform(validation_df))
            for model in models
            for evaluator in self.evaluators
        ]
        metric_values = [
            None if isnan(value) else value for value in concurrently(spark, eval_tasks)
        ]
        return self._ranked(
            [PipelineModel([*shared_model.stages, *model.stages]) for model in models],
            metric_values,
        )


class CrossValidationSearch(_BaseSearch):
    """Cross-validates ``booster`` for each param map in ``grid`` and returns each candidate fitted on all rows.

    ``fold`` is a SQL expression from 0 to ``n_folds - 1``; rows where it is null or out of range are always trained on.
    Each metric is averaged over the folds where it is defined. The best candidate is chosen as in :class:`HoldoutSearch`.
    """

    def __init__(
        self,
        booster: Booster,
        grid: Sequence[dict[Param, Any]],
        evaluators: Sequence[Evaluator],
        fold: str,
        n_folds: int,
    ):
        super().__init__(grid, evaluators)
        self.booster, self.n_folds = booster, n_folds
        self.fold = f"IF(({fold}) BETWEEN 0 AND {n_folds - 1}, int({fold}), {n_folds})"

    def _fit(self, dataset: DataFrame) -> HoldoutSearchModel:
        self._check([self.booster])
        train_df = materialize(dataset.where(self.booster["trainingRows"]))
        models_by_candidate = self.booster.fitFolds(
            train_df, self.grid, self.fold, self.n_folds
        )
        eval_tasks = [
            partial(
                evaluator.evaluate,
                models[fold].transform(train_df.where(f"{self.fold} = {fold}")),
            )
            for models in models_by_candidate
            for evaluator in self.evaluators
            for fold in range(self.n_folds)
        ]
        fold_metrics = batched(
            concurrently(train_df.sparkSession, eval_tasks), self.n_folds
        )
        valid_metrics = (
            [value for value in values if not isnan(value)] for values in fold_metrics
        )
        mean_metrics = [fmean(values) if values else None for values in valid_metrics]
        return self._ranked(
            [PipelineModel([models[-1]]) for models in models_by_candidate],
            mean_metrics,
        )
