"""A file-based model registry with one subfolder per training cycle, numbered model versions and aliases."""

import logging
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyfield.modelling.count_model import CountModel
from tallyfield.modelling.table import TRAIN_OR_VALIDATION, ROW_KEY
from tallyfield.sources.documents import (
    exists,
    glob_paths,
    read_document,
    write_document,
)
from tallyfield.sources.parquet import write_table

log = logging.getLogger(__name__)

CHAMPION, CHALLENGER = "champion", "challenger"


class NoChampionError(LookupError):
    """Raised when scoring is requested but the registry has no champion version."""


class AliasChange(NamedTuple):
    """The result of an alias update: the previous version, if any, and the new version."""

    alias: str
    previous: int | None
    new: int


@dataclass(frozen=True)
class CycleFolder:
    """The output paths of the training run tagged ``cycle`` within a registry folder."""

    registry: str
    cycle: str

    def path(self, name: str) -> str:
        """Return the path of a file in this cycle's folder."""
        return f"{self.registry}/cycles/{self.cycle}/{name}"

    def model(self, family: str) -> str:
        """Return the folder that stores a model and its residuals."""
        return self.path(f"models/{family}")

    @property
    def feature_set(self) -> str:
        return self.path("feature_set.json")

    @property
    def baseline(self) -> str:
        return self.path("baseline")

    @property
    def predictions(self) -> str:
        return self.path("predictions")

    @property
    def report(self) -> str:
        return self.path("report.json")


@dataclass(frozen=True)
class Registry:
    """Manages the model versions and aliases in a registry folder. Concurrent writers are not supported.

    Versions are immutable. Each alias is stored in its own small JSON file, so updating one affects nothing else.
    """

    spark: SparkSession
    folder: str

    def next_version(self) -> int:
        """Return the next version number, starting at 1."""
        return len(glob_paths(self.spark, f"{self.folder}/versions/*.json")) + 1

    def record(
        self, version: int, cycle: str, family: str, score: float | None = None
    ) -> None:
        """Write the metadata that registers a cycle's saved ``family`` model as ``version``."""
        metadata = {
            "version": version,
            "cycle": cycle,
            "family": family,
            "score": score,
        }
        write_document(self.spark, f"{self.folder}/versions/{version}.json", metadata)

    def register(self, model: CountModel, df: DataFrame) -> int:
        """Save a model with its residuals and drift baseline on the modelling table ``df``, and return its version."""
        version = self.next_version()
        cycle_folder = CycleFolder(self.folder, f"version-{version}")
        model.save_with_residuals(df, cycle_folder.model(model.family))
        baseline_df = model.preprocessing.apply(df.where(TRAIN_OR_VALIDATION))
        write_table(
            baseline_df.select(*ROW_KEY, *model.predictor.features),
            cycle_folder.baseline,
        )
        self.record(version, cycle_folder.cycle, model.family)
        return version

    def resolve(self, alias: str) -> dict[str, Any] | None:
        """Return an alias's ``version``, ``cycle``, ``family``, ``score`` and ``earlier`` versions, or None if unset."""
        path = f"{self.folder}/{alias}.json"
        return read_document(self.spark, path) if exists(self.spark, path) else None

    def model_folder(self, metadata: dict[str, Any]) -> str:
        """Return the model folder of a resolved alias."""
        return CycleFolder(self.folder, metadata["cycle"]).model(metadata["family"])

    def point(self, alias: str, version: int) -> AliasChange:
        """Point an alias at a registered version. This operation is idempotent."""
        current = self.resolve(alias)
        if current is None:
            return self._move(alias, None, version, [])
        superseded = [current["version"]] if current["version"] != version else []
        return self._move(
            alias, current["version"], version, [*current["earlier"], *superseded]
        )

    def roll_back(self, alias: str) -> AliasChange:
        """Roll an alias back to its previous version."""
        current = self.resolve(alias)
        if not (current and current["earlier"]):
            raise LookupError(f"the {alias} of {self.folder} has no earlier version")
        return self._move(
            alias, current["version"], current["earlier"][-1], current["earlier"][:-1]
        )

    def _move(
        self,
        alias: str,
        previous_version: int | None,
        new_version: int,
        history: list[int],
    ) -> AliasChange:
        metadata = read_document(
            self.spark, f"{self.folder}/versions/{new_version}.json"
        )
        write_document(
            self.spark, f"{self.folder}/{alias}.json", metadata | {"earlier": history}
        )
        log.info(
            "the %s of %s moved from version %s to %s",
            alias,
            self.folder,
            previous_version,
            new_version,
        )
        return AliasChange(alias, previous_version, new_version)


def model_folder(spark: SparkSession, folder: str, alias: str = CHAMPION) -> str:
    """Resolve a registry alias to its model folder. If the alias is unset, treat ``folder`` as the model folder."""
    registry = Registry(spark, folder)
    metadata = registry.resolve(alias)
    return registry.model_folder(metadata) if metadata else folder
