"""Model registry that stores numbered versions and tracks the published one."""

import logging
from uuid import uuid4

from pyspark.sql import SparkSession

from slopefit.errors import NoUsableModelError
from slopefit.ml.model import GradientDescentRegressionModel
from slopefit.sources.journal import Journal

_log = logging.getLogger(__name__)


class ModelRegistry:
    """File-based model registry that supports a single writer and concurrent readers.

    A version is assigned only after the model is fully saved, and versions are immutable.
    To roll back, republish an earlier version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._versions = Journal(spark, f"{path}/versions")
        self._releases = Journal(spark, f"{path}/releases")

    def register(self, model: GradientDescentRegressionModel, **details) -> int:
        """Save a model with metadata such as its test error, and return its version."""
        model_dir = f"models/{uuid4().hex}"
        model.write().session(self._spark).save(f"{self._path}/{model_dir}")
        return self._versions.append({"folder": model_dir, "details": details})

    def publish(self, version: int) -> None:
        """Set the version used for scoring."""
        self._record(version)
        self._releases.append({"version": version})
        _log.info("published version %d in %s", version, self._path)

    def published_version(self) -> int | None:
        """Return the currently published version, or None if there is none."""
        return (self._releases.latest() or {}).get("version")

    def details(self, version: int) -> dict:
        """Return the metadata registered with a version."""
        return self._record(version)["details"]

    def load(self, version: int | None = None) -> GradientDescentRegressionModel:
        """Load a model version, defaulting to the published one."""
        version = version or self.published_version()
        if version is None:
            raise NoUsableModelError(f"no model has been published in {self._path}")
        reader = GradientDescentRegressionModel.read().session(self._spark)
        return reader.load(f"{self._path}/{self._record(version)['folder']}")

    def _record(self, version: int) -> dict:
        if (record := self._versions.get(version)) is None:
            raise NoUsableModelError(f"there is no version {version} in {self._path}")
        return record
