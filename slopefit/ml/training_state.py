"""Checkpointing of training progress, so that another process can resume the run."""

import numpy as np
from pyspark.sql import SparkSession

from slopefit.errors import StateMismatchError
from slopefit.operators.descent import Progress
from slopefit.operators.scaling import Profile
from slopefit.sources.journal import Journal

# These parameters don't affect the updates, so they may change when a run is resumed.
_IGNORED_PARAMS = {
    "statePath",
    "stateInterval",
    "solver",
    "predictionCol",
    "handleInvalid",
}


class TrainingState:
    """Checkpoint store for one run, tied to its parameters and a fingerprint of its data."""

    def __init__(self, spark: SparkSession, settings: dict, profile: Profile):
        self._journal = Journal(spark, settings["statePath"])
        self._interval = settings["stateInterval"]
        self._settings = {
            name: settings[name] for name in settings if name not in _IGNORED_PARAMS
        }
        self._data = {"n": int(profile.n), "mean_square": profile.mean_square.tolist()}

    def restore(self) -> Progress | None:
        """Load the latest complete checkpoint, if any. Raise if its parameters or data differ."""
        record = self._journal.latest()
        if record is None:
            return None
        saved = record["settings"]
        if changed := [
            name for name, value in self._settings.items() if saved.get(name) != value
        ]:
            raise StateMismatchError(
                f"the state was saved with other values of {', '.join(changed)}"
            )
        if not self._is_same_data(record["data"]):
            raise StateMismatchError("the state was saved for other training rows")
        return Progress.from_record(record["progress"])

    def save(self, progress: Progress) -> None:
        """Write a checkpoint every `stateInterval` steps and when training stops."""
        if progress.stop_reason or progress.steps % self._interval == 0:
            self._journal.append(
                {
                    "settings": self._settings,
                    "data": self._data,
                    "progress": progress.to_record(),
                }
            )

    def _is_same_data(self, fingerprint: dict) -> bool:
        current = self._data["mean_square"]
        saved = fingerprint["mean_square"]
        same_shape = fingerprint["n"] == self._data["n"] and len(current) == len(saved)
        return same_shape and np.allclose(current, saved, rtol=1e-9, atol=0.0)
