"""Stage persistence in Spark ML's standard layout, compatible with its readers and pipelines."""

import json
import logging
import time

from pyspark.ml.param import Params
from pyspark.ml.util import DefaultParamsReadable, MLWritable, MLWriter

from slopefit.sources.files import SharedPath

_log = logging.getLogger(__name__)

_METADATA = "metadata/part-00000"


class ParamsWriter(MLWriter):
    """Writes a stage's metadata file atomically, without running a Spark job."""

    def __init__(self, stage: Params):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        stage = self.stage
        stage_cls = type(self.stage)
        param_items = stage.extractParamMap().items()
        metadata = {
            "class": f"{stage_cls.__module__}.{stage_cls.__name__}",
            "timestamp": round(time.time() * 1000),
            "sparkVersion": self.sparkSession.version,
            "uid": stage.uid,
            "paramMap": {p.name: value for p, value in param_items if stage.isSet(p)},
            "defaultParamMap": {
                p.name: value for p, value in param_items if not stage.isSet(p)
            },
        }
        SharedPath(self.sparkSession, f"{path}/{_METADATA}").create_text(
            json.dumps(metadata)
        )
        _log.info("saved %s to %s", stage.uid, path)

    def saveOnce(self, path: str) -> None:
        """Save the stage unless a complete save already exists. Completes an interrupted save."""
        if not SharedPath(self.sparkSession, f"{path}/{_METADATA}").exists():
            self.saveImpl(path)


class SavedAsParams(DefaultParamsReadable, MLWritable):
    """Provides `save` and `load` for stages whose only state is their parameters."""

    def write(self) -> ParamsWriter:
        return ParamsWriter(self)
