"""Assemble numeric columns into a feature vector."""

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopefit.functions.checks import all_finite
from slopefit.functions.vectors import width_metadata
from slopefit.ml.params import with_accessors
from slopefit.ml.persistence import SavedAsParams
from slopefit.sources.tables import require_columns, require_new_column


@with_accessors
class FeatureAssembler(Transformer, HasInputCols, HasOutputCol, SavedAsParams):
    """Assembles `inputCols` into a dense ML vector, or null if any is null, NaN or infinite.

    `VectorAssembler` can only fail on such a row, drop it or propagate NaN. A null vector preserves
    the row and yields a null prediction.
    """

    def __init__(self, **params):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.getInputCols())
        require_new_column(dataset, self.getOutputCol())
        values = [F.col(name).cast("double") for name in self.getInputCols()]
        vector = F.when(all_finite(values), array_to_vector(F.array(*values)))
        name = self.getOutputCol()
        return dataset.withColumn(name, vector).withMetadata(
            name, width_metadata(len(values))
        )
