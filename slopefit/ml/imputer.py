"""Mean imputation for missing feature values."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopefit.errors import NoTrainingRowsError
from slopefit.functions.checks import is_finite
from slopefit.ml.params import param, with_accessors
from slopefit.ml.persistence import SavedAsParams
from slopefit.sources.tables import require_columns, require_new_column


class _ImputerParams(HasInputCols):
    countCol = param(
        "countCol",
        "the output column that counts a row's filled values.",
        TypeConverters.toString,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(countCol="n_filled")
        self._set(**params)


@with_accessors
class MeanImputer(_ImputerParams, Estimator, SavedAsParams):
    """Computes the mean of the finite values in each of `inputCols`.

    Spark's built-in `Imputer` treats infinities as valid values, which corrupts the mean.
    """

    def _fit(self, dataset: DataFrame) -> "MeanImputerModel":
        input_cols = self.getInputCols()
        require_columns(dataset, input_cols)
        finite_values = [F.when(is_finite(name), F.col(name)) for name in input_cols]
        # Clamp to [min, max] so that rounding error can't add a second value to a constant column.
        clamped_means = [
            F.least(F.greatest(F.avg(x), F.min(x)), F.max(x)) for x in finite_values
        ]
        means = dataset.agg(*clamped_means).first()
        if empty_cols := [
            name for name, mean in zip(input_cols, means) if mean is None
        ]:
            raise NoTrainingRowsError(
                f"there is no finite value in {', '.join(empty_cols)}"
            )
        return self._copyValues(MeanImputerModel(fillValues=list(means)))


@with_accessors
class MeanImputerModel(_ImputerParams, Model, SavedAsParams):
    """Imputes null, NaN and infinite values of `inputCols` in place, and counts them per row."""

    fillValues = param(
        "fillValues", "one value per input column.", TypeConverters.toListFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_cols = self.getInputCols()
        require_columns(dataset, input_cols)
        require_new_column(dataset, self.getCountCol())
        imputed_cols = {
            name: F.when(is_finite(name), F.col(name)).otherwise(fill_value)
            for name, fill_value in zip(input_cols, self.getFillValues(), strict=True)
        }
        missing_count = sum((~is_finite(name)).cast("int") for name in input_cols)
        return dataset.withColumns(imputed_cols | {self.getCountCol(): missing_count})
