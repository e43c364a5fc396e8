"""Regression with shared slopes and one offset per category."""

import math

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopefit.errors import NoTrainingRowsError
from slopefit.functions.vectors import linear_prediction, weighted_sum
from slopefit.ml.estimator import GradientDescentRegression
from slopefit.ml.params import param, with_accessors
from slopefit.ml.persistence import ParamsWriter, SavedAsParams
from slopefit.operators.joins import lookup_join
from slopefit.operators.moment_tables import column_moments, total_moments
from slopefit.sources.files import materialize
from slopefit.sources.tables import require_columns, require_new_column


class _OffsetParams(HasInputCols, HasLabelCol, HasPredictionCol):
    categoryCol = param(
        "categoryCol",
        "the column whose values each get an offset.",
        TypeConverters.toString,
    )


@with_accessors
class CategoryOffsetRegression(Estimator, _OffsetParams, SavedAsParams):
    """Fits `label ~ dot(slopes, inputCols) + offset[category]` by minimising squared error.

    For any slopes, the optimal offset of a category is its mean residual. Gradient descent
    therefore fits only the slopes, on data centred within each category. Offsets are stored in a
    DataFrame, so there is no limit on the number of categories.
    """

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "CategoryOffsetModel":
        columns = [*self.getInputCols(), self.getLabelCol()]
        require_columns(dataset, columns)
        # Aggregates skip nulls. Convert them to NaN so they reach the moments and fail validation.
        exprs = {
            name: F.coalesce(F.col(name).cast("double"), F.lit(math.nan))
            for name in columns
        }
        filled_df = dataset.withColumns(exprs)
        return self.fitMoments(
            column_moments(filled_df, columns, [self.getCategoryCol()])
        )

    def fitMoments(self, moments_df: DataFrame) -> "CategoryOffsetModel":
        """Fit on a moment table with one row per category."""
        moments_df = materialize(moments_df, "category-moments")
        num_cols = len(self.getInputCols()) + 1

        zeros = F.array_repeat(F.lit(0.0), num_cols)
        spans = F.zip_with("high", "low", lambda high, low: high - low)
        pooled = total_moments(
            moments_df.withColumns({"mean": zeros, "low": zeros, "high": spans})
        )
        if pooled is None:
            raise NoTrainingRowsError("there are no rows to train on")
        slopes = GradientDescentRegression.converging().fitMoments(pooled).terms[:-1]

        *feature_means, label_mean = (F.get("mean", index) for index in range(num_cols))
        offset = (label_mean - weighted_sum(feature_means, slopes)).alias("offset")
        model = CategoryOffsetModel(
            moments_df.select(self.getCategoryCol(), offset, "n")
        )
        return self._copyValues(model.setSlopes(slopes))


@with_accessors
class CategoryOffsetModel(Model, _OffsetParams, MLReadable, MLWritable):
    """Linear model with shared slopes and per-category offsets.

    The `offsets` DataFrame holds each category's `offset` and training row count `n`.
    A null or unseen category gives a null prediction.
    """

    slopes = param(
        "slopes", "one coefficient per input column.", TypeConverters.toListFloat
    )

    def __init__(self, offsets: DataFrame | None = None):
        super().__init__()
        self.offsets = offsets

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_new_column(dataset, self.getPredictionCol())
        category_col = self.getCategoryCol()
        offsets_df = self.offsets.select(category_col, F.col("offset").alias("_offset"))
        prediction = linear_prediction(
            self.getInputCols(), self.getSlopes(), F.col("_offset")
        )
        joined_df = lookup_join(dataset, offsets_df, category_col)
        return joined_df.withColumn(self.getPredictionCol(), prediction).drop("_offset")

    def write(self) -> MLWriter:
        return _OffsetModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _OffsetModelReader(cls)


class _OffsetModelWriter(ParamsWriter):
    def saveImpl(self, path: str) -> None:
        # Write the metadata last so that a partially saved model can't be loaded.
        self.stage.offsets.write.parquet(f"{path}/data")
        super().saveImpl(path)


class _OffsetModelReader(DefaultParamsReader):
    def load(self, path: str) -> CategoryOffsetModel:
        model = super().load(path)
        model.offsets = self.sparkSession.read.parquet(f"{path}/data")
        return model
