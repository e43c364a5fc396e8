"""The fitted linear regression model."""

from collections.abc import Iterable

from pyspark.ml import PredictionModel
from pyspark.ml.linalg import DenseVector, Vector
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopefit.errors import InvalidInputError
from slopefit.functions.vectors import Features, declared_width
from slopefit.ml.params import RegressionParams, param, with_accessors
from slopefit.ml.persistence import SavedAsParams
from slopefit.ml.summaries import RegressionSummary, TrainingSummary
from slopefit.sources.tables import require_columns, require_new_column


@with_accessors
class GradientDescentRegressionModel(PredictionModel, RegressionParams, SavedAsParams):
    """Predicts coefficients · features + intercept on batch and streaming DataFrames.

    Scoring is a projection that needs no shuffle and, up to 65,536 features, no Python workers.
    Missing or non-finite features yield a null prediction. A vector of the wrong size raises an
    error unless `handleInvalid` is `keep`. An existing prediction column always raises an error.
    """

    fittedTerms = param(
        "fittedTerms", "the coefficients and then the intercept.", TypeConverters.toList
    )
    modelId = param(
        "modelId", "the id under which predictions are filed.", TypeConverters.toInt
    )
    selectedFeatures = param(
        "selectedFeatures",
        "the indices of the only features that were fitted, in the order of their selection.",
        TypeConverters.toListInt,
    )

    def __init__(self, summary: TrainingSummary | None = None):
        super().__init__()
        self._summary = summary

    @classmethod
    def of(
        cls,
        coefficients: Iterable[float],
        intercept: float = 0.0,
        summary: TrainingSummary | None = None,
        **params,
    ) -> "GradientDescentRegressionModel":
        """Create a model from the given coefficients and intercept."""
        terms = [*map(float, coefficients), float(intercept)]
        return cls(summary)._set(fittedTerms=terms, **params)

    @property
    def terms(self) -> list[float]:
        """The coefficients followed by the intercept."""
        return list(self.getOrDefault(self.fittedTerms))

    @property
    def coefficients(self) -> DenseVector:
        """One weight per feature, on the original feature scale."""
        return DenseVector(self.terms[:-1])

    @property
    def intercept(self) -> float:
        return self.terms[-1]

    @property
    def numFeatures(self) -> int:
        return len(self.terms) - 1

    @property
    def hasSummary(self) -> bool:
        return self._summary is not None

    @property
    def summary(self) -> TrainingSummary:
        """The training summary. As in Spark ML, it is only available on a newly fitted model."""
        if self._summary is None:
            raise RuntimeError(
                "this model was loaded or built, so it has no training summary"
            )
        return self._summary

    def evaluate(self, dataset: DataFrame) -> RegressionSummary:
        """Compute regression metrics on a labeled dataset in a single pass."""
        require_columns(dataset, [self.getLabelCol()])
        predictions = self.transform(dataset.drop(self.getPredictionCol()))
        return RegressionSummary.of(predictions, self.settings(), self.numFeatures)

    def predict(self, value: Vector | Iterable[float]) -> float:
        """Predict the label for a single feature vector."""
        vector = value if isinstance(value, Vector) else DenseVector(list(value))
        self._require_width(len(vector))
        return float(vector.dot(self.coefficients)) + self.intercept

    def _width_error(self) -> str:
        return f"the model takes {self.numFeatures} features, but got "

    def _require_width(self, num_features: int | None) -> None:
        if num_features not in (None, self.numFeatures):
            raise InvalidInputError(f"{self._width_error()}{num_features}")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        self.validate()
        require_new_column(dataset, self.getPredictionCol())
        *weights, intercept = self.terms
        features = Features.of(dataset, self.getFeaturesCol())
        prediction = F.when(
            features.is_valid(len(weights)), features.dot(weights) + intercept
        )
        if self.getHandleInvalid() == "error":
            self._require_width(declared_width(dataset, self.getFeaturesCol()))
            message = F.concat(
                F.lit(self._width_error()), features.width.cast("string")
            )
            prediction = prediction.when(
                features.width != len(weights), F.raise_error(message)
            )
        return dataset.withColumn(self.getPredictionCol(), prediction)

    def __repr__(self) -> str:
        return f"GradientDescentRegressionModel: uid={self.uid}, numFeatures={self.numFeatures}"
