"""Linear regression on large tables by distributed gradient descent, for PySpark."""

from slopefit.ml.estimator import GradientDescentRegression
from slopefit.ml.features import FeatureAssembler
from slopefit.ml.imputer import MeanImputer, MeanImputerModel
from slopefit.ml.model import GradientDescentRegressionModel
from slopefit.ml.offsets import CategoryOffsetModel, CategoryOffsetRegression
from slopefit.ml.registry import ModelRegistry
from slopefit.ml.summaries import RegressionSummary, TrainingSummary
from slopefit.operators.evaluation import evaluate
from slopefit.sources.stored_table import StoredTable
from slopefit.sources.synthetic import random_matrix, with_linear_label

__all__ = [
    "CategoryOffsetModel",
    "CategoryOffsetRegression",
    "FeatureAssembler",
    "GradientDescentRegression",
    "GradientDescentRegressionModel",
    "MeanImputer",
    "MeanImputerModel",
    "ModelRegistry",
    "RegressionSummary",
    "StoredTable",
    "TrainingSummary",
    "evaluate",
    "random_matrix",
    "with_linear_label",
]
