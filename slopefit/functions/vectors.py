"""Validation and dot products for the three supported feature column formats.

Features may be a numeric array, a Spark ML vector (dense, sparse or mixed), or a sparse
`struct<width, indices, vals>` with ascending zero-based indices.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, NumericType, StructType

from slopefit.errors import InvalidInputError
from slopefit.functions.checks import all_finite, elements_finite, is_finite

OK = "ok"
NO_FEATURES = "no_features"
WRONG_WIDTH = "wrong_width"
BAD_INDICES = "bad_indices"
BAD_FEATURE = "bad_feature"
BAD_LABEL = "bad_label"

# Dot products are unrolled up to this width, which is several times faster than higher-order
# functions. Wider ones would exceed the JVM's method size limit for compilation.
MAX_UNROLLED_WIDTH = 32

# Weights are inlined in the query plan up to this width. Larger literals would slow down planning.
MAX_LITERAL_WIDTH = 1 << 16


def width_metadata(width: int) -> dict:
    """Build column metadata that gives Spark ML stages the vector width without reading a row."""
    return {"ml_attr": {"num_attrs": width}}


def declared_width(df: DataFrame, col_name: str) -> int | None:
    """Return the vector width from a column's metadata, or None if absent."""
    return df.schema[col_name].metadata.get("ml_attr", {}).get("num_attrs")


def feature_names(width: int) -> list[str]:
    """Return the default scalar feature column names: `x0`, `x1`, ..."""
    return [f"x{index}" for index in range(width)]


def feature_array(columns: Sequence[str], output_col: str = "features") -> Column:
    """Assemble numeric columns into an array of doubles, the cheapest format to train on."""
    values = [F.col(column).cast("double") for column in columns]
    return F.array(*values).alias(output_col, metadata=width_metadata(len(values)))


def weighted_sum(
    values: Iterable[Column | str], weights: Iterable[Column | float]
) -> Column:
    """Compute the weighted sum of the values, accumulating from left to right."""
    columns = (F.col(value) if isinstance(value, str) else value for value in values)
    return reduce(
        add, (value * weight for value, weight in zip(columns, weights, strict=True))
    )


def linear_prediction(
    columns: Sequence[str],
    weights: Iterable[Column | float],
    intercept: Column | float = 0.0,
) -> Column:
    """Apply a linear model to scalar columns, returning null if any feature is not finite."""
    return F.when(all_finite(columns), weighted_sum(columns, weights) + intercept)


def _array_literal(values: Sequence[float]) -> Column:
    """Build a large array literal, sent to the JVM as one string and parsed once at plan time."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<double>")


def _array_sum(array: Column) -> Column:
    return F.aggregate(array, F.lit(0.0), lambda acc, x: acc + x)


@dataclass(frozen=True)
class Features:
    """Format-independent view of a feature column.

    Attributes:
        width: the vector length; null for a missing vector.
        values: the stored values.
        indices: indices of the stored values; None for arrays, and null for dense ML vectors.
        dense: the dense representation, including zeros; None for the sparse struct.
    """

    width: Column
    values: Column
    indices: Column | None
    dense: Column | None

    @classmethod
    def of(cls, df: DataFrame, col_name: str = "features") -> "Features":
        """Build a view of a feature column, inferring its format from the schema."""
        if col_name not in df.columns:
            raise InvalidInputError(f"column {col_name!r} is missing")
        column = F.col(col_name)
        data_type = df.schema[col_name].dataType
        if isinstance(data_type, VectorUDT):
            vector_struct = F.unwrap_udt(column)
            width = F.coalesce(
                vector_struct["size"], F.array_size(vector_struct["values"])
            )
            return cls(
                width,
                vector_struct["values"],
                vector_struct["indices"],
                vector_to_array(column),
            )
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            # Don't upcast floats until multiplication, to halve the data transferred and cached.
            values = (
                column
                if data_type.elementType == FloatType()
                else column.cast("array<double>")
            )
            return cls(F.array_size(values), values, None, values)
        if isinstance(data_type, StructType) and {"width", "indices", "vals"} <= set(
            data_type.names
        ):
            values = column["vals"].cast("array<double>")
            indices = column["indices"]
            width = F.when(values.isNotNull() & indices.isNotNull(), column["width"])
            return cls(width, values, indices, None)
        raise InvalidInputError(
            f"column {col_name!r} must be a vector, a numeric array or a "
            f"struct<width, indices, vals>, not {data_type.simpleString()}"
        )

    def _faults(self, width: int, label: Column | str | None) -> dict[str, Column]:
        error_conditions = {
            NO_FEATURES: self.width.isNull(),
            WRONG_WIDTH: self.width != width,
        }
        if self.indices is not None:
            error_conditions[BAD_INDICES] = (
                self.indices.isNotNull() & ~self._indices_valid(width)
            )
        error_conditions[BAD_FEATURE] = ~elements_finite(self.values)
        if label is not None:
            error_conditions[BAD_LABEL] = ~is_finite(label)
        return error_conditions

    def _indices_valid(self, width: int) -> Column:
        num_indices = F.array_size(self.indices)
        is_ascending = self.indices == F.sort_array(F.array_distinct(self.indices))
        # Nulls sort first, so a null index in a sorted array makes this null.
        in_range = (F.get(self.indices, 0) >= 0) & (F.array_max(self.indices) < width)
        is_well_formed = (num_indices == 0) | (in_range & is_ascending).eqNullSafe(True)
        return (num_indices == F.array_size(self.values)) & is_well_formed

    def verdict(self, width: int, label: Column | str | None = None) -> Column:
        """Return a row's first validation error code, or `ok`. Check the label only if given."""
        error_conditions = self._faults(width, label).items()
        return F.coalesce(
            *(F.when(failed, code) for code, failed in error_conditions), F.lit(OK)
        )

    def is_valid(self, width: int, label: Column | str | None = None) -> Column:
        """Check whether a row passes validation. The result is never null."""
        return ~reduce(or_, self._faults(width, label).values())

    def positions(self, width: int) -> Column:
        """Return the index of each stored value, for both sparse and dense rows."""
        dense_indices = F.sequence(F.lit(0), F.lit(width - 1))
        return (
            dense_indices
            if self.indices is None
            else F.coalesce(self.indices, dense_indices)
        )

    def dot(self, weights: Sequence[float]) -> Column:
        """Compute the dot product with fixed weights. The result is undefined for invalid rows."""
        if len(weights) > MAX_LITERAL_WIDTH:
            return self._dot_by_blocks(np.array(weights))
        if self.indices is None:
            return self._dense_dot(weights)
        if self.dense is None:
            return self._sparse_dot(weights)
        is_dense = self.indices.isNull()
        return F.when(is_dense, self._dense_dot(weights)).otherwise(
            self._sparse_dot(weights)
        )

    def _dense_dot(self, weights: Sequence[float]) -> Column:
        if len(weights) <= MAX_UNROLLED_WIDTH:
            return weighted_sum(
                (F.get(self.values, i) for i in range(len(weights))), weights
            )
        return _array_sum(
            F.zip_with(self.values, _array_literal(weights), lambda x, w: x * w)
        )

    def _sparse_dot(self, weights: Sequence[float]) -> Column:
        weight_array = _array_literal(weights)
        return _array_sum(
            F.zip_with(
                self.values, self.indices, lambda x, i: x * F.get(weight_array, i)
            )
        )

    def _dot_by_blocks(self, weights: np.ndarray) -> Column:
        @F.arrow_udf("double")
        def dot(values: pa.Array, indices: pa.Array) -> pa.Array:
            products = (
                values.flatten().to_numpy() * weights[indices.flatten().to_numpy()]
            )
            row_sums = np.bincount(values.value_parent_indices(), products, len(values))
            return pa.array(row_sums, pa.float64())

        # Null out invalid inputs: Spark runs Python UDFs on every row, even if the result is unused.
        is_valid = self.is_valid(len(weights))
        return dot(
            F.when(is_valid, self.values),
            F.when(is_valid, self.positions(len(weights))),
        )
