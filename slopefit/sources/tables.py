"""Input table schemas, and helpers to read, validate and create DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, NumericType, StructType

from slopefit.errors import InvalidInputError

SCHEMAS = {
    "observations": (
        "obs_id bigint, source_id bigint, observed_at timestamp, received_at timestamp, "
        "x0 double, x1 double, x2 double, label double, weight double"
    ),
    "sources": "source_id bigint, source_name string, kind string",
    "wide_samples": "sample_id bigint, features array<float>, label double",
    "sparse_samples": (
        "sample_id bigint, features struct<width: int, indices: array<int>, vals: array<double>>, "
        "label double"
    ),
    "matrix_lines": "line_id bigint, file_name string, line_no bigint, raw_text string",
    "score_requests": (
        "request_id bigint, source_id bigint, pinned_model_id bigint, requested_at timestamp, "
        "x0 double, x1 double, x2 double"
    ),
    "outcomes": "outcome_id bigint, request_id bigint, reported_at timestamp, label double",
    "saved_models": (
        "model_id bigint, model_name string, released_at timestamp, "
        "coefficients array<double>, intercept double"
    ),
    "param_maps": (
        "trial_id bigint, step_size double, max_iter int, num_batches int, fit_intercept boolean"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, applying its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def require_columns(
    df: DataFrame, names: Iterable[str], expected_type: type[DataType] = NumericType
) -> None:
    """Raise a single error listing every column that is missing or has the wrong type."""
    errors = []
    for name in names:
        if name not in df.columns:
            errors.append(f"column {name!r} is missing")
        elif not isinstance(actual_type := df.schema[name].dataType, expected_type):
            errors.append(
                f"column {name!r} is {actual_type.simpleString()}, not {expected_type.typeName()}"
            )
    if errors:
        raise InvalidInputError("; ".join(errors))


def require_new_column(df: DataFrame, name: str) -> None:
    """Raise if the output column already exists. Names are case-insensitive, as in Spark."""
    if name.lower() in map(str.lower, df.columns):
        raise InvalidInputError(f"output column {name!r} already exists")


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
