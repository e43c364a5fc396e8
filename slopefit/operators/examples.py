"""Training data validation, schema normalization and mini-batch assignment."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, IntegralType

from slopefit.errors import InvalidInputError, NoTrainingRowsError
from slopefit.functions.checks import is_finite
from slopefit.functions.hashing import DEFAULT_SEED, seeded_hash
from slopefit.functions.vectors import NO_FEATURES, OK, Features, declared_width
from slopefit.sources.tables import require_columns

# ML vectors wider than this stay sparse, and no moment matrix is built for wider rows.
MAX_DENSE_WIDTH = 512

HELD_OUT = -1

_INVALID_ROW_PREFIX = "invalid training row: "


@dataclass(frozen=True)
class ColumnRoles:
    """Input column configuration for training.

    Attributes:
        key: the column used to assign rows to mini-batches; defaults to the features and label.
        hash_key: whether to hash the key with `seed` before taking it modulo the batch count.
        held_out: a boolean column that marks validation rows.
    """

    features: str = "features"
    label: str = "label"
    weight: str | None = None
    key: str | None = None
    hash_key: bool = True
    seed: int = DEFAULT_SEED
    held_out: str | None = None


@dataclass(frozen=True)
class Batching:
    """A split into `count` disjoint mini-batches, of which a run uses the first `reach`."""

    count: int = 1
    reach: int = 1

    @property
    def parts(self) -> int:
        """The number of parts: one per used batch, one for the rest and one for held-out rows."""
        return self.reach + 2

    def part(self) -> Column:
        """Return each example's part ID, from `HELD_OUT` to `reach` inclusive."""
        batch_id = F.lit(0) if self.count == 1 else F.pmod("key", self.count)
        capped_batch_id = F.least(batch_id, F.lit(self.reach))
        return (
            F.when(F.col("held_out"), HELD_OUT).otherwise(capped_batch_id).cast("long")
        )


@dataclass(frozen=True)
class Examples:
    """Training examples with the schema `values, label, key, held_out`.

    Sparse data also has `indices`, and weighted data has `weight`. Reading an invalid row fails
    the job, so no separate validation pass is needed.
    """

    rows: DataFrame
    width: int
    holds_out: bool

    @classmethod
    def of(cls, df: DataFrame, roles: ColumnRoles = ColumnRoles()) -> "Examples":
        """Validate the column types of `df` and convert it to the training schema."""
        _validate_column_types(df, roles)
        features = Features.of(df, roles.features)
        width = _infer_width(df, roles.features, features)
        if features.indices is None or (
            features.dense is not None and width <= MAX_DENSE_WIDTH
        ):
            columns = {"values": features.dense}
        else:
            columns = {"values": features.values, "indices": features.positions(width)}
        key = _batch_key(roles, [*columns.values(), F.col(roles.label).cast("double")])
        columns |= {"label": _validated_label(features, width, roles), "key": key}
        columns["held_out"] = F.col(roles.held_out) if roles.held_out else F.lit(False)
        if roles.weight:
            columns["weight"] = F.col(roles.weight).cast("double")
            df = df.filter(~columns["weight"].eqNullSafe(0.0))
        examples_df = df.select(
            *(column.alias(name) for name, column in columns.items())
        )
        return cls(examples_df, width, holds_out=bool(roles.held_out))

    @property
    def sparse(self) -> bool:
        return "indices" in self.rows.columns

    @property
    def weight_col(self) -> str | None:
        return "weight" if "weight" in self.rows.columns else None

    def by_part(self, part: Column) -> DataFrame:
        """Return the rows with a `part` column in place of `key` and `held_out`."""
        return self.rows.withColumn("part", part).drop("key", "held_out")


@contextmanager
def refusing_invalid_rows() -> Iterator[None]:
    """Re-raise job failures caused by an invalid training row as `InvalidInputError`."""
    try:
        yield
    except PySparkException as error:
        reason = (error.getMessageParameters() or {}).get("errorMessage", "")
        if reason.startswith(_INVALID_ROW_PREFIX):
            raise InvalidInputError(reason) from None
        raise


def _validate_column_types(df: DataFrame, roles: ColumnRoles) -> None:
    require_columns(df, filter(None, [roles.label, roles.weight]))
    require_columns(
        df, filter(None, [roles.key]), DataType if roles.hash_key else IntegralType
    )
    require_columns(df, filter(None, [roles.held_out]), BooleanType)


def _infer_width(df: DataFrame, features_col: str, features: Features) -> int:
    """Infer the number of features from column metadata, falling back to the first row."""
    width = declared_width(df, features_col)
    if width is None:
        first_row = df.select(features.width).first()
        if first_row is None:
            raise NoTrainingRowsError("the training table is empty")
        width = first_row[0]
    if width is None or width < 1:
        raise InvalidInputError(_INVALID_ROW_PREFIX + NO_FEATURES)
    return width


def _batch_key(roles: ColumnRoles, fallback_cols: list[Column]) -> Column:
    if not roles.hash_key:
        return F.coalesce(F.col(roles.key).cast("long"), F.lit(0))
    return seeded_hash(*([roles.key] if roles.key else fallback_cols), seed=roles.seed)


def _validated_label(features: Features, width: int, roles: ColumnRoles) -> Column:
    label = F.col(roles.label).cast("double")
    valid = features.is_valid(width, label)
    reason = features.verdict(width, label)
    if roles.weight:
        valid &= is_finite(roles.weight) & (F.col(roles.weight) > 0)
        reason = F.coalesce(F.nullif(reason, F.lit(OK)), F.lit("bad_weight"))
    return F.when(valid, label).otherwise(
        F.raise_error(F.concat(F.lit(_INVALID_ROW_PREFIX), reason))
    )
