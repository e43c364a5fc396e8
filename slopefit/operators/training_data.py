"""Two equivalent strategies for computing gradients over a training table.

`ScannedData` makes one distributed pass per gradient and supports any loss and feature count.
`ReducedData` makes a single pass that aggregates each mini-batch into its moments. It requires
squared-error loss and a moderate feature count, but never has to rescan the data.
"""

import math
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopefit.errors import InvalidInputError, NoTrainingRowsError
from slopefit.functions.vectors import feature_names
from slopefit.operators.blocks import (
    to_block,
    block_sums,
    map_packed,
    pack_blocks,
    row_weights,
)
from slopefit.operators.examples import (
    HELD_OUT,
    MAX_DENSE_WIDTH,
    Batching,
    Examples,
    refusing_invalid_rows,
)
from slopefit.operators.gradients import (
    LEADING_SUMS,
    Gradient,
    make_block_aggregator,
    column_sums,
)
from slopefit.operators.moment_tables import (
    block_moments,
    collect_moments,
    column_moments,
    moments_of_columns,
)
from slopefit.operators.moments import Moments
from slopefit.operators.scaling import Profile

# Up to this width, built-in aggregates outperform matrix blocks and fit in one codegen function.
MAX_COLUMN_WIDTH = 4

# Maximum number of values in the moments from one pass (16 MB).
MAX_MOMENT_SIZE = 1 << 21

# A variance computed from raw sums is rounding noise below this fraction of the mean square.
_RELATIVE_NOISE_TOLERANCE = 1e-13


class TrainingData(ABC):
    """The optimiser's interface to a training dataset.

    A `part` is a mini-batch index, `HELD_OUT`, or None for all training rows.

    Attributes:
        profile: the column statistics of the training rows.
        moments: the moments of the training rows; None if the rows are sparse or very wide.
        listed: for each feature, the number of training rows that store a value for it.
        quadratic: whether the loss is squared error.
    """

    profile: Profile
    moments: Moments | None
    listed: np.ndarray
    quadratic: bool

    @abstractmethod
    def gradient(self, terms: np.ndarray, part: int | None = None) -> Gradient | None:
        """Return the loss and its gradient over a part, or None if the part is empty."""

    @abstractmethod
    def curvature(self, direction: np.ndarray, part: int | None = None) -> float:
        """Return the mean squared change in a part's predictions per unit step in `direction`."""

    def _describe_by(self, moments: Moments | None) -> None:
        if moments is None:
            raise NoTrainingRowsError("there are no rows to train on")
        self.moments = moments
        self.profile = moments.profile()
        self.listed = np.full(moments.width, moments.n)


class ReducedData(TrainingData):
    """Computes squared-error gradients from the moments of each non-empty part."""

    quadratic = True

    def __init__(self, part_moments: dict[int, Moments]):
        training_moments = [
            part_moments[part] for part in sorted(part_moments) if part != HELD_OUT
        ]
        self._describe_by(Moments.merge(training_moments) if training_moments else None)
        self._parts = part_moments | {None: self.moments}

    def gradient(self, terms: np.ndarray, part: int | None = None) -> Gradient | None:
        return self._parts[part].gradient(terms) if part in self._parts else None

    def curvature(self, direction: np.ndarray, part: int | None = None) -> float:
        return self._parts[part].curvature(direction)


class ScannedData(TrainingData):
    """Computes each gradient with a pass over `cached_df`, the examples prepared by `scanning`."""

    def __init__(self, examples: Examples, cached_df: DataFrame, threshold: float):
        self.quadratic = threshold == math.inf
        self._width = examples.width
        self._threshold = threshold
        self._weight_col = examples.weight_col
        self._in_columns = _can_use_scalar_columns(examples)
        self._cached = cached_df
        self._training = cached_df.filter(F.col("part") != HELD_OUT)
        self._partitions = cached_df.rdd.getNumPartitions()
        # A robust loss accepts any finite label; label statistics then only fingerprint the data.
        profiling_df = (
            self._training if self.quadratic else _with_asinh_labels(self._training)
        )
        if examples.sparse or examples.width > MAX_DENSE_WIDTH:
            self.moments = None
            self.profile, self.listed = self._profile_columns(profiling_df)
        else:
            self._describe_by(_compute_global_moments(examples, profiling_df))

    def gradient(self, terms: np.ndarray, part: int | None = None) -> Gradient | None:
        return self._scan(terms, part, "label")

    def curvature(self, direction: np.ndarray, part: int | None = None) -> float:
        return 2 * self._scan(direction, part, label_col=None).loss

    def _scan(
        self, terms: np.ndarray, part: int | None, label_col: str | None
    ) -> Gradient | None:
        df = self._training if part is None else self._cached.filter(f"part = {part}")
        if self._in_columns:
            feature_cols = feature_names(self._width)
            sums_df = column_sums(
                df, feature_cols, terms, label_col, self._threshold, self._weight_col
            )
            return Gradient.from_sums(np.array(sums_df.first().sums, dtype=np.float64))
        aggregate_batch = make_block_aggregator(terms, label_col, self._threshold)
        sums = block_sums(
            df, aggregate_batch, LEADING_SUMS + len(terms), self._partitions
        )
        return Gradient.from_sums(sums)

    def _profile_columns(self, df: DataFrame) -> tuple[Profile, np.ndarray]:
        """Compute per-column statistics and stored-value counts, without cross products."""
        width = self._width

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            block = to_block(batch, width)
            weight = row_weights(batch)
            label = batch["label"].to_numpy()
            counts = [block.column_sums(np.ones(len(batch)), power=0), [len(batch)]]
            sums = [block.column_sums(weight), [weight @ label]]
            sum_squares = [block.column_sums(weight, power=2), [weight @ label**2]]
            return np.concatenate([[weight.sum()], *counts, *sums, *sum_squares])

        totals = block_sums(df, aggregate_batch, 1 + 3 * (width + 1), self._partitions)
        if not np.isfinite(totals).all():
            raise InvalidInputError("some values are too large to be squared")
        weight = totals[0]
        counts, sums, sum_squares = totals[1:].reshape(3, -1)
        if not weight:
            raise NoTrainingRowsError("there are no rows to train on")
        mean = sums / weight
        mean_square = sum_squares / weight
        variance = mean_square - mean**2
        variance[variance < _RELATIVE_NOISE_TOLERANCE * mean_square] = 0.0
        return Profile(int(counts[-1]), weight, mean, variance), counts[:-1].astype(
            np.int64
        )


@contextmanager
def scanning(
    examples: Examples, batching: Batching, threshold: float = math.inf
) -> Iterator[ScannedData]:
    """Cache the examples for repeated passes and unpersist them on exit.

    Lineage is preserved, so partitions lost to an executor failure are recomputed.
    """
    df = _prepare_rows(examples, batching.part())
    if batching.count > 1:
        # Spark prunes cached blocks by min/max statistics, so each step decodes only its own batch.
        df = df.sortWithinPartitions("part")
    if not _can_use_scalar_columns(examples):
        df = pack_blocks(df)
    try:
        with refusing_invalid_rows():
            data = ScannedData(examples, df.persist(), threshold)
        yield data
    finally:
        df.unpersist()


def can_reduce(examples: Examples, *batchings: Batching) -> bool:
    """Check whether one pass can compute the moments for these batchings within the size limit."""
    size = (
        math.prod(batching.parts for batching in batchings) * (examples.width + 1) ** 2
    )
    return (
        not examples.sparse
        and examples.width <= MAX_DENSE_WIDTH
        and size <= MAX_MOMENT_SIZE
    )


def moments_by_part(examples: Examples, batching: Batching) -> dict[int, Moments]:
    """Compute the moments of each non-empty part in a single pass."""
    return _reduce_in_single_pass(examples, [batching])[batching]


def reduce_batchings(
    examples: Examples, batchings: Iterable[Batching]
) -> Iterator[tuple[Batching, ReducedData]]:
    """Yield each batching with its reduced data, sharing passes where the size limit allows."""
    passes: list[list[Batching]] = []
    for batching in sorted(batchings, key=lambda batching: batching.parts):
        if passes and can_reduce(examples, *passes[-1], batching):
            passes[-1].append(batching)
        else:
            passes.append([batching])
    for pass_batchings in passes:
        for batching, part_moments in _reduce_in_single_pass(
            examples, pass_batchings
        ).items():
            yield batching, ReducedData(part_moments)


@refusing_invalid_rows()
def _reduce_in_single_pass(
    examples: Examples, batchings: Sequence[Batching]
) -> dict[Batching, dict[int, Moments]]:
    """Aggregate moments by each combination of parts, then roll them up for each batching.

    The group key is a mixed-radix integer with one digit per batching, so no row is duplicated.
    """
    if batchings == [Batching()] and not examples.holds_out:
        global_moments = _compute_global_moments(
            examples, _prepare_rows(examples, F.lit(0))
        )
        return {Batching(): {0: global_moments} if global_moments else {}}
    group_key = F.lit(0)
    for batching in batchings:
        group_key = group_key * batching.parts + (batching.part() - HELD_OUT)
    shape = [batching.parts for batching in batchings]
    df = _prepare_rows(examples, group_key)
    if _can_use_scalar_columns(examples):
        moments_df = column_moments(
            df, _scalar_columns(examples), ["part"], examples.weight_col
        )
    else:
        moments_df = block_moments(df, math.prod(shape))

    partials_by_batching = {batching: defaultdict(list) for batching in batchings}
    for group_id, moments in sorted(collect_moments(moments_df).items()):
        for batching, digit in zip(batchings, np.unravel_index(group_id, shape)):
            partials_by_batching[batching][int(digit) + HELD_OUT].append(moments)
    return {
        batching: {
            part: Moments.merge(partials) for part, partials in partials_by_part.items()
        }
        for batching, partials_by_part in partials_by_batching.items()
    }


def _can_use_scalar_columns(examples: Examples) -> bool:
    """Check whether the features can be processed as scalar columns, entirely within the JVM."""
    return not examples.sparse and examples.width <= MAX_COLUMN_WIDTH


def _scalar_columns(examples: Examples) -> list[str]:
    return [*feature_names(examples.width), "label"]


def _prepare_rows(examples: Examples, part: Column) -> DataFrame:
    """Add the `part` column and, where possible, expand the features into scalar columns."""
    df = examples.by_part(part)
    if not _can_use_scalar_columns(examples):
        return df
    feature_cols = feature_names(examples.width)
    feature_exprs = {
        name: F.get("values", i).cast("double") for i, name in enumerate(feature_cols)
    }
    return df.withColumns(feature_exprs).drop("values")


def _compute_global_moments(examples: Examples, df: DataFrame) -> Moments | None:
    """Compute moments over all prepared rows, ignoring `part` so that no hash table is needed."""
    if _can_use_scalar_columns(examples):
        return moments_of_columns(df, _scalar_columns(examples), examples.weight_col)
    return collect_moments(block_moments(df.withColumn("part", F.lit(0)))).get(0)


def _with_asinh_labels(df: DataFrame) -> DataFrame:
    """Apply asinh to the labels of prepared rows, packed or not, so squaring can't overflow."""
    if "packed" not in df.columns:
        return df.withColumn("label", F.asinh("label"))

    def transform_labels(block: pa.RecordBatch) -> pa.RecordBatch:
        labels = pa.array(np.arcsinh(block["label"].to_numpy()))
        return block.set_column(block.schema.get_field_index("label"), "label", labels)

    return map_packed(df, transform_labels)
