"""Matrix views of Arrow record batches, and aggregation of per-block results over a DataFrame.

A block is only a unit of computation. Block size affects results only through rounding error.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

# Up to this many partial sums are collected directly to the driver, avoiding a shuffle.
MAX_UNSHUFFLED_SUMS = 1 << 20

_SUMS_SCHEMA = StructType().add("slot", IntegerType()).add("total", DoubleType())


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(lists), -1)


class DenseBlock:
    """Matrix view of a batch whose `values` column holds dense vectors."""

    def __init__(self, batch: pa.RecordBatch):
        self._matrix = to_matrix(batch["values"])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X @ weights`."""
        return self._matrix @ weights

    def column_sums(self, row_factors: np.ndarray, power: int = 1) -> np.ndarray:
        """Return `X.T @ row_factors`, with each stored entry of X first raised to `power`."""
        return row_factors @ (self._matrix if power == 1 else self._matrix**power)


class SparseBlock:
    """Sparse matrix view of a batch's `indices` and `values`. Cost scales with stored entries."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self._shape = (batch.num_rows, width)
        lengths = batch["values"].value_lengths().to_numpy()
        self._rows = np.repeat(np.arange(batch.num_rows), lengths)
        self._columns = batch["indices"].flatten().to_numpy()
        self._values = batch["values"].flatten().to_numpy()

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X @ weights`."""
        return np.bincount(
            self._rows, self._values * weights[self._columns], self._shape[0]
        )

    def column_sums(self, row_factors: np.ndarray, power: int = 1) -> np.ndarray:
        """Return `X.T @ row_factors`, with each stored entry of X first raised to `power`."""
        values = self._values if power == 1 else self._values**power
        return np.bincount(
            self._columns, values * row_factors[self._rows], self._shape[1]
        )


def to_block(batch: pa.RecordBatch, width: int) -> DenseBlock | SparseBlock:
    """Wrap a batch's features in a sparse or dense block, depending on its schema."""
    return (
        SparseBlock(batch, width)
        if "indices" in batch.column_names
        else DenseBlock(batch)
    )


def row_weights(batch: pa.RecordBatch) -> np.ndarray:
    """Return the `weight` column of a batch, or ones if the column is missing."""
    return (
        batch["weight"].to_numpy()
        if "weight" in batch.column_names
        else np.ones(len(batch))
    )


def split_by_part(batch: pa.RecordBatch) -> Iterator[tuple[int | str, pa.RecordBatch]]:
    """Yield each distinct `part` value with its rows. The column must not contain nulls."""
    encoded = batch["part"].dictionary_encode()
    parts = encoded.dictionary.to_pylist()
    codes = encoded.indices.to_numpy()
    sorted_batch = (
        batch.take(np.argsort(codes, kind="stable")) if len(parts) > 1 else batch
    )
    for part, (start, stop) in zip(parts, pairwise([0, *np.bincount(codes).cumsum()])):
        yield part, sorted_batch[start:stop]


def _serialize_block(part: int, block: pa.RecordBatch) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, block.schema) as writer:
        writer.write_batch(block)
    return pa.record_batch({"part": [part], "packed": [sink.getvalue().to_pybytes()]})


def pack_blocks(rows: DataFrame) -> DataFrame:
    """Serialize each block to Arrow IPC format, returning one `(part, packed)` row per block.

    Spark converts arrays to Arrow element by element. Packing incurs that cost once, so later
    passes over the cached blocks only copy bytes.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in split_by_part(batch):
                yield _serialize_block(part, block.drop_columns("part"))

    return rows.mapInArrow(pack_partition, "part bigint, packed binary")


def map_packed(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Deserialize each packed block, apply `func` and serialize the result."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                _serialize_block,
                batch["part"].to_pylist(),
                map(func, unpack_blocks(batch)),
            )

    return rows.mapInArrow(map_partition, rows.schema)


def unpack_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the non-empty blocks in a batch, deserializing them if they are packed."""
    if "packed" in batch.column_names:
        for packed in batch["packed"]:
            yield from pa.ipc.open_stream(packed.as_buffer())
    elif batch.num_rows:
        yield batch


def partition_sums(
    rows: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Sum `func` over each partition's blocks, returning a `(slot, total)` row per non-zero sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore", invalid="ignore"):
            totals = sum(
                func(block) for batch in batches for block in unpack_blocks(batch)
            )
        if isinstance(totals, np.ndarray):
            slots = np.flatnonzero(totals).astype(np.int32)
            yield pa.record_batch(
                {"slot": slots, "total": totals.take(slots).astype(np.float64)}
            )

    return rows.mapInArrow(sum_partition, _SUMS_SCHEMA)


def merge_sums(sums_df: DataFrame) -> DataFrame:
    """Merge partial sums by slot. A slot has at most one row per partition, so no key is hot."""
    return sums_df.groupBy("slot").agg(F.sum("total").alias("total"))


def block_sums(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    partitions: int | None = None,
) -> np.ndarray:
    """Sum `func` over all blocks. `func` must return `size` values per block.

    Pass the number of partitions, if known, to avoid a shuffle on small tables.
    """
    sums_df = partition_sums(rows, func)
    if partitions is None or partitions * size > MAX_UNSHUFFLED_SUMS:
        sums_df = merge_sums(sums_df)
    sums_table = sums_df.toArrow()
    totals = np.bincount(
        sums_table["slot"].to_numpy(), sums_table["total"].to_numpy(), size
    )
    return totals.astype(np.float64)
