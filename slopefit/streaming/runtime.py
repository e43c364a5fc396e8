"""Shared streaming utilities: file sources, query startup and exactly-once sinks.

Each job stores Spark's `checkpoint` and its own output under one directory. Restarting the job
with the same directory resumes from the checkpoint.
"""

from collections.abc import Callable, Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slopefit.session import is_single_machine
from slopefit.sources.files import SharedPath
from slopefit.sources.stored_table import KeyedTable, StoredTable
from slopefit.sources.tables import SCHEMAS, table_path

BatchHandler = Callable[[DataFrame, int], None]

# State that grows with the data, such as the ids seen so far, is kept on disk, not on the heap.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Use few partitions: each one commits its own state store every micro-batch, even when empty.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

# Maximum input bytes per core in a micro-batch. A larger backlog is split across batches.
_BATCH_BYTES_PER_CORE = 256 << 20


def read_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a directory of Parquet files, or a single Parquet file, as a stream."""
    if SharedPath(spark, path).is_file():
        # The file source only accepts directories and globs, so use a glob matching just this file.
        parent_dir, _, filename = path.rpartition("/")
        path = f"{parent_dir or '.'}/{{{filename}}}"
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream, using its declared schema."""
    return read_stream(spark, table_path(data_dir, table_name), SCHEMAS[table_name])


def deduplicate_stream(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream by `id_col`, no matter how late the duplicates arrive.

    A watermark would let late duplicates through or drop late rows, so every id stays in the state
    store. Streaming deduplication has no map-side combine, so each Arrow batch is deduplicated
    before the shuffle to keep a hot key from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_col].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([id_col])


def _large_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the large-state defaults for config keys not already set in the session."""
    defaults = dict(_LARGE_STATE_SETTINGS)
    if is_single_machine(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def _with_isolated_session(df: DataFrame, settings: dict[str, str]) -> DataFrame:
    """Rebind the stream to a copy of its session, so `settings` don't affect other jobs."""
    spark = df.sparkSession
    view_name = f"stream_{uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | settings
    ).items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def start(
    df: DataFrame,
    sink: BatchHandler | str,
    job_dir: str,
    interval: str | None,
    mode: str = "append",
    small_state: bool = False,
) -> StreamingQuery:
    """Start a query that triggers every `interval` or, if unset, stops after the available input.

    The query runs in an isolated session, so the caller's `spark.streams` doesn't list it.

    Args:
        sink: a `foreachBatch` function, or a directory to append Parquet files to.
        mode: Spark's output mode.
        small_state: whether the state is only a few rows per day, regardless of input volume.
    """
    settings = (
        _SMALL_STATE_SETTINGS if small_state else _large_state_settings(df.sparkSession)
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        _with_isolated_session(df, settings)
        .writeStream.outputMode(mode)
        .trigger(**trigger)
    )
    if callable(sink):
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format("parquet").option("path", sink)
    return writer.start(checkpointLocation=f"{job_dir}/checkpoint")


def await_available_input(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available input."""
    # The first call can return early if a poll began just before the latest input arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def make_idempotent_sink(
    table: StoredTable, write_batch: Callable[[DataFrame, dict], None]
) -> BatchHandler:
    """Return a sink that skips replayed micro-batches already committed to `table`.

    `write_batch` receives the batch and its commit metadata, and must commit both together.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.note.get("batch_id", -1):
            write_batch(batch_df, {"batch_id": batch_id})
        else:
            # Stateful operators only commit their state once their output is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    return process_batch


class LatestByKey(KeyedTable):
    """Output table for an update-mode query, keeping each key's row from the latest micro-batch."""

    def __init__(
        self, spark: SparkSession, path: str, key_cols: Sequence[str], schema: str
    ):
        def get_latest_records(df: DataFrame) -> DataFrame:
            value_cols = [name for name in df.columns if name not in key_cols]
            latest_values = (
                F.max_by(name, "_batch_id").alias(name) for name in value_cols
            )
            return df.groupBy(*key_cols).agg(*latest_values).select(df.columns)

        super().__init__(spark, path, get_latest_records, schema)

    def sink(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> BatchHandler:
        """Return a sink that applies `transform` to each micro-batch and upserts the result."""

        def upsert_batch(batch_df: DataFrame, commit_metadata: dict) -> None:
            batch_id = F.lit(commit_metadata["batch_id"]).cast("long")
            self.upsert(
                transform(batch_df).withColumn("_batch_id", batch_id), commit_metadata
            )

        return make_idempotent_sink(self, upsert_batch)

    def rows(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.current().drop("_batch_id")
