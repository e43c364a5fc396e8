"""An incrementally updated prediction table that handles new, duplicate and corrected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.functions.dates import utc_week
from slopefit.plans.inputs import FEATURES, served_prediction
from slopefit.sources.files import work_folder
from slopefit.sources.loads import summarize_loads, split_into_loads
from slopefit.sources.stored_table import KeyedTable
from slopefit.sources.tables import read_table

_SCHEMA = "obs_id bigint, prediction double, received_at timestamp, first_received_at timestamp"

# Compact once the rows appended since the last compaction exceed this fraction of all rows.
_COMPACTION_THRESHOLD = 1 / 3


def _get_latest_predictions(versions: DataFrame) -> DataFrame:
    """Return the latest record and the earliest arrival time for each `obs_id`.

    Ties resolve to the largest prediction. Max and min keep this order-independent and idempotent.
    """
    latest = versions.groupBy("obs_id").agg(
        F.max(F.struct("received_at", "prediction")).alias("winner"),
        F.min("first_received_at").alias("first_received_at"),
    )
    return latest.select(
        "obs_id", "winner.prediction", "winner.received_at", "first_received_at"
    )


def _score_load(df: DataFrame) -> DataFrame:
    first_received = F.col("received_at").alias("first_received_at")
    return df.select(
        "obs_id", served_prediction().alias("prediction"), "received_at", first_received
    )


class PredictionTable(KeyedTable):
    """Stores the serving model's prediction for the latest version of each observation."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _get_latest_predictions, _SCHEMA)

    def apply(self, updates: DataFrame) -> None:
        """Score and upsert the incoming rows, with one commit per weekly load.

        A week is skipped only if an identical load was already merged. Loads are appended, so
        their cost doesn't depend on the size of the table.
        """
        df = updates.select("obs_id", "received_at", *FEATURES)
        week = utc_week("received_at")
        metadata = {"loads": [], "rows": 0, "appended": 0} | self.note
        loads = summarize_loads(df, week).items()
        pending = {
            day: load
            for day, load in loads
            if load.fingerprint not in metadata["loads"]
        }
        for day, path in split_into_loads(
            df.filter(week.isin(list(pending))), week
        ).items():
            num_rows, fingerprint = pending[day]
            metadata = {
                "loads": [*metadata["loads"], fingerprint],
                "rows": metadata["rows"] + num_rows,
                "appended": metadata["appended"] + num_rows,
            }
            self.append(
                _score_load(self.spark.read.schema(df.schema).parquet(str(path))),
                metadata,
            )
        if metadata["appended"] > _COMPACTION_THRESHOLD * metadata["rows"]:
            self.replace(self.current(), metadata | {"appended": 0})
        self.consolidate()


def upsert_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score observations and upsert them into a prediction table, one weekly load at a time.

    Given the `output_dir` of an earlier run, only new or changed weeks are merged.
    """
    table = PredictionTable(spark, output_dir or work_folder(spark, "predictions"))
    table.apply(read_table(spark, data_dir, "observations"))
    return table.current()
