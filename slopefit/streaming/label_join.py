"""Streaming join of scored requests with their delayed labels.

Late data must never cause a missed match, so both sides are retained indefinitely. A stream-stream
join would hold every event in its state store, with all outcomes of a request in one task. Instead,
events are written to a Parquet table partitioned by day. Each micro-batch reads only the partitions
within its events' join window, and uses a skew-tolerant join that splits hot request keys.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slopefit.functions.checks import all_finite, is_finite
from slopefit.functions.dates import to_micros, utc_day
from slopefit.operators.joins import lookup_join, prefilter_by_keys
from slopefit.plans.inputs import FEATURES, served_prediction
from slopefit.sources.files import work_folder
from slopefit.sources.stored_table import StoredTable
from slopefit.streaming.runtime import make_idempotent_sink, start, stream_table

# An event is an outcome with its label or, if outcome_id is null, a request with its prediction.
_EVENT_SCHEMA = "request_id bigint, outcome_id bigint, micros bigint, value double, day int, batch_id bigint"
_MATCH_SCHEMA = "outcome_id bigint, request_id bigint, prediction double, label double, residual double"


def _union_events(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Union requests and outcomes into one event stream, dropping rows that can never match."""
    request_events = requests.filter(all_finite(FEATURES)).select(
        "request_id",
        F.lit(None).cast("long").alias("outcome_id"),
        F.unix_micros("requested_at").alias("micros"),
        served_prediction().alias("value"),
    )
    outcome_events = outcomes.filter(
        is_finite("label") & F.isnotnull("request_id")
    ).select("request_id", "outcome_id", F.unix_micros("reported_at"), "label")
    day = F.unix_date(utc_day(F.timestamp_micros("micros")))
    return request_events.union(outcome_events).withColumn("day", day)


def _deduplicate_events(events: DataFrame, prior_events: DataFrame) -> DataFrame:
    """Deduplicate `events` and drop those already in `prior_events`."""
    condition = F.expr(
        "new.request_id = seen.request_id AND new.outcome_id <=> seen.outcome_id"
    )
    distinct_events = events.dropDuplicates(["request_id", "outcome_id"])
    return distinct_events.alias("new").join(
        prior_events.alias("seen"), condition, "left_anti"
    )


def _join_outcomes_to_requests(
    left_events: DataFrame, right_events: DataFrame, max_delay_micros: int
) -> DataFrame:
    """Join outcomes in `left_events` to requests in `right_events` within the maximum delay."""
    outcomes = left_events.filter(F.isnotnull("outcome_id")).withColumnRenamed(
        "value", "label"
    )
    requests = right_events.filter(F.isnull("outcome_id")).select(
        "request_id", F.col("micros").alias("asked"), F.col("value").alias("prediction")
    )
    is_in_window = (F.col("micros") - F.col("asked")).between(0, max_delay_micros)
    residual = (F.col("label") - F.col("prediction")).alias("residual")
    joined_df = lookup_join(outcomes, requests, "request_id").filter(is_in_window)
    return joined_df.select("outcome_id", "request_id", "prediction", "label", residual)


def label_matches(spark: SparkSession, job_dir: str) -> StoredTable:
    """Return the output table of matched requests and outcomes."""
    return StoredTable(spark, f"{job_dir}/matches", _MATCH_SCHEMA)


def start_label_join(
    requests: DataFrame,
    outcomes: DataFrame,
    job_dir: str,
    within: timedelta = timedelta(hours=72),
    interval: str | None = None,
) -> StreamingQuery:
    """Append outcomes reported at most `within` after their request, with prediction and residual.

    Each match is written exactly once, by the micro-batch in which its second event arrives.
    """
    spark = requests.sparkSession
    max_delay_micros = to_micros(within)
    window_days = math.ceil(within / timedelta(days=1))
    event_log = StoredTable(spark, f"{job_dir}/events", _EVENT_SCHEMA)
    matches_table = label_matches(spark, job_dir)

    def join_batch(batch_df: DataFrame, note: dict) -> None:
        days = [row.day for row in batch_df.select("day").distinct().collect()]
        if not days:
            return
        batch_id = F.lit(note["batch_id"]).cast("long")
        # Redelivered events keep their event time, so these partitions also contain the originals.
        scan_days = {
            day + offset
            for day in days
            for offset in range(-window_days, window_days + 1)
        }
        logged_events = event_log.read().filter(
            F.col("day").isin(scan_days) & (F.col("batch_id") < batch_id)
        )
        prior_events = prefilter_by_keys(logged_events, batch_df, "request_id")
        if event_log.note != note:
            deduped_events = _deduplicate_events(batch_df, prior_events).withColumn(
                "batch_id", batch_id
            )
            event_log.append(
                deduped_events.hint("rebalance", "day"), note, partition_by=["day"]
            )
        new_events = event_log.read(lambda commit_note: commit_note == note)
        matches_df = _join_outcomes_to_requests(
            new_events, new_events.union(prior_events), max_delay_micros
        ).union(_join_outcomes_to_requests(prior_events, new_events, max_delay_micros))
        matches_table.append(matches_df, note)
        event_log.consolidate()
        matches_table.consolidate()

    sink = make_idempotent_sink(matches_table, join_batch)
    return start(_union_events(requests, outcomes), sink, job_dir, interval)


def stream_label_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the streamed requests with the outcomes reported within three days of them."""
    job_dir = output_dir or work_folder(spark, "label-join")
    streams = (
        stream_table(spark, data_dir, name) for name in ("score_requests", "outcomes")
    )
    start_label_join(*streams, job_dir).awaitTermination()
    return label_matches(spark, job_dir).read()
