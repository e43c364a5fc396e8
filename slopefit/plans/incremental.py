"""Incremental least-squares training on weekly loads of new and corrected observations.

The stored state consists of the training set's moments and the row versions from each load.
A load adds the moments of its own rows and subtracts those of the versions it supersedes, so
unchanged rows do not need to be re-aggregated.
"""

import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import date
from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slopefit.errors import LoadAlreadyClosedError
from slopefit.functions.checks import all_finite
from slopefit.functions.dates import utc_week
from slopefit.ml.estimator import GradientDescentRegression
from slopefit.ml.model import GradientDescentRegressionModel
from slopefit.operators.joins import lookup_join, prefilter_by_keys
from slopefit.operators.moment_tables import (
    collect_moments,
    column_moments,
    moments_of_columns,
)
from slopefit.operators.moments import Moments, diagonal
from slopefit.plans.inputs import FEATURES_AND_LABEL, TERM_COLUMNS
from slopefit.sources.files import materialize, work_folder
from slopefit.sources.journal import Journal
from slopefit.sources.loads import summarize_loads
from slopefit.sources.tables import read_table, create_dataframe

_log = logging.getLogger(__name__)

_VERSION_SCHEMA = (
    "obs_id bigint, received_at timestamp, x0 double, x1 double, x2 double, label double, "
    "week date, replaced_in date, run string"
)

# Subtracting moments loses precision through catastrophic cancellation. Recompute them from the
# stored rows once a column's sum of squares falls below this fraction of its peak.
_RECOMPUTE_THRESHOLD = 1e-3


@dataclass
class _LoadRecord:
    """Journal record for a committed load.

    Attributes:
        fingerprints: fingerprints of the deliveries already processed for this week.
        run: ID of the run whose directory contains the load's rows.
        moments: training set moments after the load; None if the set is empty.
        peak: each column's largest sum of squares since the moments were last recomputed.
        terms, model: fitted coefficients and saved model path; None if the fit isn't unique.
    """

    week: str
    fingerprints: list[str]
    run: str
    moments: dict | None = None
    peak: list[float] | float = 0.0
    terms: list[float] | None = None
    model: str | None = None

    def training_set(self) -> Moments | None:
        return Moments.from_record(self.moments) if self.moments else None


def _day(text: str) -> Column:
    return F.lit(text).cast("date")


def _changes_latest_versions(incoming_df: DataFrame, stored_df: DataFrame) -> bool:
    """Return whether any incoming row would add to or replace the stored versions for its week."""
    existing_df = prefilter_by_keys(stored_df, incoming_df, "obs_id")
    latest_df = get_latest_versions(incoming_df.unionByName(existing_df)).select(
        stored_df.columns
    )
    return not latest_df.subtract(existing_df).isEmpty()


def get_latest_versions(df: DataFrame) -> DataFrame:
    """Return the latest distinct rows per ID and `week`, with their `replaced_in` week, if any.

    Distinct rows that tie on `received_at` are all kept. The few IDs with multiple versions are
    found from IDs and timestamps alone, which avoids sorting or comparing the other rows' values.
    """
    weekly_df = df.groupBy("obs_id", F.col("week").alias("_week")).agg(
        F.max("received_at").alias("_newest"), F.count("*").alias("_rows")
    )
    next_week = F.lead("_week").over(Window.partitionBy("obs_id").orderBy("_week"))
    has_conflict = (F.col("_rows") > 1) | F.isnotnull("replaced_in")
    conflicts_df = (
        weekly_df.withColumn("replaced_in", next_week)
        .filter(has_conflict)
        .drop("_rows")
    )
    conflicts_df = materialize(conflicts_df, "contested-ids")
    joined_df = lookup_join(df, conflicts_df, "obs_id", F.col("week") == F.col("_week"))
    latest_df = joined_df.filter(F.col("received_at") == F.col("_newest")).distinct()
    return (
        joined_df.filter(F.isnull("_newest")).union(latest_df).drop("_week", "_newest")
    )


def _weekly_changes(versions_df: DataFrame) -> dict[tuple[str, date], Moments]:
    """Compute the moments of the usable rows `added` and `removed` in each week."""
    changes = F.stack(F.lit(2), F.lit("added"), "week", F.lit("removed"), "replaced_in")
    usable_df = versions_df.filter(all_finite(FEATURES_AND_LABEL))
    changes_df = usable_df.select(
        changes.alias("change", "week"), *FEATURES_AND_LABEL
    ).dropna()
    moments_df = column_moments(changes_df, FEATURES_AND_LABEL, ["change", "week"])
    return collect_moments(moments_df, "change", "week")


class IncrementalTrainer:
    """Maintains training state in a shared directory, committing each load with its model."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._journal = Journal(spark, f"{path}/loads")

    def apply(self, incoming_df: DataFrame) -> None:
        """Merge the weekly loads in `incoming_df`, oldest first. Pending loads share their scans.

        Reapplying merged rows is a no-op. The latest merged week stays open: its rows may arrive in
        any order, and the week is then merged again. Earlier weeks are closed because later results
        depend on them. Rows that would change a closed week raise `LoadAlreadyClosedError`.
        """
        df = incoming_df.select("obs_id", "received_at", *FEATURES_AND_LABEL)
        df = df.withColumn("week", utc_week("received_at"))
        committed = self._finished_loads()
        seen_fingerprints = {load.week: load.fingerprints for load in committed}
        pending = {
            week_start.isoformat(): [
                *seen_fingerprints.get(week_start.isoformat(), []),
                fingerprint,
            ]
            for week_start, (_, fingerprint) in summarize_loads(
                df, F.col("week")
            ).items()
            if fingerprint not in seen_fingerprints.get(week_start.isoformat(), [])
        }
        open_week = committed[-1].week if committed else ""
        if closed_weeks := {
            week: pending.pop(week) for week in list(pending) if week < open_week
        }:
            self._accept_redelivery(df, closed_weeks, committed)
        if not pending:
            return

        df = df.filter(F.col("week").isin(*map(_day, pending)))
        if open_week in pending:
            df = df.unionByName(self._stored_rows([committed.pop()]))
        if committed:
            df = df.unionByName(
                prefilter_by_keys(self._stored_rows(committed), df, "obs_id")
            )
        run_id = f"r{uuid4().hex}"
        is_affected = F.coalesce("replaced_in", "week") >= _day(min(pending))
        get_latest_versions(df).filter(is_affected).write.parquet(
            f"{self._path}/versions/run={run_id}"
        )
        self._commit(
            [_LoadRecord(week, pending[week], run_id) for week in pending], committed
        )

    def history(self) -> DataFrame:
        """Return the training set size and coefficients (null if not unique) after each load."""
        rows = [
            (
                date.fromisoformat(load.week),
                load.moments["n"] if load.moments else 0,
                *(load.terms or [None] * len(FEATURES_AND_LABEL)),
            )
            for load in self._finished_loads()
        ]
        return create_dataframe(
            self._spark, rows, f"load_week date, n bigint, {TERM_COLUMNS}"
        )

    def model_after(self, week: date) -> GradientDescentRegressionModel | None:
        """Return the model saved for the given week's load, or None if there isn't one."""
        model_dir = {load.week: load.model for load in self._finished_loads()}.get(
            week.isoformat()
        )
        return (
            GradientDescentRegressionModel.load(f"{self._path}/{model_dir}")
            if model_dir
            else None
        )

    def _finished_loads(self) -> list[_LoadRecord]:
        """Return the latest journal record for each week, oldest week first."""
        oldest_first = reversed(list(self._journal.newest_first()))
        return list(
            {record["week"]: _LoadRecord(**record) for record in oldest_first}.values()
        )

    def _read_versions(self, run_ids: Iterable[str]) -> DataFrame:
        versions_dir = f"{self._path}/versions"
        reader = self._spark.read.schema(_VERSION_SCHEMA).option(
            "basePath", versions_dir
        )
        return reader.parquet(
            *(f"{versions_dir}/run={run_id}" for run_id in set(run_ids))
        )

    def _stored_rows(self, loads: list[_LoadRecord]) -> DataFrame:
        """Read only the rows of `loads` in one scan. Their runs may also hold uncommitted weeks."""
        load_keys = [f"{load.run} {load.week}" for load in loads]
        versions_df = self._read_versions(load.run for load in loads)
        in_loads = F.concat_ws(" ", "run", "week").isin(load_keys)
        return versions_df.filter(in_loads).drop("replaced_in", "run")

    def _accept_redelivery(
        self,
        df: DataFrame,
        closed_weeks: dict[str, list[str]],
        committed: list[_LoadRecord],
    ) -> None:
        """Verify that rebatched rows leave closed weeks unchanged, then record the fingerprints."""
        is_closed = F.col("week").isin(*map(_day, closed_weeks))
        if _changes_latest_versions(
            df.filter(is_closed), self._stored_rows(committed).filter(is_closed)
        ):
            raise LoadAlreadyClosedError(
                f"there are new rows among the closed weeks {', '.join(closed_weeks)}; "
                "leave them out, or train anew in another folder"
            )
        for load in committed:
            if load.week in closed_weeks:
                self._journal.append(
                    asdict(load) | {"fingerprints": closed_weeks[load.week]}
                )

    def _commit(self, loads: list[_LoadRecord], committed: list[_LoadRecord]) -> None:
        """Merge, refit and commit each load of a run separately."""
        changes = _weekly_changes(self._read_versions([loads[0].run]))
        for load in loads:
            week = date.fromisoformat(load.week)
            added = changes.get(("added", week))
            removed = changes.get(("removed", week))
            self._merge(load, committed, added, removed)
            self._refit(load)
            self._journal.append(asdict(load))
            committed.append(load)
            _log.info("finished the load of %s", week)

    def _merge(
        self,
        load: _LoadRecord,
        committed: list[_LoadRecord],
        added: Moments | None,
        removed: Moments | None,
    ) -> None:
        """Update the load's moments incrementally from those of the previous load."""
        previous_moments = committed[-1].training_set() if committed else None
        parts = [part for part in (previous_moments, added) if part]
        if sum(part.n for part in parts) == (removed.n if removed else 0):
            return
        moments = Moments.merge(parts)
        peak = np.maximum(
            diagonal(moments.scatter), committed[-1].peak if committed else 0.0
        )
        if removed:
            moments = moments.without(removed)
        if (diagonal(moments.scatter) < _RECOMPUTE_THRESHOLD * peak).any():
            versions_df = get_latest_versions(self._stored_rows([*committed, load]))
            current_df = versions_df.filter(
                F.isnull("replaced_in") & all_finite(FEATURES_AND_LABEL)
            )
            moments = moments_of_columns(current_df, FEATURES_AND_LABEL)
            peak = diagonal(moments.scatter)
        load.moments = moments.to_record()
        load.peak = peak.tolist()

    def _refit(self, load: _LoadRecord) -> None:
        moments = load.training_set()
        if moments and moments.has_unique_fit():
            model = GradientDescentRegression.converging().fitMoments(moments)
            load.terms = model.terms
            load.model = f"models/{load.week}-{uuid4().hex}"
            model.save(f"{self._path}/{load.model}")


def incremental_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit incrementally on weekly observation loads and return the coefficients after each load.

    Pass the `output_dir` of an earlier run to resume after its last committed load.
    """
    trainer = IncrementalTrainer(
        spark, output_dir or work_folder(spark, "incremental-training")
    )
    trainer.apply(read_table(spark, data_dir, "observations"))
    return trainer.history()
