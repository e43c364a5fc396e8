"""As-of join that finds the active model release at each row's timestamp."""

from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slopefit.functions.dates import utc_day
from slopefit.operators.joins import lookup_join
from slopefit.sources.tables import create_dataframe


def with_active_release(
    df: DataFrame,
    time_col: str,
    releases_df: DataFrame,
    output_col: str = "model_in_force",
) -> DataFrame:
    """Add the `model_id` with the latest `released_at` at or before each row's timestamp, or null.

    Ties are broken by the highest `model_id`. Each validity interval is exploded into the days it
    overlaps, which turns the range join into an equi-join on the day.
    """
    deduplicated_df = (
        releases_df.filter(F.isnotnull("released_at"))
        .groupBy(F.col("released_at").alias("_from"))
        .agg(F.max("model_id").alias(output_col))
        .withColumn("_release_day", utc_day("_from"))
    )
    # Safe to collect: at most one row per day, regardless of the number of releases.
    release_days = (
        deduplicated_df.groupBy("_release_day")
        .agg(F.min("_from").alias("first"))
        .toArrow()
    )
    if not release_days.num_rows:
        return df.withColumn(output_col, F.lit(None).cast("long"))
    dates, first_releases = release_days.sort_by("_release_day").to_pydict().values()
    next_releases_df = create_dataframe(
        df.sparkSession,
        zip_longest(dates, first_releases[1:]),
        "_release_day date, _on_later_day timestamp",
    )
    last_day = F.lit(dates[-1])
    next_on_same_day = F.lead("_from").over(
        Window.partitionBy("_release_day").orderBy("_from")
    )
    active_days = F.sequence("_release_day", F.coalesce(utc_day("_until"), last_day))
    intervals_df = (
        deduplicated_df.join(next_releases_df, "_release_day")
        .withColumn("_until", F.coalesce(next_on_same_day, "_on_later_day"))
        .select(F.explode(active_days).alias("_day"), "_from", "_until", output_col)
    )
    row_time = F.col(time_col)
    is_active = (row_time >= F.col("_from")) & (
        F.isnull("_until") | (row_time < F.col("_until"))
    )
    keyed_df = df.withColumn("_day", F.least(utc_day(row_time), last_day))
    return lookup_join(keyed_df, intervals_df, "_day", is_active).drop(
        "_day", "_from", "_until"
    )
