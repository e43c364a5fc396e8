"""Splitting a table's history into incremental loads by load date."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopefit.sources.files import SharedPath, work_folder

_LOAD_DATE_COL = "load_date"


class LoadSummary(NamedTuple):
    """The row count and content fingerprint of a load, as seen by one run."""

    rows: int
    fingerprint: str


def summarize_loads(df: DataFrame, load_date: Column) -> dict[date, LoadSummary]:
    """Summarize each load, oldest first. Fingerprints cover all columns and ignore row order."""
    # xxhash64 skips nulls, so hash each column's null flag too.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    loads_df = df.groupBy(load_date).agg(
        F.count("*"), F.sum(row_hash.cast("decimal(20)"))
    )
    return {
        day: LoadSummary(n, f"{n}:{checksum}")
        for day, n, checksum in sorted(loads_df.collect())
    }


def split_into_loads(df: DataFrame, load_date: Column) -> dict[date, SharedPath]:
    """Write `df` as Parquet partitioned by load date and return the partition paths, oldest first.

    All loads are written in one scan, so replaying them doesn't rescan the full history per load.
    """
    output_dir = SharedPath(df.sparkSession, work_folder(df.sparkSession, "loads"))
    df.withColumn(_LOAD_DATE_COL, load_date).write.partitionBy(_LOAD_DATE_COL).parquet(
        str(output_dir)
    )
    prefix = f"{_LOAD_DATE_COL}="
    return {
        date.fromisoformat(name.removeprefix(prefix)): output_dir / name
        for name in output_dir.names()
        if name.startswith(prefix)
    }
