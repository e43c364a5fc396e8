"""Parquet tables with atomic commits."""

import logging
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slopefit.sources.files import SharedPath
from slopefit.sources.journal import Journal
from slopefit.sources.tables import create_dataframe

_log = logging.getLogger(__name__)

# Number of commits in one size tier that are compacted into a single commit in the next tier.
_MERGED_AT_ONCE = 16

_NOTICE = "Read this table with slopefit.StoredTable, or read its live_folders() as Parquet.\n"


class StoredTable:
    """A table with one directory per commit under `path/_data` and a journal of live commits.

    A commit may carry metadata in `note`, such as its source load. Metadata and rows are committed
    atomically, so a restarted job can recover its progress. Replaced directories are retained for
    in-flight readers. Reading `path` as plain Parquet therefore fails by design, rather than mixing
    stale and current rows. If `schema` is given, the table reads as empty before its first commit.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self._schema = schema
        self._data = f"{path}/_data"
        self._notice = SharedPath(spark, f"{path}/read-with-StoredTable.txt")
        self._journal = Journal(spark, f"{path}/_journal")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._journal.latest() is not None

    @property
    def note(self) -> dict:
        """The metadata of the latest commit."""
        return (self._journal.latest() or {}).get("note", {})

    def append(
        self,
        rows: DataFrame,
        note: dict | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append `rows` to the table and return them read back from storage."""
        latest_seq_num, _ = next(self._journal.numbered(), (0, None))
        return self._write(rows, note, partition_by, follows=latest_seq_num)

    def replace(
        self,
        rows: DataFrame,
        note: dict | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with `rows` and return them read back from storage."""
        return self._write(rows, note, partition_by, follows=None)

    def consolidate(self) -> None:
        """Compact appends. n appends leave O(log n) directories, with O(log n) rewrites per row."""
        while len(commits := self._live_writes()[:_MERGED_AT_ONCE]) == _MERGED_AT_ONCE:
            newest, oldest = commits[0], commits[-1]
            has_higher_tier = any(
                commit["merges"] > newest["merges"] for commit in commits
            )
            if has_higher_tier or oldest["follows"] is None:
                return
            write_args = newest["note"], newest["partition_by"]
            self._write(
                self._scan(commits),
                *write_args,
                oldest["follows"],
                newest["merges"] + 1,
            )

    def read(
        self, note_filter: Callable[[dict], bool] = lambda note: True
    ) -> DataFrame:
        """Read the current snapshot, skipping commits whose `note` fails `note_filter`."""
        commits = self._live_writes()
        if not commits and self._schema:
            return create_dataframe(self.spark, [], self._schema)
        if not commits:
            raise FileNotFoundError(f"nothing has been committed to {self._data}")
        selected = [commit for commit in commits if note_filter(commit["note"])]
        return self._scan(selected) if selected else self._scan(commits[:1]).limit(0)

    def live_folders(self) -> list[str]:
        """Return the current snapshot's Parquet directories, for readers without this library."""
        return list(map(self._folder, self._live_writes()))

    def replaced_folders(self) -> list[str]:
        """Return the directories that are no longer part of the table, for external cleanup."""
        committed_dirs = list(map(self._folder, self._journal.newest_first()))
        live_dirs = set(self.live_folders())
        return [directory for directory in committed_dirs if directory not in live_dirs]

    def _folder(self, commit: dict) -> str:
        return f"{self._data}/{commit['folder']}"

    def _write(
        self,
        rows: DataFrame,
        note: dict | None,
        partition_by: Sequence[str],
        follows: int | None,
        merges: int = 0,
    ) -> DataFrame:
        """Commit `rows` on top of the snapshot at record `follows`, or an empty table if None."""
        commit = {
            "folder": f"write_id=w{uuid4().hex}",
            "schema": rows.schema.jsonValue(),
            "partition_by": list(partition_by),
            "follows": follows,
            "merges": merges,
            "note": note or {},
        }
        rows.write.partitionBy(*partition_by).parquet(self._folder(commit))
        if not follows and not self._notice.exists():
            self._notice.create_text(_NOTICE)
        self._journal.append(commit)
        _log.info("committed %s", self._folder(commit))
        return self._scan([commit])

    def _live_writes(self) -> list[dict]:
        commits, commit = [], self._journal.latest()
        while commit:
            commits.append(commit)
            commit = commit["follows"] and self._journal.get(commit["follows"])
        return commits

    def _scan(self, commits: Sequence[dict]) -> DataFrame:
        schema = StructType.fromJson(commits[0]["schema"])
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*map(self._folder, commits)).select(*schema.names)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Changes are appended, and `merge` reduces a key's versions to one row when the table is read.
    The table is compacted once it has more than `max_writes` live commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        schema: str | None = None,
        max_writes: int = 32,
    ):
        super().__init__(spark, path, schema)
        self._merge = merge
        self._max_writes = max_writes

    def upsert(self, changes_df: DataFrame, note: dict | None = None) -> None:
        """Insert new keys and update existing ones."""
        self.append(changes_df, note)
        if len(self._live_writes()) > self._max_writes:
            self.compact()

    def current(self) -> DataFrame:
        """Return the merged snapshot, with one row per key."""
        return self._merge(self.read()) if self._has_changes() else self.read()

    def compact(self) -> None:
        """Rewrite the table in merged form so that reads avoid a shuffle."""
        if self._has_changes():
            self.replace(self.current(), self.note)

    def _has_changes(self) -> bool:
        return any(commit["follows"] is not None for commit in self._live_writes())
