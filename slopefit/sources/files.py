"""Small-file I/O and working directories on the cluster's shared file system."""

import copy
import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from slopefit.session import is_single_machine

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class SharedPath:
    """A path on a Hadoop-compatible file system. No method deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, hadoop_path: object) -> "SharedPath":
        """Return a `SharedPath` for `hadoop_path` on the same file system."""
        other = copy.copy(self)
        other._path = hadoop_path
        return other

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return self._at(self._new_path(self._path, name))

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. It must not exist yet."""
        temp_path = self._at(self._path.getParent()) / f"_draft-{uuid4().hex}"
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file or directory. The target must not exist yet."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


@cache
def _temporary_root() -> str:
    return tempfile.mkdtemp(prefix="slopefit-")


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_single_machine(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return root or _temporary_root()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path under the cluster's shared folder, `spark.checkpoint.dir`.

    Only a single-machine session may leave that setting out; it then gets a temporary folder.
    """
    return f"{_shared_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to the shared directory and read it back, so the result survives executor loss."""
    path = work_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
