"""Folder operations and shared scratch space on any Hadoop-compatible file system."""

import copy
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ticksieve.functions.times import millis
from ticksieve.session import is_local


class Folder:
    """A folder accessible to Spark, identified by path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        child._hadoop_path = self._hadoop_path.suffix(f"/{name}")
        return child

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def create(self) -> "Folder":
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def names(self, min_bytes: int = 0) -> list[str]:
        """List names of non-hidden entries of at least ``min_bytes``; empty if the folder is missing."""
        if not self._file_system.exists(self._hadoop_path):
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        matching_entries = (
            entry for entry in entries if not min_bytes or entry.getLen() >= min_bytes
        )
        names = (entry.getPath().getName() for entry in matching_entries)
        return [name for name in names if not name.startswith(("_", "."))]

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small file to the folder and return its URI."""
        file = self / name
        stream = self._file_system.create(file._hadoop_path)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        return file.uri()

    def read_file(self, name: str) -> bytes:
        """Read the contents of a small file in the folder."""
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def backdate_files(self, offset: timedelta) -> None:
        """Subtract ``offset`` from the modification time of each file in the folder."""
        for entry in self._file_system.listStatus(self._hadoop_path):
            modified_ms = entry.getModificationTime() - millis(offset)
            self._file_system.setTimes(entry.getPath(), modified_ms, -1)

    def move_to(self, target: "Folder") -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def merge_into(self, target: "Folder", min_bytes: int = 0) -> None:
        """Move non-hidden entries of at least ``min_bytes`` into ``target``, creating it if needed."""
        target.create()
        for name in self.names(min_bytes):
            (self / name).move_to(target / name)


def get_shared_root(spark: SparkSession) -> str:
    """The folder, visible to all executors, that the cluster names in ``spark.checkpoint.dir``.

    Only a local session that names none gets a temporary folder instead.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="ticksieve-"))
    return configured_dir or sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create a new, empty folder in shared storage."""
    return Folder(
        spark, f"{get_shared_root(spark)}/ticksieve/{label}-{uuid.uuid4().hex}"
    ).create()


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[Folder]:
    """Return a context manager for a scratch folder that is deleted on success and kept on failure."""
    return temporary_folder_in(
        Folder(spark, f"{get_shared_root(spark)}/ticksieve"), f"{label}-"
    )


@contextmanager
def temporary_folder_in(parent: Folder, prefix: str = "") -> Iterator[Folder]:
    """Like ``temporary_folder``, but create the folder inside ``parent``."""
    folder = (parent / f"{prefix}{uuid.uuid4().hex}").create()
    yield folder
    folder._file_system.delete(folder._hadoop_path, True)
