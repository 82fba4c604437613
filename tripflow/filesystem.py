"""Paths on any Spark-accessible file system, and scratch folders on shared storage."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripflow.session import is_local

_RUN_MARK = f"_made-by-{uuid.uuid4().hex}"


class Location:
    """A file or folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.path}/{child}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    @property
    def uri(self) -> str:
        """The qualified path, URI-encoded to match Spark's ``_metadata.file_path``."""
        return Location(self.spark, self.qualified)._hadoop_path.toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._hadoop_path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def modified_millis(self) -> int:
        return self._fs.getFileStatus(self._hadoop_path).getModificationTime()

    def glob(self, pattern: str) -> list[Location]:
        statuses = self._fs.globStatus((self / pattern)._hadoop_path)
        if not statuses:
            return []
        # Join the paths in the JVM; a Py4J round trip per path is much slower.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return [Location(self.spark, path) for path in sorted(joined_paths.split("\0"))]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def mark_as_own(self) -> None:
        """Mark a new folder as created by this run. The marker file moves with the folder."""
        (self / _RUN_MARK).write_bytes(b"")

    def is_own(self) -> bool:
        return (self / _RUN_MARK).exists()

    def remove_own(self) -> None:
        """Delete a folder created by this run. Raise ``PermissionError`` for any other folder."""
        if not self.is_own():
            raise PermissionError(f"{self.path} was not made by this run")
        self._fs.delete(self._hadoop_path, True)

    def move_to(self, target: Location) -> None:
        """Rename within one file system. Fail if the target already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._fs.mkdirs(target._hadoop_path.getParent())
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_bytes(self) -> bytes:
        with closing(self._fs.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Write a new file. Fail if it already exists."""
        with closing(self._fs.create(self._hadoop_path, False)) as stream:
            stream.write(content)

    def write_line(self, line: str) -> None:
        self.write_bytes(f"{line}\n".encode())

    def first_line(self) -> str:
        """Read the first line of a text file, decompressing if its extension matches a codec."""
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._fs.getConf()).getCodec(self._hadoop_path)
        with closing(self._fs.open(self._hadoop_path)) as raw_stream:
            stream = codec.createInputStream(raw_stream) if codec else raw_stream
            stream_reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
            with closing(self._java("java.io.BufferedReader")(stream_reader)) as reader:
                return (reader.readLine() or "").removeprefix("\N{BYTE ORDER MARK}")

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class ScratchFolder(Location):
    """A uniquely named temporary folder, cleaned up by the run that created it."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent.path}/{uuid.uuid4().hex}")
        self.make_folder()

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_when_spark_ends(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)

    def store(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to this folder as Parquet and read it back.

        This truncates its lineage in a way that survives executor loss, and gives the
        optimizer accurate size statistics.
        """
        path = (self / uuid.uuid4().hex).path
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a temporary folder shared by all executors. It is deleted on exit when used as a
    context manager, and otherwise when the Spark application ends."""
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.gettempdir()
    folder = ScratchFolder(Location(spark, shared_dir) / "tripflow")
    folder.remove_when_spark_ends()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in its own scratch folder, for plans that read it repeatedly."""
    return create_scratch_folder(df.sparkSession).store(df)
