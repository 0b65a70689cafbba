"""Read and write small marker files on any file system Spark writes to (local, HDFS or an object store)."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# With committer v2, each task moves its files directly to the destination. With a separate job commit, files left
# over from an interrupted append would be published by the next append.
COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class HadoopPath:
    """A path on the session's Hadoop file system. Supports reading and creating files, but never deletes them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file rather than a directory."""
        return self._file_system.isFile(self._path)

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        ]

    def create(self, text: str = "") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read(self) -> str:
        """Read the file as text."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def write_schema_file(folder: str, df: DataFrame) -> None:
    """Write the schema of `df` to a sidecar file. Empty bucketed or partitioned tables have no files to infer from."""
    HadoopPath(df.sparkSession, f"{folder}/_schema.json").create(df.schema.json())


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Parquet table in `folder`, using its sidecar schema file if present."""
    reader = spark.read
    schema_file = HadoopPath(spark, f"{folder}/_schema.json")
    if schema_file.exists():
        reader = reader.schema(StructType.fromJson(json.loads(schema_file.read())))
    return reader.parquet(folder)


def pin_settings(spark: SparkSession, folder: str, settings: str) -> None:
    """Save the `settings` for the tables in `folder` on first use, and raise if later settings differ."""
    settings_file = HadoopPath(spark, f"{folder}/_settings.json")
    if not settings_file.exists():
        settings_file.create(settings)
    elif (pinned := settings_file.read()) != settings:
        raise ValueError(f"{folder} is kept under other settings: {pinned}")
