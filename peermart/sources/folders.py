"""Hadoop file system helpers and versioned outputs that become visible only once committed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return a location's Hadoop ``FileSystem`` and ``Path``, using the session's credentials."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, so that all nodes and libraries resolve it the same way."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = hadoop_path(spark, location)
    file_system.mkdirs(path)


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    """Return sorted subfolder names, or an empty list if the location does not exist."""
    file_system, path = hadoop_path(spark, location)
    entries = file_system.listStatus(path) if file_system.exists(path) else []
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def has_other_entries(spark: SparkSession, location: str, name: str) -> bool:
    """Return whether the folder exists and contains any entry other than ``name``."""
    file_system, path = hadoop_path(spark, location)
    if not file_system.exists(path):
        return False
    entries = file_system.listStatusIterator(path)
    while entries.hasNext():
        if entries.next().getPath().getName() != name:
            return True
    return False


def read_folders(spark: SparkSession, folders: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet folders, returning an empty DataFrame if none are given."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*folders)


def write_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The folder must not already exist."""
    df.write.parquet(folder, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@dataclass(frozen=True)
class NumberedOutputs:
    """Versioned outputs of a job's successive runs, each in its own Parquet folder.

    An output is committed once Spark writes its ``_SUCCESS`` marker. If a version has several
    attempts, the latest committed one is used, so an interrupted run can be retried without
    overwriting anything.
    """

    spark: SparkSession
    root: str

    def newest_first(self) -> Iterator[tuple[int, str]]:
        """Yield the number and folder of each committed version, checking markers lazily."""
        names = [
            name
            for name in list_subfolders(self.spark, self.root)
            if name[:1].isdigit()
        ]
        for number, attempts in groupby(
            reversed(names), lambda name: int(name.partition("-")[0])
        ):
            for folder in (f"{self.root}/{name}" for name in attempts):
                if exists(self.spark, f"{folder}/_SUCCESS"):
                    yield number, folder
                    break

    def folders(self) -> list[str]:
        """Return the folders of all committed versions, oldest first."""
        return [folder for _, folder in self.newest_first()][::-1]

    def last(self) -> tuple[int, str | None]:
        """Return the number and folder of the latest committed version, or ``(-1, None)``."""
        return next(self.newest_first(), (-1, None))

    def next_number(self) -> int:
        return self.last()[0] + 1

    def write(
        self, df: DataFrame, number: int | None = None, partition_by: Sequence[str] = ()
    ) -> str:
        """Write version ``number``, by default the next one, and return its folder."""
        number = self.next_number() if number is None else number
        prefix = f"{number:010d}-"
        attempts = [
            name
            for name in list_subfolders(self.spark, self.root)
            if name.startswith(prefix)
        ]
        attempt = 1 + max(
            (int(name.partition("-try")[2] or 0) for name in attempts), default=0
        )
        folder = f"{self.root}/{prefix}try{attempt:06d}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(folder, partitionBy=list(partition_by))
        return folder

    def record(self, df: DataFrame, has_rows: bool, number: int | None = None) -> None:
        """Write a version, skipping empty output unless it supersedes an earlier attempt."""
        if has_rows or self.last()[0] == number:
            self.write(df, number)

    def read(self, schema: str) -> DataFrame:
        """Read all committed versions."""
        return read_folders(self.spark, self.folders(), schema)

    def read_last(self, schema: str) -> DataFrame:
        """Read the latest committed version."""
        _, folder = self.last()
        return read_folders(self.spark, [folder] if folder else [], schema)
