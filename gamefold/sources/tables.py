"""Read the project's parquet tables from a folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gamefold.schemas import ACTIVITY_COLUMNS
from gamefold.session import job_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The activity table: the five activity columns of ``play_log``."""
    return read_table(spark, folder, "play_log").select(*ACTIVITY_COLUMNS)


def read_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The release sales table, all columns."""
    return read_table(spark, folder, "release_sales")


def stored_copy(table: DataFrame, name: str) -> DataFrame:
    """``table`` as written to a new folder and read back, so that several jobs compute it once.

    Unlike a checkpoint it is stored by column: who reads it reads only the columns used.
    """
    path = job_dir(table.sparkSession, "copies", f"{name}-{uuid.uuid4().hex}")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def table_glob(folder: str, name: str) -> str:
    """A glob that matches exactly one table file.

    The file stream source wants a folder or a glob; a glob that matches only the
    table's own file lets a stream read one table out of a folder of tables.
    """
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


class VersionedTable:
    """A stored table whose versions lie side by side, one folder each.

    A version counts once its write has finished.  Old versions are kept; whoever runs
    the jobs decides how long.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def _numbers(self, pattern: str) -> list[int]:
        context = self.spark.sparkContext
        root = context._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        found = root.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(root) or []
        return sorted(int(part[len("version=") :]) for f in found for part in f.getPath().toString().split("/") if part.startswith("version="))

    def last(self) -> int:
        """Number of the last complete version, 0 before the first."""
        return max(self._numbers("version=*/_SUCCESS"), default=0)

    def read(self) -> DataFrame | None:
        """The last complete version, or None before the first."""
        last = self.last()
        return self.spark.read.parquet(f"{self.path}/version={last}") if last else None

    def write(self, table: DataFrame, number: int | None = None) -> DataFrame:
        """Store ``table``, which may read the last version, as the next one, or as version ``number``."""
        number = number or max(self._numbers("version=*"), default=0) + 1
        table.write.mode("overwrite").parquet(f"{self.path}/version={number}")
        return self.spark.read.parquet(f"{self.path}/version={number}")
