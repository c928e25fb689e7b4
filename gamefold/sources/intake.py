"""Take in landed files, each exactly once.

A run stores the lines of the files it hasn't seen before, and only then enters their
names in the ledger, in one step.  A run that stops in between has taken in
nothing: the next one writes the same lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamefold.sources.tables import VersionedTable

STORED = "file_name string, line_no bigint, line string, run int"


class FileIntake:
    """The files taken in so far, with their lines, under the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.ledger = VersionedTable(spark, f"{path}/ledger")

    def files(self) -> DataFrame:
        """``file_name`` and the ``run`` that took it in."""
        known = self.ledger.read()
        return self.spark.createDataFrame([], "file_name string, run int") if known is None else known

    def runs(self) -> int:
        """How many runs have taken in files."""
        return self.files().agg(F.max("run")).first()[0] or 0

    def take(self, lines: DataFrame) -> int:
        """Take in the new files among ``lines`` (``file_name``, ``line_no``, ``line``); returns ``runs``."""
        known, done = self.files(), self.runs()
        new = lines.select("file_name", "line_no", "line").join(known, "file_name", "left_anti")
        if not new.limit(1).count():
            return done
        path = f"{self.path}/lines/run={done + 1}"
        new.write.mode("overwrite").parquet(path)
        names = self.spark.read.parquet(path).select("file_name").distinct()
        self.ledger.write(known.union(names.withColumn("run", F.lit(done + 1))))
        return done + 1

    def lines(self, after: int = 0) -> DataFrame:
        """The lines of all files taken in, or of those taken in after run ``after``."""
        done = self.runs()
        if done <= after:
            return self.spark.createDataFrame([], STORED).drop("run")
        stored = self.spark.read.schema(STORED).parquet(f"{self.path}/lines")
        return stored.where((F.col("run") > after) & (F.col("run") <= done)).drop("run")
