"""Intermediate tables in the cluster's shared folder.

Iterative jobs write what they go on with as parquet and read it back.  That cuts
the lineage, so a lost executor costs one step and not the whole job, and it is
more compact than a row checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gamefold.session import shared_dir

PIECE = 8 << 20  # bytes that are handed over at once


class Scratch:
    """A new folder for one run's intermediate tables."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.folder = f"{shared_dir(spark)}/gamefold/scratch/{name}-{uuid.uuid4().hex}"
        self._written: list[tuple[DataFrame, str, str | None]] = []

    def keep(self, table: DataFrame) -> DataFrame:
        """Write ``table`` and return it as read from there."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        table.write.parquet(path)
        kept = self.spark.read.schema(table.schema).parquet(path)
        self._written.append((kept, path, None))
        return kept

    def keep_by(self, table: DataFrame, column: str) -> DataFrame:
        """Like ``keep``, but in buckets by ``column``: joins on it leave the rows where they lie.

        Spark knows the buckets from a table in its catalog, which stays there until ``drop``.
        """
        path, name = f"{self.folder}/{uuid.uuid4().hex}", f"scratch_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        writer = table.repartition(buckets, column).write.bucketBy(buckets, column).sortBy(column)
        writer.option("path", path).saveAsTable(name, format="parquet")
        kept = self.spark.table(name)
        self._written.append((kept, path, name))
        return kept

    def keep_file(self, name: str, data: bytes) -> str:
        """Write ``data`` as one file and return its path, for executors to fetch."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        out = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path)
        try:
            for at in range(0, len(data), PIECE):
                out.write(data[at : at + PIECE])
        finally:
            out.close()
        return path.toString()

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object wrote, once nothing lazy reads them any more."""
        context = self.spark.sparkContext
        for table in tables:
            entry = next(x for x in self._written if x[0] is table)
            self._written.remove(entry)
            if entry[2]:
                self.spark.sql(f"DROP TABLE {entry[2]}")
            path = context._jvm.org.apache.hadoop.fs.Path(entry[1])
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
