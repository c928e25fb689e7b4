"""Jobs over downloaded zip archives: inventory, landing and direct loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamefold.schemas import ACTIVITY_SCHEMA
from gamefold.session import job_dir
from gamefold.sources.archives import LINES_STRUCT, archive_inventory, unpack
from gamefold.sources.landed import bind, data_lines
from gamefold.sources.sinks import LOSSLESS_OPTIONS, escaped, read_landed_csv
from gamefold.sources.tables import read_table


def _kind() -> F.Column:
    return F.when(F.col("line_no").isNull(), F.lit("unreadable")).otherwise(F.lit("lines"))


def _landed(spark: SparkSession, out: str, kind: str) -> DataFrame:
    """Landed rows of one kind; none if the last landing had no such rows."""
    both = T.StructType([*LINES_STRUCT.fields, T.StructField("kind", T.StringType())])
    return read_landed_csv(spark, out, both).where(F.col("kind") == kind).drop("kind")


def archive_member_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive: readable, file members, CSV members and uncompressed size."""
    return archive_inventory(read_table(spark, folder, "dataset_archives"))


def land_archived_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack every CSV member's lines into a landing folder, replacing the
    previous copy, and list archives that cannot be opened.

    One pass over the archives writes both: the lines under
    ``kind=lines`` and the unreadable archives' names under ``kind=unreadable``.
    """
    archives = read_table(spark, folder, "dataset_archives")
    out = job_dir(spark, "archives", source=folder)
    rows = unpack(archives)
    escaped(rows).withColumn("kind", _kind()).write.mode("overwrite").partitionBy("kind").options(**LOSSLESS_OPTIONS).csv(out)
    return _landed(spark, out, "lines")


def unreadable_names(spark: SparkSession, folder: str) -> DataFrame:
    """Archives, or members of them, that the last landing found unreadable.

    ``member_name`` is null where the whole archive doesn't open.
    """
    out = job_dir(spark, "archives", source=folder)
    return _landed(spark, out, "unreadable").select("archive_name", "member_name")


def load_archived_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Typed activity rows straight from the archives' activity CSV members.

    One pass over the archives parses the activity members and lists the
    archives that cannot be opened; both are stored (``kind=rows`` and
    ``kind=unreadable``) and the parsed rows are read back.
    """
    archives = read_table(spark, folder, "dataset_archives")
    out = job_dir(spark, "archives", "activity", source=folder)
    rows = unpack(archives, basename_prefix="activity")
    parsed = data_lines(rows.where(F.col("line_no").isNotNull()))
    typed = parsed.select("archive_name", "member_name", "line_no", *bind(F.col("values"), ACTIVITY_SCHEMA))
    unreadable = rows.where(F.col("line_no").isNull()).select("archive_name", "member_name")
    both = typed.withColumn("kind", F.lit("rows")).unionByName(
        unreadable.withColumn("kind", F.lit("unreadable")), allowMissingColumns=True
    )
    both.write.mode("overwrite").partitionBy("kind").parquet(out)
    return spark.read.schema(both.schema).parquet(out).where(F.col("kind") == "rows").drop("kind")
