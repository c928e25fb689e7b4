"""From downloaded archives to the merged table and its reports.

The archives' CSV members are unpacked once.  Activity and sales are landed as CSV
folders, registered in the catalog and loaded by their names, as any other
user of the catalog would load them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamefold.plans.loading import merge_and_report
from gamefold.schemas import ACTIVITY_SCHEMA, SALES_SCHEMA
from gamefold.session import job_dir
from gamefold.sources.archives import unpack
from gamefold.sources.catalog import register_csv_table, scan_table
from gamefold.sources.landed import bind, data_lines
from gamefold.sources.tables import read_table, stored_copy

DATABASE = "gamefold_downloads"
# Name of each dataset, which its members' file names begin with: schema, and whether line 1 is a header.
DATASETS = {"activity": (ACTIVITY_SCHEMA, False), "sales": (SALES_SCHEMA, True)}
# Parsed fields are never empty and hold no line feed, so that an empty field is a null
# and every line a row: the files can be read in pieces.
TABLE_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _dataset() -> Column:
    """The dataset that a member belongs to; null for others and for what can't be read."""
    base = F.lower(F.substring_index("member_name", "/", -1))
    found = F.when(F.col("line_no").isNull(), None)
    for name in DATASETS:
        found = found.when(base.startswith(name), name)
    return found


def land_dataset(spark: SparkSession, lines: DataFrame, name: str, path: str) -> None:
    """Parse a dataset's lines, write them as CSV files at ``path`` and register them as ``name``.

    Both replace the previous copy.
    """
    schema, header = DATASETS[name]
    rows = data_lines(lines, header).select(*bind(F.col("values"), schema))
    rows.write.mode("overwrite").options(**TABLE_OPTIONS).csv(path)
    register_csv_table(
        spark, DATABASE, name, path, schema, header=False,
        database_location=job_dir(spark, "warehouse", f"{DATABASE}.db"), **TABLE_OPTIONS,
    )


def merge_downloaded_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack the archives, land and register both datasets, load them by name, merge and report.

    Returns the merged table.  Archives and members that can't be read whole give no rows;
    they are listed (``unreadable_downloads``).  Every run replaces all outputs.
    """
    out = job_dir(spark, "downloads", source=folder)
    unpacked = stored_copy(unpack(read_table(spark, folder, "dataset_archives")).withColumn("dataset", _dataset()), "unpacked")
    unpacked.where("line_no is null").select("archive_name", "member_name").write.mode("overwrite").parquet(f"{out}/unreadable")
    for name in DATASETS:
        land_dataset(spark, unpacked.where(F.col("dataset") == name), name, f"{out}/{name}")
    activity, sales = (scan_table(spark, DATABASE, name, schema) for name, (schema, _) in DATASETS.items())
    return merge_and_report(activity, sales, "use_zero", out)


def unreadable_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Archives, or members of them, that the last merge of downloads found unreadable.

    ``member_name`` is null where the whole archive doesn't open.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("archive_name", "member_name")])
    return spark.read.schema(schema).parquet(f"{job_dir(spark, 'downloads', source=folder)}/unreadable")
