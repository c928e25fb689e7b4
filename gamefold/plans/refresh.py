"""Keep the merged table up to date as files land.

Each run takes in the files that have landed since, adds their rows to the stored
per-title totals and sales export, and rebuilds the merged table and its reports from
those.  What a run stores counts once it is whole, so a run that stops anywhere is made
good by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamefold.operators.cleaning import clean_table
from gamefold.operators.rollup import as_platform
from gamefold.operators.upkeep import TOTALS, add_to_totals
from gamefold.operators.upsert import latest_by_key, upsert_by_key
from gamefold.plans.loading import ACTIVITY_PREFIX, SALES_PREFIX, report_merged
from gamefold.schemas import ACTIVITY_COLUMNS, ACTIVITY_SCHEMA, SALES_COLUMNS, SALES_SCHEMA
from gamefold.session import job_dir
from gamefold.sources.intake import FileIntake
from gamefold.sources.landed import LINE_KEY, lines_under, parse_lines
from gamefold.sources.tables import VersionedTable, read_activity, read_sales, read_table

# Version n + 1 of each stored table covers the files of n runs.


def _title_totals(activity: DataFrame, intake: FileIntake, runs: int, out: str) -> DataFrame:
    """Units, hours and players of each title, brought up to date.

    The distinct rows of each update are kept, as rows that come again must not count again.
    """
    spark = activity.sparkSession
    totals = VersionedTable(spark, f"{out}/title_totals")
    covered = totals.last() - 1
    if covered >= runs:
        return totals.read()
    landed = lines_under(intake.lines(after=max(covered, 0)), ACTIVITY_PREFIX)
    rows = parse_lines(landed, ACTIVITY_SCHEMA).select(*ACTIVITY_COLUMNS)
    if covered < 0:
        rows = rows.union(activity.select(*ACTIVITY_COLUMNS))
    path = f"{out}/activity_rows"
    rows.distinct().write.mode("overwrite").parquet(f"{path}/run={runs}")
    new = spark.read.schema(ACTIVITY_SCHEMA).parquet(f"{path}/run={runs}")
    if covered < 0:
        return totals.write(add_to_totals(spark.createDataFrame([], TOTALS), new), runs + 1)
    kept = spark.read.schema(T.StructType([*ACTIVITY_SCHEMA, T.StructField("run", T.IntegerType())])).parquet(path)
    earlier = kept.where(F.col("run") <= covered).select(*ACTIVITY_COLUMNS)
    return totals.write(add_to_totals(totals.read(), new, earlier), runs + 1)


def _sales_export(intake: FileIntake, runs: int, out: str) -> DataFrame:
    """The last landed row of each release, brought up to date."""
    export = VersionedTable(intake.spark, f"{out}/sales_export")
    covered = export.last() - 1
    if covered >= runs:
        return export.read()
    rows = parse_lines(lines_under(intake.lines(after=max(covered, 0)), SALES_PREFIX), SALES_SCHEMA, header=True)
    if covered >= 0:
        rows = rows.unionByName(export.read())
    return export.write(latest_by_key(rows, "release_id", LINE_KEY), runs + 1)


def refresh_merged(activity: DataFrame, sales: DataFrame, landed: DataFrame, out: str) -> DataFrame:
    """The merged table of the stored ``activity`` and ``sales`` and all files landed so far.

    ``landed`` has the lines of landed files, old and new.  ``activity`` is read by the first
    run only; what comes later has to land.  An export row replaces the
    stored sales row with its ``release_id``; of several export rows the one of the last
    file and line counts, in whatever order the files arrived.  State and outputs are
    kept under ``out``: the sales table, the merged table as CSV, and its five reports.
    """
    spark = landed.sparkSession
    intake = FileIntake(spark, f"{out}/intake")
    runs = intake.take(landed)
    merged = VersionedTable(spark, f"{out}/merged_table")
    if merged.last() > runs:  # written last, so all else is up to date
        return merged.read()
    totals = _title_totals(activity, intake, runs, out)
    export = _sales_export(intake, runs, out)
    updated = VersionedTable(spark, f"{out}/sales_table").write(upsert_by_key(sales.select(*SALES_COLUMNS), export, "release_id", LINE_KEY))
    return merged.write(report_merged(clean_table(updated), as_platform(totals), out), runs + 1)


def refresh_merged_table(spark: SparkSession, folder: str) -> DataFrame:
    """Take in newly landed files and bring the merged table and its reports up to date."""
    landed = read_table(spark, folder, "landed_lines")
    out = job_dir(spark, "refresh", source=folder)
    return refresh_merged(read_activity(spark, folder), read_sales(spark, folder), landed, out)
