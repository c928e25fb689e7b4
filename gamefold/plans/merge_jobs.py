"""Cleaning, rollup and merge jobs over the activity log and the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamefold.operators.cleaning import clean_table, dedup_rows, drop_null_rows, fill_nulls
from gamefold.operators.merge import distinct_attributes, merge_sources
from gamefold.operators.rollup import activity_rollup
from gamefold.session import job_dir
from gamefold.sources.sinks import read_csv_folder, sink_csv
from gamefold.sources.tables import read_activity, read_sales, stored_copy


def cleaned_activity(spark: SparkSession, folder: str, policy: str = "use_zero") -> DataFrame:
    return clean_table(read_activity(spark, folder), policy)


def cleaned_sales(spark: SparkSession, folder: str, policy: str = "use_zero") -> DataFrame:
    return clean_table(read_sales(spark, folder), policy)


def rolled_up_activity(spark: SparkSession, folder: str, policy: str = "use_zero") -> DataFrame:
    """The per-title rollup of the activity log cleaned with ``policy``.

    Every shuffle in this plan is preceded by a map-side combine: the
    deduplication is hashed on all five columns, the distinct-user step on
    (title, user) and the final step on the title, so neither a title nor a
    single busy (title, user) pair holding a large share of the rows sends
    those rows to one task.
    """
    return activity_rollup(cleaned_activity(spark, folder, policy))


def merged(spark: SparkSession, folder: str, policy: str = "use_zero", attributes: str = "all") -> DataFrame:
    """The merged table over inputs cleaned with ``policy``."""
    rollup = rolled_up_activity(spark, folder, policy)
    return merge_sources(cleaned_sales(spark, folder, policy), rollup, attributes=attributes)


# Jobs: (spark, folder) -> DataFrame


def dedup_activity_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per set of fully equal activity rows."""
    return dedup_rows(read_activity(spark, folder))


def fill_activity_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Activity rows with null numbers as 0 and null text as ''."""
    return fill_nulls(read_activity(spark, folder))


def drop_activity_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Activity rows with no null in any column, duplicates kept."""
    return drop_null_rows(read_activity(spark, folder))


def clean_activity_use_zero(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_activity(spark, folder, "use_zero")


def clean_activity_drop_row(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_activity(spark, folder, "drop_row")


def clean_sales_use_zero(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_sales(spark, folder, "use_zero")


def clean_sales_drop_row(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_sales(spark, folder, "drop_row")


def distinct_title_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct text tuples of the cleaned sales table: the merge's lookup."""
    return distinct_attributes(cleaned_sales(spark, folder))


def title_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per title of the cleaned activity log, shaped like a sales row."""
    return rolled_up_activity(spark, folder)


def merge_sources_all(spark: SparkSession, folder: str) -> DataFrame:
    """The merged table (use-zero inputs, every attribute tuple), saved as CSV.

    The CSV copy, written in parallel, goes to the input's folder under
    ``<shared>/gamefold/merged``, replacing the previous one; the returned rows are the merged table itself.
    """
    table = stored_copy(merged(spark, folder), "merged")
    sink_csv(table, job_dir(spark, "merged", source=folder))
    return table


def merge_sources_one_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Merged table with one activity row per title and conserved metrics."""
    return merged(spark, folder, attributes="one")


def merge_sources_drop_row(spark: SparkSession, folder: str) -> DataFrame:
    """Merged table over inputs cleaned with the drop-row policy."""
    return merged(spark, folder, policy="drop_row")


def export_merged_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Save the merged table as one CSV file with a header and read it back.

    Default CSV text rules apply on both sides, so outer white space is removed
    from text and empty text reads back as null.
    """
    table = merged(spark, folder)
    out = job_dir(spark, "export_merged_csv", source=folder)
    sink_csv(table, out, single_file=True)
    return read_csv_folder(spark, out, table.schema)
