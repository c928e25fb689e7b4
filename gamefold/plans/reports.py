"""The merged table's reports: top-20 sales breakdowns and sales-versus-engagement points."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamefold.operators.points import sales_vs_metric
from gamefold.operators.topn import top_n_with_other
from gamefold.plans.merge_jobs import merged
from gamefold.session import job_dir
from gamefold.sources.tables import stored_copy

# The five reports of the suite: (report name, kind, column).
SUITE = [
    ("sales_per_genre", "top", "genre"),
    ("sales_per_platform", "top", "platform"),
    ("sales_per_publisher", "top", "publisher"),
    ("sales_vs_total_play_hours", "points", "total_play_hours"),
    ("sales_vs_unique_player_on_steam", "points", "unique_player_on_steam"),
]


def build_report(table: DataFrame, kind: str, column: str, n: int = 20) -> DataFrame:
    if kind == "top":
        return top_n_with_other(table, column, n=n)
    return sales_vs_metric(table, column)


def stacked(report: str, kind: str, column: str, rows: DataFrame) -> DataFrame:
    """One report in the suite's common shape: report, label, total, metric."""
    if kind == "top":
        return rows.select(
            F.lit(report).alias("report"),
            F.col(column).cast("string").alias("label"),
            F.col("total_global_sales").cast("double").alias("total"),
            F.lit(None).cast("double").alias("metric"),
        )
    return rows.select(
        F.lit(report).alias("report"),
        F.lit(None).cast("string").alias("label"),
        F.col("total_sales").cast("double").alias("total"),
        F.col(column).cast("double").alias("metric"),
    )


def report_suite_of(table: DataFrame, out_dir: str, n: int = 20, materialized: bool = False) -> DataFrame:
    """Compute and save the five reports from one materialized merged table.

    ``table`` is stored first, so the five reports read a few columns each of one
    copy instead of recomputing the merge five times.  Each report is written to its
    own parquet folder under ``out_dir``, replacing an earlier run's copy.  The
    returned rows stack the saved reports.  Pass ``materialized=True`` when
    ``table`` is already stored.
    """
    stored = table if materialized else stored_copy(table, "merged")
    parts = []
    for report, kind, column in SUITE:
        rows = build_report(stored, kind, column, n)
        path = f"{out_dir.rstrip('/')}/{report}"
        rows.write.mode("overwrite").parquet(path)
        parts.append(stacked(report, kind, column, stored.sparkSession.read.parquet(path)))
    return reduce(DataFrame.unionByName, parts)


# Jobs: (spark, folder) -> DataFrame


def sales_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return top_n_with_other(merged(spark, folder), "genre")


def sales_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    return top_n_with_other(merged(spark, folder), "platform")


def sales_by_publisher(spark: SparkSession, folder: str) -> DataFrame:
    return top_n_with_other(merged(spark, folder), "publisher")


def sales_by_publisher_unknown_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return top_n_with_other(merged(spark, folder), "publisher", nulls="unknown")


def sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return top_n_with_other(merged(spark, folder), "year")


def sales_by_genre_drop_row(spark: SparkSession, folder: str) -> DataFrame:
    """The genre report over inputs cleaned with the drop-row policy."""
    return top_n_with_other(merged(spark, folder, policy="drop_row"), "genre")


def merged_by_year_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Global sales per release year and platform; the rows that activity adds have a null year."""
    return merged(spark, folder).groupBy("year", "platform").agg(F.sum("global_sales").alias("total_global_sales"))


def sales_vs_play_hours(spark: SparkSession, folder: str) -> DataFrame:
    return sales_vs_metric(merged(spark, folder), "total_play_hours")


def sales_vs_unique_players(spark: SparkSession, folder: str) -> DataFrame:
    return sales_vs_metric(merged(spark, folder), "unique_player_on_steam")


def sales_vs_play_hours_keyed(spark: SparkSession, folder: str) -> DataFrame:
    return sales_vs_metric(merged(spark, folder), "total_play_hours", keep_key=True)


def report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All five reports from one merged table, saved under the job folder."""
    return report_suite_of(merged(spark, folder), job_dir(spark, "reports", source=folder))


def publisher_platform_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Global sales and row count per (publisher, platform) of the merged table:
    the cross-tab that the top-20 breakdowns flatten.  Nulls are groups."""
    return merged(spark, folder).groupBy("publisher", "platform").agg(
        F.sum("global_sales").alias("total_global_sales"),
        F.count(F.lit(1)).alias("rows"),
    )
