"""Jobs that load landed files: spec checks, parsing, quarantine, catalog, upsert.

Landed files are the ``landed_lines`` table (one row per physical line of each
landed CSV file).  Parsed tables and quarantined lines are written under the
shared folder, in a sub-folder keyed by the input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamefold.operators.cleaning import clean_table
from gamefold.operators.merge import merge_sources
from gamefold.operators.rollup import activity_rollup
from gamefold.operators.upsert import upsert_by_key
from gamefold.plans.reports import report_suite_of
from gamefold.schemas import SALES_SCHEMA
from gamefold.session import job_dir
from gamefold.sources.catalog import infer_schemas, register_csv_table, schema_of
from gamefold.sources.files import load_table, scan_csv
from gamefold.sources.landed import LINE_KEY, check_lines, data_lines, lines_under, parse_lines
from gamefold.sources.sinks import land_csv, read_landed_csv, sink_csv
from gamefold.sources.specs import resolve_spec, validate_specs
from gamefold.sources.tables import VersionedTable, read_table, stored_copy

ACTIVITY_PREFIX = "landing/activity/"
SALES_PREFIX = "landing/sales/"
CATALOG_DATABASE = "gamefold_landing"


def _store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` (replacing it) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_activity_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed activity lines parsed with the declared schema of the valid
    ``activity`` spec, keyed by ``file_name, line_no``."""
    spec = resolve_spec(read_table(spark, folder, "table_specs"), "activity")
    lines = lines_under(read_table(spark, folder, "landed_lines"), spec.location)
    return parse_lines(lines, spec.declared_schema(), header=spec.has_header)


def load_sales_lines(spark: SparkSession, folder: str, prefix: str = SALES_PREFIX) -> DataFrame:
    """Landed sales lines bound by position to the sales schema; line 1 of each
    file is its header and gives no row."""
    lines = lines_under(read_table(spark, folder, "landed_lines"), prefix)
    return parse_lines(lines, SALES_SCHEMA, header=True)


# Jobs: (spark, folder) -> DataFrame


def validate_table_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each configured table spec can be loaded, and why not."""
    return validate_specs(read_table(spark, folder, "table_specs"))


def load_activity_declared(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landed activity files and save them as the activity table."""
    return _store(load_activity_lines(spark, folder), job_dir(spark, "tables", "activity", source=folder))


def quarantine_bad_activity_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed activity lines that do not fit the declared schema, with the first
    reason each fails, saved apart from the activity table."""
    spec = resolve_spec(read_table(spark, folder, "table_specs"), "activity")
    lines = lines_under(read_table(spark, folder, "landed_lines"), spec.location)
    bad = check_lines(lines, spec.declared_schema(), header=spec.has_header)
    return _store(bad, job_dir(spark, "quarantine", "activity", source=folder))


def load_sales_with_header(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landed sales files that start with a header."""
    return load_sales_lines(spark, folder)


def catalog_landed_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each landed dataset's columns and types, land its data lines as a
    CSV folder and register that folder as a table in ``gamefold_landing``.

    Re-running replaces the earlier registration.  The inferred schemas are
    per-column metadata, so bringing them to the driver to declare the tables
    is bounded by the column count, not the data.
    """
    lines = read_table(spark, folder, "landed_lines")
    datasets = [("activity", ACTIVITY_PREFIX, False), ("sales", SALES_PREFIX, True)]
    inferred = stored_copy(infer_schemas(lines, datasets), "schemas")
    for dataset, prefix, header in datasets:
        path = job_dir(spark, "landed", dataset, source=folder)
        data_lines(lines_under(lines, prefix), header=header).select("text").write.mode("overwrite").text(path)
        register_csv_table(
            spark, CATALOG_DATABASE, dataset, path, schema_of(inferred.where(F.col("dataset") == dataset).collect()), header=False,
            database_location=job_dir(spark, "warehouse", f"{CATALOG_DATABASE}.db"),
        )
    return inferred


def upsert_sales_export(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the newer landed sales export into the stored sales table.

    The stored table starts as ``release_sales``.  Each run writes a new version
    beside the last complete one, which stays valid until the new one is whole, so
    a run that stops midway loses nothing.  Running again with the same export
    changes nothing.
    """
    stored = VersionedTable(spark, job_dir(spark, "tables", "sales", source=folder))
    base = stored.read() or read_table(spark, folder, "release_sales")
    export = load_sales_lines(spark, folder)
    updated = upsert_by_key(base.select(*SALES_SCHEMA.fieldNames()), export, "release_id", LINE_KEY)
    return stored.write(updated)


def round_trip_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Land the sales table as CSV that reads back as exactly the same rows."""
    sales = read_table(spark, folder, "release_sales")
    path = job_dir(spark, "landed", "sales_csv", source=folder)
    land_csv(sales, path)
    return read_landed_csv(spark, path, sales.schema)


def run_merge_and_reports(spark: SparkSession, folder: str) -> DataFrame:
    """From the table specs: load landed files, clean, merge, save, report.

    Activity and sales are parsed from their landed files as the valid specs
    declare; both are cleaned with the activity spec's policy; the merged table
    is materialized once, saved as CSV and used for the five reports.
    Reruns replace every output.
    """
    specs = read_table(spark, folder, "table_specs")
    activity_spec = resolve_spec(specs, "activity")
    sales_spec = resolve_spec(specs, "sales")
    lines = read_table(spark, folder, "landed_lines")
    activity = parse_lines(
        lines_under(lines, activity_spec.location), activity_spec.declared_schema(), activity_spec.has_header
    ).drop(*LINE_KEY)
    sales = parse_lines(lines_under(lines, sales_spec.location), SALES_SCHEMA, header=True).drop(*LINE_KEY)
    return merge_and_report(activity, sales, activity_spec.handle_nulls, job_dir(spark, "pipeline", source=folder))


def merge_and_report_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """The same pipeline over CSV files in storage.

    ``folder`` holds ``table_specs.parquet`` and, at each spec's location, a folder of
    CSV files.  Specs that aren't valid are refused.  Fields may hold line breaks, so each
    file is read by one task.
    """
    specs = read_table(spark, folder, "table_specs")
    activity_spec, sales_spec = resolve_spec(specs, "activity"), resolve_spec(specs, "sales")
    activity = load_table(spark, activity_spec, folder, multiLine="true")
    sales = scan_csv(spark, f"{folder.rstrip('/')}/{sales_spec.location.strip('/')}", SALES_SCHEMA, header=True, multiLine="true")
    return merge_and_report(activity, sales, activity_spec.handle_nulls, job_dir(spark, "pipeline", source=folder))


def merge_and_report(activity: DataFrame, sales: DataFrame, policy: str, out: str) -> DataFrame:
    """Clean both tables, merge them, and save the merged table as CSV and its five reports under ``out``."""
    return report_merged(clean_table(sales, policy), activity_rollup(clean_table(activity, policy)), out)


def report_merged(sales: DataFrame, rollup: DataFrame, out: str) -> DataFrame:
    """Merge clean sales with the activity rollup, and save the merged table as CSV and its five reports under ``out``."""
    table = stored_copy(merge_sources(sales, rollup), "merged")
    sink_csv(table, f"{out}/merged")
    report_suite_of(table, f"{out}/reports", materialized=True)
    return table
