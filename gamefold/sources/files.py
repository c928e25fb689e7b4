"""Scan landed CSV files in storage by table spec.

The same rules as the landed-lines parser apply where Spark's CSV reader can
express them: columns bind by position to the declared schema, a header line
is skipped when the files have one, and fields that do not parse become null
(permissive mode).  Paths are any Hadoop URI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamefold.schemas import NULL_POLICIES
from gamefold.sources.specs import InvalidSpec, TableSpec

# Reader options shared by every scan: standard quoting with doubled quotes,
# text kept as is, unparsable fields null.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
}


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False, **options: str) -> DataFrame:
    """Read CSV files at ``path`` binding fields by position to ``schema``; empty fields, quoted or not, are null."""
    rows = spark.read.options(**{**CSV_OPTIONS, **options}).schema(schema).csv(path, header=header)
    texts = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({name: F.nullif(F.col(name), F.lit("")) for name in texts})


def infer_csv_schema(spark: SparkSession, path: str, header: bool) -> T.StructType:
    """Column names and types Spark infers from the files at ``path``.

    Inference samples the data in one distributed pass; only the schema comes
    back to the driver.
    """
    return spark.read.options(**CSV_OPTIONS).csv(path, header=header, inferSchema=True).schema


def load_table(spark: SparkSession, spec: TableSpec, root: str, **options: str) -> DataFrame:
    """Scan the files of one table spec under ``root``.

    Declared specs use their columns and types; autodetected specs use the
    schema inferred from the files.
    """
    if spec.handle_nulls not in NULL_POLICIES:
        raise InvalidSpec(f"table spec {spec.spec_id} ({spec.name}) is invalid: unknown policy")
    path = f"{root.rstrip('/')}/{spec.location.strip('/')}"
    schema = infer_csv_schema(spark, path, spec.has_header) if spec.autodetect else spec.declared_schema()
    return scan_csv(spark, path, schema, header=spec.has_header, **options)


def load_tables(spark: SparkSession, specs: list[TableSpec], root: str) -> dict[str, DataFrame]:
    """Scan every spec, keyed by its logical name (the first spec of a name wins)."""
    tables: dict[str, DataFrame] = {}
    for spec in sorted(specs, key=lambda s: s.spec_id):
        if spec.name not in tables:
            tables[spec.name] = load_table(spark, spec, root)
    return tables
