"""Infer landed datasets' schemas and register them as named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamefold.sources.landed import class_name, data_lines, field_classes

INFERRED_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}


def infer_schemas(lines: DataFrame, datasets: list[tuple[str, str, bool]]) -> DataFrame:
    """``dataset, position, column_name, data_type`` of landed datasets, in one pass over their lines.

    ``datasets`` has each one's name, the prefix of its files, and whether their first
    lines are headers.  Names come from the header of the first file, lower-cased; without
    headers there are as many columns as lines have most often (ties: fewer), named
    c0, c1, ...

    A position's type is ``bigint`` if every non-empty field there is an
    integer within 64 bits, else ``double`` if every one is a decimal number,
    else ``string``; a position with no non-empty field is ``string``.  One aggregation,
    combined map-side, has a row for each dataset and position.
    """
    dataset, header = F.lit(None).cast("string"), F.lit(False)
    for name, prefix, has_header in datasets:
        here = F.col("file_name").startswith(prefix)
        dataset, header = F.when(here, name).otherwise(dataset), header | (here & F.lit(has_header))
    parsed = data_lines(lines.withColumn("dataset", dataset).where(F.col("dataset").isNotNull()))
    is_header = header & (F.col("line_no") == 1)
    names = F.when(is_header, F.transform("values", lambda v: F.struct(F.lit(0).alias("cls"), v.alias("name"))))
    fields = names.otherwise(F.transform(field_classes(F.col("values")), lambda c: F.struct(c.alias("cls"), F.lit(None).cast("string").alias("name"))))
    cells = parsed.select("dataset", "file_name", is_header.alias("is_header"), header.alias("headed"), F.posexplode(fields).alias("pos", "field"))
    positions = cells.groupBy("dataset", "headed", (F.col("pos") + 1).alias("position")).agg(
        F.max("field.cls").alias("cls"),
        F.count_if(~F.col("is_header")).alias("n"),
        F.min(F.when(F.col("is_header"), F.struct("file_name", "field.name"))).alias("first"),
    )
    # From here on there are only as many rows as columns.
    whole, order = Window.partitionBy("dataset"), Window.partitionBy("dataset").orderBy("position")
    ending = F.col("n") - F.coalesce(F.lead("n").over(order), F.lit(0))  # lines that end at this position
    counted = positions.withColumn("ending", ending).withColumn("usual", F.max(F.struct("ending", -F.col("position"))).over(whole))
    columns = counted.withColumn("of", F.min("first.file_name").over(whole)).where(
        F.when(F.col("headed"), F.col("first.file_name") == F.col("of")).otherwise(F.col("position") <= -F.col("usual")["col2"])
    )
    return columns.select(
        "dataset",
        F.col("position").cast("int").alias("position"),
        F.when(F.col("headed"), F.lower("first.name")).otherwise(F.concat(F.lit("c"), (F.col("position") - 1).cast("string"))).alias("column_name"),
        class_name(F.col("cls")).alias("data_type"),
    )


def register_csv_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    schema: T.StructType,
    header: bool,
    database_location: str | None = None,
    **options: str,
) -> None:
    """Create ``database`` if absent and (re)register ``table`` over the CSV folder.

    The table is external: dropping or replacing its registration never touches
    the files.  ``database_location`` places a newly created database; ``options`` are
    the CSV reader's.
    """
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    spark.catalog.createTable(
        f"{database}.{table}",
        path=path,
        source="csv",
        schema=schema,
        header=str(header).lower(),
        **{"escape": '"', **options},
    )


def scan_table(spark: SparkSession, database: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows of a registered table, with the columns its catalog entry declares.

    With ``schema``, a table that declares other names or types is refused.
    """
    rows = spark.table(f"`{database}`.`{table}`")
    if schema and [(f.name, f.dataType) for f in rows.schema] != [(f.name, f.dataType) for f in schema]:
        raise ValueError(f"{database}.{table} has columns {rows.schema.simpleString()}, not {schema.simpleString()}")
    return rows


def schema_of(rows: list) -> T.StructType:
    """The Spark schema of inferred ``(position, column_name, data_type)`` rows."""
    ordered = sorted(rows, key=lambda r: r["position"])
    return T.StructType([T.StructField(r["column_name"], INFERRED_TYPES[r["data_type"]]) for r in ordered])
