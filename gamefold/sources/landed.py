"""Parse landed CSV text, one row per physical line, into typed tables.

Landed files are kept as rows of ``(file_name, line_no, line)``.  Parsing is a
projection over those rows: remove a byte-order mark and a trailing carriage
return, skip empty lines (and a header line when the files have one), split
the line into fields with standard CSV quoting and bind the fields by position
to a schema.  Empty fields and fields that do not parse as their column's type
become null; missing fields are null and surplus fields are ignored.  Text is
kept as is.  All of it is built-in column expressions, so a scan of landed
lines parses in the same generated code as the scan itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamefold.functions.csv_fields import clean_line, fields, fits, is_double, is_int, parse_field

LINE_KEY = ["file_name", "line_no"]


def lines_under(lines: DataFrame, prefix: str) -> DataFrame:
    """Landed lines of the files whose name starts with ``prefix``.

    The prefix test is pushed into the parquet scan as a string filter.
    """
    return lines.where(F.col("file_name").startswith(prefix))


def data_lines(lines: DataFrame, header: bool = False) -> DataFrame:
    """Non-empty lines with ``text`` cleaned and ``values`` split into fields.

    With ``header`` the first line of every file is skipped, whatever it holds.
    """
    out = lines.withColumn("text", clean_line(F.col("line")))
    if header:
        out = out.where(F.col("line_no") != 1)
    return out.where(F.col("text") != "").withColumn("values", fields(F.col("text")))


def bind(values: F.Column, schema: T.StructType) -> list[F.Column]:
    """Field values bound by position to ``schema``, parsed strictly."""
    return [parse_field(F.get(values, i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]


def parse_lines(lines: DataFrame, schema: T.StructType, header: bool = False) -> DataFrame:
    """Typed rows of ``schema``, one per non-empty data line, keyed by file and line."""
    parsed = data_lines(lines, header)
    return parsed.select(*LINE_KEY, *bind(F.col("values"), schema))


def check_lines(lines: DataFrame, schema: T.StructType, header: bool = False) -> DataFrame:
    """Lines that do not fit ``schema``, with the first reason each fails.

    Reasons, in order: ``field count`` when the line does not have exactly as
    many fields as the schema; then ``bad <column>`` for the first non-empty
    numeric field that does not parse as its type.  Text fields always pass.
    """
    parsed = data_lines(lines, header)
    n = len(schema.fields)
    reason = F.when(F.size("values") != n, F.lit("field count"))
    for i, field in enumerate(schema.fields):
        text = F.get(F.col("values"), i)
        ok = fits(text, field.dataType)
        if ok is not None:
            reason = reason.when((text != "") & ~ok, F.lit(f"bad {field.name}"))
    return (
        parsed.select(*LINE_KEY, "line", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def field_classes(values: F.Column) -> F.Column:
    """Per field, its narrowest type class: 0 empty, 1 bigint, 2 double, 3 string."""
    return F.transform(
        values,
        lambda v: F.when(v == "", 0).when(is_int(v, 64), 1).when(is_double(v), 2).otherwise(3),
    )


# Type names of the field classes, indexed by class.
CLASS_NAMES = ["string", "bigint", "double", "string"]


def class_name(cls: F.Column) -> F.Column:
    """The type name of a field class (see :func:`field_classes`)."""
    return F.element_at(F.array(*[F.lit(n) for n in CLASS_NAMES]), cls + 1)
