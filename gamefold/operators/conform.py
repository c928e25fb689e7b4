"""Projections that line tables with different schemas up for a union."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_by_type(df: DataFrame, data_type: type[T.DataType] = T.StringType) -> DataFrame:
    """The columns of ``df`` whose type is ``data_type``, in schema order."""
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, data_type)])


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: shared columns cast to the target type, the
    target's missing columns padded with typed nulls, extra columns removed."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def union_by_name(base: DataFrame, extra: DataFrame) -> DataFrame:
    """Append ``extra`` to ``base`` by column name, keeping duplicates."""
    return base.unionByName(conform_to(extra, base.schema))
