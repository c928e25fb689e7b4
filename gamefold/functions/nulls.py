"""Null handling expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def zero_of(data_type: T.DataType) -> Column | None:
    """The filler for a null of ``data_type``: 0 for numbers, '' for text.

    Other types (booleans, dates, nested types) have no filler and stay null.
    """
    if isinstance(data_type, T.NumericType):
        return F.lit(0).cast(data_type)
    if isinstance(data_type, T.StringType):
        return F.lit("")
    return None


def filled(name: str, data_type: T.DataType) -> Column:
    """Column ``name`` with nulls replaced by the zero of its type.

    Only null is replaced; NaN is a value and stays, unlike ``DataFrame.na.fill``.
    """
    zero = zero_of(data_type)
    col = F.col(name)
    return (F.coalesce(col, zero) if zero is not None else col).alias(name)


def none_null(names: list[str]) -> Column:
    """True when none of the columns is null (NaN and '' count as values)."""
    cond = F.lit(True)
    for name in names:
        cond = cond & F.col(name).isNotNull()
    return cond
