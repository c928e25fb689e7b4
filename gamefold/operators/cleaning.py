"""Cleaning: exact deduplication and null handling under a policy.

Deduplication runs before null handling, so rows that differ only by null
versus 0 (or null versus '') both survive and become equal after filling.
Only null is filled or dropped; NaN is a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gamefold.functions.nulls import filled, none_null
from gamefold.schemas import NULL_POLICIES


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per set of fully equal rows (null equals null, NaN equals NaN)."""
    return df.dropDuplicates()


def fill_nulls(df: DataFrame) -> DataFrame:
    """Numeric nulls become 0 of their type and string nulls become ''."""
    return df.select(*[filled(f.name, f.dataType) for f in df.schema.fields])


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Rows with no null in any column; duplicates are kept."""
    return df.where(none_null(df.columns))


def clean_table(df: DataFrame, policy: str = "use_zero") -> DataFrame:
    """Deduplicate, then fill (``use_zero``) or drop (``drop_row``) nulls."""
    if policy not in NULL_POLICIES:
        raise ValueError(f"unknown cleaning policy {policy!r}; expected one of {NULL_POLICIES}")
    deduped = dedup_rows(df)
    return fill_nulls(deduped) if policy == "use_zero" else drop_null_rows(deduped)
