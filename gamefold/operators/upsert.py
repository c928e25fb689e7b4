"""Upsert rows into a table by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Of the rows of each ``key``, the one that is largest in ``order``; null keys are left out."""
    last = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(F.struct(*rows.columns), F.struct(*order)).alias("row"))
    return last.select("row.*")


def upsert_by_key(base: DataFrame, updates: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key`` found in either input.

    A key present in ``updates`` takes the update row that is largest in
    ``order``; other keys keep their ``base`` row (base copies of one key are
    equal).  Rows are taken whole, nulls included.  Rows with a null key in
    ``updates`` are ignored.  Both inputs are shuffled once on ``key`` and the
    choice is a ``max_by`` aggregation, combined map-side.
    """
    columns = base.columns
    ranked_base = base.select(*columns, F.lit(0).alias("_src"), *[F.lit(None).cast(updates.schema[c].dataType).alias(c) for c in order])
    ranked_updates = updates.where(F.col(key).isNotNull()).select(*columns, F.lit(1).alias("_src"), *order)
    chosen = (
        ranked_base.unionByName(ranked_updates)
        .groupBy(key)
        .agg(F.max_by(F.struct(*columns), F.struct("_src", *order)).alias("row"))
    )
    return chosen.select(*[F.col(f"row.{c}").alias(c) for c in columns])
