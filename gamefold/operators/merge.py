"""Fold per-title activity into the sales table.

The merged table holds every sales row plus, for each activity title, rows on
the activity platform (``steam``) carrying its purchases as ``global_sales``.
Every row of an activity title also gets the title's play hours and player
count.

Two attribute modes decide how activity rows pick up the text attributes of a
title's sales releases:

``all``  (default) one activity row per distinct tuple of the sales table's
         text columns with that title; this is the merged table's definition.  A title with
         ``m`` tuples gets ``m`` activity rows, and its hours and players are
         multiplied by ``m`` on every row of the title.
``one``  one activity row per title, with the attributes of its smallest tuple
         in (platform, year, genre, publisher) order, and metrics that are not
         multiplied, so purchases, hours and players are conserved.

Plan notes: the attribute lookup and the metric attachment are one left join
of the stacked sales rows and attribute tuples to the per-title table; active
titles with no tuple come from the same per-title table.  The activity rollup
is computed once (its exchanges are reused by both branches).  The per-title
side is unique on the title, so a title with many rows on the other side does
not multiply work, and adaptive execution splits a skewed title partition of
the left side.  No side is broadcast by hint: the title tables grow with the
data, and adaptive execution broadcasts one only when its measured size is
under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamefold.operators.conform import conform_to, select_by_type

ATTRIBUTE_MODES = ("all", "one")


def distinct_attributes(sales: DataFrame) -> DataFrame:
    """Distinct tuples of the sales table's text columns (schema order)."""
    return select_by_type(sales, T.StringType).dropDuplicates()


def tuple_counts(tuples: DataFrame, key: str = "name") -> DataFrame:
    """Per title, the number ``m`` of distinct attribute tuples."""
    return tuples.groupBy(key).agg(F.count(F.lit(1)).alias("m"))


def first_attributes(tuples: DataFrame, key: str = "name", order: list[str] | None = None) -> DataFrame:
    """Per title, the tuple smallest in ``order`` (default: the other text columns)."""
    order = order or [c for c in tuples.columns if c != key]
    smallest = F.min(F.struct(*[F.col(c) for c in order])).alias("t")
    return tuples.groupBy(key).agg(smallest).select(key, *[F.col(f"t.{c}").alias(c) for c in order])


def merge_sources(
    sales: DataFrame,
    rollup: DataFrame,
    key: str = "name",
    tag_column: str = "platform",
    exclude: tuple[str, ...] = ("platform", "year"),
    measure: str = "global_sales",
    metrics: tuple[str, str] = ("total_play_hours", "unique_player_on_steam"),
    attributes: str = "all",
) -> DataFrame:
    """The merged table: sales rows, then activity rows, with metrics attached.

    ``rollup`` has one row per title with ``key``, ``tag_column``, ``measure``
    and the two ``metrics`` (see :func:`gamefold.operators.rollup.activity_rollup`).
    ``exclude`` names the tuple columns the activity rows do not take from the
    sales table.  Output columns: the sales columns in order, then ``metrics``.

    Plan: the sales rows and the attribute tuples are stacked and left-joined
    to the per-title table.  A sales row takes its title's metrics; a tuple
    row becomes an activity row when its title is active.  Active titles with
    no tuple, flagged in the per-title table, add one activity row each.  Both
    branches read the same per-title table, so the activity rollup, the
    expensive side, is computed once; the stacked side of the left join can be
    split by adaptive execution when one title holds many sales rows.
    """
    if attributes not in ATTRIBUTE_MODES:
        raise ValueError(f"attributes must be one of {ATTRIBUTE_MODES}, got {attributes!r}")
    hours, users = metrics
    tuples = distinct_attributes(sales)
    if attributes == "all":
        lookup = tuples.drop(*[c for c in exclude if c != key])
        named = tuple_counts(tuples, key)
        factor = F.coalesce(F.col("m"), F.lit(1))
    else:
        lookup = first_attributes(tuples, key).drop(*[c for c in exclude if c != key])
        named = lookup.select(key, F.lit(1).alias("m"))
        factor = F.lit(1)

    # One row per active title, flagged when the sales table has tuples for it.
    titles = rollup.join(named, key, "left").select(
        F.col(key).alias("_title"),
        F.col(tag_column).alias("_tag"),
        F.col(measure).alias("_measure"),
        (F.col(hours) * factor).cast("double").alias(hours),
        (F.col(users) * factor).cast("bigint").alias(users),
        F.col("m").isNotNull().alias("_has_tuples"),
    )
    stacked = sales.withColumn("_sales", F.lit(True)).unionByName(
        conform_to(lookup, sales.schema).withColumn("_sales", F.lit(False))
    )
    # Sales rows keep their place; a tuple row becomes an activity row when its
    # title is active.
    joined = stacked.join(titles, stacked[key] == titles["_title"], "left").where(
        F.col("_sales") | F.col("_title").isNotNull()
    )
    out = []
    for f in sales.schema.fields:
        if f.name == tag_column:
            col = F.when(F.col("_sales"), F.col(f.name)).otherwise(F.col("_tag").cast(f.dataType))
        elif f.name == measure:
            col = F.when(F.col("_sales"), F.col(f.name)).otherwise(F.col("_measure").cast(f.dataType))
        else:
            col = F.col(f.name)
        out.append(col.alias(f.name))
    with_tuples = joined.select(*out, hours, users)

    # Active titles without any tuple give one activity row without attributes.
    lonely = titles.where(~F.col("_has_tuples")).select(
        *[
            (
                F.col("_title") if f.name == key
                else F.col("_tag") if f.name == tag_column
                else F.col("_measure") if f.name == measure
                else F.lit(None)
            ).cast(f.dataType).alias(f.name)
            for f in sales.schema.fields
        ],
        hours,
        users,
    )
    return with_tuples.unionByName(lonely)
