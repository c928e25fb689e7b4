"""Keep per-title totals up to date from the rows that are new.

A row counts once, however often it arrives, so new rows are first compared with
all earlier ones.  The earlier rows are the large side.  They are only ever filtered by
the new ones (a semi join), so while those are few enough to be broadcast, the earlier
rows are scanned where they lie and never shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamefold.operators.cleaning import fill_nulls
from gamefold.operators.rollup import conditional_sum

TOTALS = "name string, units double, hours double, users bigint"


def _matching(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """``left`` joined to ``right`` on all columns; null equals null and NaN equals NaN."""
    other = right.toDF(*(f"_{name}" for name in right.columns))
    return left.join(other, reduce(and_, (left[name].eqNullSafe(other[f"_{name}"]) for name in left.columns)), how)


def unseen(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """Those of the distinct ``rows`` that ``earlier``, with the same columns, doesn't hold."""
    return _matching(rows, _matching(earlier, rows, "left_semi"), "left_anti")


def add_to_totals(totals: DataFrame, rows: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """``totals`` (name, units, hours, users) after distinct activity ``rows`` have come in.

    ``earlier`` has the activity rows that ``totals`` covers; leave it out if there are none.
    Nulls are filled after duplicates are gone, as in cleaning: rows that differ
    only by null versus 0 both count.
    """
    pairs = lambda table: fill_nulls(table.select("game_name", "user_id"))
    players = pairs(rows).distinct()
    if earlier is not None:
        rows, players = unseen(rows, earlier), unseen(players, pairs(earlier))
    sums = fill_nulls(rows).groupBy(F.col("game_name").alias("name")).agg(
        conditional_sum("operation", "purchase", "value").alias("units"),
        conditional_sum("operation", "play", "value").alias("hours"),
        F.lit(0).cast("bigint").alias("users"),
    )
    counts = players.groupBy(F.col("game_name").alias("name")).agg(
        F.lit(0.0).alias("units"), F.lit(0.0).alias("hours"), F.count(F.lit(1)).alias("users")
    )
    stacked = totals.unionByName(sums).unionByName(counts)
    return stacked.groupBy("name").agg(*(F.sum(name).alias(name) for name in ("units", "hours", "users")))
