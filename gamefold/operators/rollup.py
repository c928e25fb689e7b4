"""Roll an activity log up to one row per title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conditional_sum(kind: str, label: str, value: str):
    """Sum of ``value`` over rows whose ``kind`` equals ``label`` exactly; 0 if none."""
    return F.sum(F.when(F.col(kind) == label, F.col(value)).otherwise(F.lit(0.0)))


def title_totals(
    activity: DataFrame,
    key: str = "game_name",
    kind: str = "operation",
    value: str = "value",
    user: str = "user_id",
    purchase: str = "purchase",
    play: str = "play",
) -> DataFrame:
    """Per title: ``units`` bought, ``hours`` played and distinct ``users``.

    Operations match exactly; other operations add 0 to both sums.  The player
    count covers users of any operation.  The sums and the distinct count share
    one aggregation, which Spark runs as a partial aggregation by (title, user)
    followed by one by title, so a title holding a large share of the rows is
    combined map-side before either shuffle.
    """
    return activity.groupBy(F.col(key).alias("name")).agg(
        conditional_sum(kind, purchase, value).alias("units"),
        conditional_sum(kind, play, value).alias("hours"),
        F.count_distinct(F.col(user)).alias("users"),
    )


def activity_rollup(
    activity: DataFrame,
    key: str = "game_name",
    tag: str = "steam",
    divisor: float = 1_000_000.0,
    **columns: str,
) -> DataFrame:
    """One row per title shaped like a sales row: the activity source as a platform.

    ``global_sales`` is units bought divided by ``divisor`` (units to millions),
    ``total_play_hours`` the hours played and ``unique_player_on_steam`` the
    distinct users.
    """
    return as_platform(title_totals(activity, key=key, **columns), tag, divisor)


def as_platform(totals: DataFrame, tag: str = "steam", divisor: float = 1_000_000.0) -> DataFrame:
    """Per-title ``units``, ``hours`` and ``users`` as the rows of :func:`activity_rollup`."""
    return totals.select(
        "name",
        F.lit(tag).alias("platform"),
        (F.col("units") / F.lit(divisor)).cast("double").alias("global_sales"),
        F.col("hours").cast("double").alias("total_play_hours"),
        F.col("users").alias("unique_player_on_steam"),
    )
