"""Approximate engagement summaries over the whole activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamefold.operators.approx import approx_distinct_per_key, approx_quantiles_per_key, heavy_keys
from gamefold.sources.tables import read_table


def approx_unique_players_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per title, from HyperLogLog++ sketches."""
    log = read_table(spark, folder, "play_log").where(F.col("game_name").isNotNull())
    return approx_distinct_per_key(log, "game_name", "user_id").withColumnRenamed(
        "approx_distinct", "approx_players"
    )


def approx_play_hours_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of session hours per title."""
    log = read_table(spark, folder, "play_log").where(
        F.col("game_name").isNotNull()
        & (F.col("operation") == "play")
        & F.col("value").isNotNull()
        & ~F.isnan("value")
    )
    q = approx_quantiles_per_key(log, "game_name", "value", [0.5, 0.9])
    return q.select(
        "game_name",
        F.col("n").alias("plays"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
    )


def approx_heavy_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles that each hold at least one percent of all activity rows."""
    log = read_table(spark, folder, "play_log")
    return heavy_keys(log, "game_name", 0.01).select("game_name", F.col("rows").alias("est_rows"))
