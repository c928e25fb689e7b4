"""Approximate per-key summaries built on Spark's mergeable sketches.

Each is a partial aggregation: every task folds its rows into a small sketch
(HyperLogLog registers, a quantile summary) and only the sketches are
shuffled, so a key holding a large share of the rows costs no more shuffle
than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_key(df: DataFrame, key: str, value: str, bits: int = 14) -> DataFrame:
    """Estimated distinct non-null ``value`` per ``key``.

    A sketch has ``2 ** bits`` registers (14: a standard error below 1%), but stays
    a short list of values while a key has few of them.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value, bits))
    return df.groupBy(key).agg(F.coalesce(estimate, F.lit(0)).cast("double").alias("approx_distinct"))


def approx_quantiles_per_key(
    df: DataFrame, key: str, value: str, probabilities: list[float], accuracy: int = 1000
) -> DataFrame:
    """Row count and approximate quantiles of ``value`` per ``key``.

    Each quantile is a value of the key's rows whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    q = F.percentile_approx(value, probabilities, accuracy)
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))


def heavy_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    Counts per key come from a partial aggregation; the table's row count is a
    scalar subquery, so the threshold never passes through Python.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= F.lit(share) * total)
