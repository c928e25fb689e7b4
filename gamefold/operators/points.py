"""Per-title points relating sales to an engagement metric."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sales_vs_metric(
    df: DataFrame,
    metric: str,
    key: str = "name",
    measure: str = "global_sales",
    keep_key: bool = False,
) -> DataFrame:
    """One point per title that has ``metric``: total sales and the metric.

    Rows lacking the metric or the measure are left out.  The metric repeats on
    every row of a title, so it is taken with ``max``; the measure is summed.
    Equal points stay separate rows.
    """
    points = (
        df.where(F.col(metric).isNotNull() & F.col(measure).isNotNull())
        .groupBy(key)
        .agg(F.sum(measure).alias("total_sales"), F.max(metric).alias(metric))
    )
    return points if keep_key else points.drop(key)
