"""Top-n breakdowns with one row for everything else."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_MODES = ("other", "unknown")


def totals_by(df: DataFrame, dim: str, measure: str) -> DataFrame:
    """Sum of ``measure`` per value of ``dim`` (nulls skipped); null is a group."""
    return df.groupBy(F.col(dim).alias("key")).agg(F.sum(measure).alias("total"))


def top_keys(totals: DataFrame, n: int) -> DataFrame:
    """The ``n`` groups with the largest totals: null totals last, ties by key
    ascending (code point order) with the null key last.

    Planned as a per-partition top-n merged in one small final step
    (``TakeOrderedAndProject``), never a global sort or an unpartitioned window.
    """
    return totals.orderBy(F.col("total").desc_nulls_last(), F.col("key").asc_nulls_last()).limit(n)


def top_n_with_other(
    df: DataFrame,
    dim: str,
    measure: str = "global_sales",
    n: int = 20,
    nulls: str = "other",
    total_name: str = "total_global_sales",
) -> DataFrame:
    """Totals of the ``n`` best groups of ``dim`` and one ``Other <dim>`` row.

    ``nulls="other"``: the null group competes for a place and, ranked or not,
    is added to the ``Other`` row, so fewer than ``n`` named rows can appear.
    ``nulls="unknown"``: the null group is left out of the ranking and reported
    as ``Unknown <dim>``.  A ranked value equal to a label joins that label's row.
    At most ``n + 1`` (``n + 2``) rows; the totals add up to the input's total.

    The keys to keep have at most ``n`` rows, a bound fixed by the argument, so
    they are broadcast to the totals; the totals' shuffle is reused by both
    branches.
    """
    if nulls not in NULL_MODES:
        raise ValueError(f"nulls must be one of {NULL_MODES}, got {nulls!r}")
    other, unknown = f"Other {dim}", f"Unknown {dim}"
    totals = totals_by(df, dim, measure)
    named = F.col("key").isNotNull()
    # One place more makes up for the null group, so that both modes rank the same totals.
    ranked = top_keys(totals, n) if nulls == "other" else top_keys(top_keys(totals, n + 1).where(named), n)
    kept = ranked.where(named).select(F.col("key").alias("kept"))
    labelled = totals.join(F.broadcast(kept), F.col("key") == F.col("kept"), "left")
    key_text = F.col("key").cast("string")
    if nulls == "other":
        label = F.when(F.col("kept").isNotNull(), key_text).otherwise(F.lit(other))
    else:
        label = (
            F.when(F.col("kept").isNotNull(), key_text)
            .when(F.col("key").isNull(), F.lit(unknown))
            .otherwise(F.lit(other))
        )
    return labelled.groupBy(label.alias(dim)).agg(F.sum("total").alias(total_name))


def ranked_top(df: DataFrame, order: list, n: int, columns: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank`` column.

    The top ``n`` is taken first (a bounded per-partition top-n), and the rank
    is numbered over those ``n`` rows only.
    """
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)
