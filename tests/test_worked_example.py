"""A small hand-worked example through cleaning, merge and reports, under both
null policies, plus plan checks on the merge and report plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gamefold.operators.cleaning import clean_table
from gamefold.operators.merge import merge_sources
from gamefold.operators.points import sales_vs_metric
from gamefold.operators.rollup import activity_rollup
from gamefold.operators.topn import top_n_with_other

# Made-up activity and sales rows: Alpha has two releases, Beta's purchases differ
# only by a null, Gamma has no release and a null user, Delta has no activity.
ACTIVITY = [
    (1, "Alpha", "purchase", 1.0, 0), (1, "Alpha", "purchase", 1.0, 0), (1, "Alpha", "play", 10.0, 0),
    (2, "Alpha", "purchase", 1.0, 0), (2, "Alpha", "play", 2.5, 0), (3, "Beta", "purchase", 1.0, 0),
    (3, "Beta", "purchase", 1.0, None), (4, "Gamma", "purchase", 1.0, 0), (4, "Gamma", "play", None, 0),
    (None, "Gamma", "play", 4.0, 0), (5, "Gamma", "refund", 1.0, 0),
]
SALES = [
    (1, "Alpha", "P1", "2001", "Action", "Acme", 1.0, 3.0),
    (2, "Alpha", "P2", "2002", "Action", "Acme", 0.5, 2.0),
    (3, "Beta", "P1", "N/A", "Puzzle", None, 0.5, 1.0),
    (4, "Delta", "P2", "2004", "Puzzle", "Zed", 0.25, 0.5),
    (4, "Delta", "P2", "2004", "Puzzle", "Zed", 0.25, 0.5),
]
ACTIVITY_DDL = "user_id int, game_name string, operation string, value double, extra int"
SALES_DDL = ("release_id int, name string, platform string, year string, genre string, publisher string, "
             "regional_sales double, global_sales double")


def build(spark, policy, attributes="all"):
    activity = clean_table(spark.createDataFrame(ACTIVITY, ACTIVITY_DDL), policy)
    sales = clean_table(spark.createDataFrame(SALES, SALES_DDL), policy)
    return merge_sources(sales, activity_rollup(activity), attributes=attributes)


def rounded(rows):
    return sorted(tuple(str(round(v, 6) if isinstance(v, float) else v) for v in r) for r in rows)


def test_merged_use_zero(spark):
    got = rounded(build(spark, "use_zero").collect())
    want = rounded([
        (1, "Alpha", "P1", "2001", "Action", "Acme", 1.0, 3.0, 25.0, 4),
        (2, "Alpha", "P2", "2002", "Action", "Acme", 0.5, 2.0, 25.0, 4),
        (3, "Beta", "P1", "N/A", "Puzzle", "", 0.5, 1.0, 0.0, 1),
        (4, "Delta", "P2", "2004", "Puzzle", "Zed", 0.25, 0.5, None, None),
        (None, "Alpha", "steam", None, "Action", "Acme", None, 0.000002, 25.0, 4),
        (None, "Alpha", "steam", None, "Action", "Acme", None, 0.000002, 25.0, 4),
        (None, "Beta", "steam", None, "Puzzle", "", None, 0.000002, 0.0, 1),
        (None, "Gamma", "steam", None, None, None, None, 0.000001, 4.0, 3),
    ])
    assert got == want


def test_merged_drop_row_has_seven_rows(spark):
    assert build(spark, "drop_row").count() == 7


@pytest.mark.parametrize(
    "policy,dim,want",
    [
        ("use_zero", "genre", {"Action": 5.000004, "Puzzle": 1.500002, "Other genre": 0.000001}),
        ("use_zero", "platform", {"P1": 4.0, "P2": 2.5, "steam": 0.000007}),
        ("use_zero", "publisher", {"Acme": 5.000004, "": 1.000002, "Zed": 0.5, "Other publisher": 0.000001}),
        ("drop_row", "genre", {"Action": 5.000004, "Puzzle": 0.5, "Other genre": 0.000002}),
        ("drop_row", "platform", {"P1": 3.0, "P2": 2.5, "steam": 0.000006}),
        ("drop_row", "publisher", {"Acme": 5.000004, "Zed": 0.5, "Other publisher": 0.000002}),
    ],
)
def test_top_n_reports(spark, policy, dim, want):
    got = {r[0]: round(r[1], 6) for r in top_n_with_other(build(spark, policy), dim).collect()}
    assert got == want


@pytest.mark.parametrize(
    "policy,metric,want",
    [
        ("use_zero", "total_play_hours", [(5.000004, 25.0), (1.000002, 0.0), (0.000001, 4.0)]),
        ("use_zero", "unique_player_on_steam", [(5.000004, 4), (1.000002, 1), (0.000001, 3)]),
        ("drop_row", "total_play_hours", [(5.000004, 25.0), (0.000001, 0.0), (0.000001, 0.0)]),
        ("drop_row", "unique_player_on_steam", [(5.000004, 4), (0.000001, 1), (0.000001, 2)]),
    ],
)
def test_points(spark, policy, metric, want):
    got = sorted((round(r[0], 6), r[1]) for r in sales_vs_metric(build(spark, policy), metric).collect())
    assert got == sorted(want)


def test_one_attribute_conserves_purchases_and_hours(spark):
    table = build(spark, "use_zero", attributes="one")
    steam = table.where(F.col("release_id").isNull())
    assert steam.count() == 3
    assert round(steam.agg(F.sum("global_sales")).first()[0] * 1e6, 6) == 5.0
    assert sorted(r[0] for r in steam.select("total_play_hours").collect()) == [0.0, 4.0, 12.5]


def test_null_key_ranked_first_goes_to_other(spark):
    rows = [(f"k{i:02d}", 1.0) for i in range(20)] + [(None, 100.0)]
    df = spark.createDataFrame(rows, "publisher string, global_sales double")
    other = {r[0]: r[1] for r in top_n_with_other(df, "publisher").collect()}
    assert len(other) == 20 and other["Other publisher"] == 101.0
    unknown = {r[0]: r[1] for r in top_n_with_other(df, "publisher", nulls="unknown").collect()}
    assert unknown["Unknown publisher"] == 100.0 and "Other publisher" not in unknown


def test_tie_at_the_cut_keeps_smaller_key(spark):
    rows = [(f"k{i:02d}", 10.0 - i * 0.25) for i in range(19)] + [("zz", 1.0), ("aa", 1.0)]
    got = {r[0] for r in top_n_with_other(spark.createDataFrame(rows, "genre string, global_sales double"), "genre").collect()}
    assert "aa" in got and "zz" not in got and "Other genre" in got


def test_plans_have_no_cartesian_product_or_python(spark):
    table = build(spark, "use_zero")
    for df in (table, top_n_with_other(table, "publisher"), sales_vs_metric(table, "total_play_hours")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "TakeOrderedAndProject" in top_n_with_other(table, "genre")._jdf.queryExecution().executedPlan().toString()


def test_operators_start_no_job(spark, data_root):
    from gamefold.sources.tables import read_activity, read_sales

    folder = f"{data_root}/sf0.001"
    activity, sales = read_activity(spark, folder), read_sales(spark, folder)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("plan-building", "operators only build plans")
    try:
        table = merge_sources(clean_table(sales), activity_rollup(clean_table(activity)))
        for dim in ("genre", "publisher"):
            top_n_with_other(table, dim)
        top_n_with_other(table, "publisher", nulls="unknown")
        sales_vs_metric(table, "total_play_hours", keep_key=True)
        merge_sources(clean_table(sales, "drop_row"), activity_rollup(clean_table(activity, "drop_row")),
                      attributes="one")
        assert list(tracker.getJobIdsForGroup("plan-building")) == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
