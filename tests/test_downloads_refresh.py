"""The merged table from downloads and from files that land over several runs.

Archives and files are cut from the test tables; damaged ones are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gamefold.operators import upkeep
from gamefold.operators.cleaning import clean_table
from gamefold.operators.merge import merge_sources
from gamefold.operators.rollup import activity_rollup
from gamefold.plans import downloads, loading, refresh
from gamefold.schemas import ACTIVITY_COLUMNS, ACTIVITY_SCHEMA, SALES_COLUMNS, SALES_SCHEMA
from gamefold.sources import archives
from gamefold.sources.catalog import scan_table
from gamefold.sources.landed import bind, data_lines
from gamefold.sources.tables import read_activity, read_table
from tests import brute


def rows_of(table):
    """Rows in a fixed order, sums rounded."""
    return sorted(brute.key(tuple(round(v, 6) if isinstance(v, float) and math.isfinite(v) else v for v in row)) for row in table.collect())


def merged(activity, sales):
    return merge_sources(clean_table(sales), activity_rollup(clean_table(activity)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_downloads_merge_as_their_lines_do(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    lines = archives.csv_member_lines(read_table(spark, folder, "dataset_archives"))
    base = F.lower(F.substring_index("member_name", "/", -1))
    parsed = [
        data_lines(lines.where(base.startswith(name)), header).select(*bind(F.col("values"), schema))
        for name, schema, header in (("activity", ACTIVITY_SCHEMA, False), ("sales", SALES_SCHEMA, True))
    ]
    first = downloads.merge_downloaded_datasets(spark, folder)
    assert first.columns == [*SALES_COLUMNS, "total_play_hours", "unique_player_on_steam"]
    want = rows_of(merged(*parsed))
    assert rows_of(first) == want and len(want) > 1
    for name, table in zip(("activity", "sales"), parsed):  # landing and loading by name change no value
        assert rows_of(scan_table(spark, downloads.DATABASE, name)) == rows_of(table)
    assert rows_of(downloads.merge_downloaded_datasets(spark, folder)) == want
    unopened = archives.unreadable_archives(read_table(spark, folder, "dataset_archives"))
    assert {r[0] for r in unopened.collect()} <= {r.archive_name for r in downloads.unreadable_downloads(spark, folder).collect()}


def test_tables_with_other_columns_are_refused(spark, data_root):
    downloads.merge_downloaded_datasets(spark, f"{data_root}/sf0.001")
    with pytest.raises(ValueError, match="has columns"):
        scan_table(spark, downloads.DATABASE, "activity", SALES_SCHEMA)


@pytest.fixture(scope="module")
def landed(spark, data_root):
    folder = f"{data_root}/odd"
    lines = read_table(spark, folder, "landed_lines").distinct()
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    sales = read_table(spark, folder, "release_sales").select(*SALES_COLUMNS).dropDuplicates(["release_id"])
    return read_activity(spark, folder), sales, lines, names


def test_refresh_in_any_order_gives_the_same(spark, landed, scratch):
    activity, sales, lines, names = landed
    export = {r.release_id: r for r in loading.parse_lines(lines.where(F.col("file_name").startswith("landing/sales/")), SALES_SCHEMA, header=True)
              .where("release_id is not null").orderBy("file_name", "line_no").collect()}
    kept = [tuple(r) for r in sales.collect() if r.release_id not in export] + [tuple(r[c] for c in SALES_COLUMNS) for r in export.values()]
    more = loading.parse_lines(lines.where(F.col("file_name").startswith("landing/activity/")), ACTIVITY_SCHEMA).select(*ACTIVITY_COLUMNS)
    want = rows_of(merged(activity.union(more), spark.createDataFrame(kept, SALES_SCHEMA)))
    late_first = lines.where(F.col("file_name").isin(names[1::2]))
    refresh.refresh_merged(activity, sales, late_first, f"{scratch}/a")
    assert rows_of(refresh.refresh_merged(activity, sales, lines, f"{scratch}/a")) == want
    assert rows_of(refresh.refresh_merged(activity, sales, lines, f"{scratch}/b")) == want
    assert spark.read.option("header", True).csv(f"{scratch}/a/merged").count() == len(want)


def test_refresh_goes_on_after_stops_and_rests_without_news(spark, landed, scratch, monkeypatch):
    activity, sales, lines, names = landed
    some = lines.where(F.col("file_name").isin(names[:3]))

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:  # after the lines are stored, before the ledger is
        stopped.setattr(refresh.VersionedTable, "write", stop)
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh_merged(activity, sales, some, scratch)
    with monkeypatch.context() as stopped:  # after the files are in, before the table is whole
        stopped.setattr(refresh, "report_merged", stop)
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh_merged(activity, sales, some, scratch)
    table = refresh.refresh_merged(activity, sales, some, scratch)
    assert refresh.FileIntake(spark, f"{scratch}/intake").lines().count() == some.count()
    monkeypatch.setattr(refresh, "report_merged", stop)  # nothing new: nothing is computed
    assert rows_of(refresh.refresh_merged(activity, sales, some, scratch)) == rows_of(table)


def test_refresh_without_any_file(spark, landed, scratch):
    activity, sales, lines, _ = landed
    assert rows_of(refresh.refresh_merged(activity, sales, lines.limit(0), scratch)) == rows_of(merged(activity, sales))


def test_refresh_adds_to_what_is_stored(spark, landed, scratch):
    activity, sales, lines, names = landed
    whole = rows_of(refresh.refresh_merged(activity, sales, lines, f"{scratch}/whole"))
    refresh.refresh_merged(activity, sales, lines.where(F.col("file_name").isin(names[::3])), f"{scratch}/parts")
    # The stored activity is in already: a later run doesn't read it again.
    gone = activity.limit(0)
    refresh.refresh_merged(gone, sales, lines.where(F.col("file_name").isin(names[1::3] + names[::3])), f"{scratch}/parts")
    assert rows_of(refresh.refresh_merged(gone, sales, lines, f"{scratch}/parts")) == whole


def test_rows_that_come_again_count_once(spark):
    schema = ACTIVITY_SCHEMA
    first = [(1, "a", "purchase", 1.0, 0), (None, "a", "play", float("nan"), None), (None, None, None, None, None)]
    second = [*first, (1, "a", "purchase", 2.0, 0), (0, "a", "play", 3.0, None), (2, None, "play", None, 1), (2, "", "play", 0.0, 1), (3, "b", "Play", 5.0, 0)]
    none = spark.createDataFrame([], upkeep.TOTALS)
    once = upkeep.add_to_totals(none, spark.createDataFrame(first, schema))
    got = upkeep.add_to_totals(once, spark.createDataFrame(second, schema), spark.createDataFrame(first, schema))
    want = upkeep.add_to_totals(none, spark.createDataFrame(second, schema))
    assert rows_of(got) == rows_of(want)
    assert {r.name: (r.units, r.users) for r in got.collect()} == {"a": (3.0, 2), "": (0.0, 2), "b": (0.0, 1)}
