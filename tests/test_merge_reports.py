"""Merge and report jobs against their reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from gamefold.plans import merge_jobs as mj
from gamefold.plans import reports as rp
from gamefold.plans import sql
from tests.compare import assert_same_rows, duck

TABLES = ["play_log", "release_sales"]

CASES = [
    (mj.dedup_activity_rows, sql.DEDUP_ACTIVITY_SQL),
    (mj.fill_activity_nulls, sql.FILL_ACTIVITY_NULLS_SQL),
    (mj.drop_activity_null_rows, sql.DROP_ACTIVITY_NULL_ROWS_SQL),
    (mj.clean_activity_use_zero, sql.CLEAN_ACTIVITY_USE_ZERO_SQL),
    (mj.clean_activity_drop_row, sql.CLEAN_ACTIVITY_DROP_ROW_SQL),
    (mj.clean_sales_use_zero, sql.CLEAN_SALES_USE_ZERO_SQL),
    (mj.clean_sales_drop_row, sql.CLEAN_SALES_DROP_ROW_SQL),
    (mj.distinct_title_attributes, sql.DISTINCT_TITLE_ATTRIBUTES_SQL),
    (mj.title_rollup, sql.ACTIVITY_ROLLUP_SQL),
    (mj.merge_sources_all, sql.MERGED_TABLE_SQL),
    (mj.merge_sources_one_attribute, sql.MERGED_ONE_ATTRIBUTE_SQL),
    (mj.merge_sources_drop_row, sql.MERGED_DROP_ROW_SQL),
    (rp.sales_by_genre, sql.SALES_BY_GENRE_SQL),
    (rp.sales_by_platform, sql.SALES_BY_PLATFORM_SQL),
    (rp.sales_by_publisher, sql.SALES_BY_PUBLISHER_SQL),
    (rp.sales_by_year, sql.SALES_BY_YEAR_SQL),
    (rp.sales_by_publisher_unknown_bucket, sql.SALES_BY_PUBLISHER_UNKNOWN_BUCKET_SQL),
    (rp.sales_vs_play_hours, sql.SALES_VS_PLAY_HOURS_SQL),
    (rp.sales_vs_unique_players, sql.SALES_VS_UNIQUE_PLAYERS_SQL),
    (rp.sales_vs_play_hours_keyed, sql.SALES_VS_PLAY_HOURS_KEYED_SQL),
    (rp.report_suite, sql.REPORT_SUITE_SQL),
    (rp.publisher_platform_sales, sql.PUBLISHER_PLATFORM_SALES_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, reference, scale):
    folder = f"{data_root}/{scale}"
    got = job(spark, folder).collect()
    assert_same_rows(got, duck(reference, folder, TABLES))
