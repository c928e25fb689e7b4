"""Audit jobs against their reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from gamefold.plans import audit_sql, audits
from tests.compare import assert_same_rows, duck

TABLES = ["play_log", "release_sales"]

CASES = [
    (audits.activity_null_profile, audit_sql.ACTIVITY_NULL_PROFILE_SQL),
    (audits.operation_mix_audit, audit_sql.OPERATION_MIX_AUDIT_SQL),
    (audits.hours_per_user, audit_sql.HOURS_PER_USER_SQL),
    (audits.buyers_never_played, audit_sql.BUYERS_NEVER_PLAYED_SQL),
    (audits.daily_active_users, audit_sql.DAILY_ACTIVE_USERS_SQL),
    (audits.unmatched_titles, audit_sql.UNMATCHED_TITLES_SQL),
    (audits.title_release_fanout, audit_sql.TITLE_RELEASE_FANOUT_SQL),
    (audits.merge_reconciliation, audit_sql.MERGE_RECONCILIATION_SQL),
    (audits.regional_sales_by_platform, audit_sql.REGIONAL_SALES_BY_PLATFORM_SQL),
    (audits.engagement_by_publisher, audit_sql.ENGAGEMENT_BY_PUBLISHER_SQL),
    (audits.top_titles_by_play_hours, audit_sql.TOP_TITLES_BY_PLAY_HOURS_SQL),
    (audits.title_daily_engagement, audit_sql.TITLE_DAILY_ENGAGEMENT_SQL),
    (audits.player_retention_by_month, audit_sql.PLAYER_RETENTION_BY_MONTH_SQL),
    (audits.titles_bought_together, audit_sql.TITLES_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_audit_matches_reference_sql(spark, data_root, job, reference):
    folder = f"{data_root}/odd"
    assert_same_rows(job(spark, folder).collect(), duck(reference, folder, TABLES))
