"""Churn risk: outcomes against a plain-Python version, and how good the forecast is."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gamefold.plans.churn import active_days, churn_risk, player_churn_risk

JUNE, JULY = (datetime(2026, month, 1, tzinfo=timezone.utc) for month in (6, 7))


def utc(moment: datetime) -> datetime:
    return moment.astimezone(timezone.utc)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_outcomes_and_forecast(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    log = spark.read.parquet(f"{folder}/play_log.parquet").where("user_id is not null and event_time is not null")
    times = [(r.user_id, utc(r.event_time)) for r in log.select("user_id", "event_time").collect()]
    want = {}
    for cut_off in (JUNE, JULY):
        back = {u for u, t in times if cut_off <= t < cut_off + timedelta(days=30)}
        for user, t in times:
            if t < cut_off:
                last = max(t, want.get((cut_off, user), (t,))[0])
                want[cut_off, user] = (last, None if cut_off == JULY else user not in back)
    rows = player_churn_risk(spark, folder).collect()
    assert {(utc(r.cut_off), r.user_id): (utc(r.last_active), r.churned) for r in rows} == want and len(rows) == len(want)
    assert all(0 <= r.churn_probability <= 1 for r in rows)
    known = [(r.churn_probability, r.churned) for r in rows if r.churned is not None]
    share = sum(gone for _, gone in known) / len(known)
    missed = sum((p - gone) ** 2 for p, gone in known) / len(known)
    assert missed <= 0.8 * share * (1 - share)  # of what the true share, given to everyone, would miss by


def test_later_days_change_no_risk(spark, sf01):
    days = active_days(spark.read.parquet(f"{sf01}/play_log.parquet"))
    until = (JUNE - datetime(1970, 1, 1, tzinfo=timezone.utc)).days
    risks = [{r.user_id: r.risk for r in churn_risk(d, until).collect()} for d in (days, days.where(F.col("day") < until))]
    assert risks[0] == pytest.approx(risks[1])


def test_few_players(spark):
    start = datetime(2026, 5, 20, tzinfo=timezone.utc)
    days = active_days(spark.createDataFrame([(1, start), (1, start), (2, None), (None, start)], "user_id int, event_time timestamp"))
    until = (JUNE - datetime(1970, 1, 1, tzinfo=timezone.utc)).days
    assert [(r.user_id, r.gone, r.risk) for r in churn_risk(days, until).collect()] == [(1, 1.0, 0.5)]
    # The only one to learn from didn't come back.
    assert [round(r.risk, 2) for r in churn_risk(days, until + 25).collect()] == [1.0]
    assert not churn_risk(days.limit(0), until).collect()
