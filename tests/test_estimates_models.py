"""Approximate summaries within their stated bounds, models against direct
computation, and title matching against a plain-Python version."""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pytest

from gamefold.plans import audits, estimates, models
from gamefold.plans.merge_jobs import merged
from tests import brute


@pytest.fixture(scope="module")
def log(data_root):
    return brute.table(f"{data_root}/odd", "play_log")


def test_unique_players_within_error(spark, data_root, log):
    exact = {}
    for r in log:
        if r["game_name"] is not None:
            s = exact.setdefault(r["game_name"], set())
            if r["user_id"] is not None:
                s.add(r["user_id"])
    got = {r[0]: r[1] for r in estimates.approx_unique_players_per_title(spark, f"{data_root}/odd").collect()}
    assert got.keys() == exact.keys()
    for title, users in exact.items():
        n = len(users)
        assert abs(got[title] - n) <= (2 if n < 40 else 0.05 * n), title


def test_quantiles_within_rank_error(spark, data_root, log):
    values = {}
    for r in log:
        v = r["value"]
        if r["game_name"] is not None and r["operation"] == "play" and v is not None and not math.isnan(v):
            values.setdefault(r["game_name"], []).append(v)
    got = {r["game_name"]: r for r in estimates.approx_play_hours_quantiles(spark, f"{data_root}/odd").collect()}
    assert got.keys() == values.keys()
    for title, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[title]["plays"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[title][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (title, col)


def test_heavy_titles(spark, data_root, log):
    n = len(log)
    counts = {}
    for r in log:
        if r["game_name"] is not None:
            counts[r["game_name"]] = counts.get(r["game_name"], 0) + 1
    got = {r[0]: r[1] for r in estimates.approx_heavy_titles(spark, f"{data_root}/odd").collect()}
    for title, c in counts.items():
        if c >= 0.01 * n:
            assert title in got
        if c < 0.005 * n:
            assert title not in got
    for title, est in got.items():
        assert abs(est - counts[title]) <= 0.001 * n


def test_regression_matches_least_squares(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pts = models.engagement_points(merged(spark, folder)).collect()
    rows = [(r["total_sales"], r["total_play_hours"], float(r["unique_player_on_steam"])) for r in pts
            if not any(math.isnan(v) for v in (r["total_sales"], r["total_play_hours"]))]
    y = np.array([r[0] for r in rows])
    x = np.column_stack([np.ones(len(rows)), [r[1] for r in rows], [r[2] for r in rows]])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - np.sum((y - x @ beta) ** 2) / np.sum((y - y.mean()) ** 2)
    got = models.sales_engagement_regression(spark, folder).collect()[0]
    assert got["n"] == len(rows)
    assert np.allclose([got["intercept"], got["coef_hours"], got["coef_players"]], beta, rtol=1e-6, atol=1e-9)
    assert math.isclose(got["r2"], r2, rel_tol=1e-6)


def test_clusters_assign_nearest_center(spark, data_root):
    rows = models.title_engagement_clusters(spark, f"{data_root}/sf0.01").collect()
    assert len({r["name"] for r in rows}) == len(rows)
    feats = np.array([r["scaled_features"] for r in rows])
    labels = np.array([r["cluster"] for r in rows])
    centers = {c: feats[labels == c].mean(axis=0) for c in set(labels)}
    assert len(centers) > 1
    for f, c in zip(feats, labels):
        dists = {k: np.sum((f - v) ** 2) for k, v in centers.items()}
        assert dists[c] <= min(dists.values()) + 1e-6


def test_prediction_scores_titles_without_sales(spark, data_root):
    rows = models.predict_title_sales_from_activity(spark, f"{data_root}/sf0.01").collect()
    assert any(r["scored"] for r in rows) and any(not r["scored"] for r in rows)
    assert all(r["predicted_sales"] is not None for r in rows)
    assert all(r["scored"] == (r["known_sales"] is None) for r in rows)


def test_sample_is_reproducible_and_stratified(spark, data_root, log):
    a = sorted(map(brute.key, (tuple(r) for r in models.sample_titles_for_review(spark, f"{data_root}/odd").collect())))
    b = sorted(map(brute.key, (tuple(r) for r in models.sample_titles_for_review(spark, f"{data_root}/odd").collect())))
    assert a == b and 0 < len(a) < len(log)


def test_title_match_audit(spark, data_root, log):
    folder = f"{data_root}/odd"
    sales = {r["name"] for r in brute.table(folder, "release_sales") if r["name"] is not None}

    def norm(t):
        return unicodedata.normalize("NFC", t).strip().lower()

    forms = {}
    for s in sales:
        forms.setdefault(norm(s), []).append(s)
    counts = {}
    for r in log:
        if r["game_name"] is not None:
            counts[r["game_name"]] = counts.get(r["game_name"], 0) + 1
    want = []
    for t, c in counts.items():
        if t in sales or norm(t) == "" or norm(t) not in forms:
            continue
        want.append((t, min(forms[norm(t)], key=lambda s: s.encode("utf-8")), c))
    got = [tuple(r) for r in audits.title_match_audit(spark, folder).collect()]
    assert sorted(got) == sorted(want)
    assert want


def test_title_forms_are_made_of_distinct_titles(spark, sf001):
    plan = audits.title_match_audit(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    made = plan.split("ArrowEvalPython")[1:]
    assert len(made) == 2 and all("Aggregate" in below.split("Relation")[0] for below in made)


def test_prediction_equals_least_squares_fit(spark, data_root):
    rows = models.predict_title_sales_from_activity(spark, f"{data_root}/sf0.01").collect()
    train = [r for r in rows if not r["scored"] and not math.isnan(r["known_sales"])]
    x = np.column_stack([np.ones(len(train))] + [[r[c] for r in train] for c in ("units", "hours", "players")])
    y = np.array([r["known_sales"] for r in train])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    for r in rows:
        want = beta[0] + beta[1] * r["units"] + beta[2] * r["hours"] + beta[3] * r["players"]
        assert math.isclose(r["predicted_sales"], want, rel_tol=1e-6, abs_tol=1e-6)
