"""Titles matched across spellings, against a plain-Python version of the rules."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from gamefold.operators.spelling import nearest_forms
from gamefold.plans import merge_jobs
from gamefold.plans.titles import master_titles, title_master


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def numerals(form: str) -> str:
    return "".join(c for c in form if unicodedata.category(c)[0] == "N")


def nearest(form: str, known: list[str]) -> tuple[int, str] | None:
    near = [k for k in known if numerals(k) == numerals(form) and 10 * abs(len(k) - len(form)) <= max(len(k), len(form))]
    fits = [(d, k) for k in near if 10 * (d := distance(form, k)) <= max(len(k), len(form))]
    return min(fits, default=None)


def bare(name: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKC", name).lower() if unicodedata.category(c)[0] in "LMN")


def changed(draw: random.Random, text: str, changes: int) -> str:
    for _ in range(changes):
        at, kind = draw.randrange(len(text) + 1), draw.randrange(3)
        text = text[:at] + draw.choice("abé") * (kind < 2) + text[at + (kind > 0) :]
    return text


def test_nearest_forms_equal_all_comparisons(spark):
    draw = random.Random(5)
    known = sorted({"".join(draw.choices("abé12", (9, 9, 9, 1, 1), k=draw.choice((5, 9, 10, 11, 19, 20, 30, 45)))) for _ in range(120)})
    forms = sorted({changed(draw, draw.choice(known), draw.randrange(1, 6)) for _ in range(500)} - set(known) - {""})
    tables = [spark.createDataFrame([(f, numerals(f)) for f in side], "form string, numerals string") for side in (forms, known)]
    got = {r.form: (r.distance, r.nearest) for r in nearest_forms(*tables).collect()}
    want = {f: found for f in forms if (found := nearest(f, known))}
    assert got == want and len(want) > 100


def expected(sales: list, activity: list) -> dict:
    """Records by title, from rows of the cleaned tables."""
    sold, played = Counter(r.name for r in sales), Counter(r.game_name for r in activity)
    known = sorted({bare(n) for n in sold} - {""})
    place = {f: f for f in known}
    for form in {bare(n) for n in played} - set(known) - {""}:
        place[form] = (nearest(form, known) or (0, form))[1]
    groups = defaultdict(lambda: [set(), 0, 0.0, 0.0, 0.0, set()])
    for r in sales:
        if bare(r.name):
            g = groups[bare(r.name)]
            g[0].add(r.name)
            g[1], g[2] = g[1] + 1, g[2] + r.global_sales
    for r in activity:
        if bare(r.game_name):
            g = groups[place[bare(r.game_name)]]
            g[0].add(r.game_name)
            g[3] += r.value if r.operation == "purchase" else 0
            g[4] += r.value if r.operation == "play" else 0
            g[5].add(r.user_id)
    out = {}
    for names, releases, total, units, hours, users in groups.values():
        counts = sold if releases else played
        out[min(names, key=lambda n: (-counts[n], n))] = (len(names), releases, total, units, hours, len(users))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_titles_equal_plain_rules(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    want = expected(merge_jobs.cleaned_sales(spark, folder).collect(), merge_jobs.cleaned_activity(spark, folder).collect())
    rows = title_master(spark, folder).collect()
    got = {r.title: tuple(r)[1:] for r in rows}
    assert len(got) == len(rows) and set(got) == set(want)
    for title, values in want.items():
        assert got[title] == pytest.approx(values, nan_ok=True), title


def test_no_titles(spark, sf001):
    sales, activity = merge_jobs.cleaned_sales(spark, sf001), merge_jobs.cleaned_activity(spark, sf001)
    assert not master_titles(sales.limit(0), activity.limit(0)).collect()
    assert all(r.players == 0 and r.releases for r in master_titles(sales, activity.limit(0)).collect())
