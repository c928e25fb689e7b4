"""Laws of the top-n report and the merge, on small generated tables."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gamefold.operators.cleaning import clean_table
from gamefold.operators.merge import merge_sources
from gamefold.operators.rollup import activity_rollup
from gamefold.operators.topn import top_n_with_other

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "e", "f", "g", "Other genre", ""]))
amounts = st.one_of(st.none(), st.integers(min_value=0, max_value=40).map(lambda v: v / 4))
titles = st.sampled_from(["Alpha", "alpha", "Beta", "Gamma", " Beta", ""])

sales_rows = st.lists(
    st.tuples(
        st.integers(1, 30), titles, st.sampled_from(["P1", "P2", "P3"]), st.sampled_from(["2001", "N/A"]),
        st.sampled_from(["Action", "Puzzle"]), st.one_of(st.none(), st.sampled_from(["Acme", "Zed"])), amounts,
    ),
    min_size=0, max_size=12,
)
activity_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 5)), st.one_of(st.none(), titles),
        st.sampled_from(["purchase", "play", "refund", "Play"]), amounts, st.sampled_from([0, 1]),
    ),
    min_size=0, max_size=20,
)
SALES_DDL = "release_id int, name string, platform string, year string, genre string, publisher string, global_sales double"
ACTIVITY_DDL = "user_id int, game_name string, operation string, value double, extra int"


@SETTINGS
@given(rows=st.lists(st.tuples(keys, amounts), min_size=1, max_size=40), n=st.integers(1, 5))
def test_top_n_conserves_total(spark, rows, n):
    df = spark.createDataFrame(rows, "genre string, global_sales double")
    total = sum(v for _, v in rows if v is not None)
    for nulls, cap in (("other", n + 1), ("unknown", n + 2)):
        out = top_n_with_other(df.repartition(3), "genre", n=n, nulls=nulls).collect()
        assert len(out) <= cap
        got = sum(r[1] for r in out if r[1] is not None)
        assert math.isclose(got, total, abs_tol=1e-9)
        assert len({r[0] for r in out}) == len(out)


@SETTINGS
@given(sales=sales_rows, activity=activity_rows, policy=st.sampled_from(["use_zero", "drop_row"]))
def test_merge_row_count_and_conservation(spark, sales, activity, policy):
    s = clean_table(spark.createDataFrame(sales, SALES_DDL), policy)
    a = clean_table(spark.createDataFrame(activity, ACTIVITY_DDL), policy)
    rollup = activity_rollup(a)
    merged = merge_sources(s, rollup)
    s_rows = s.collect()
    tuples = {}
    for r in s_rows:
        tuples.setdefault(r["name"], set()).add((r["name"], r["platform"], r["year"], r["genre"], r["publisher"]))
    titles = [r["name"] for r in rollup.collect()]
    expected = len(s_rows) + sum(max(1, len(tuples.get(t, ()))) for t in titles)
    assert merged.count() == expected

    one = merge_sources(s, rollup, attributes="one")
    steam = one.where(F.col("release_id").isNull() & (F.col("platform") == "steam"))
    assert steam.count() == len(titles)
    units = sum(r["value"] for r in a.collect() if r["operation"] == "purchase" and r["value"] is not None)
    got = steam.agg(F.sum("global_sales")).first()[0] or 0.0
    assert math.isclose(got * 1e6, units, abs_tol=1e-6)


@SETTINGS
@given(activity=activity_rows)
def test_rollup_ignores_partitioning(spark, activity):
    df = spark.createDataFrame(activity, ACTIVITY_DDL)
    a = sorted(map(tuple, activity_rollup(clean_table(df)).collect()))
    b = sorted(map(tuple, activity_rollup(clean_table(df.repartition(5))).collect()))
    assert a == b


def _cell(v):
    if v is None:
        return ("null",)
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    return ("v", type(v).__name__, v)


values = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 1.0, 2.5]))


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.one_of(st.none(), st.sampled_from([0, 1, 2])), st.one_of(st.none(), st.sampled_from(["", "a", "A", " a"])),
                  st.sampled_from(["play", "purchase", ""]), values, st.one_of(st.none(), st.just(0))),
        min_size=0, max_size=25,
    ),
    policy=st.sampled_from(["use_zero", "drop_row"]),
)
def test_cleaning_matches_plain_python(spark, rows, policy):
    got = clean_table(spark.createDataFrame(rows, ACTIVITY_DDL), policy).collect()
    distinct = {}
    for r in rows:
        distinct.setdefault(tuple(_cell(v) for v in r), r)
    kept = list(distinct.values())
    if policy == "use_zero":
        zeros = (0, "", "", 0.0, 0)
        want = [tuple(z if v is None else v for v, z in zip(r, zeros)) for r in kept]
    else:
        want = [r for r in kept if all(v is not None for v in r)]
    got_keys = sorted(tuple(_cell(v) for v in r) for r in got)
    assert got_keys == sorted(tuple(_cell(v) for v in r) for r in want)
