"""Landed-file parsing, quarantine, specs, catalog, upsert and CSV round trips,
checked against plain-Python restatements of their rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gamefold.plans import loading, merge_jobs
from gamefold.sources.landed import lines_under
from gamefold.sources.tables import read_table
from tests import brute

ACTIVITY_TYPES = ["int", "str", "str", "double", "int"]
SALES_TYPES = ["bigint", "str", "str", "str", "str", "str", "double", "double", "double", "double", "double"]


def expected_parse(folder, prefix, types, header):
    out = []
    for r in brute.table(folder, "landed_lines"):
        if not r["file_name"].startswith(prefix) or (header and r["line_no"] == 1):
            continue
        text = brute.clean(r["line"])
        if text == "":
            continue
        out.append((r["file_name"], r["line_no"]) + brute.bind(brute.split(text), types))
    return sorted(out, key=brute.key)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_activity_lines_parse_like_python_csv(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = sorted((tuple(r) for r in loading.load_activity_lines(spark, folder).collect()), key=brute.key)
    want = expected_parse(folder, "landing/activity/", ACTIVITY_TYPES, header=False)
    assert len(got) == len(want)
    assert [brute.key(r) for r in got] == [brute.key(r) for r in want]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_lines_skip_header_and_bind_by_position(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = sorted((tuple(r) for r in loading.load_sales_lines(spark, folder).collect()), key=brute.key)
    want = expected_parse(folder, "landing/sales/", SALES_TYPES, header=True)
    assert [brute.key(r) for r in got] == [brute.key(r) for r in want]


def test_quarantine_reasons_follow_check_order(spark, data_root):
    folder = f"{data_root}/sf0.01"
    want = []
    for r in brute.table(folder, "landed_lines"):
        if not r["file_name"].startswith("landing/activity/"):
            continue
        text = brute.clean(r["line"])
        if text == "":
            continue
        f = brute.split(text)
        reason = None
        if len(f) != 5:
            reason = "field count"
        elif f[0] != "" and brute.as_int(f[0]) is None:
            reason = "bad user_id"
        elif f[3] != "" and brute.as_double(f[3]) is None:
            reason = "bad value"
        elif f[4] != "" and brute.as_int(f[4]) is None:
            reason = "bad extra"
        if reason:
            want.append((r["file_name"], r["line_no"], r["line"], reason))
    got = [tuple(r) for r in loading.quarantine_bad_activity_lines(spark, folder).collect()]
    assert sorted(got) == sorted(want)
    assert want, "the landed files hold bad lines"


def test_spec_validation(spark, data_root):
    folder = f"{data_root}/sf0.01"
    specs = sorted(brute.table(folder, "table_specs"), key=lambda s: s["spec_id"])
    seen, want = set(), []
    for s in specs:
        reason = None
        declared = not s["autodetect"]
        if declared and (not s["columns"] or not s["types"]):
            reason = "missing columns"
        elif declared and len(s["columns"]) != len(s["types"]):
            reason = "length mismatch"
        elif declared and any(t not in ("int", "str", "double") for t in s["types"]):
            reason = "unknown type"
        elif s["handle_nulls"] not in ("use_zero", "drop_row"):
            reason = "unknown policy"
        elif s["name"] in seen:
            reason = "duplicate name"
        seen.add(s["name"])
        want.append((s["spec_id"], s["name"], reason is None, reason))
    got = sorted(tuple(r) for r in loading.validate_table_specs(spark, folder).collect())
    assert got == want


def test_catalog_inference_and_registration(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {(r["dataset"], r["position"]): (r["column_name"], r["data_type"])
           for r in loading.catalog_landed_datasets(spark, folder).collect()}

    def classify(values):
        rank = 0
        for v in values:
            if v == "":
                continue
            c = 1 if brute.as_int(v, 64) is not None else 2 if brute.as_double(v) is not None else 3
            rank = max(rank, c)
        return ["string", "bigint", "double", "string"][rank]

    lines = brute.table(folder, "landed_lines")
    act = [brute.split(brute.clean(r["line"])) for r in lines
           if r["file_name"].startswith("landing/activity/") and brute.clean(r["line"]) != ""]
    counts = {}
    for f in act:
        counts[len(f)] = counts.get(len(f), 0) + 1
    n = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    for p in range(n):
        assert got[("activity", p + 1)] == (f"c{p}", classify([f[p] for f in act if p < len(f)]))
    sales = sorted((r for r in lines if r["file_name"].startswith("landing/sales/")),
                   key=lambda r: (r["file_name"], r["line_no"]))
    header = [h.lower() for h in brute.split(brute.clean(sales[0]["line"]))]
    data = [brute.split(brute.clean(r["line"])) for r in sales if r["line_no"] != 1 and brute.clean(r["line"]) != ""]
    for p, name in enumerate(header):
        assert got[("sales", p + 1)] == (name, classify([f[p] for f in data if p < len(f)]))
    assert spark.catalog.tableExists("gamefold_landing.sales")
    registered = spark.table("gamefold_landing.sales")
    assert registered.columns == header
    assert registered.count() == len(data)
    loading.catalog_landed_datasets(spark, folder)
    assert spark.table("gamefold_landing.activity").count() == len(act)


def test_upsert_prefers_latest_export_row_and_is_idempotent(spark, data_root):
    folder = f"{data_root}/odd"
    base = {}
    for r in brute.table(folder, "release_sales"):
        base[r["release_id"]] = tuple(r.values())
    export = {}
    for r in sorted(loading.load_sales_lines(spark, folder).collect(), key=lambda r: (r["file_name"], r["line_no"])):
        if r["release_id"] is not None:
            export[r["release_id"]] = tuple(r)[2:]
    want = sorted({**base, **export}.values(), key=brute.key)
    first = sorted((tuple(r) for r in loading.upsert_sales_export(spark, folder).collect()), key=brute.key)
    second = sorted((tuple(r) for r in loading.upsert_sales_export(spark, folder).collect()), key=brute.key)
    assert [brute.key(r) for r in first] == [brute.key(r) for r in want]
    assert first == second


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_csv_round_trip_is_exact(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    src = sorted((tuple(r.values()) for r in brute.table(folder, "release_sales")), key=brute.key)
    got = sorted((tuple(r) for r in loading.round_trip_sales_csv(spark, folder).collect()), key=brute.key)
    assert [brute.key(r) for r in got] == [brute.key(r) for r in src]


def test_round_trip_keeps_hard_text(spark, scratch):
    from gamefold.sources.sinks import land_csv, read_landed_csv

    # Made-up text values that plain CSV settings would change.
    rows = [(1, None), (2, ""), (3, "  padded  "), (4, 'quote " and, comma'), (5, "line\nbreak"), (6, "Ünïcödé")]
    df = spark.createDataFrame(rows, "id bigint, text string")
    land_csv(df, f"{scratch}/csv")
    assert sorted(read_landed_csv(spark, f"{scratch}/csv", df.schema).collect()) == sorted(df.collect())


def test_export_applies_default_text_rules(spark, data_root):
    folder = f"{data_root}/sf0.01"
    table = merge_jobs.merged(spark, folder)

    def default_rules(row):
        out = []
        for v in row:
            if isinstance(v, str):
                v = v.strip() or None
            out.append(v)
        return tuple(out)

    want = sorted((default_rules(r) for r in table.collect()), key=brute.key)
    got = sorted((tuple(r) for r in merge_jobs.export_merged_csv(spark, folder).collect()), key=brute.key)
    assert [brute.key(r) for r in got] == [brute.key(r) for r in want]
    files = [f for f in spark.read.text(f"{spark.conf.get('spark.checkpoint.dir', None) or spark.sparkContext.getCheckpointDir()}/gamefold/export_merged_csv/*").inputFiles()]
    assert len(files) == 1


def test_landed_prefix_filter_reaches_the_scan(spark, data_root):
    lines = lines_under(read_table(spark, f"{data_root}/sf0.01", "landed_lines"), "landing/sales/")
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(file_name,landing/sales/)" in plan
    assert lines.where(F.col("line_no") == 1).count() > 0


def test_spec_rules_on_made_up_specs(spark):
    from gamefold.sources.specs import InvalidSpec, resolve_spec, validate_specs

    # Made-up specs, one per rule, plus an autodetected spec whose declared fields are ignored.
    rows = [
        (1, "a", "x/", False, False, [], ["int"], "use_zero"),
        (2, "b", "x/", False, False, ["c1", "c2"], ["int"], "use_zero"),
        (3, "c", "x/", False, False, ["c1"], [None], "use_zero"),
        (4, "d", "x/", False, False, ["c1"], ["str"], "drop_rows"),
        (5, "e", "x/", True, True, None, ["weird"], "drop_row"),
        (6, "e", "x/", True, True, None, None, "drop_row"),
    ]
    ddl = ("spec_id int, name string, location string, autodetect boolean, has_header boolean, "
           "columns array<string>, types array<string>, handle_nulls string")
    specs = spark.createDataFrame(rows, ddl)
    got = {r["spec_id"]: r["reason"] for r in validate_specs(specs).collect()}
    assert got == {1: "missing columns", 2: "length mismatch", 3: "unknown type", 4: "unknown policy",
                   5: None, 6: "duplicate name"}
    assert resolve_spec(specs, "e").spec_id == 5
    with pytest.raises(InvalidSpec):
        resolve_spec(specs, "a")
