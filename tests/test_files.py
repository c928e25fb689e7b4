"""Scanning landed CSV files by spec."""

from __future__ import annotations

import pytest

from gamefold.plans import loading
from gamefold.schemas import ACTIVITY_SCHEMA, SALES_SCHEMA
from gamefold.sources.files import infer_csv_schema, load_tables, scan_csv
from gamefold.sources.specs import InvalidSpec, TableSpec


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_declared_scan_binds_by_position_and_nulls_bad_fields(spark, tmp_path):
    # Made-up landed activity lines, some of them deliberately broken.
    _write(
        tmp_path / "landing/activity/a.csv",
        '1,"Alpha, the ""first""",purchase,1.0,0\n'
        "3000000000,Beta,play,N/A,1.5\n"
        "2,Gamma,play\n"
        "4,Delta,play,2.5,0,surplus\n",
    )
    rows = scan_csv(spark, str(tmp_path / "landing/activity"), ACTIVITY_SCHEMA).collect()
    got = sorted((tuple(r) for r in rows), key=lambda r: r[1])
    assert got == [
        (1, 'Alpha, the "first"', "purchase", 1.0, 0),
        (None, "Beta", "play", None, None),
        (4, "Delta", "play", 2.5, 0),
        (2, "Gamma", "play", None, None),
    ]


def test_specs_load_declared_and_inferred_tables(spark, tmp_path):
    _write(tmp_path / "landing/activity/a.csv", "1,Alpha,purchase,1.0,0\n2,Beta,play,2.5,0\n")
    _write(tmp_path / "landing/sales/s.csv", "release_id,name,global_sales\n7,Alpha,1.5\n8,Beta,2.0\n")
    specs = [
        TableSpec(1, "activity", "landing/activity/", False, False, ACTIVITY_SCHEMA.fieldNames(),
                  ["int", "str", "str", "double", "int"], "use_zero"),
        TableSpec(2, "sales", "landing/sales/", True, True, None, None, "use_zero"),
        TableSpec(3, "activity", "landing/other/", False, False, ["x"], ["int"], "use_zero"),
    ]
    tables = load_tables(spark, specs, str(tmp_path))
    assert sorted(tables) == ["activity", "sales"]
    assert tables["activity"].count() == 2
    assert tables["sales"].schema.simpleString() == "struct<release_id:int,name:string,global_sales:double>"
    assert sorted(r["name"] for r in tables["sales"].collect()) == ["Alpha", "Beta"]
    assert infer_csv_schema(spark, str(tmp_path / "landing/activity"), False).fieldNames()[0] == "_c0"


def test_pipeline_over_csv_files_equals_the_one_over_landed_lines(spark, tmp_path):
    # Made-up activity and sales files, with an unparsable field and a repeated row.
    files = {
        "landing/activity/a.csv": '1,"Alpha, the first",purchase,2.0,0\n2,Beta,play,N/A,0\n',
        "landing/activity/b.csv": "2,Beta,play,2.5,0\n2,Beta,play,2.5,0\n",
        "landing/sales/s.csv": ",".join(SALES_SCHEMA.fieldNames()) + '\n7,"Alpha, the first",PC,2001,Puzzle,Acme,1.0,0.5,0.0,0.0,1.5\n',
    }
    lines = []
    for name, text in files.items():
        _write(tmp_path / name, text)
        lines += [(name, k + 1, line) for k, line in enumerate(text.splitlines())]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(f"{tmp_path}/landed_lines.parquet")
    specs = [
        (1, "activity", "landing/activity/", False, False, ACTIVITY_SCHEMA.fieldNames(), ["int", "str", "str", "double", "int"], "use_zero"),
        (2, "sales", "landing/sales/", True, True, None, None, "use_zero"),
    ]
    schema = "spec_id int, name string, location string, autodetect boolean, has_header boolean, columns array<string>, types array<string>, handle_nulls string"
    spark.createDataFrame(specs, schema).write.parquet(f"{tmp_path}/table_specs.parquet")
    from_files = sorted(map(repr, loading.merge_and_report_csv_files(spark, str(tmp_path)).collect()))
    from_lines = sorted(map(repr, loading.run_merge_and_reports(spark, str(tmp_path)).collect()))
    assert from_files == from_lines and len(from_files) == 3


def test_spec_with_unknown_policy_is_refused(spark, tmp_path):
    with pytest.raises(InvalidSpec):
        load_tables(spark, [TableSpec(1, "sales", "landing/sales/", True, True, None, None, "keep")], str(tmp_path))
