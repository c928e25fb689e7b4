"""Upsert and attribute choice on small made-up rows."""

from __future__ import annotations

from gamefold.operators.merge import distinct_attributes, first_attributes, tuple_counts
from gamefold.operators.upsert import upsert_by_key


def test_upsert_takes_latest_update_row_whole(spark):
    base = spark.createDataFrame(
        [(1, "old", 1.0), (1, "old", 1.0), (2, "keep", 2.0), (3, "old3", 3.0)], "id bigint, name string, v double"
    )
    updates = spark.createDataFrame(
        [
            (1, "first", 10.0, "f1", 1),
            (1, "second", None, "f1", 2),
            (None, "ignored", 0.0, "f9", 1),
            (4, "new", 4.0, "f0", 7),
            (3, None, 30.0, "f2", 1),
            (3, "earlier", 31.0, "f1", 9),
        ],
        "id bigint, name string, v double, file_name string, line_no bigint",
    )
    got = sorted(tuple(r) for r in upsert_by_key(base, updates, "id", ["file_name", "line_no"]).collect())
    assert got == [(1, "second", None), (2, "keep", 2.0), (3, None, 30.0), (4, "new", 4.0)]


def test_first_attributes_use_code_point_order(spark):
    sales = spark.createDataFrame(
        [
            ("T", "b", "2001", "Zeta", "Acme"),
            ("T", "B", "2001", "Alpha", "Zed"),
            ("T", "B", "2001", "Alpha", "Zed"),
            ("U", "é", "1999", "Puzzle", "Yo"),
            ("U", "z", "1999", "Racing", "Yo"),
        ],
        "name string, platform string, year string, genre string, publisher string",
    )
    tuples = distinct_attributes(sales)
    firsts = {r["name"]: (r["platform"], r["genre"]) for r in first_attributes(tuples).collect()}
    assert firsts == {"T": ("B", "Alpha"), "U": ("z", "Racing")}
    assert {r["name"]: r["m"] for r in tuple_counts(tuples).collect()} == {"T": 2, "U": 2}
