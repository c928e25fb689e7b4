"""Inputs that real landings bring: long fields, late files, damaged archives, stops.

All rows and archives here are made up for the tests.
"""

from __future__ import annotations

import io
import os
import time
import zipfile

import pytest
from pyspark.sql import functions as F

from gamefold.functions.csv_fields import raw_fields
from gamefold.plans import models
from gamefold.sources.archives import unpack
from gamefold.sources.sinks import land_csv, read_csv_folder, read_landed_csv, sink_csv
from gamefold.sources.tables import VersionedTable


def test_long_quoted_field(spark):
    title = "a,b" * 40_000
    row = spark.createDataFrame([(f'1,"{title} ""x""",play',)], "line string").select(raw_fields(F.col("line")).alias("f")).first()
    assert row.f == ["1", f'"{title} ""x"""', "play"]


def test_text_round_trips(spark, scratch):
    rows = [("\\N",), ("\\\\N",), (None,), ("",), ("two\nlines",), (" x ",)]
    table = spark.createDataFrame(rows, "name string")
    land_csv(table, f"{scratch}/a")
    assert sorted(map(str, read_landed_csv(spark, f"{scratch}/a", table.schema).collect())) == sorted(map(str, table.collect()))
    sink_csv(table, f"{scratch}/b")
    assert read_csv_folder(spark, f"{scratch}/b", table.schema).where("name like 'two%'").count() == 1


def _damaged_archive() -> bytes:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("good.csv", "1,2\n")
        archive.writestr("bad.csv", "3,4\n" * 500)
    data = bytearray(content.getvalue())
    at = data.rfind(b"bad.csv", 0, data.find(b"PK\x01\x02")) + len(b"bad.csv")
    data[at : at + 8] = b"\xff" * 8
    return bytes(data)


def test_damaged_member_is_listed(spark):
    rows = unpack(spark.createDataFrame([("x.zip", bytearray(_damaged_archive()))], "archive_name string, content binary")).collect()
    assert {(r.member_name, r.line_no, r.line) for r in rows} == {("good.csv", 1, "1,2"), ("bad.csv", None, None)}


def test_sample_has_every_title(spark, sf01):
    log = spark.read.parquet(f"{sf01}/play_log.parquet")
    want = {r.game_name: min(5, r["count"]) for r in log.groupBy("game_name").count().collect()}
    assert {r.game_name: r["count"] for r in models.sample_titles_for_review(spark, sf01).groupBy("game_name").count().collect()} == want


def test_stopped_write_keeps_last_version(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    assert table.read() is None
    table.write(spark.range(3))
    with pytest.raises(Exception):
        table.write(spark.range(5).selectExpr("if(id = 4, raise_error('stop'), id) id"))
    assert table.read().count() == 3
    assert table.write(table.read().union(spark.range(1))).count() == 4
