"""CSV field splitting and strict parsing against Python's csv module."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gamefold.functions.csv_fields import clean_line, fields

texts = st.text(alphabet=st.sampled_from(list('ab ,"\'é1.-')), max_size=8)


def render(values: list[str]) -> str:
    out = io.StringIO()
    csv.writer(out, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(values)
    return out.getvalue()


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.lists(texts, min_size=1, max_size=6), min_size=1, max_size=40))
def test_split_matches_python_csv(spark, rows):
    lines = [render(r) for r in rows]
    lines = [line for line in lines if line != ""]
    if not lines:
        return
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [list(r[0]) for r in df.select(fields(F.col("line"))).collect()]
    want = [next(csv.reader([line])) for line in lines]
    assert got == want


def test_clean_line_removes_bom_and_one_carriage_return(spark):
    # Made-up lines with a byte-order mark and carriage returns.
    df = spark.createDataFrame([("﻿a,b\r",), ("x\r\r",), ("plain",)], "line string")
    assert [r[0] for r in df.select(clean_line(F.col("line"))).collect()] == ["a,b", "x\r", "plain"]
