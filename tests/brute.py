"""Plain-Python restatements of the parsing rules, for brute-force checks."""

from __future__ import annotations

import csv
import datetime
import math
import re

import pyarrow.parquet as pq

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity|NaN")


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def clean(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def split(text: str) -> list[str]:
    return next(csv.reader([text], quotechar='"', doublequote=True, strict=False))


def as_int(text, bits=32):
    if text is None or not INT.fullmatch(text):
        return None
    v = int(text)
    return v if -(1 << (bits - 1)) <= v < (1 << (bits - 1)) else None


def as_double(text):
    if text is None or not DEC.fullmatch(text):
        return None
    return float(text)


def bind(fields: list[str], types: list[str]) -> tuple:
    out = []
    for i, t in enumerate(types):
        f = fields[i] if i < len(fields) else None
        if f == "":
            f = None
        if t == "int":
            out.append(as_int(f))
        elif t == "bigint":
            out.append(as_int(f, 64))
        elif t == "double":
            out.append(as_double(f))
        else:
            out.append(f)
    return tuple(out)


def _cell(v):
    if v is None:
        return (0, 0)
    if isinstance(v, float) and math.isnan(v):
        return (1, 0)
    if isinstance(v, (bool, int, float)):
        return (2, v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return (4, v)
    if isinstance(v, datetime.date):
        return (5, v)
    return (3, str(v))


def key(row) -> tuple:
    """A sortable, comparable form of a row: NaN equals NaN, None sorts first,
    time zones resolved to UTC."""
    return tuple(_cell(v) for v in row)
