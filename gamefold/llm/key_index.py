"""Find documents that have a key in common, for many keys each.

Keys travel packed by parts of the index, a few bytes each.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamefold.llm.scratch import Scratch
from gamefold.llm.words import mix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK = 1 << 20  # keys that a task sorts at once
HEAVY = 64  # times a key may occur in a chunk before its documents are grouped by Spark
PACKED = "part int, keys binary, marks binary, owners binary, hot binary"


def _packed(part: int, keys: np.ndarray, marks: np.ndarray, hot: np.ndarray) -> tuple:
    names, owners = np.unique(marks, return_inverse=True)
    return part, keys.tobytes(), names.tobytes(), owners.astype(np.uint16 if len(names) <= 1 << 16 else np.uint32).tobytes(), hot.tobytes()


def _unpacked(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, marks and hot keys of the packed rows."""
    keys, marks, hot = [], [], []
    for row in table.select(["keys", "marks", "owners", "hot"]).to_pylist():
        keys.append(np.frombuffer(row["keys"], kind))
        width = len(row["owners"]) // max(len(keys[-1]), 1)
        marks.append(np.frombuffer(row["marks"], np.int64)[np.frombuffer(row["owners"], np.uint32 if width == 4 else np.uint16)])
        hot.append(np.frombuffer(row["hot"], np.uint32))
    return np.concatenate(keys), np.concatenate(marks), np.concatenate(hot)


def packed_keys(documents: Iterator[tuple[int, np.ndarray]], parts: int) -> Iterator[pa.RecordBatch]:
    """The (mark, keys) of a task's documents, packed into rows by the part of the index they belong to.

    A key that is frequent within a chunk goes to parts of its own, above ``parts``, which
    are dealt out by document; where the key belongs it is only announced.
    """

    def rows(keys: list[np.ndarray], marks: list[int]) -> Iterator[tuple]:
        owners = np.repeat(np.array(marks, np.int64), [len(k) for k in keys])
        joined = np.concatenate(keys)
        order = np.argsort(joined)
        joined, owners = joined[order], owners[order]
        part = ((joined >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        new = np.append(True, joined[1:] != joined[:-1])
        heavy = (np.diff(np.append(np.flatnonzero(new), len(joined))) > HEAVY)[np.cumsum(new) - 1]
        short = joined.astype(np.uint32)
        cuts = np.searchsorted(part, np.arange(parts + 1))
        for p in range(parts):
            here = slice(cuts[p], cuts[p + 1])
            light = ~heavy[here]
            if cuts[p + 1] > cuts[p]:
                yield _packed(p, short[here][light], owners[here][light], short[here][heavy[here] & new[here]])
        if heavy.any():
            groups = (part[heavy] << 32) | short[heavy].astype(np.int64)
            for at in range(0, len(groups), CHUNK // 16):
                some = owners[heavy][at : at + CHUNK // 16]
                lot = int(mix(some[:1].view(np.uint64) + np.uint64(at))[0] % np.uint64(parts))
                yield _packed(parts + lot, groups[at : at + CHUNK // 16], some, short[:0])

    def batch_of(keys: list[np.ndarray], marks: list[int]) -> pa.RecordBatch:
        part, *binary = zip(*rows(keys, marks))
        return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *(pa.array(c, pa.binary()) for c in binary)], names=["part", "keys", "marks", "owners", "hot"])

    keys, marks, seen, total = [], [], set(), 0
    for mark, own in documents:
        if mark not in seen and len(own):
            seen.add(mark)
            keys.append(own)
            marks.append(mark)
            total += len(own)
            if total >= CHUNK:
                yield batch_of(keys, marks)
                keys, marks, seen, total = [], [], set(), 0
    if keys:
        yield batch_of(keys, marks)


def _candidates(parts: int):
    """Leader and members of each key of one part; of frequent keys, only who has them."""

    def run(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        keys, marks, announced = _unpacked(table, np.int64 if part >= parts else np.uint32)
        none = np.empty(0, np.int64)
        if part >= parts:
            groups, leaders, members = keys, none, marks
        else:
            order = np.lexsort((marks, keys))
            keys, marks = keys[order], marks[order]
            fresh = np.append(True, (keys[1:] != keys[:-1]) | (marks[1:] != marks[:-1]))[: len(keys)]
            keys, marks = keys[fresh], marks[fresh]
            hot = np.isin(keys, announced)
            groups, hot_marks = (part << 32) | keys[hot].astype(np.int64), marks[hot]
            keys, marks = keys[~hot], marks[~hot]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
            sizes = np.diff(np.append(first, len(keys)))
            others = np.ones(len(keys), bool)
            others[first] = False
            pairs = np.stack([np.repeat(marks[first], sizes)[others], marks[others]])
            pairs = np.unique(pairs, axis=1) if pairs.shape[1] else pairs
            leaders, members = pairs[0], np.concatenate([hot_marks, pairs[1]])
        blank, pad = np.zeros(len(groups), np.int64), np.zeros(len(leaders), np.int64)
        is_pair = np.append(blank, pad + 1).astype(bool)
        return pa.table(
            {
                "group": pa.array(np.append(groups, pad), mask=is_pair),
                "leader": pa.array(np.append(blank, leaders), mask=~is_pair),
                "member": pa.array(members),
            }
        )

    return run


def groups_by_key(scratch: Scratch, packed: DataFrame, parts: int) -> DataFrame:
    """``leader`` and ``member`` of the documents that have a key in common, each pair once.

    The leader is the document with the smallest mark among those with the key.
    """
    found = scratch.keep(packed.groupBy("part").applyInArrow(_candidates(parts), "group bigint, leader bigint, member bigint"))
    hot = found.where("group is not null").select("group", "member").distinct()
    leaders = hot.groupBy("group").agg(F.min("member").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1").withColumnRenamed("group", "of")
    led = hot.join(leaders, F.col("group") == F.col("of")).where("member <> leader").select("leader", "member")
    return scratch.keep(found.where("group is null").select("leader", "member").union(led).distinct())
