"""Add up vectors that tasks make, without gathering them in one place."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


PIECE = 1 << 15
TOGETHER = 64  # tasks whose vectors are added first
SCHEMA = "piece int, part binary"


def vector_batch(vector: np.ndarray, kind: type = np.float32) -> pa.RecordBatch:
    """A task's vector as rows of numbers of one kind, cut into pieces so that no row is large."""
    parts = [vector[at : at + PIECE].astype(kind).tobytes() for at in range(0, len(vector), PIECE)]
    return pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], names=["piece", "part"])


def _added(kind: type) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    wide = np.int64 if np.issubdtype(kind, np.integer) else np.float64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for lot, piece, part in zip(batch.column("lot").to_pylist(), batch.column("piece").to_pylist(), batch.column("part")):
                totals[lot, piece] = totals.get((lot, piece), 0) + np.frombuffer(part.as_buffer(), kind).astype(wide)
        for (_, piece), total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([total.astype(kind).tobytes()], pa.binary())], names=["piece", "part"])

    return run


def summed(rows: DataFrame, kind: type = np.float32) -> np.ndarray | None:
    """The sum of all tasks' vectors; None without rows.

    Pieces are added for a few tasks at a time first, so that no task reads what all others made.
    """
    for lot in (F.floor(F.spark_partition_id() / TOGETHER), F.lit(0)):
        rows = rows.select(lot.cast("int").alias("lot"), "piece", "part").repartition("lot", "piece").mapInArrow(_added(kind), SCHEMA)
    parts = rows.orderBy("piece").collect()
    return np.concatenate([np.frombuffer(row["part"], kind) for row in parts]) if parts else None
