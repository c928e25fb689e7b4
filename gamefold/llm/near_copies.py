"""Link documents whose sets of word n-grams are nearly equal, exactly.

Two sets that reach the Jaccard threshold differ in few shingles.  If all possible
shingles are dealt into more segments than that, the sets agree in at least one
segment.  So documents of similar size are indexed by what they have in each segment.
Where a band of sizes holds so many documents that such parts would often agree
by chance, some segments are made twice as large and indexed with every
shingle left out once as well, which finds parts that differ in one; how many is
chosen by the expected cost.

Documents that agree in a segment are then compared by what their texts hold.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamefold.llm.exact_links import link_alike, smallest_connected
from gamefold.llm.key_index import CHUNK, PACKED, groups_by_key, packed_keys
from gamefold.llm.scratch import Scratch
from gamefold.llm.shingles import fingerprint, sketch, text_sets
from gamefold.llm.vectors import summed, vector_batch
from gamefold.llm.words import mix
from gamefold.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_COST = 50.0  # of comparing two documents, in keys written
RARE = 0.8  # usual share of shingles that are not frequent
COMMON = 1e-4  # odds that shingles of two unrelated texts are the same
SLOTS = 1 << 18  # counters that find frequent shingles
GROWTH = 1.5  # of sizes from one band to the next


def bands(largest: int, percent: int) -> list[tuple[int, int, int]]:
    """(smallest size, end, most differences) of the bands of sizes.

    A band's documents are looked for among its own and among those of larger bands that
    the threshold can reach.
    """
    found, low = [], 1
    while low <= largest:
        end = math.ceil(low * GROWTH + 0.1)
        found.append((low, end, (end - 1) * (100 - percent) // percent))
        low = end
    return found


def allocation(documents: int, size: float, differences: int) -> tuple[int, int, int]:
    """How a band's shingles are dealt: segments, how many of them count twice, and spare ones.

    Segments that count twice are indexed with each shingle left out once as well.  The
    cost is that of the keys and of comparing documents that agree by chance, in a
    segment where both have the same shingle only.  Spare segments make up for those in
    which documents may agree by nothing or by frequent shingles only, as many do:
    who has no more of them than there are spare ones needn't index them.
    """
    if not differences:
        return 1, 0, 0
    best = (math.inf, 0)
    for double in range((differences + 1) // 2 + 1):
        single = differences + 1 - 2 * double
        mean = size / (single + double)
        one, two = mean * math.exp(-mean), mean**2 / 2 * math.exp(-mean)
        chance = COMMON * (single * one**2 + double * (one**2 + two**2))
        best = min(best, (documents * (single + double * (2 + mean)) + PAIR_COST * documents**2 / 2 * chance, double))
    double, segments = best[1], differences + 1 - best[1]
    mean = RARE * size / segments
    empty, bare = (segments - double) * math.exp(-mean), double * (1 + mean) * math.exp(-mean)
    spare = math.ceil(empty + 2 * bare + 3 * math.sqrt(empty + 4 * bare))
    return segments + spare, double, spare


def segment_keys(shingles: np.ndarray, band: int, segments: int, double: int, spare: int, frequent: np.ndarray) -> np.ndarray:
    """Index keys of one set in one band.

    Keys made of nothing or of frequent shingles only are left out, but for the first
    segments that have them, down to where the later ones count no more than the spare
    ones.  Sets that agree by such keys alone do so in more than that, so both keep
    the first of these.
    """
    place = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)  # rises with the sorted shingles
    cuts = np.searchsorted(place, np.arange(segments + 1, dtype=np.uint64))
    values = mix(shingles)
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    names = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32))
    parts = sums[cuts[1:]] - sums[cuts[:-1]] + names
    own = place[: cuts[double]].astype(np.int64)
    without = parts[own] - values[: cuts[double]]
    is_rare = ~frequent[_slots(shingles)]
    total = np.append(0, np.cumsum(is_rare))
    rare = total[cuts[1:]] - total[cuts[:-1]]
    weight = (rare == 0).astype(np.int64)
    weight[:double] = 2 * (rare[:double] <= 1)
    needed = (weight > 0) & (np.cumsum(weight[::-1])[::-1] > spare)
    return mix(np.concatenate([parts[needed | (rare > 0)], without[needed[own] | (rare[own] > is_rare[: cuts[double]])]]))


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(SLOTS - 1)).astype(np.int64)


def _describe(size: int):
    """Size, fingerprint and sketch of each set, and in rows of their own the task's counts by slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, kind, names = np.zeros(SLOTS, np.float32), pa.int64(), ["doc_id", "n_shingles", "mark", "sketch", "piece", "part"]
        for batch in batches:
            counts, marks, kind = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64), batch.column("doc_id").type
            sketches: list[bytes | None] = [None] * batch.num_rows
            for row, shingles in text_sets(batch.column("text"), size):
                counts[row], marks[row] = len(shingles), fingerprint(shingles)
                sketches[row] = sketch(shingles)
                np.add.at(totals, _slots(shingles), np.float32(1))
            none = [pa.nulls(batch.num_rows, pa.int32()), pa.nulls(batch.num_rows, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(marks, mask=counts == 0), pa.array(sketches, pa.binary()), *none], names=names
            )
        sums = vector_batch(totals)
        none = [pa.nulls(sums.num_rows, t) for t in (kind, pa.int64(), pa.int64(), pa.binary())]
        yield pa.RecordBatch.from_arrays([*none, *sums.columns], names=names)

    return run


def frequent_slots(described: DataFrame) -> np.ndarray:
    """Which slots hold far more shingles than chance gives them, so some frequent one."""
    totals = summed(described.where("part is not null").select("piece", "part"))
    if totals is None:
        return np.zeros(SLOTS, bool)
    return totals > totals.mean() + 5 * math.sqrt(totals.mean()) + 10


def _index(size: int, percent: int, plan: list[tuple[int, int, int, int, int]], parts: int, frequent: np.ndarray):
    """Keys of all documents.  ``plan``: per band its smallest size, end and allocation."""
    lows = [low for low, *_ in plan]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for _, shingles in text_sets(batch.column("text"), size):
                n = len(shingles)
                smallest, own = (int(np.searchsorted(lows, x, side="right")) - 1 for x in (-(-n * percent // 100), n))
                found = [segment_keys(shingles, b, *plan[b][2:], frequent) for b in range(max(smallest, 0), own + 1) if plan[b][2] > 1]
                yield fingerprint(shingles), np.concatenate(found) if found else np.empty(0, np.uint64)

    return lambda batches: packed_keys(keys(batches), parts)


def link_near_copies(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` or more.

    A document's set holds its distinct runs of ``size`` words (A-Z as a-z); a shorter text
    is one run as a whole.  Returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id reachable over links, for every input row.  Texts that are null or have
    no words have empty sets and are linked with nothing.  Equal texts are always
    linked; repeated ids should have one text.
    """
    scratch = Scratch(spark, "near-copies")
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    described = scratch.keep(texts.mapInArrow(_describe(size), f"doc_id {kind}, n_shingles bigint, mark bigint, sketch binary, piece int, part binary"))
    sets = described.where("part is null").drop("piece", "part")
    largest = sets.agg(F.max("n_shingles")).first()[0] or 0
    limits = bands(largest, percent)
    # Documents and their shingles by band: a few dozen rows.
    held = {}
    if limits:
        band = sum((F.col("n_shingles") >= low).cast("int") for low, *_ in limits) - 1
        counted = sets.where("n_shingles > 0").groupBy(band.alias("band"))
        held = {row[0]: row[1:] for row in counted.agg(F.count(F.lit(1)), F.avg("n_shingles"), F.sum("n_shingles")).collect()}
    plan = [(low, end, *allocation(*held.get(b, (0, low))[:2], most)) for b, (low, end, most) in enumerate(limits)]
    keys = sum(total for _, _, total in held.values()) * 2 * (100 - percent) / percent
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(keys / CHUNK))

    packed = texts.mapInArrow(_index(size, percent, plan, parts, frequent_slots(described)), PACKED)
    roots = link_alike(scratch, docs, sets, groups_by_key(scratch, packed, parts), size, percent)
    return smallest_connected(scratch, sets, roots)


def drop_near_copies(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each linked group: that with the smallest id.

    Texts without words all stay.  Rows without an id count as the last of their group.
    """
    own = F.coalesce("doc_id", F.lit(1 << 62) + F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)))
    linked = link_near_copies(spark, docs.withColumn("doc_id", own), size, percent)
    kept = linked.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, own == kept["kept_id"], "left_semi")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by 90% of their three-word shingles."""
    return link_near_copies(spark, read_table(spark, folder, "documents"), size=3, percent=90)
