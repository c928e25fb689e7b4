"""Rank all documents for each of many searches.

A search engine indexes its documents.  Where there are far more documents than
searches the reverse is cheaper: the searches' terms form an inverted index that
every task holds, and each document is counted once and passed through it.  A task
keeps the best documents of each search in a small heap; the heaps are merged.
Nothing but counts and heaps leaves the tasks, whatever the size of the corpus.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamefold.llm.vectors import SCHEMA, TOGETHER, summed, vector_batch
from gamefold.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 1 << 20  # bytes of a text that are split into terms at once
ITEMS_AT_ONCE = 20_000  # searches that a task holds, if
TEXT_AT_ONCE = 1 << 25  # they have no more characters than this
NO_ID = (1 << 63) - 1  # ranks documents without an id behind their equals
# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lowered.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """All terms of a text, some at a time."""
    data, at = (text or "").encode().translate(TERM_BYTES), 0
    while at < len(data):
        end = data.find(b" ", at + BLOCK)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


@dataclass
class Searches:
    """An inverted index of searches: for each term, who asks for it and how often.

    Term ``t`` has the entries from ``firsts[t]`` up to ``firsts[t + 1]``.
    """

    ids: list
    terms: dict[bytes, int]
    firsts: np.ndarray
    askers: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple]) -> Searches:
        postings: dict[bytes, list[tuple[int, int]]] = {}
        for k, (_, text) in enumerate(rows):
            counts = Counter(term for terms in terms_of(text) for term in terms)
            for term, n in counts.items():
                postings.setdefault(term, []).append((k, n))
        entries = np.array([entry for posting in postings.values() for entry in posting], np.int64).reshape(-1, 2)
        firsts = np.cumsum([0, *map(len, postings.values())])
        return cls([row[0] for row in rows], {term: i for i, term in enumerate(postings)}, firsts, entries[:, 0].copy(), entries[:, 1].copy())

    def scores(self, terms: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """Each search's score of a document that has ``terms``, which are worth ``gains``."""
        sizes = self.firsts[terms + 1] - self.firsts[terms]
        ends = np.cumsum(sizes)
        entries = np.arange(ends[-1]) + np.repeat(self.firsts[terms] - ends + sizes, sizes)
        scores = np.zeros(len(self.ids), np.int64)
        np.add.at(scores, self.askers[entries], self.times[entries] * np.repeat(gains, sizes))
        return scores


def _searches(items: DataFrame) -> Iterator[Searches]:
    """The searches, so many at once that a task can hold them."""
    items = items.select("item_id", "text").distinct()
    n, size = items.agg(F.count(F.lit(1)), F.sum(F.length("text"))).first()
    rounds = max(-(-n // ITEMS_AT_ONCE), -(-(size or 0) // TEXT_AT_ONCE))
    for part in range(rounds):
        yield Searches.of(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == part).collect())


def _statistics(terms: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many documents hold each term, how many hold any, and the length of all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, filled, length = np.zeros(len(terms), np.int64), 0, 0
        asked = set(terms)
        for batch in batches:
            for text in batch.column("text"):
                here, n = set(), 0
                for found in terms_of(text.as_py()):
                    here |= asked.intersection(found)
                    n += len(found)
                holding[[terms[term] for term in here]] += 1
                filled, length = filled + (n > 0), length + n
        yield vector_batch(np.append(holding, [filled, length]), np.int64)

    return run


def _best(searches: Searches, weights: np.ndarray, filled: int, length: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``k`` best documents of one task for each search."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list[tuple[int, int]]] = [[] for _ in searches.ids]
        least = np.ones(len(heaps), np.int64)  # score that a document must reach
        asked, number = searches.terms.__contains__, searches.terms.__getitem__
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                counts, n = Counter(), 0
                for found in terms_of(text.as_py()):
                    counts.update(filter(asked, found))
                    n += len(found)
                if not counts:
                    continue
                here, tf = (np.fromiter(x, np.int64, len(counts)) for x in (map(number, counts), counts.values()))
                gains = weights[here] * (1_000_000_000 * tf // (1000 * tf + 8 * (100 - 75 + 75 * n * filled // length)))
                scores, entry = searches.scores(here, gains), -(NO_ID if doc_id is None else doc_id)
                for item in np.flatnonzero(scores >= least).tolist():
                    heap = heaps[item]
                    if len(heap) < k:
                        heapq.heappush(heap, (int(scores[item]), entry))
                    else:
                        heapq.heappushpop(heap, (int(scores[item]), entry))
                    if len(heap) == k:
                        least[item] = heap[0][0]
        rows = [(item, score, None if entry == -NO_ID else -entry) for item, heap in enumerate(heaps) for score, entry in heap]
        columns = zip((pa.int32(), pa.int64(), pa.int64()), zip(*rows) if rows else ([], [], []))
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for kind, column in columns], names=["item", "score", "doc_id"])

    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has a whole-number ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    A document scores for each of an item's terms, repeats included, by how rare the
    term is and how often the document has it for its length.  Equal scores rank by
    ``doc_id``, null last; documents without any of the terms aren't ranked.  Null and
    empty texts have no terms.  Repeated documents are ranked each, equal items once;
    different texts under one ``item_id`` are separate searches.
    """
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ranked = spark.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id bigint, score bigint")
    for searches in _searches(items):
        totals = summed(texts.select("text").mapInArrow(_statistics(searches.terms), SCHEMA), np.int64)
        if totals is None or not totals[-1]:
            continue
        *holding, filled, length = totals.tolist()
        weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1))) for df in holding], np.int64)
        best = texts.mapInArrow(_best(searches, weights, filled, length, k), "item int, score bigint, doc_id bigint")
        for lot in (F.floor(F.spark_partition_id() / TOGETHER), F.lit(0)):  # a few tasks' heaps first, then all
            order = Window.partitionBy("item", "lot").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
            best = best.withColumn("lot", lot).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(searches.ids)), f"named int, item_id {kind.simpleString()}")
        ranked = ranked.union(best.join(names, F.col("item") == F.col("named")).select("item_id", "rank", "doc_id", "score"))
    return ranked


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item by their words."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
