"""Pick documents that resemble good ones, by importance resampling.

Two generative models, bags of hashed words and word pairs, are fitted: one to the
target texts and one to the whole raw corpus.  A document's importance weight is the
ratio of its likelihoods under the two.  Adding Gumbel noise to the log weights and
taking the largest draws without replacement in proportion to the weights.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamefold.llm.scratch import Scratch
from gamefold.llm.words import mix, text_words
from gamefold.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLOTS = 1 << 14
SMOOTHING = 1.0
MAX_TARGETS = 50_000


def _grams(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of single words, and of word pairs (``SLOTS``: the pair spans two texts)."""
    single = (words >> np.uint64(50)).astype(np.int64)
    pairs = np.full(len(words), SLOTS, np.int64)
    pairs[:-1] = mix(words[:-1] + (words[1:] << np.uint64(1))) >> np.uint64(50)
    ends = firsts[1:][np.diff(firsts) > 0] - 1
    pairs[ends] = SLOTS
    return single, pairs


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, SLOTS + 1), np.int64)
    for batch in batches:
        wanted = np.array(batch.column("wanted").to_pylist(), bool)
        for row, words, firsts in text_words(batch.column("text")):
            good = np.repeat(wanted[row : row + len(firsts) - 1], np.diff(firsts))
            for slots in _grams(words, firsts) if len(words) else ():
                totals[0] += np.bincount(slots, minlength=SLOTS + 1)
                totals[1] += np.bincount(slots[good], minlength=SLOTS + 1)
    slots = np.flatnonzero(totals[0, :SLOTS])
    yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(totals[0, slots]), pa.array(totals[1, slots])], names=["slot", "raw", "target"])


def fit_ratio(docs: DataFrame) -> np.ndarray:
    """Log ratio of target to raw probability of each slot; ``docs`` has ``text`` and ``wanted``.

    Counts cover every document; the driver gets one row a slot.
    """
    counted = docs.mapInArrow(_counts, "slot int, raw bigint, target bigint").groupBy("slot").agg(F.sum("raw"), F.sum("target"))
    table = np.full((SLOTS, 2), SMOOTHING)
    for slot, raw, target in counted.collect():
        table[slot] += raw, target
    return np.append(np.log(table[:, 1] / table[:, 1].sum()) - np.log(table[:, 0] / table[:, 0].sum()), 0.0)


def importance_weights(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """``doc_id``, its number of n-grams and its log importance weight."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, sizes = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for row, words, firsts in text_words(batch.column("text")):
                total = np.zeros(len(words) + 1)
                if len(words):
                    single, pairs = _grams(words, firsts)
                    np.cumsum(ratio[single] + ratio[pairs], out=total[1:])
                sums[row : row + len(firsts) - 1] = total[firsts[1:]] - total[firsts[:-1]]
                sizes[row : row + len(firsts) - 1] = np.maximum(2 * np.diff(firsts) - 1, 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(sums)], names=["doc_id", "n_grams", "log_weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_grams bigint, log_weight double")


def ranked(scratch: Scratch, rows: DataFrame, *order) -> DataFrame:
    """``rows`` with their ``rank`` (from 1) in a total order, without a task that sees them all.

    The sorted rows are stored in ranges; a row's rank is its place in its range
    after the sizes of the ranges before.
    """
    place = scratch.keep(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    sizes = place.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", before.alias("before"))
    return place.join(F.broadcast(starts), part == F.col("part")).select(
        *rows.columns, (F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1).alias("rank")
    )


def resample(spark: SparkSession, docs: DataFrame, target_ids: DataFrame, share: float, seed: int = 11) -> DataFrame:
    """Draw ``share`` of the documents by their resemblance to the target documents.

    ``target_ids`` has the ``doc_id`` of the target documents; the target model learns from
    ``MAX_TARGETS`` of them, picked by a hash, if there are more.  Returns every row of
    ``docs``: ``doc_id``, ``n_grams``, ``log_weight``, ``draw`` (weight plus noise), ``rank`` and
    ``selected``.  A text without words has weight 0; without target documents all
    weights are noise only.  The noise depends on id and ``seed``, so reruns agree
    and repeated rows stand next to each other.
    """
    scratch = Scratch(spark, "resample")
    target = target_ids.select(F.col("doc_id").alias("target_id")).distinct()
    target = target.orderBy(F.xxhash64("target_id"), "target_id").limit(MAX_TARGETS)
    marks = docs.select("doc_id", "text").join(F.broadcast(target), F.col("doc_id") == F.col("target_id"), "left")
    ratio = fit_ratio(marks.select("text", F.col("target_id").isNotNull().alias("wanted")))
    unit = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) + 0.5) / (1 << 40)
    drawn = scratch.keep(importance_weights(docs, ratio)).withColumn("draw", F.col("log_weight") - F.log(-F.log(unit)))
    ranks = ranked(scratch, drawn, F.col("draw").desc(), F.col("doc_id").asc_nulls_last())
    return ranks.withColumn("selected", F.col("rank") <= round(share * drawn.count()))


def document_quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn for their resemblance to those labelled good.

    The draw is as large a share of the corpus as the good ones are of the labelled.
    """
    labels = read_table(spark, folder, "labels")
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0] or 0.0
    return resample(spark, read_table(spark, folder, "documents"), labels.where("quality = 1"), share)
