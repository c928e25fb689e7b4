"""Find benchmark items that leaked into documents, reworded ones included.

Passages of all documents are compared with the items in a latent semantic space:
the leading singular vectors of the TF-IDF matrix of all passages, found by a
randomised SVD whose sums are made where the texts lie.  Passages close to an item
are then checked word by word: a long enough common subsequence is a leak, a
shorter one (a paraphrase) is one if the item's answer stands there too.  Items that
stand in a text word for word are found by hashes first; short items only so.

Every step is a pass over the texts that sends back sums or findings only; no text
is shuffled.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamefold.llm.vectors import SCHEMA, summed, vector_batch
from gamefold.llm.words import mix, sequences, text_words
from gamefold.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLOTS = 1 << 13
SKETCH = 384  # rows of the random sketch
RANK = 256
PASSAGE = 32  # words of a passage in the matrix
BLOCK = 8  # words; the passages that are searched begin and end between blocks
# Longest item (in words) that is searched with passages of so many blocks (a power
# of two), and how many blocks lie between their starts.
SCALES = tuple((24 << k, 2 << k, 1 << k) for k in range(26))
# Least cosine of a candidate: low, as a passage may share only half of an item's words
# and hold others besides.  Most candidates then fail the count of shared words.
CLOSE = 0.3
AT_ONCE = 1 << 20  # words of passages that are counted at once
COPIED = 0.8  # share of an item in the common subsequence that makes a leak
REWORDED = 0.5  # the same where the answer is found too
ANSWERED = 0.8  # share of the answer's words that must be there
LEAST_WORDS = 8  # shorter items turn up in part by chance, and count only as a whole
ITEMS_AT_ONCE = 5000
LEAKS_SCHEMA = "item_id bigint, similarity double, common_share double, answer_share double"


@dataclass
class Items:
    """Benchmark items of one round: ids, word hashes, and the words of their answers."""

    ids: list
    words: list[list[int]]
    answers: list[list[int]]


def _slots(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(51)).astype(np.uint16)


def _starts(firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each run of ``size`` words, and the first run of each text (and the end)."""
    counts = -(-np.diff(firsts) // size)
    first_runs = np.concatenate([[0], np.cumsum(counts)])
    within = np.arange(first_runs[-1]) - np.repeat(first_runs[:-1], counts)
    return np.repeat(firsts[:-1], counts) + within * size, first_runs


def _by_place(words: np.ndarray, starts: np.ndarray, longest: int) -> np.ndarray:
    """Slots of the runs of words that begin at ``starts``, one row each; filled up with ``SLOTS``."""
    places = starts[:, None] + np.arange(longest)
    slots = np.append(_slots(words), np.uint16(SLOTS))
    return slots[np.where(places < np.append(starts[1:], len(words))[:, None], places, len(words))]


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A sketch of the passages' term counts, the passages that each slot is in, and their number.

    The sketch adds each passage, with a random sign, to one of ``SKETCH`` rows.
    """
    sketch, seen, n = np.zeros((SKETCH, SLOTS + 1), np.float32), np.zeros(SLOTS + 1, np.int64), 0
    for batch in batches:
        for _, words, firsts in text_words(batch.column("text")):
            if not len(words):
                continue
            passages = np.sort(_by_place(words, _starts(firsts, PASSAGE)[0], PASSAGE), axis=1)
            new = np.ones(passages.shape, bool)
            np.not_equal(passages[:, 1:], passages[:, :-1], out=new[:, 1:])
            seen += np.bincount(passages[new], minlength=SLOTS + 1)
            n += len(passages)
            lot = mix(passages[:, :8].astype(np.uint64) @ np.arange(1, 16, 2, dtype=np.uint64))
            rows = (lot % np.uint64(SKETCH)).astype(np.int64)[:, None]
            signs = np.where(lot >> np.uint64(63), np.float32(1), np.float32(-1))[:, None]
            np.add.at(sketch.reshape(-1), (rows * (SLOTS + 1) + passages).ravel(), np.broadcast_to(signs, passages.shape).ravel())
    seen[SLOTS] = n
    yield vector_batch(np.concatenate([sketch.ravel(), seen]))


def latent_space(docs: DataFrame) -> np.ndarray:
    """The vector of each word slot in the latent space of all passages.

    A randomised SVD: tasks sum up a random sketch ``SA`` of the TF-IDF matrix ``A`` of
    passages, whose leading right singular vectors are close to those of ``A``.  Each is
    divided by its singular value, so that what all texts share doesn't outweigh the rest.
    """
    total = summed(docs.select("text").mapInArrow(_statistics, SCHEMA))
    if total is None:
        return np.zeros((SLOTS + 1, RANK), np.float32)
    sums = total.reshape(SKETCH + 1, SLOTS + 1)
    idf = np.log((sums[-1, -1] + 1) / (sums[-1, :-1] + 1)) + 0.1
    _, values, vectors = np.linalg.svd(sums[:-1, :-1] * idf, full_matrices=False)
    space = idf[:, None] * (vectors[:RANK] / np.maximum(values[:RANK, None], 1e-6 * values[0] + 1e-9) * values[0]).T
    # Row by row in memory: the search gathers whole rows.
    return np.ascontiguousarray(np.vstack([space, np.zeros((1, RANK))]), np.float32)


def common_length(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``a``."""
    places: dict[int, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    free = full
    for word in b:
        met = free & places.get(word, 0)
        free = ((free + met) | (free - met)) & full
    return len(a) - free.bit_count()


class LeakFinder:
    """Compares texts with some items; made on each executor."""

    def __init__(self, items: Items, space: np.ndarray) -> None:
        self.items, self.space, self.scales, shortest = items, space, [], LEAST_WORDS - 1
        self.sizes = np.array([len(words) for words in items.words])
        # How many words of each item are in each slot, up to 255.
        self.counts = np.zeros((len(items.words), SLOTS + 1), np.uint8)
        for row, words in zip(self.counts, items.words):
            row[:] = np.minimum(np.bincount(_slots(np.array(words, np.uint64)), minlength=SLOTS + 1), 255)
        for longest, blocks, step in SCALES:
            chosen = [i for i, words in enumerate(items.words) if shortest < len(words) <= longest]
            shortest = longest
            if chosen:
                vectors = np.stack([space[_slots(np.array(items.words[i], np.uint64))].sum(axis=0) for i in chosen])
                self.scales.append((np.array(chosen), blocks, step, vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-30)))

        # Items by the hash of their first words, for each number of words hashed.
        self.openings: dict[int, dict[int, list[int]]] = {}
        for i, words in enumerate(items.words):
            size = min(len(words), LEAST_WORDS)
            opening = int(sequences(np.array(words[:size], np.uint64), size)[0])
            self.openings.setdefault(size, {}).setdefault(opening, []).append(i)

    def copies(self, words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int]]:
        """(text, item) of all items that stand in a text word for word."""
        for size, openings in self.openings.items():
            runs = sequences(words, size)
            for at in np.flatnonzero(np.isin(runs, np.array(list(openings), np.uint64))).tolist():
                text = int(np.searchsorted(firsts, at, side="right")) - 1
                for item in openings[int(runs[at])]:
                    wanted = self.items.words[item]
                    if words[at : min(at + len(wanted), firsts[text + 1])].tolist() == wanted:
                        yield text, item

    def sharing(self, slots: np.ndarray, before: np.ndarray, items: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether the words from ``begins`` to ``ends`` can hold ``REWORDED`` of the item's words.

        ``before`` is where each word's slot was last seen.  Words that meet in a slot count as
        one, so no region that holds enough words is refused.
        """
        enough, lengths = np.zeros(len(items), bool), ends - begins
        for lot in np.array_split(np.arange(len(items)), 1 + int(lengths.sum()) // AT_ONCE):
            if len(lot):
                n, begin = lengths[lot], begins[lot]
                firsts = np.cumsum(n) - n
                places = np.arange(n.sum()) + np.repeat(begin - firsts, n)
                counts = self.counts[np.repeat(items[lot], n), slots[places]]
                counts[before[places] >= np.repeat(begin, n)] = 0
                enough[lot] = np.add.reduceat(counts, firsts, dtype=np.int64) >= np.minimum(REWORDED * self.sizes[items[lot]], 255)
        return enough

    def candidates(self, words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """(text, item, first and end word of the region, cosine) of all close passages.

        The region is the passage and as many words on either side as the item has.
        """
        every = _slots(words)
        order = np.argsort(every, kind="stable")
        before = np.full(len(every), -1)
        before[order[1:]] = np.where(every[order[1:]] == every[order[:-1]], order[:-1], -1)
        starts, first_blocks = _starts(firsts, BLOCK)
        slots = np.ascontiguousarray(_by_place(words, starts, BLOCK).T)
        blocks_of = self.space[slots[0]]
        for k in range(1, BLOCK):
            blocks_of += self.space[slots[k]]
        owner = np.repeat(np.arange(len(firsts) - 1), np.diff(first_blocks))
        ends, passages, size = np.append(starts, firsts[-1]), blocks_of, 1
        for chosen, blocks, step, vectors in self.scales:
            while size < blocks:  # join each passage with the next one of its text
                joined = np.flatnonzero(owner[size:] == owner[:-size])
                longer = passages.copy()
                longer[joined] += passages[joined + size]
                passages, size = longer, 2 * size
            begin = np.flatnonzero((np.arange(len(starts)) - first_blocks[owner]) % step == 0)
            end = np.minimum(begin + blocks, first_blocks[owner[begin] + 1])
            here = passages[begin]
            length = np.sqrt(np.einsum("ij,ij->i", here, here)) + np.float32(1e-30)
            cosines = here @ vectors.T
            at, k = np.nonzero(cosines >= CLOSE * length[:, None])
            texts, items = owner[begin[at]], chosen[k]
            first = np.maximum(firsts[texts], starts[begin[at]] - self.sizes[items])
            last = np.minimum(firsts[texts + 1], ends[end[at]] + self.sizes[items])
            enough = self.sharing(every, before, items, first, last)
            found = (texts, items, first, last, cosines[at, k] / length[at])
            yield from zip(*(column[enough].tolist() for column in found))

    def leaks(self, column: pa.Array) -> list[tuple[int, int, float, float, float]]:
        """(row, item, cosine, shares of item and answer found) of all leaks of a text column."""
        found: dict[tuple[int, int], tuple[float, float, float]] = {}
        for row, words, firsts in text_words(column):
            if not len(words):
                continue
            for text, item in self.copies(words, firsts):
                found[row + text, item] = (1.0, 1.0, 1.0)
            for text, item, start, end, cosine in self.candidates(words, firsts):
                if found.get((row + text, item), (0, 0, 0))[1] >= COPIED:
                    continue
                wanted, answer = self.items.words[item], self.items.answers[item]
                region = words[start:end]
                there = set(region.tolist())
                if sum(map(there.__contains__, wanted)) < REWORDED * len(wanted):
                    continue
                share = common_length(wanted, region.tolist()) / len(wanted)
                answered = sum(map(there.__contains__, answer)) / len(answer)
                if share >= COPIED or share >= REWORDED and answered >= ANSWERED:
                    found[row + text, item] = max(found.get((row + text, item), (0, 0, 0)), (cosine, share, answered), key=lambda x: x[1])
        return [(row, item, *scores) for (row, item), scores in sorted(found.items())]


def _items(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark's items, so many at once that a task can hold them."""
    rounds = -(-benchmark.count() // ITEMS_AT_ONCE)
    for part in range(rounds):
        rows = benchmark.select("item_id", "text").distinct().where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == part).orderBy("item_id", "text").collect()
        items = Items([], [], [])
        for item_id, text in rows:
            # The answer is what follows the last mark that ends a sentence inside the text.
            answer = re.split(r"(?<=[.?!:])\s+", (text or "").strip())[-1]
            words, answer_words = (next(text_words(pa.array([x], pa.string())))[1].tolist() for x in (text, answer))
            if words:
                items.ids.append(item_id)
                items.words.append(words)
                items.answers.append(sorted(set(answer_words or words)))
        if items.ids:
            yield items


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per ``doc_id`` and ``item_id`` that leaked into it, with the scores that say so.

    Items of fewer than ``LEAST_WORDS`` words count only where all their words stand together.
    Null texts hold nothing.  Repeated documents and items give repeated rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {LEAKS_SCHEMA}"
    space, found = None, docs.sparkSession.createDataFrame([], schema)
    for items in _items(benchmark):
        space = latent_space(docs) if space is None else space

        def search(batches: Iterator[pa.RecordBatch], items=items, space=space) -> Iterator[pa.RecordBatch]:
            finder = LeakFinder(items, space)
            for batch in batches:
                leaks = finder.leaks(batch.column("text"))
                columns = [
                    batch.column("doc_id").take(pa.array([leak[0] for leak in leaks], pa.int64())),
                    pa.array([items.ids[leak[1]] for leak in leaks], pa.int64()),
                    *(pa.array([leak[k] for leak in leaks], pa.float64()) for k in (2, 3, 4)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "similarity", "common_share", "answer_share"])

        found = found.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    space = None
    for items in _items(benchmark):
        space = latent_space(docs) if space is None else space

        def clean(batches: Iterator[pa.RecordBatch], items=items, space=space) -> Iterator[pa.RecordBatch]:
            finder = LeakFinder(items, space)
            for batch in batches:
                kept = np.ones(batch.num_rows, bool)
                kept[[leak[0] for leak in finder.leaks(batch.column("text"))]] = False
                yield batch.filter(pa.array(kept))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
