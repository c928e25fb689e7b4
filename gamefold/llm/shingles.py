"""Sets of word shingles, their fingerprints and sketches."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from gamefold.llm.words import mix, sequences, text_words

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def text_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingles of every text that has words."""
    for row, words, firsts in text_words(column):
        runs, cuts = sequences(words, size), firsts.tolist()  # of all texts at once; those across two texts are skipped
        for k, (start, end) in enumerate(zip(cuts, cuts[1:])):
            if end > start:
                own = np.sort(runs[start : end - size + 1] if end - start >= size else sequences(words[start:end], size))
                new = np.ones(len(own), bool)
                np.not_equal(own[1:], own[:-1], out=new[1:])
                yield row + k, own[new]


def fingerprint(shingles: np.ndarray) -> int:
    """A number that stands for a set; different sets share one with odds of 1 in 2**64."""
    return int(mix(np.array([np.sum(mix(shingles), dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def sketch(shingles: np.ndarray) -> bytes:
    """One bit for each shingle, in as many bits as twice the set's size or more."""
    width = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    bits = np.zeros(width, bool)
    bits[((shingles >> np.uint64(20)) & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


class Sketches:
    """Sketches of sets in order of size, to tell apart those that can't be alike.

    Each bit that differs is a shingle that differs.  Sketches come in widths of powers of
    two and are folded to the narrower one to be compared.
    """

    def __init__(self, sketches: list[bytes], sizes: np.ndarray, percent: int) -> None:
        self.sizes, self.percent = sizes, percent
        widths = np.array([len(x) // 8 for x in sketches])
        self.firsts = np.append(np.flatnonzero(np.append(True, widths[1:] != widths[:-1])), len(widths))
        self.bits = [np.frombuffer(b"".join(sketches[a:b]), np.uint64).reshape(b - a, -1) for a, b in zip(self.firsts, self.firsts[1:])]

    def near(self, one: int, others: np.ndarray) -> np.ndarray:
        """Those of the sorted ``others`` that may be alike ``one``."""
        own, found = int(np.searchsorted(self.firsts, one, side="right")) - 1, []
        mine = self.bits[own][one - self.firsts[own]]
        cuts = np.searchsorted(others, self.firsts)
        for k, bits in enumerate(self.bits):
            if cuts[k] < cuts[k + 1]:
                here = others[cuts[k] : cuts[k + 1]]
                theirs, width = bits[here - self.firsts[k]], min(bits.shape[1], len(mine))
                if theirs.shape[1] > width:
                    theirs = np.bitwise_or.reduce(theirs.reshape(len(here), -1, width), axis=1)
                folded = np.bitwise_or.reduce(mine.reshape(-1, width), axis=0)
                apart = np.bitwise_count(theirs ^ folded).sum(axis=1, dtype=np.int64)
                found.append(here[apart * (100 + self.percent) <= (self.sizes[here] + self.sizes[one]) * (100 - self.percent)])
        return np.concatenate(found) if found else others[:0]
