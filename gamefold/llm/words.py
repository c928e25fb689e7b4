"""Hash the words of Arrow text columns with numpy.

A word is a run of bytes other than the space and the control characters tab to
carriage return; A-Z count as a-z.  Both rules only touch ASCII bytes, so they
hold for UTF-8 text without decoding it.  A word's hash is a polynomial over its
bytes, read off one running sum per block of text, which costs a few
nanoseconds a byte whatever the number of words.  Very long words can be made so
that such hashes meet, so they get a cryptographic one.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Runs on executors; shipped by value so that they need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 1 << 16
LONG = 256  # letters from which a word is hashed by itself
_BASE = 0x9E3779B97F4A7C15
_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so no two values meet)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(_FACTORS[0])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(_FACTORS[1])
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data - np.uint8(9) < 5)


def _lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z as a-z."""
    return data | ((data - np.uint8(65) < 26).view(np.uint8) << np.uint8(5))


def _letters(data: np.ndarray) -> np.ndarray:
    """Lowered bytes, from 1, ready to be weighted."""
    return _lower(data).astype(np.uint64) + np.uint64(1)


def _digest(pieces: Iterator[np.ndarray]) -> np.uint64:
    """The hash of a long word, given its bytes piece by piece."""
    found = hashlib.blake2b(digest_size=8)
    for piece in pieces:
        found.update(_lower(piece).tobytes())
    return np.frombuffer(found.digest(), np.uint64)[0]


def _factors() -> tuple[np.ndarray, np.ndarray]:
    """The base's powers for every position of a block, and their inverses."""
    return _powers(_BASE, BLOCK), _powers(pow(_BASE, -1, 1 << 64), BLOCK)


def _block_hashes(data: np.ndarray, cuts: np.ndarray, up: np.ndarray, down: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words of ``data``; words also end at ``cuts``."""
    word = ~_is_space(data)
    edge = np.ones(len(data) + 1, dtype=bool)
    np.not_equal(word[1:], word[:-1], out=edge[1:-1])
    edge[cuts] = True
    begins = np.flatnonzero(edge[:-1] & word)
    ends = np.flatnonzero(edge[1:] & word) + 1
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_letters(data) * up[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[begins]) * down[begins])
    for k in np.flatnonzero(ends - begins >= LONG).tolist():
        hashes[k] = _digest(iter([data[begins[k] : ends[k]]]))
    return hashes, begins


def _long_hashes(data: np.ndarray, up: np.ndarray, down: np.ndarray) -> np.ndarray:
    """Hashes of the words of one text longer than a block."""
    parts, at = [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        if end < len(data):
            gaps = np.flatnonzero(_is_space(data[at:end]))
            if not len(gaps):  # one word longer than a block: hash it piece by piece
                pieces = []
                while at < len(data) and not _is_space(data[at : at + 1])[0]:
                    stop = min(at + BLOCK, len(data))
                    gaps = np.flatnonzero(_is_space(data[at:stop]))
                    stop = at + int(gaps[0]) if len(gaps) else stop
                    pieces.append(data[at:stop])
                    at = stop
                parts.append(np.array([_digest(iter(pieces))], dtype=np.uint64))
                continue
            end = at + int(gaps[-1]) + 1
        parts.append(_block_hashes(data[at:end], np.array([0]), up, down)[0])
        at = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each row's begin (and the last one's end)."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    return np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.empty(0, np.uint8), offsets


def text_words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of a text column, in groups of rows of about a block each.

    Yields the group's first row, the hashes of all its words, and where each of
    its rows begins among them (one more entry closes the last row).  Null and
    empty texts have no words.
    """
    if not len(column):
        return
    data, offsets = text_bytes(column)
    (up, down), row, rows = _factors(), 0, len(column)
    while row < rows:
        last = int(np.searchsorted(offsets, offsets[row] + BLOCK, side="right")) - 1
        if last <= row:
            hashes = _long_hashes(data[offsets[row] : offsets[row + 1]], up, down)
            yield row, hashes, np.array([0, len(hashes)])
            row += 1
            continue
        last = min(last, rows)
        cuts = offsets[row : last + 1] - offsets[row]
        hashes, begins = _block_hashes(data[offsets[row] : offsets[last]], cuts, up, down)
        yield row, hashes, np.searchsorted(begins, cuts)
        row = last


def sequences(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbouring words; of the whole text if it is shorter."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    out = hashes[: len(hashes) - size + 1] + np.uint64(size)
    for k in range(1, size):
        out = mix(out) + hashes[k : len(hashes) - size + 1 + k]
    return mix(out)
